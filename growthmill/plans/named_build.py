"""Build the marketing models and customer scores, reading from and writing to catalog tables."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from growthmill.functions.bgbb import Params
from growthmill.functions.times import month_start
from growthmill.operators.frames import union_all
from growthmill.operators.mart import GRAIN_COLUMNS, performance_by_source
from growthmill.operators.scoring import SCORE_COLUMNS, residual_lifetime_value
from growthmill.operators.spend import label_spend, union_spend_sources
from growthmill.operators.touches import TIME_COLUMN, utm_touches
from growthmill.plans.lifetime import summarise_customers
from growthmill.plans.purge import purge_named_tables, without_soft_deletes
from growthmill.runtime import create_literal_df, scratch_scope
from growthmill.sources.catalog import (
    read_catalog_table,
    overwrite_catalog_table,
    require_tables,
)
from growthmill.sources.inputs import SCHEMAS
from growthmill.sources.spend import TABLE_PREFIX


@dataclass(frozen=True)
class Sources:
    """Qualified names of the source tables. ``ad_spend`` maps each short name to its table."""

    ad_spend: Mapping[str, str]
    source_mapping: str
    app_users: str
    app_orders: str
    web_events: str
    visitor_stitching: str

    @classmethod
    def in_schema(cls, spark: SparkSession, schema: str) -> "Sources":
        """Return the default table names in ``schema``, including every ``spend_<short_name>``."""
        tables = spark.catalog.listTables(schema, f"{TABLE_PREFIX}*")
        table_names = [table.name for table in tables if not table.isTemporary]
        spend_tables = {
            name.removeprefix(TABLE_PREFIX): f"{schema}.{name}" for name in table_names
        }
        return cls(
            spend_tables, *(f"{schema}.{field.name}" for field in fields(cls)[1:])
        )


@dataclass(frozen=True)
class Targets:
    """Qualified names of the tables that the models are published to."""

    stacked_spend: str
    utm_touches: str
    performance_by_source: str
    residual_lifetime_value: str

    @classmethod
    def in_schema(cls, schema: str) -> "Targets":
        """Return targets in ``schema``, with each table named after its model."""
        return cls(*(f"{schema}.{field.name}" for field in fields(cls)))


def build_warehouse(
    spark: SparkSession,
    sources: Sources,
    targets: Targets,
    start: date,
    as_of: date,
    params: Params,
) -> DataFrame:
    """Purge soft-deleted source rows, publish the four models, and return their ``control_totals``.

    Nothing is written if a source is missing. Each target is overwritten atomically, so an
    interrupted build can safely be rerun.
    """
    require_tables(spark, [*sources.ad_spend.values(), *astuple(sources)[1:]])
    purge_named_tables(
        spark, [*sources.ad_spend.values(), sources.app_users, sources.app_orders]
    )

    def read_source(name: str) -> DataFrame:
        return read_catalog_table(spark, getattr(sources, name), SCHEMAS[name])

    # Also filter on read: views cannot be purged, and a table may be re-synced after the purge.
    users, orders = (
        without_soft_deletes(read_source(name)) for name in ("app_users", "app_orders")
    )
    spend_by_source = {
        short_name: without_soft_deletes(
            read_catalog_table(spark, name, SCHEMAS["ad_spend"])
        )
        for short_name, name in sources.ad_spend.items()
    }
    combined_spend = (
        union_spend_sources(spend_by_source)
        if spend_by_source
        else create_literal_df(spark, [], SCHEMAS["ad_spend"])
    )
    source_mapping = read_source("source_mapping")
    with scratch_scope():
        spend = overwrite_catalog_table(
            label_spend(combined_spend, source_mapping), targets.stacked_spend
        )
        touches = utm_touches(
            read_source("web_events"), read_source("visitor_stitching")
        )
        overwrite_catalog_table(touches, targets.utm_touches)
        mart = performance_by_source(spend, users, orders, source_mapping, start, as_of)
        overwrite_catalog_table(
            mart.orderBy(GRAIN_COLUMNS), targets.performance_by_source
        )
        scores = residual_lifetime_value(summarise_customers(orders), params)
        overwrite_catalog_table(
            scores.select(SCORE_COLUMNS), targets.residual_lifetime_value
        )
    return control_totals(spark, targets)


def control_totals(spark: SparkSession, targets: Targets) -> DataFrame:
    """Return monthly row counts and total amounts per published model, for reconciling builds."""
    dates_and_amounts = {
        "stacked_spend": ("month", col("spend")),
        "utm_touches": (TIME_COLUMN, lit(None)),
        "performance_by_source": (
            "month",
            col("amt_new_orders") + col("amt_repeat_orders"),
        ),
        "residual_lifetime_value": ("cohort_month", col("residual_value")),
    }
    return union_all(
        spark.table(getattr(targets, model))
        .groupBy(lit(model).alias("model"), month_start(date_col).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(amount_expr).cast("double").alias("amount"),
        )
        for model, (date_col, amount_expr) in dates_and_amounts.items()
    )
