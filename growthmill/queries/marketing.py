"""Queries for ad spend, orders and the performance mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthmill.operators import mart
from growthmill.operators.frames import money_as_double
from growthmill.operators.orders import attribute_orders
from growthmill.operators.spend import label_spend
from growthmill.plans.marketing import load_sources, production_run, publish_mart
from growthmill.plans.purge import SOFT_DELETE_TAG, purge_with_report
from growthmill.queries.settings import AS_OF, MART_START
from growthmill.sources.inputs import scan_tables
from growthmill.sources.tables import Warehouse


def mart_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the mart inputs: labelled spend, users, orders and the source mapping."""
    spend, users, orders, mapping = scan_tables(
        spark, data_dir, "ad_spend", "app_users", "app_orders", "source_mapping"
    )
    return [label_spend(spend, mapping), users, orders, mapping]


def attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its month, the user's first-touch source and a first-order flag."""
    attributed = attribute_orders(
        *scan_tables(spark, data_dir, "app_orders", "app_users")
    )
    return money_as_double(attributed).select(
        "order_id",
        "user_id",
        "status",
        "order_total",
        "month",
        "source",
        "is_first_order",
    )


def performance_by_source(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute spend, registrations, orders, conversion rate and CAC per month and source."""
    report = mart.performance_by_source(
        *mart_inputs(spark, data_dir), MART_START, as_of
    )
    return publish_mart(Warehouse.scratch(spark), report)


def performance_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up the mart by channel, recomputing cost metrics from the totals."""
    spend, users, orders, mapping = mart_inputs(spark, data_dir)
    by_source = mart.performance_by_source(
        spend, users, orders, mapping, MART_START, as_of
    )
    return mart.performance_by_channel(by_source, mapping)


def mart_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the spend, user and order rows included in the mart, and excluded rows by reason."""
    return mart.mart_reconciliation(*mart_inputs(spark, data_dir), MART_START, as_of)


def cac_payback(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the CAC payback period in months for each source and monthly cohort."""
    return mart.cac_payback(*mart_inputs(spark, data_dir), MART_START, as_of)


def purge_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the soft-delete purge on copies of four source tables and report on each."""
    table_tags = {
        "app_users": [SOFT_DELETE_TAG],
        "app_orders": [SOFT_DELETE_TAG],
        "visitor_stitching": [SOFT_DELETE_TAG],
        "ad_spend": [],
    }
    warehouse = Warehouse.scratch(spark)
    load_sources(warehouse, data_dir, table_tags)
    return purge_with_report(warehouse, table_tags)


def marketing_production_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Purge soft deletes from source copies, build all marketing tables and return the mart."""
    return production_run(Warehouse.scratch(spark), data_dir, MART_START, as_of)
