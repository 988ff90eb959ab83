"""Tests for reading, purging and publishing catalog tables."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthmill.cli import main
from growthmill.plans.marketing import incremental_lookback
from growthmill.plans.named_build import (
    Sources,
    Targets,
    control_totals,
    build_warehouse,
)
from growthmill.plans.purge import purge_named_tables
from growthmill.queries import marketing, marketing_sql
from growthmill.queries.lifetime_sql import RESIDUAL_LIFETIME_VALUE
from growthmill.queries.settings import AS_OF, MART_START, PUBLISHED_PARAMS
from growthmill.queries.touches_sql import UTM_TOUCHES
from growthmill.sources.catalog import overwrite_catalog_table
from growthmill.sources.inputs import scan_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

FORMATS = {
    "ad_spend": "parquet",
    "source_mapping": "json",
    "app_users": "orc",
    "app_orders": "parquet",
    "web_events": "parquet",
    "visitor_stitching": "orc",
}


@pytest.fixture
def schema(spark, tmp_path):
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"create database {name} location '{tmp_path}/the catalog'")
    return name


@pytest.fixture
def raw(spark, schema, odd_dir):
    """Return a schema containing the edge-case source tables in several file formats."""
    for name, file_format in FORMATS.items():
        scan_table(spark, odd_dir, name).write.saveAsTable(
            f"{schema}.{name}", file_format
        )
    return schema


def test_mart_reads_catalog_tables_with_pruning_and_pushdown(spark, raw, odd_dir):
    mart_df = marketing.performance_by_source(spark, f"catalog:{raw}")
    assert_matches_sql(mart_df, odd_dir, marketing_sql.PERFORMANCE_BY_SOURCE)
    events_df = scan_table(spark, f"catalog:{raw}", "web_events", ["event_time_utc"])
    plan = get_physical_plan(incremental_lookback(events_df, at("2022-03-01")))
    assert (
        "GreaterThan(event_time_utc" in plan
        and "struct<event_time_utc:timestamp_ntz>" in plan
    )


def test_build_purges_publishes_and_is_idempotent(spark, raw, odd_dir):
    spend_df = spark.table(f"{raw}.ad_spend")
    spend_tables = {}
    for index, (short_name,) in enumerate(
        collect_sorted_rows(spend_df.select("short_name").distinct())
    ):
        spend_tables[short_name] = f"{raw}.bookings_{index}"
        source_spend_df = spend_df.filter(col("short_name") == short_name).drop(
            "short_name"
        )
        source_spend_df.write.saveAsTable(spend_tables[short_name])
    sources = replace(Sources.in_schema(spark, raw), ad_spend=spend_tables)
    targets = Targets.in_schema(raw)
    settings = (MART_START, AS_OF, PUBLISHED_PARAMS)

    with pytest.raises(FileNotFoundError, match="clicks"):
        build_warehouse(
            spark, replace(sources, web_events=f"{raw}.clicks"), targets, *settings
        )
    assert not spark.table(sources.app_users).filter("_soft_deleted").isEmpty()
    assert not spark.catalog.tableExists(targets.stacked_spend)

    totals = build_warehouse(spark, sources, targets, *settings).collect()
    assert_same_rows(
        build_warehouse(spark, sources, targets, *settings).collect(), totals
    )
    assert spark.table(sources.app_users).filter("_soft_deleted").isEmpty()
    active_orders_cte = (
        "with app_orders as (from main.app_orders where _soft_deleted is not true)"
    )
    for name, sql in {
        targets.performance_by_source: marketing_sql.MARKETING_PRODUCTION_RUN,
        targets.utm_touches: UTM_TOUCHES,
        targets.residual_lifetime_value: active_orders_cte + RESIDUAL_LIFETIME_VALUE,
    }.items():
        assert_matches_sql(spark.table(name), odd_dir, sql)
    n_spend_rows = sum(row.n_rows for row in totals if row.model == "stacked_spend")
    assert n_spend_rows == spend_df.filter("_soft_deleted is not true").count()


def test_build_command_discovers_spend_tables_and_reads_views(spark, raw, capsys):
    spark.sql(f"create view {raw}.spend_search as select * from {raw}.ad_spend")
    main(["build", "--sources", raw, "--targets", raw, "--params", *"1234"])
    assert "residual_lifetime_value" in capsys.readouterr().out
    totals_df = control_totals(spark, Targets.in_schema(raw)).filter(
        "model = 'stacked_spend'"
    )
    active_spend_df = spark.table(f"{raw}.ad_spend").filter("_soft_deleted is not true")
    assert totals_df.agg(F.sum("n_rows")).first()[0] == active_spend_df.count() < 200


def test_purge_preserves_format_and_unaffected_partitions(spark, schema):
    rows = [(1, True, "it's"), (2, None, "it's"), (3, True, None), (4, False, None)]
    rows += [(5, True, "emptied"), (6, False, "clean")]
    df = create_df(spark, "id int, _soft_deleted boolean, kind string", rows)
    name = f"{schema}.t"
    df.write.saveAsTable(name, "csv", partitionBy="kind", sep=";", header=True)
    unaffected_files = [
        path for path in spark.table(name).inputFiles() if "clean" in path
    ]
    assert purge_named_tables(spark, [name]) == [name]
    assert collect_sorted_rows(spark.table(name)) == [row for row in rows if not row[1]]
    assert unaffected_files and set(unaffected_files) < set(
        spark.table(name).inputFiles()
    )
    assert purge_named_tables(spark, [name]) == []


def test_catalog_table_overwrite_is_atomic(spark, schema):
    name = f"{schema}.numbers"
    overwrite_catalog_table(spark.range(2), name)
    assert collect_sorted_rows(
        overwrite_catalog_table(spark.table(name).filter("id > 0"), name)
    ) == [(1,)]
    with pytest.raises(PySparkException):
        overwrite_catalog_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) id"), name
        )
    with pytest.raises(ValueError, match="other columns"):
        overwrite_catalog_table(spark.range(9).toDF("other"), name)
    assert collect_sorted_rows(spark.table(name)) == [(1,)]
