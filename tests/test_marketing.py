"""Tests for the marketing mart, soft-delete purge and production run."""

from datetime import date
from decimal import Decimal
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from growthmill.operators.mart import performance_by_source
from growthmill.operators.spend import label_spend, union_spend_sources
from growthmill.plans import marketing, purge
from growthmill.queries import marketing as queries
from growthmill.queries.marketing_sql import MARKETING_PRODUCTION_RUN
from growthmill.queries.settings import AS_OF, MART_START
from growthmill.queries.touches_sql import UTM_TOUCHES
from growthmill.sources.spend import read_spend_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    fail_before_publish,
)


def test_mart_matches_hand_calculated_values(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    spend_by_source = {
        "search": (january, 100),
        "social": (february, 50),
        "unmapped": (january, 7),
    }
    spend_df = union_spend_sources(
        {
            name: create_df(spark, "spend_month date, spend int", [row])
            for name, row in spend_by_source.items()
        }
    )
    mapping_df = create_df(
        spark, "source_mapping", [("search", "Search"), ("social", "Social")]
    )
    users = [(1, at("2024-01-02"), "Search"), (2, at("2024-01-03"), "Search")]
    users += [(3, at("2024-02-04"), "Social")]
    orders = [
        (1, 1, at("2024-01-05"), None, Decimal(20), "received"),
        (2, 1, at("2024-02-05"), None, Decimal(30), "received"),
        (3, 2, at("2024-01-06"), None, Decimal(5), "failed"),
        (4, 3, at("2024-02-07"), None, Decimal(10), "received"),
        (5, 3, at("2024-02-07"), None, Decimal(4), "failed"),
    ]
    mart_df = performance_by_source(
        label_spend(spend_df, mapping_df),
        create_df(spark, "app_users", users),
        create_df(spark, "app_orders", orders),
        mapping_df,
        start=january,
        as_of=date(2024, 3, 15),
    )
    assert collect_sorted_rows(mart_df.drop("key")) == [
        (january, "Search", 100, 2, 1, 0, 1, 20, 0, 5, 0.5, 50, 100),
        (january, "Social", None, 0, 0, 0, 0, 0, 0, 0, None, None, None),
        (february, "Search", None, 0, 0, 1, 0, 0, 30, 0, None, None, None),
        (february, "Social", 50, 1, 2, 0, 1, 14, 0, 4, 1, 50, 25),
    ]


def test_report_is_sorted_and_excludes_incomplete_month(spark, odd_dir):
    mart_df = queries.performance_by_source(spark, odd_dir, as_of=date(2018, 4, 30))
    keys = [(row.month, row.source) for row in mart_df.collect()]
    assert keys == sorted(keys) and keys[-1] == (date(2018, 3, 1), "Unused")


def test_purge_requires_tag_and_column_and_is_resumable(spark, warehouse):
    flags_df = create_df(
        spark, "id int, _soft_deleted boolean", [(1, True), (2, False), (3, None)]
    )
    sources = {
        "first": flags_df,
        "second": flags_df,
        "untagged": flags_df,
        "unflagged": flags_df.select("id"),
    }
    for name, df in sources.items():
        warehouse.table(name).replace(df)
    tags = {name: [purge.SOFT_DELETE_TAG] for name in sources} | {"untagged": ["daily"]}

    with fail_before_publish("second"), pytest.raises(Stopped):
        purge.purge_soft_deletes(warehouse, tags)
    assert purge.purge_soft_deletes(warehouse, tags) == ["first", "second"]

    assert collect_sorted_rows(warehouse.table("second").read()) == [
        (2, False),
        (3, None),
    ]
    assert [warehouse.table(name).version() for name in sources] == [2, 2, 1, 1]


def test_interrupted_production_run_completes_on_retry(warehouse, odd_dir):
    with fail_before_publish(marketing.TOUCH_TABLE), pytest.raises(Stopped):
        marketing.production_run(warehouse, odd_dir, MART_START, AS_OF)
    assert warehouse.table(marketing.MART_TABLE).version() == 0

    mart_df = marketing.production_run(warehouse, odd_dir, MART_START, AS_OF)
    assert_matches_sql(mart_df, odd_dir, MARKETING_PRODUCTION_RUN)
    assert_matches_sql(
        warehouse.table(marketing.TOUCH_TABLE).read(), odd_dir, UTM_TOUCHES
    )


@pytest.mark.parametrize("n_sources", [3, 300])
def test_reads_all_spend_tables_in_one_scan(spark, tmp_path, n_sources):
    names = ["", "a/b %41", *(f"{index:03d}" for index in range(n_sources - 2))]
    for index, name in enumerate(names):
        partition_dir = tmp_path / f"table=spend_{quote(name, safe='')}"
        partition_dir.mkdir()
        amounts = pa.array([Decimal(index)], pa.decimal128(18, 4))
        pq.write_table(pa.table({"spend": amounts}), partition_dir / "part.parquet")
    spend_df = read_spend_tables(spark, str(tmp_path))
    assert collect_sorted_rows(spend_df, "spend", "short_name") == list(
        enumerate(names)
    )
    assert get_physical_plan(spend_df).count("FileScan") == 1


def test_refresh_reports_restatements_from_late_arriving_order(
    spark, warehouse, odd_dir
):
    users_df = create_df(spark, "app_users", [(1, at("2022-01-02"), "Search")])
    on_time_order = (1, 1, at("2022-02-05"), None, Decimal("0.30"), "received")
    late_order = (2, 1, at("2022-01-05"), None, Decimal("0.10"), "received")

    def build_sources(*orders):
        return {
            "app_users": users_df,
            "app_orders": create_df(spark, "app_orders", orders),
        }

    marketing.production_run(
        warehouse, odd_dir, MART_START, AS_OF, given=build_sources(on_time_order)
    )
    report_df = marketing.refresh_run(
        warehouse, odd_dir, MART_START, AS_OF, build_sources(on_time_order, late_order)
    )
    change_columns = [
        "n_touches_change",
        "n_new_orders_change",
        "amt_repeat_orders_change",
    ]
    assert collect_sorted_rows(
        report_df.filter("is_restated"), "month", "source", *change_columns
    ) == [
        (date(2022, 1, 1), "Search", 0, 1, 0.0),
        (date(2022, 2, 1), "Search", 0, -1, 0.3),
    ]
    assert_matches_sql(
        warehouse.table(marketing.TOUCH_TABLE).read(), odd_dir, UTM_TOUCHES
    )
