"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from growthmill.operators import audit, feed, mart, touches
from growthmill.operators.orders import attribute_orders
from growthmill.plans.lifetime import summarise_customers
from growthmill.plans.marketing import incremental_lookback
from growthmill.queries.audit import run_history
from growthmill.queries.feed import list_new_files
from growthmill.queries.marketing import mart_inputs
from growthmill.queries.profiles import build_user_profiles
from growthmill.queries.settings import AS_OF, MART_START
from growthmill.queries.touches import read_clickstream
from growthmill.sources.inputs import scan_table
from tests.support import at, get_physical_plan

pytestmark = pytest.mark.usefixtures("large_scale")


def get_scanned_columns(plan):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    return set(re.findall(r"(\w+):", schemas))


def test_mart_avoids_windows_and_cross_joins_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(
        mart.performance_by_source(*mart_inputs(spark, data_dir), MART_START, AS_OF)
    )
    assert not re.search("Window|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)
    assert not get_scanned_columns(plan) & {
        "order_id",
        "campaign",
        "payment_status",
        "_soft_deleted",
    }


def test_build_user_profiles_scans_orders_only_four_times(spark, data_dir, monkeypatch):
    spend, users, orders, mapping = mart_inputs(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    inputs = [spend, users, orders.mapInArrow(count_rows, orders.schema), mapping]
    monkeypatch.setattr("growthmill.queries.profiles.mart_inputs", lambda *_: inputs)
    assert build_user_profiles(spark, data_dir).count() == users.count()
    assert rows_read.value == 4 * orders.count()


def test_salted_attribution_scans_orders_only_twice(spark, data_dir):
    orders = scan_table(spark, data_dir, "app_orders")
    rows_read = spark.sparkContext.accumulator(0)
    skewed_user_id = when(col("order_id") % 3 == 0, 1).otherwise(col("user_id"))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_orders = orders.withColumn("user_id", skewed_user_id).mapInArrow(
        count_rows, orders.schema
    )
    attributed = attribute_orders(
        instrumented_orders, scan_table(spark, data_dir, "app_users")
    )
    assert "_salt" in get_physical_plan(attributed)
    assert 2 * len(attributed.collect()) == rows_read.value == 2 * orders.count()


def test_dedupe_touches_uses_one_shuffle_and_no_window(spark, data_dir):
    events, _ = read_clickstream(spark, data_dir)
    hits = touches.extract_utm(events).withColumnRenamed("visitor_id", "stitched_id")
    plan = get_physical_plan(touches.dedupe_touches(hits))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_lookback_filter_is_pushed_down_to_scan(spark, data_dir):
    events, stitching = read_clickstream(spark, data_dir)
    plan = get_physical_plan(
        touches.utm_touches(incremental_lookback(events, at("2022-03-01")), stitching)
    )
    assert "GreaterThan(event_time_utc,2022-03-01T00:00)" in plan
    assert "StringContains(referrer_url_querystring,utm)" in plan


def test_customers_are_summarised_in_one_shuffle(spark, data_dir):
    plan = get_physical_plan(
        summarise_customers(scan_table(spark, data_dir, "app_orders"))
    )
    assert plan.count("Exchange") == 1 and "EqualTo(payment_status,success)" in plan
    assert "from_json" not in plan
    assert get_scanned_columns(plan) == {
        "user_id",
        "ordered_at_pt",
        "order_total",
        "payment_status",
    }


def test_each_json_document_is_parsed_once(spark, data_dir):
    events = feed.select_valid_events(
        feed.parse_feed_lines(scan_table(spark, data_dir, "feed_lines"))
    )
    assert get_physical_plan(events).count("from_json") == 1
    models = audit.run_elements(*run_history(spark, data_dir), "models")
    parsed_fields = re.findall(
        r"from_json\(StructField\((\w+)", get_physical_plan(models)
    )
    assert sorted(parsed_fields) == [
        "items",
        "uniqueId",
    ], "one parse of the envelope, one of each element"


def test_list_new_files_does_not_scan_raw_lines(spark, data_dir):
    assert "raw_line" not in get_scanned_columns(
        get_physical_plan(list_new_files(spark, data_dir))
    )
