"""Check that streaming jobs match their batch equivalents across restarts, failures and replays."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from growthmill.functions.bgbb import Params
from growthmill.operators.delivery import DeliveryPolicy
from growthmill.operators.mart import performance_by_source
from growthmill.plans import ingest, sync
from growthmill.plans.audit import history_table
from growthmill.plans.lifetime import score_customers
from growthmill.plans.marketing import MART_TABLE
from growthmill.queries.marketing import mart_inputs
from growthmill.queries.settings import AS_OF, LOAD_TIME, MART_START, PUBLISHED_PARAMS
from growthmill.sources.feed import FeedFolder
from growthmill.sources.inputs import scan_table, stream_table
from growthmill.streaming import audit, batches, feed, lifetime, mart, profiles, touches
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_event_line,
    create_df,
    write_feed_file,
    response,
    collect_sorted_rows,
    fail_before_publish,
)


@dataclass
class StreamSourceDir:
    """A landing directory used as the streaming source for one input table."""

    spark: SparkSession
    folder: Path
    table: str

    def stream(self) -> DataFrame:
        return stream_table(self.spark, str(self.folder), self.table)

    def land(self, rows) -> None:
        rows = (
            rows
            if isinstance(rows, DataFrame)
            else create_df(self.spark, self.table, rows)
        )
        rows.write.mode("append").parquet(str(self.folder))


def run_available_batches(writer):
    """Run a streaming query until it has processed all available data, then return the query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_until_publish_failure(writer, table_name):
    with fail_before_publish(table_name), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_available_batches(writer)


def delete_last_checkpoint_commit(warehouse, job_name):
    """Force a replay of the last batch on restart, simulating a crash just after it was written."""
    commits_dir = Path(batches.checkpoint_path(warehouse, job_name), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_event_feed(spark, warehouse, tmp_path):
    def prepare_writer():
        feed.publish_file_notifications(
            warehouse, FeedFolder(spark, str(tmp_path / "feed"))
        )
        return feed.stream_event_feed(
            warehouse, feed.read_file_notifications(warehouse)
        )

    # The truncated line and the overwritten file simulate corrupt input.
    write_feed_file(
        tmp_path / "feed/1/a.gz", make_event_line("1"), make_event_line("2")
    )
    run_available_batches(prepare_writer())
    (tmp_path / "feed/1/a.gz").write_bytes(b"no longer gzip")
    write_feed_file(
        tmp_path / "feed/2/b.gz",
        make_event_line("2"),
        make_event_line(None),
        "{cut",
        modified=1000,
    )
    run_available_batches(prepare_writer())
    delete_last_checkpoint_commit(warehouse, "event_feed")
    run_available_batches(prepare_writer())
    events = collect_sorted_rows(
        ingest.read_events(warehouse), "event_id", "object_key"
    )
    assert events == [(None, "2/b.gz"), ("1", "1/a.gz"), ("2", "2/b.gz")]
    assert warehouse.table(ingest.QUARANTINE_TABLE).read().count() == 1


def test_checkpoint_excludes_feed_files_and_duplicate_notifications_load_once(
    spark, warehouse, tmp_path
):
    for file_index in range(50):
        write_feed_file(tmp_path / f"feed/{file_index}.gz", make_event_line(None))
    # Simulate a truncated gzip file.
    (tmp_path / "feed/cut.gz").write_bytes(b"\x1f\x8b")
    folder = FeedFolder(spark, str(tmp_path / "feed"))
    feed.watch_feed(warehouse, folder).trigger(once=True).start().awaitTermination()
    assert feed.publish_file_notifications(warehouse, folder) == 51
    run_available_batches(
        feed.stream_event_feed(warehouse, feed.read_file_notifications(warehouse))
    )
    assert (
        ingest.read_events(warehouse).count()
        == ingest.read_ledger(warehouse).count()
        == 50
    )
    assert feed.publish_file_notifications(warehouse, folder) == 1
    source_log_files = Path(
        batches.checkpoint_path(warehouse, "event_feed"), "sources/0"
    ).glob("[0-9]*")
    source_log = "".join(path.read_text() for path in source_log_files)
    assert source_log.count(".parquet") == 2 and ".gz" not in source_log


@pytest.mark.parametrize("files_per_load", [1, 2, 100])
def test_deduplication_keeps_max_object_key_regardless_of_mtime(
    spark, warehouse, tmp_path, files_per_load
):
    for age, name in enumerate("abc"):
        lines = make_event_line("shared"), make_event_line(name)
        write_feed_file(
            tmp_path / f"feed/{name}.gz", *lines, modified=9000 - 1000 * age
        )
    folder = FeedFolder(spark, str(tmp_path / "feed"))
    feed.publish_file_notifications(warehouse, folder, files_per_load)
    run_available_batches(
        feed.stream_event_feed(warehouse, feed.read_file_notifications(warehouse))
    )
    events = collect_sorted_rows(
        ingest.read_events(warehouse), "event_id", "object_key"
    )
    assert events == [("a", "a.gz"), ("b", "b.gz"), ("c", "c.gz"), ("shared", "c.gz")]


@pytest.fixture
def arrive(spark, warehouse, tmp_path):
    """Provide a function that streams new events and returns the IDs of all touches emitted so far."""
    source = StreamSourceDir(spark, tmp_path / "events", "web_events")
    stitching = create_df(spark, "visitor_stitching", [("phone", 1), ("laptop", 1)])

    def make_event(
        event_id, visitor_id, event_time, load_time, load_year=2024, event_year=2024
    ):
        query_string = "utm_source=a" if visitor_id else None
        return (
            event_id,
            visitor_id,
            at(f"{event_year}-01-{event_time}"),
            query_string,
            at(f"{load_year}-01-{load_time}"),
        )

    def process_events(*events, **expected_skipped_counts):
        source.land([make_event(*values) for values in events])
        query = run_available_batches(
            touches.stream_touches(warehouse, source.stream(), stitching)
        )
        assert touches.get_skipped_event_counts(query) == expected_skipped_counts
        emitted = warehouse.table(touches.LIVE_TOUCH_TABLE).read()
        return sorted(row.event_id for row in emitted.collect())

    return process_events


def test_touches(arrive, warehouse):
    separate_chains = [(1, "phone", "01 10", "01 10"), (2, "phone", "02 20", "02 20")]
    clock_skewed_event = (3, "tablet", "20 00", "02 20")
    assert arrive(*separate_chains, clock_skewed_event) == []

    chain_merging_event = (4, "laptop", "02 05", "03 05")
    late_event = (5, "laptop", "01 09", "03 05")
    assert arrive(chain_merging_event, late_event, too_late=1) == [1]

    delete_last_checkpoint_commit(warehouse, "touches")
    non_utm_event = (6, None, "31 00", "31 00")
    assert arrive(non_utm_event) == [1, 3]


def test_future_load_time_does_not_advance_watermark(arrive, warehouse):
    future_events = [
        (2, None, "01 10", "01 10", 9000),
        (5, "watch", "01 10", "01 10", 9000, 9000),
    ]
    assert (
        arrive(
            (1, "phone", "01 10", "01 10"), *future_events, too_late=1, loaded_ahead=1
        )
        == []
    )
    assert arrive((3, "laptop", "01 09", "01 12"), (4, "tablet", "05 10", "05 10")) == [
        3
    ]
    assert collect_sorted_rows(touches.flush_touches(warehouse), "event_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_load_time_jump_does_not_finalise_pending_touches(
    arrive, warehouse, large_scale
):
    load_time_outlier = (2, None, "01 10", "01 10", 2025)
    assert arrive((1, "phone", "01 10", "01 10"), load_time_outlier, too_late=1) == []
    assert (
        arrive((3, "laptop", "01 12", "01 12"), (4, "tablet", "01 13", "01 13")) == []
    )
    assert collect_sorted_rows(touches.flush_touches(warehouse), "event_id") == [
        (1,),
        (4,),
    ]
    assert arrive((5, "tablet", "02 01", "02 01"), (6, "tablet", "09 01", "09 01")) == [
        1,
        4,
    ]
    out_of_order_event = (8, "watch", "01 10", "01 10")
    assert arrive(
        (7, None, "31 00", "31 00"), out_of_order_event, behind_watermark=2
    ) == [1, 4, 6]


def test_interrupted_flush_emits_no_duplicates(arrive, warehouse):
    arrive((1, "phone", "01 10", "01 10"))
    with fail_before_publish(touches.LIVE_TOUCH_TABLE), pytest.raises(Stopped):
        touches.flush_touches(warehouse)
    assert arrive((2, "tablet", "02 10", "02 10"), (3, None, "31 00", "31 00")) == [
        1,
        2,
    ]


def test_lifetime_value(spark, warehouse, odd_dir, tmp_path):
    orders = scan_table(spark, odd_dir, "app_orders")
    source = StreamSourceDir(spark, tmp_path / "orders", "app_orders")
    in_2021 = year("ordered_at_pt").eqNullSafe(2021)
    is_even = col("order_id") % 2 == 0
    # The second batch adds no periods; the third adds periods before and after the existing ones.
    for batch_filter in (in_2021 & is_even, in_2021 & ~is_even, ~in_2021):
        source.land(orders.filter(batch_filter))
        run_available_batches(
            lifetime.stream_lifetime_value(warehouse, source.stream(), PUBLISHED_PARAMS)
        )
        landed_orders = spark.read.parquet(str(source.folder))
        expected = score_customers(warehouse, landed_orders, PUBLISHED_PARAMS)
        assert_same_rows(
            lifetime.read_live_scores(warehouse).collect(), expected.collect()
        )
        assert (
            warehouse.table(lifetime.LIVE_SCORE_TABLE).read().count()
            == expected.count()
        )
        delete_last_checkpoint_commit(warehouse, "lifetime_value")


def test_new_parameters_rescore_all_customers_and_duplicate_orders_count_once(
    spark, warehouse, odd_dir, tmp_path
):
    orders = scan_table(spark, odd_dir, "app_orders")
    source = StreamSourceDir(spark, tmp_path / "orders", "app_orders")
    for params in (Params(1, 1, 1, 1), PUBLISHED_PARAMS):
        source.land(orders)
        run_available_batches(
            lifetime.stream_lifetime_value(warehouse, source.stream(), params)
        )
    expected = score_customers(warehouse, orders, PUBLISHED_PARAMS)
    assert_same_rows(lifetime.read_live_scores(warehouse).collect(), expected.collect())


def test_scores_reflect_order_updates(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "orders", "app_orders")

    def build_writer():
        return lifetime.stream_lifetime_value(
            warehouse, source.stream(), PUBLISHED_PARAMS, skip_deleted=True
        )

    def make_order(
        order_id, version, user_id, month, total=10, payment="success", deleted=None
    ):
        ordered_at = at(f"2024-0{month}-15")
        synced_at = at(f"2024-09-0{version}")
        return (
            order_id,
            user_id,
            ordered_at,
            ordered_at,
            Decimal(total),
            None,
            payment,
            synced_at,
            deleted,
        )

    initial_orders = [
        make_order(1, 1, 7, 1),
        make_order(2, 1, 7, 2),
        make_order(3, 1, 7, 3),
        make_order(4, 1, 8, 2),
    ]
    initial_orders += [make_order(5, 1, 9, 3), make_order(6, 1, 9, 3)]
    same_period_updates = [
        make_order(2, 3, 7, 2, 99),
        make_order(2, 2, 7, 2, 50),
        make_order(4, 2, 9, 2),
        initial_orders[0],
    ]
    updates_removing_first_period = [
        make_order(1, 2, 7, 1, deleted=True),
        make_order(5, 2, 9, 3, payment="refunded"),
    ]
    input_batches = [
        (initial_orders, None),
        (same_period_updates, lifetime.LIVE_ORDER_TABLE),
        (updates_removing_first_period + initial_orders, lifetime.LIVE_SCORE_TABLE),
    ]
    landed_orders = []
    for batch_rows, failing_table in input_batches:
        source.land(batch_rows)
        if failing_table:
            run_until_publish_failure(build_writer(), failing_table)
        run_available_batches(build_writer())
        landed_orders = sorted(landed_orders + batch_rows, key=lambda row: row[7])
        active_orders = [
            row
            for row in {row[0]: row for row in landed_orders}.values()
            if not row[-1]
        ]
        expected = score_customers(
            warehouse, create_df(spark, "app_orders", active_orders), PUBLISHED_PARAMS
        )
        assert_same_rows(
            lifetime.read_live_scores(warehouse).collect(), expected.collect()
        )
    final_scores = collect_sorted_rows(
        lifetime.read_live_scores(warehouse), "user_id", "n", "expected_amount"
    )
    assert final_scores == [(7, 1, 54.5), (9, 1, 10.0)]


def test_mart(spark, warehouse, odd_dir, tmp_path):
    spend, users, orders, mapping = mart_inputs(spark, odd_dir)
    source = StreamSourceDir(spark, tmp_path / "orders", "app_orders")
    date_range = MART_START, AS_OF

    def build_writer():
        return mart.stream_performance_by_source(
            warehouse, spend, users, source.stream(), mapping, *date_range
        )

    # Batches are not time-ordered, so first orders often arrive last. Each fails at a different write.
    for batch_index, failing_table in enumerate(
        [mart.TOTALS_TABLE, mart.EARLY_ORDER_TABLE, MART_TABLE]
    ):
        source.land(orders.filter(col("order_id") % 3 == batch_index))
        run_until_publish_failure(build_writer(), failing_table)
        run_available_batches(build_writer())
        landed_orders = spark.read.parquet(str(source.folder))
        expected = performance_by_source(
            spend, users, landed_orders, mapping, *date_range
        )
        assert_same_rows(
            warehouse.table(MART_TABLE).read().collect(), expected.collect()
        )
    assert warehouse.table(mart.EARLY_ORDER_TABLE).read().count() < orders.count() / 2


def test_streaming_mart_adds_months_as_date_advances(
    spark, warehouse, odd_dir, tmp_path
):
    spend, users, orders, mapping = mart_inputs(spark, odd_dir)
    source = StreamSourceDir(spark, tmp_path / "orders", "app_orders")
    source.land(orders.filter("order_id % 2 = 0"))
    as_of_dates = [date(2020, 2, 10)]
    writer = mart.stream_performance_by_source(
        warehouse,
        spend,
        lambda: users,
        source.stream(),
        mapping,
        MART_START,
        lambda: as_of_dates[-1],
    )
    run_available_batches(writer)
    as_of_dates.append(AS_OF)
    source.land(orders.filter("order_id % 2 = 1"))
    run_available_batches(writer)
    expected = performance_by_source(spend, users, orders, mapping, MART_START, AS_OF)
    assert_same_rows(warehouse.table(MART_TABLE).read().collect(), expected.collect())


def test_profile_sync(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "profiles", "profile_snapshot")
    state = sync.state_table(warehouse)
    state.replace(
        create_df(spark, "profile_sent", [(1, "a", "kept"), (2, "b"), (4, "d")])
    )

    def build_writer(status):
        receiver = sync.Receiver(
            lambda _: status, "made-up", DeliveryPolicy(sleep=lambda _: None)
        )
        return profiles.stream_profile_sync(warehouse, source.stream(), receiver)

    newer_profile = {
        "user_id": 3,
        "row_hash": "newer",
        "updated_at_utc": at("2024-01-01"),
    }
    source.land([(1, "a", "ignored"), (2, "z"), (3, "earlier"), newer_profile])
    with pytest.raises(StreamingQueryException, match="DeliveryError"):
        run_available_batches(build_writer(500))
    assert state.version() == 1

    run_available_batches(build_writer(200))
    expected = [(1, "a", "kept"), (2, "z", None), (3, "newer", None), (4, "d", None)]
    assert (
        collect_sorted_rows(state.read(), "user_id", "row_hash", "full_name")
        == expected
    )


def test_audit_history(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "responses", "run_responses")
    runs = create_df(spark, "job_runs", [(run_id, 1) for run_id in (1, 2, 3)])

    def build_writer():
        return audit.stream_audit_history(
            warehouse, runs, source.stream(), "tests", LOAD_TIME
        )

    source.land(
        [response(10, 1, ["a", "a"]), response(20, 2, ["b"]), response(30, 3, ["c"])]
    )
    run_available_batches(build_writer())
    source.land([response(11, 1, None), response(22, 2, []), response(31, 3, ["d"])])
    run_until_publish_failure(build_writer(), "applied_tests_responses")
    source.land([response(21, 2, ["overtaken"]), response(90, 9, ["unknown run"])])
    run_available_batches(build_writer())
    history = history_table(warehouse, "tests").read()
    assert collect_sorted_rows(history, "run_id", "name") == [
        (1, "a"),
        (1, "a"),
        (3, "d"),
    ]


def test_table_ahead_of_checkpoint_raises_error(spark, warehouse):
    table = warehouse.table("things")
    table.append(spark.range(1), batches.build_batch_metadata(5))
    assert batches.is_batch_committed(table, 5) and not batches.is_batch_committed(
        table, 6
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        batches.is_batch_committed(table, 0)
