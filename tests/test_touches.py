"""Tests for touch deduplication, incremental updates, approximate metrics and identity clusters."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from growthmill.operators import touches
from growthmill.operators.components import connected_components
from growthmill.plans.marketing import TOUCH_TABLE, update_touches
from growthmill.queries import touches as queries
from growthmill.queries.touches_sql import EXACT_SOURCE_REACH
from tests.support import (
    Stopped,
    assert_approx_quantile,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
    session_settings,
    fail_before_publish,
    unreadable,
)

EVENTS = [
    (1, "v1", at("2024-01-01 10:59"), "utm_source=a&utm_medium=cpc"),
    (2, "v2", at("2024-01-02 10:01"), "utm_source=a"),
    (3, "v1", at("2024-01-03 06:00"), "utm_source=a"),
    (4, "v1", at("2024-01-04 02:00"), "utm_source=a"),
    (5, "v1", at("2024-01-04 12:00"), "utm_source=b"),
    (6, "v3", at("2024-01-01 00:00"), "utmx=1"),
    (7, "v3", at("2024-01-01 01:00"), "utm_medium=email"),
    (8, "v3", at("2024-01-01 02:00"), "ref=direct"),
]


@pytest.fixture
def stitching(spark):
    return create_df(
        spark, "visitor_stitching", [("v1", 1), ("v2", 1), ("v2", 2), ("v2", None)]
    )


def ids(df):
    return sorted(row.event_id for row in df.collect())


@pytest.mark.parametrize(
    "gap_mode, kept", [("boundary", [1, 2, 5, 6]), ("elapsed", [1, 5, 6])]
)
def test_consecutive_hits_within_gap_deduplicate_to_one_touch(
    spark, stitching, gap_mode, kept
):
    events_df = create_df(spark, "web_events", EVENTS * 2)
    assert ids(touches.utm_touches(events_df, stitching, gap_mode=gap_mode)) == kept


@pytest.mark.parametrize("gap_mode", ["boundary", "elapsed"])
@pytest.mark.parametrize("gap_hours", [1, 7, 24, 100])
def test_dedupe_touches_matches_sequential_reference(spark, gap_hours, gap_mode):
    rng, start = Random(gap_hours), at("1969-12-30")
    timestamps = [
        start + timedelta(minutes=20 * rng.randrange(150 * gap_hours))
        for _ in range(120)
    ]
    hits = sorted(
        (ts, event_id, rng.choice("ab")) for event_id, ts in enumerate(timestamps)
    )
    expected_ids, last_seen = [], {}
    for ts, event_id, stitched_id in hits:
        ts = ts.replace(minute=0) if gap_mode == "boundary" else ts
        if stitched_id not in last_seen or ts - last_seen[stitched_id] >= timedelta(
            hours=gap_hours
        ):
            expected_ids.append(event_id)
        last_seen[stitched_id] = ts
    schema = "event_time_utc timestamp_ntz, event_id int, stitched_id string, utm_source string"
    deduped_df = touches.dedupe_touches(
        create_df(spark, schema, hits), gap_hours, gap_mode
    )
    assert ids(deduped_df) == sorted(expected_ids)


def test_incremental_update_handles_reruns_failures_and_late_events(
    spark, warehouse, stitching
):
    def run_update(*late_events):
        events_df = create_df(spark, "web_events", [*EVENTS, *late_events])
        return ids(update_touches(warehouse, events_df, stitching))

    assert (
        ids(update_touches(warehouse, create_df(spark, "web_events", []), stitching))
        == []
    )
    assert run_update() == [1, 2, 5, 6]
    # Event 4 is the first hit in the lookback window. It must still be dropped as a
    # duplicate, even though the preceding hit is outside the window.
    assert run_update() == [1, 2, 5, 6]

    within_lookback = (9, "v1", at("2024-01-04 11:00"), "utm_source=b")
    beyond_lookback = (10, "v9", at("2024-01-01 11:00"), "utm_source=b")
    with fail_before_publish(TOUCH_TABLE), pytest.raises(Stopped):
        run_update(within_lookback, beyond_lookback)
    assert ids(warehouse.table(TOUCH_TABLE).read()) == [1, 2, 5, 6]
    assert run_update(within_lookback, beyond_lookback) == [1, 2, 6, 9]


def test_incremental_update_skips_partitions_before_cutoff(spark, warehouse, stitching):
    def create_daily_events(last_day):
        days = range(1, last_day + 1)
        hits = [
            (day, f"v{day}", at(f"2024-01-{day:02d} 12:00"), "utm_source=a")
            for day in days
        ]
        return create_df(spark, "web_events", hits)

    update_touches(warehouse, create_daily_events(10), stitching)
    table = warehouse.table(TOUCH_TABLE)
    *unaffected_paths, cutoff_day_path, last_day_path = table.paths()
    with unreadable(unaffected_paths):
        updated_df = update_touches(warehouse, create_daily_events(12), stitching)
    assert ids(updated_df) == list(range(1, 13)) and table.unused_paths() == [
        cutoff_day_path,
        last_day_path,
    ]
    assert "Join" not in get_physical_plan(
        updated_df
    ) and "Exchange" not in get_physical_plan(updated_df)


def test_approx_reach_is_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2:]
        for row in run_duckdb_sql(tables, EXACT_SOURCE_REACH).fetchall()
    }
    estimates = queries.approx_source_reach(spark, tables).collect()
    assert len(estimates) == len(exact)
    for source, month, estimate, last_hit in estimates:
        exact_reach, expected_last_hit = exact[source, month]
        assert (
            abs(estimate - exact_reach) <= 0.05 * exact_reach
            and last_hit == expected_last_hit
        )


def test_arrival_delay_quantiles_are_within_rank_tolerance(spark, tables):
    delays_by_day = defaultdict(list)
    timestamps = run_duckdb_sql(
        tables, "select event_time_utc, loaded_at_utc from web_events"
    ).fetchall()
    for event_time, loaded_at in timestamps:
        delays_by_day[event_time.date()].append(
            (loaded_at - event_time).total_seconds()
        )
    report = queries.approx_arrival_delay(spark, tables).collect()
    assert len(report) == len(delays_by_day)
    for day, n_rows, n_late, max_delay, *estimates in report:
        delays = delays_by_day[day]
        assert (n_rows, n_late, max_delay) == (
            len(delays),
            sum(d > 86400 for d in delays),
            max(delays),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_approx_quantile(estimate, delays, quantile)


@pytest.mark.parametrize("batch_rows", ["2", "10000"], ids=["many chunks", "one chunk"])
def test_connected_components_of_long_chain_star_and_pair(spark, batch_rows):
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, leaf) for leaf in range(1001, 3000)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)]
    edges_df = create_df(
        spark, "a bigint, b bigint", Random(0).sample(edges, len(edges))
    )
    components = defaultdict(list)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        for node, root in collect_sorted_rows(connected_components(edges_df)):
            components[root].append(node)
    assert sorted(components.values()) == [
        [-2, -1],
        list(range(601)),
        list(range(1000, 3000)),
    ]
    assert all(root in nodes for root, nodes in components.items())
