"""Jobs that publish the marketing tables: stacked spend, touches and the performance mart."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthmill.functions.times import GapMode, time_literal
from growthmill.operators.mart import GRAIN_COLUMNS, performance_by_source
from growthmill.operators.restatement import published_figures, restatement_report
from growthmill.operators.spend import label_spend, union_spend_sources
from growthmill.operators.touches import (
    GAP_HOURS,
    QUERY_STRING_COLUMN,
    TIME_COLUMN,
    utm_touches,
)
from growthmill.plans.purge import (
    SOFT_DELETE_TAG,
    Tags,
    is_purgeable,
    without_soft_deletes,
)
from growthmill.sources.inputs import scan_table
from growthmill.sources.tables import (
    Table,
    Warehouse,
    day_partition_expr,
    day_partition_value,
)

SPEND_TABLE = "stacked_spend"
TOUCH_TABLE = "utm_touches"
FEED_TOUCH_TABLE = "feed_touches"
MART_TABLE = "performance_by_source"
RESTATEMENT_TABLE = "mart_restatement"

LOOKBACK = timedelta(days=1)

# Source tables whose soft-deleted rows are purged in a production run.
SOURCE_TAGS = dict.fromkeys(["app_users", "app_orders", "ad_spend"], (SOFT_DELETE_TAG,))


def load_sources(
    warehouse: Warehouse, data_dir: str, table_names: Iterable[str]
) -> None:
    """Copy input tables into the warehouse so that rows can be purged from them."""
    for name in table_names:
        warehouse.table(name).replace(scan_table(warehouse.spark, data_dir, name))


def build_stacked_spend(
    warehouse: Warehouse,
    spend: Mapping[str, DataFrame] | DataFrame,
    source_mapping: DataFrame,
) -> DataFrame:
    """Overwrite the spend table from per-source DataFrames or one with a ``short_name`` column."""
    combined_spend = (
        spend if isinstance(spend, DataFrame) else union_spend_sources(spend)
    )
    return warehouse.table(SPEND_TABLE).replace(
        label_spend(combined_spend, source_mapping)
    )


def touch_table(warehouse: Warehouse) -> Table:
    """Return the touch table, partitioned by day."""
    return warehouse.table(TOUCH_TABLE, day_partition_expr(TIME_COLUMN))


def rebuild_touches(
    warehouse: Warehouse,
    events: DataFrame,
    stitching: DataFrame,
    gap_mode: GapMode = "boundary",
) -> DataFrame:
    """Run a full refresh of the touch table from all events."""
    return touch_table(warehouse).replace(
        utm_touches(events, stitching, gap_mode=gap_mode)
    )


def lookback_cutoff(table: Table, lookback: timedelta = LOOKBACK) -> datetime | None:
    """Return the latest partition's max timestamp minus ``lookback``, or None if it has no rows."""
    latest_partition = table.read(
        f"{TIME_COLUMN} timestamp_ntz", table.partitions()[-1:]
    )
    high_watermark = latest_partition.agg(F.max(TIME_COLUMN)).first()[0]
    return high_watermark and high_watermark - lookback


def incremental_lookback(events: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return rows after ``cutoff``, or all if it is None. The filter is pushed down to the scan."""
    return (
        events
        if cutoff is None
        else events.filter(col(TIME_COLUMN) > time_literal(cutoff))
    )


def _rebuild_recent_partitions(
    table: Table,
    events: DataFrame,
    stitching: DataFrame,
    lookback: timedelta,
    gap_mode: GapMode,
) -> None:
    cutoff = lookback_cutoff(table, lookback)
    recent_events = incremental_lookback(
        events, cutoff and cutoff - timedelta(hours=GAP_HOURS)
    )
    touches = incremental_lookback(
        utm_touches(recent_events, stitching, gap_mode=gap_mode), cutoff
    )
    partitions = []
    if cutoff is not None:
        partitions = [
            day
            for day in table.partitions()
            if day >= day_partition_value(cutoff.date())
        ]
        retained = table.read(partitions=partitions).filter(
            col(TIME_COLUMN) <= time_literal(cutoff)
        )
        touches = retained.unionByName(touches)
    table.replace_partitions(partitions, touches)


def update_touches(
    warehouse: Warehouse,
    events: DataFrame,
    stitching: DataFrame,
    lookback: timedelta = LOOKBACK,
    gap_mode: GapMode = "boundary",
) -> DataFrame:
    """Incrementally update the touch table, processing only the lookback window and newer events.

    Only partitions from the cutoff date onward are read and overwritten. An extra ``GAP_HOURS`` of
    events is read so that the first event after the cutoff can be compared with its predecessor.
    An empty table gets a full load. Late-arriving events outside the lookback window require
    ``rebuild_touches``.
    """
    _rebuild_recent_partitions(
        touch_table(warehouse), events, stitching, lookback, gap_mode
    )
    return touch_table(warehouse).read()


def replay_touch_updates(
    warehouse: Warehouse,
    events: DataFrame,
    stitching: DataFrame,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Replay incremental touch updates as of each run time, then run a final one on all events."""
    for run_time in run_times:
        loaded_events = events.filter(col("loaded_at_utc") < time_literal(run_time))
        _rebuild_recent_partitions(
            touch_table(warehouse), loaded_events, stitching, LOOKBACK, "boundary"
        )
    return update_touches(warehouse, events, stitching)


def rebuild_feed_touches(
    warehouse: Warehouse, feed_events: DataFrame, stitching: DataFrame
) -> DataFrame:
    """Rebuild the feed touch table from the events loaded from the feed.

    Touches are identified by event ID, so events with a null ID are dropped. The feed may assign
    the same ID to different events, so the query string is used as a secondary tie-breaker.
    """
    events = feed_events.filter(col("event_id").isNotNull()).withColumnsRenamed(
        {"event_time": TIME_COLUMN, "query_string": QUERY_STRING_COLUMN}
    )
    touches = utm_touches(
        events, stitching, tie_break=["event_id", QUERY_STRING_COLUMN]
    )
    return warehouse.table(FEED_TOUCH_TABLE).replace(touches)


def publish_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Overwrite the mart table and return it ordered by month and source."""
    return (
        warehouse.table(MART_TABLE)
        .replace(mart.orderBy(GRAIN_COLUMNS))
        .orderBy(GRAIN_COLUMNS)
    )


def _resolve_input(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    given: Mapping[str, DataFrame] | None,
) -> DataFrame:
    return (
        given[name]
        if given and name in given
        else scan_table(warehouse.spark, data_dir, name)
    )


def production_run(
    warehouse: Warehouse,
    data_dir: str,
    start: date,
    as_of: date,
    tags: Tags = SOURCE_TAGS,
    given: Mapping[str, DataFrame] | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Purge soft-deleted source rows, build all marketing tables, and return the mart.

    Sources are read from ``data_dir`` unless overridden in ``given``, e.g. with spend from
    ``read_spend_tables``. Tagged sources are copied into the warehouse without their soft-deleted
    rows. An ``incremental`` run merges into the touch table instead of rebuilding it. Each step
    publishes its table atomically, so an interrupted run can safely be restarted.
    """

    def load_source(name: str) -> DataFrame:
        df = _resolve_input(warehouse, data_dir, name, given)
        if is_purgeable(df, tags.get(name, ())):
            return warehouse.table(name).replace(without_soft_deletes(df))
        return df

    users, orders, raw_spend = map(load_source, ("app_users", "app_orders", "ad_spend"))
    events, stitching, source_mapping = map(
        load_source, ("web_events", "visitor_stitching", "source_mapping")
    )
    spend = build_stacked_spend(warehouse, raw_spend, source_mapping)
    (update_touches if incremental else rebuild_touches)(warehouse, events, stitching)
    mart = performance_by_source(spend, users, orders, source_mapping, start, as_of)
    return publish_mart(warehouse, mart)


def refresh_run(
    warehouse: Warehouse,
    data_dir: str,
    start: date,
    as_of: date,
    given: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Incrementally refresh a previous production run and publish a restatement report."""
    source_mapping = _resolve_input(warehouse, data_dir, "source_mapping", given)

    def read_published_figures() -> DataFrame:
        mart, touches = (
            warehouse.table(name).read() for name in (MART_TABLE, TOUCH_TABLE)
        )
        return published_figures(mart, touches, source_mapping)

    before = read_published_figures()
    production_run(warehouse, data_dir, start, as_of, given=given, incremental=True)
    return warehouse.table(RESTATEMENT_TABLE).replace(
        restatement_report(before, read_published_figures())
    )
