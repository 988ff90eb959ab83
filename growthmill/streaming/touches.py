"""Campaign touches from the live clickstream.

Spark's state store keeps the same two values per person, source and time slot that the batch job
aggregates. The watermark is based on event load time. Each hit opens a session window that ends
at its slot's deadline, after which any hit for that slot exceeds the allowed lateness. All hits
in a slot therefore merge into one state row, which is emitted and evicted at the deadline, so
even a continuously active device holds only a few state rows.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    make_interval,
    session_window,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from growthmill.functions.times import GapMode, epoch_hour, seconds_between
from growthmill.operators.touches import (
    DEDUPE_KEYS,
    GAP_HOURS,
    TIME_COLUMN,
    TOUCH_COLUMNS,
    campaign_hits,
    merge_bucket_entries,
    build_bucket_entries,
    touches_from_buckets,
)
from growthmill.runtime import materialize, scratch_scope
from growthmill.sources.tables import Warehouse, day_partition_expr
from growthmill.streaming.batches import checkpoint_path, for_each_batch

LIVE_TOUCH_TABLE = "live_touches"

_JOB_NAME = "touches"
_LOADED_AT_COLUMN = "loaded_at_utc"


def _apply_watermark(
    events: DataFrame, lateness_hours: int, disorder_hours: int
) -> DataFrame:
    """Drop late events, derive ``hour`` and ``clock`` from load time, and watermark on ``clock``.

    A watermark never moves backwards, so an invalid load time must not advance it. Rows loaded
    long after their event time are dropped as late. Load times more than ``disorder_hours`` after
    the start of the micro-batch are treated as the epoch.
    """
    load_hour = epoch_hour(col(_LOADED_AT_COLUMN))
    is_on_time = (
        seconds_between(col(TIME_COLUMN), col(_LOADED_AT_COLUMN))
        <= lateness_hours * 3600
    )
    is_future = load_hour - disorder_hours > unix_seconds(current_timestamp()) / 3600
    flagged = events.withColumns(
        {"too_late": ~is_on_time.eqNullSafe(True), "is_ahead": is_future}
    )
    return (
        flagged.observe("too_late", count_if("too_late").alias("events"))
        .filter(~col("too_late"))
        .withColumn(
            "hour", when(col("is_ahead"), 0).otherwise(greatest(load_hour, lit(0)))
        )
        .withColumn("clock", timestamp_seconds(col("hour") * 3600))
        .withWatermark("clock", f"{disorder_hours} hours")
        # observe() blocks predicate pushdown, so non-campaign events also advance the watermark.
        .observe("loaded_ahead", count_if("is_ahead").alias("events"))
    )


def _deadline_session_window(lateness_hours: int, gap_hours: int) -> Column:
    deadline = greatest((col("slot") + 1) * gap_hours + lateness_hours, lit(1))
    return session_window(
        "clock", make_interval(hours=(deadline - col("hour")).cast("int"))
    )


def _store(warehouse: Warehouse, touches: DataFrame) -> None:
    table = warehouse.table(LIVE_TOUCH_TABLE, day_partition_expr(TIME_COLUMN))
    # Materialize replayed and empty batches too: evaluating the batch commits the state store.
    touches = materialize(touches.select(TOUCH_COLUMNS), warehouse.spark)
    if not table.version() or touches.count():
        table.upsert(touches, "event_id", keys_move=False)


def stream_touches(
    warehouse: Warehouse,
    events: DataFrame,
    stitching: DataFrame,
    lateness_hours: int = 24,
    disorder_hours: int = 1,
    gap_hours: int = GAP_HOURS,
    gap_mode: GapMode = "boundary",
    recent_events: DataFrame | None = None,
) -> DataStreamWriter:
    """Write each touch to the live touch table once, when no late hit can still supersede it.

    Events loaded more than ``lateness_hours`` after their event time are dropped. The stream should
    be ordered by ``loaded_at_utc`` to within ``disorder_hours``; ``get_skipped_event_counts``
    reports violations. Skewed device keys are detected in ``recent_events`` (or ``stitching`` if
    it is not provided) and salted.
    """
    detail_columns = [
        name for name in TOUCH_COLUMNS if name not in (*DEDUPE_KEYS, TIME_COLUMN)
    ]
    skew_source = stitching if recent_events is None else recent_events
    hits = campaign_hits(
        _apply_watermark(events, lateness_hours, disorder_hours), stitching, skew_source
    )
    entries = build_bucket_entries(hits, detail_columns, gap_hours)
    slots = entries.groupBy(
        *DEDUPE_KEYS, "slot", _deadline_session_window(lateness_hours, gap_hours)
    )
    touches = touches_from_buckets(merge_bucket_entries(slots), gap_hours, gap_mode)
    return for_each_batch(
        touches, warehouse, _JOB_NAME, lambda batch, _id: _store(warehouse, batch)
    )


def get_skipped_event_counts(query: StreamingQuery) -> Counter:
    """Sum the skipped-event metrics from a touch stream's recent progress reports.

    ``too_late`` counts events dropped as late, and ``loaded_ahead`` counts events whose future load
    time was ignored. ``behind_watermark`` counts slot entries that arrived after their slot closed.
    """
    counts = Counter()
    for progress in query.recentProgress:
        counts.update(
            {name: row.events for name, row in progress.observedMetrics.items()}
        )
        for state in progress.stateOperators:
            counts["behind_watermark"] += state.numRowsDroppedByWatermark
    return +counts


def flush_touches(
    warehouse: Warehouse, gap_hours: int = GAP_HOURS, gap_mode: GapMode = "boundary"
) -> DataFrame:
    """Write the pending touches from a stopped stream's state store, and return all touches.

    If the stream is later restarted, it resumes the same touch chains without writing duplicates,
    but a flushed touch is retained even if a late hit would have superseded it.
    """
    state = warehouse.spark.read.format("statestore").load(
        checkpoint_path(warehouse, _JOB_NAME)
    )
    slots = state.select("value.*").withColumnsRenamed(
        {"min": "candidate", "max": "previous_time"}
    )
    with scratch_scope():
        _store(warehouse, touches_from_buckets(slots, gap_hours, gap_mode))
    return warehouse.table(LIVE_TOUCH_TABLE).read()
