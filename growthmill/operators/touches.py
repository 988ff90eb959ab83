"""Campaign touches: clickstream hits deduplicated by stitched identity and source.

A hit is a touch if at least ``gap_hours`` have passed since the previous hit, even a dropped one.
Sorting each identity's hits would skew high-volume devices onto single tasks, so hits are grouped
into time buckets one gap wide instead. Hits in the same bucket are always within the gap, and hits
separated by a full bucket never are. So only a bucket's first hit can be a touch, and it only needs
comparing with the previous bucket's last hit. One aggregation with a map-side combine finds both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from growthmill.functions.times import GapMode, epoch_hour, hour_gap
from growthmill.functions.utm import UTM_PARAMETERS, is_utm_hit, url_parameter
from growthmill.operators.joins import lookup_join
from growthmill.runtime import materialize

GAP_HOURS = 24
TIME_COLUMN = "event_time_utc"
QUERY_STRING_COLUMN = "referrer_url_querystring"
DEDUPE_KEYS = ["stitched_id", "utm_source"]
TOUCH_COLUMNS = [
    "event_id",
    "stitched_id",
    TIME_COLUMN,
    "utm_source",
    "utm_campaign",
    "utm_medium",
    "utm_content",
    "utm_term",
]


def filter_utm_hits(events: DataFrame) -> DataFrame:
    """Return the events whose query string appears to contain UTM parameters."""
    return events.filter(is_utm_hit(col(QUERY_STRING_COLUMN)))


def extract_utm(events: DataFrame, column: str = QUERY_STRING_COLUMN) -> DataFrame:
    """Add a column for each of the five UTM parameters."""
    return events.withColumns(
        {name: url_parameter(col(column), name) for name in UTM_PARAMETERS}
    )


def stitch_identity(
    events: DataFrame,
    stitching: DataFrame,
    salt_by: str = TIME_COLUMN,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the visitor's minimum ``user_id``, and ``stitched_id``: that id, or else ``visitor_id``.

    Keeping one user per visitor prevents join fan-out on shared devices.
    """
    visitor_users = stitching.groupBy("visitor_id").agg(
        F.min("user_id").alias("user_id")
    )
    joined = lookup_join(
        events,
        visitor_users,
        on="visitor_id",
        spread_by=salt_by,
        sample_from=sample_from,
    )
    return joined.withColumn(
        "stitched_id", coalesce(joined.user_id.cast("string"), "visitor_id")
    )


def campaign_hits(
    events: DataFrame, stitching: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return campaign events with their stitched identity and UTM parameters.

    Hot visitor keys are sampled from ``events``. Streams cannot be sampled, so pass ``sample_from``.
    """
    sample_source = events if sample_from is None else sample_from
    return extract_utm(
        stitch_identity(filter_utm_hits(events), stitching, sample_from=sample_source)
    )


def _time_bucket(gap_hours: int) -> Column:
    if gap_hours < 1 or gap_hours != int(gap_hours):
        raise ValueError(
            f"the gap must be a positive whole number of hours, not {gap_hours}"
        )
    return floor(epoch_hour(col(TIME_COLUMN)) / gap_hours)


def build_bucket_entries(
    hits: DataFrame, payload_columns: Sequence[str], gap_hours: int
) -> DataFrame:
    """Emit two rows per hit: a ``candidate`` in its own bucket and a ``previous_time`` in the next.

    The candidate struct holds the timestamp followed by ``payload_columns``, whose order breaks ties.
    """
    bucket_offset = col("_ahead")
    return hits.withColumn("_ahead", explode(lit([0, 1]))).withColumns(
        {
            "slot": _time_bucket(gap_hours) + bucket_offset,
            "candidate": when(
                bucket_offset == 0, struct(TIME_COLUMN, *payload_columns)
            ),
            "previous_time": when(bucket_offset == 1, col(TIME_COLUMN)),
        }
    )


def merge_bucket_entries(buckets: GroupedData) -> DataFrame:
    """Aggregate each bucket to its first hit and the previous bucket's latest timestamp."""
    return buckets.agg(
        F.min("candidate").alias("candidate"),
        F.max("previous_time").alias("previous_time"),
    )


def touches_from_buckets(
    buckets: DataFrame, gap_hours: int, gap_mode: GapMode
) -> DataFrame:
    """Return the candidates of merged buckets that follow at least ``gap_hours`` of inactivity."""
    gap = hour_gap(col("previous_time"), col("candidate")[TIME_COLUMN], gap_mode)
    is_touch = col("candidate").isNotNull() & coalesce(gap >= gap_hours, lit(True))
    return buckets.filter(is_touch).select(*DEDUPE_KEYS, "candidate.*")


def dedupe_touches(
    hits: DataFrame,
    gap_hours: int = GAP_HOURS,
    gap_mode: GapMode = "boundary",
    tie_break: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Drop hits within ``gap_hours`` of a prior hit with the same ``stitched_id`` and ``utm_source``.

    Keys are compared with null-safe equality. Every column of ``hits`` is shuffled, so select only
    the required columns first.
    """
    other_columns = [
        name
        for name in hits.columns
        if name not in {*DEDUPE_KEYS, TIME_COLUMN, *tie_break}
    ]
    entries = build_bucket_entries(hits, [*tie_break, *other_columns], gap_hours)
    # The aggregation is sort-based. Putting the key hash first short-circuits most comparisons.
    buckets = entries.groupBy(xxhash64(*DEDUPE_KEYS, "slot"), *DEDUPE_KEYS, "slot")
    return touches_from_buckets(
        merge_bucket_entries(buckets), gap_hours, gap_mode
    ).select(*hits.columns)


def utm_touches(
    events: DataFrame,
    stitching: DataFrame,
    columns: Sequence[str] = TOUCH_COLUMNS,
    gap_hours: int = GAP_HOURS,
    gap_mode: GapMode = "boundary",
    tie_break: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Build touches from raw events. ``columns`` may include any column of ``campaign_hits``."""
    required_columns = dict.fromkeys([*DEDUPE_KEYS, TIME_COLUMN, *tie_break, *columns])
    hits = campaign_hits(events, stitching).select(*required_columns)
    return dedupe_touches(hits, gap_hours, gap_mode, tie_break).select(*columns)


def touch_sessions(
    hits: DataFrame, gap_hours: int = GAP_HOURS, gap_mode: GapMode = "boundary"
) -> DataFrame:
    """Aggregate each touch and the repeat hits that follow it into a session.

    The window has one row per bucket, so its size is bounded by the date range. Distinct campaign
    counts are not additive across buckets, so campaigns are joined back to their bucket's session.
    """
    bucket_key = struct(
        struct(*DEDUPE_KEYS).alias("chain"), _time_bucket(gap_hours).alias("number")
    )
    time_bounds = [
        F.min("first_hit").alias("first_hit"),
        F.max("last_time").alias("last_time"),
    ]
    campaigns = (
        hits.select("event_id", TIME_COLUMN, *DEDUPE_KEYS, "utm_campaign")
        .distinct()
        .withColumns(
            {
                "first_hit": struct(TIME_COLUMN, "event_id"),
                "last_time": col(TIME_COLUMN),
            }
        )
        .groupBy(bucket_key.alias("slot"), "utm_campaign")
        .agg(*time_bounds, count("*").alias("n_hits"))
    )
    campaigns = materialize(campaigns)

    window = Window.partitionBy("slot.chain").orderBy("slot.number")
    gap = hour_gap(
        lag("last_time").over(window), col("first_hit")[TIME_COLUMN], gap_mode
    )
    sessions = (
        campaigns.groupBy("slot")
        .agg(*time_bounds)
        .withColumn(
            "touch", when(coalesce(gap >= gap_hours, lit(True)), col("first_hit"))
        )
        .select("slot", last("touch", ignorenulls=True).over(window).alias("touch"))
    )
    return (
        lookup_join(campaigns, sessions, on="slot")
        .groupBy(
            col("touch.event_id"),
            col("slot.chain.stitched_id"),
            col("slot.chain.utm_source"),
            col("touch")[TIME_COLUMN].alias("started_at_utc"),
        )
        .agg(
            F.max("last_time").alias("ended_at_utc"),
            F.sum("n_hits").alias("n_hits"),
            count_distinct("utm_campaign").alias("n_campaigns"),
        )
    )
