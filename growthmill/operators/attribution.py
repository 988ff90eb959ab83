"""Reports that attribute people, registrations and orders to campaign touches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from growthmill.functions.series import named_quantiles
from growthmill.functions.times import month_start, seconds_between
from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.ordering import as_of_join
from growthmill.operators.orders import join_by_user, successful_orders
from growthmill.operators.spend import label_sources
from growthmill.operators.touches import TIME_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REACH_SKETCH_BITS = 14


def campaign_touch_report(touches: DataFrame, source_mapping: DataFrame) -> DataFrame:
    """Count touches and distinct people per month, source, medium and campaign."""
    campaign_cols = ["utm_source", "utm_medium", "utm_campaign"]
    counts = touches.groupBy(
        month_start(TIME_COLUMN).alias("month"), *campaign_cols
    ).agg(
        count("*").alias("n_touches"), count_distinct("stitched_id").alias("n_people")
    )
    return label_sources(counts, source_mapping, "utm_source").select(
        "month", *campaign_cols, "source", "channel", "n_touches", "n_people"
    )


def _user_touches_with_source(touches: DataFrame, *extra_cols: str) -> DataFrame:
    return touches.dropna(subset=["user_id", "utm_source"]).select(
        "user_id",
        col("event_id").alias("touch_event_id"),
        col(TIME_COLUMN).alias("touch_time_utc"),
        "utm_source",
        *extra_cols,
    )


def first_touch_attribution(
    touches: DataFrame, users: DataFrame, source_mapping: DataFrame
) -> DataFrame:
    """Compare each user's recorded source with their first-touch source as of registration."""
    first_touches = (
        _user_touches_with_source(touches)
        .groupBy("user_id")
        .agg(
            F.min(struct("touch_time_utc", "touch_event_id", "utm_source")).alias(
                "touch"
            )
        )
    )
    is_attributable = col("touch.touch_time_utc") <= col("registered_at_utc")
    attributed_users = (
        users.join(first_touches, "user_id", "left")
        .withColumn("touch", when(is_attributable, col("touch")))
        .select("user_id", "touch.*", "first_touch_source")
    )
    return label_sources(attributed_users, source_mapping, "utm_source").select(
        "user_id",
        "touch_event_id",
        "touch_time_utc",
        "utm_source",
        col("source").alias("derived_source"),
        col("first_touch_source").alias("recorded_source"),
        (col("source") == col("first_touch_source")).alias("agrees"),
    )


def last_touch_orders(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each successful order to the buyer's latest touch with a source as of submission.

    The lookback window is unbounded.
    """
    return as_of_join(
        successful_orders(orders).select(
            "order_id", "user_id", "order_total", "submitted_at_utc"
        ),
        _user_touches_with_source(touches, "utm_campaign"),
        on="user_id",
        times=("submitted_at_utc", "touch_time_utc"),
        ids=("order_id", "touch_event_id"),
    ).drop("submitted_at_utc")


def touch_funnel_by_source(
    touches: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the touch, registration and order conversion funnel per first-touch source."""
    first_touches = (
        touches.filter(col("stitched_id").isNotNull())
        .groupBy("stitched_id")
        .agg(
            F.min(struct(TIME_COLUMN, "event_id", "utm_source")).alias("entry"),
            (count("user_id") > 0).alias("is_identified"),
        )
    )
    registrations = users.select("user_id", "registered_at_utc")
    revenue_by_user = (
        join_by_user(successful_orders(orders), registrations)
        .filter(col("submitted_at_utc") >= col("registered_at_utc"))
        .groupBy("user_id")
        .agg(coalesce(F.sum("order_total"), lit(0)).alias("revenue"))
    )
    # Join on the stitched id to avoid null-key skew from anonymous visitors.
    conversions = registrations.join(revenue_by_user, "user_id", "left").withColumn(
        "stitched_id", col("user_id").cast("string")
    )
    is_registered = col("is_identified") & (
        col("registered_at_utc") >= col("entry")[TIME_COLUMN]
    )
    attributed_revenue = when(is_registered, col("revenue"))
    return (
        first_touches.join(conversions, "stitched_id", "left")
        .groupBy("entry.utm_source")
        .agg(
            count("*").alias("n_people"),
            count_if("is_identified").alias("n_identified"),
            count_if(is_registered).alias("n_registered"),
            count(attributed_revenue).alias("n_customers"),
            coalesce(F.sum(attributed_revenue), lit(0)).alias("revenue"),
        )
    )


def approx_source_reach(hits: DataFrame) -> DataFrame:
    """Estimate distinct people per source and month. A null month marks the all-time total.

    Only HyperLogLog sketches are shuffled, and the all-time estimate merges the monthly sketches.
    """
    # Hash the ids because the sketch ignores empty strings.
    id_hash = when(col("stitched_id").isNotNull(), xxhash64("stitched_id"))
    return (
        hits.groupBy("utm_source", month_start(TIME_COLUMN).alias("month"))
        .agg(
            hll_sketch_agg(id_hash, REACH_SKETCH_BITS).alias("people"),
            F.max(TIME_COLUMN).alias(TIME_COLUMN),
        )
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("utm_source", "month")
        .agg(
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
            F.max(TIME_COLUMN).alias("last_hit_utc"),
        )
    )


def approx_arrival_delay(events: DataFrame) -> DataFrame:
    """Summarize ingestion latency per event date. The quantiles are approximate."""
    delay = seconds_between(col(TIME_COLUMN), col("loaded_at_utc")).cast("double")
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return events.groupBy(col(TIME_COLUMN).cast("date").alias("event_date")).agg(
        count("*").alias("n_rows"),
        count_if(delay > timedelta(days=1).total_seconds()).alias("n_over_one_day"),
        F.max(delay).alias("max_seconds"),
        *named_quantiles(delay, quantiles),
    )


def diff_touches(
    incremental: DataFrame, rebuilt: DataFrame, events: DataFrame
) -> DataFrame:
    """Return touches found only in the full rebuild (missing) or the incremental table (stale)."""
    detail_cols = ["stitched_id", "utm_source", TIME_COLUMN]
    differences = (
        rebuilt.select("event_id", *detail_cols, lit(1).alias("side"))
        .unionByName(
            incremental.select("event_id", *detail_cols, lit(-1).alias("side"))
        )
        .groupBy("event_id")
        .agg(F.sum("side").alias("side"), F.min(struct(*detail_cols)).alias("touch"))
        .filter(col("side") != 0)
    )
    drift_type = when(col("side") > 0, "missing").otherwise("stale")
    load_times = events.select("event_id", "loaded_at_utc")
    return (
        lookup_join(load_times, measured(differences), on="event_id", how="inner")
        .select("event_id", drift_type.alias("drift"), "touch.*", "loaded_at_utc")
        .distinct()
    )
