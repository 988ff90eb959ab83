"""Queries for campaign touches, attribution and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from growthmill.functions.utm import is_utm_hit
from growthmill.operators import attribution, identity, touches
from growthmill.operators.frames import money_as_double
from growthmill.operators.touches import QUERY_STRING_COLUMN, TIME_COLUMN, TOUCH_COLUMNS
from growthmill.plans.marketing import rebuild_touches, replay_touch_updates
from growthmill.queries.settings import TOUCH_RUN_TIMES
from growthmill.sources.inputs import scan_table, scan_tables
from growthmill.sources.tables import Warehouse


def read_clickstream(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the web events and visitor stitching tables."""
    return scan_tables(spark, data_dir, "web_events", "visitor_stitching")


def _build_touches(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    columns = ["event_id", "stitched_id", TIME_COLUMN, "utm_source", *details]
    return touches.utm_touches(*read_clickstream(spark, data_dir), columns)


def stitched_utm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with their stitched identity and five UTM parameters."""
    events, stitching = read_clickstream(spark, data_dir)
    deduped = events.select(
        "event_id", "visitor_id", TIME_COLUMN, QUERY_STRING_COLUMN
    ).distinct()
    return touches.extract_utm(
        touches.stitch_identity(deduped, stitching, sample_from=events)
    ).select(
        "event_id",
        "visitor_id",
        "user_id",
        *TOUCH_COLUMNS[1:],
        coalesce(is_utm_hit(col(QUERY_STRING_COLUMN)), lit(False)).alias("is_hit"),
    )


def utm_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the touch table, requiring 24 clock hours since the previous same-source hit."""
    return rebuild_touches(Warehouse.scratch(spark), *read_clickstream(spark, data_dir))


def utm_touches_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute touches with the 24-hour gap measured in elapsed time instead of clock hours."""
    return touches.utm_touches(*read_clickstream(spark, data_dir), gap_mode="elapsed")


def utm_touches_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the touch table by replaying an initial load and two incremental runs.

    Each run sees only the events that had arrived by its run time.
    """
    events, stitching = read_clickstream(spark, data_dir)
    return replay_touch_updates(
        Warehouse.scratch(spark), events, stitching, TOUCH_RUN_TIMES
    )


def incremental_touch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incremental touch table against a full rebuild to find drift from late events."""
    return attribution.diff_touches(
        utm_touches_incremental(spark, data_dir),
        _build_touches(spark, data_dir),
        scan_table(spark, data_dir, "web_events"),
    )


def touch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize campaign hits and return each touch's end time, hit count and campaign count."""
    return touches.touch_sessions(
        touches.campaign_hits(*read_clickstream(spark, data_dir))
    )


def campaign_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count touches and distinct people by month, source, medium and campaign."""
    return attribution.campaign_touch_report(
        _build_touches(spark, data_dir, "utm_medium", "utm_campaign"),
        scan_table(spark, data_dir, "source_mapping"),
    )


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first touch and whether it matches the source recorded at sign-up."""
    users, mapping = scan_tables(spark, data_dir, "app_users", "source_mapping")
    return attribution.first_touch_attribution(
        _build_touches(spark, data_dir, "user_id"), users, mapping
    )


def last_touch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each received order to the customer's most recent campaign touch."""
    attributed = attribution.last_touch_orders(
        _build_touches(spark, data_dir, "user_id", "utm_campaign"),
        scan_table(spark, data_dir, "app_orders"),
    )
    return money_as_double(attributed)


def touch_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people, sign-ins, registrations, customers and revenue by first-touch source."""
    users, orders = scan_tables(spark, data_dir, "app_users", "app_orders")
    funnel = attribution.touch_funnel_by_source(
        _build_touches(spark, data_dir, "user_id"), users, orders
    )
    return money_as_double(funnel)


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people reached by each source, per month and overall."""
    return attribution.approx_source_reach(
        touches.campaign_hits(*read_clickstream(spark, data_dir))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delay per day to check whether the lookback window is long enough."""
    return attribution.approx_arrival_delay(scan_table(spark, data_dir, "web_events"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to its connected component in the device-user identity graph."""
    return identity.identity_clusters(scan_table(spark, data_dir, "visitor_stitching"))
