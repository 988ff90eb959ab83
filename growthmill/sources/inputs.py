"""Schemas and readers for the raw input tables.

Timestamps are timezone-naive: ``_utc`` columns hold UTC and ``_pt`` columns hold Pacific local time.
Columns are matched by name, and missing columns are read as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources.catalog import read_catalog_table

# An input directory argument with this prefix refers to a catalog schema instead.
CATALOG_PREFIX = "catalog:"

_PROFILE_SCHEMA = """
    user_id bigint, row_hash string, full_name string, email string, created_at_utc timestamp_ntz,
    is_customer string, n_purchases bigint, last_purchase_utc timestamp_ntz, total_revenue double,
    clv double, cac double, persona string, updated_at_utc timestamp_ntz"""

SCHEMAS = {
    "source_mapping": "short_name string, source_label string, channel string",
    "ad_spend": """
        short_name string, spend_month date, spend decimal(18,4), campaign string,
        _soft_deleted boolean""",
    "app_users": """
        user_id bigint, registered_at_utc timestamp_ntz, first_touch_source string,
        _soft_deleted boolean""",
    "app_orders": """
        order_id bigint, user_id bigint, submitted_at_utc timestamp_ntz,
        ordered_at_pt timestamp_ntz, order_total decimal(18,2), status string,
        payment_status string, synced_at_utc timestamp_ntz, _soft_deleted boolean""",
    "web_events": """
        event_id bigint, visitor_id string, event_time_utc timestamp_ntz,
        referrer_url_querystring string, loaded_at_utc timestamp_ntz""",
    "visitor_stitching": "visitor_id string, user_id bigint",
    "feed_lines": """
        object_key string, last_modified_utc timestamp_ntz, line_no bigint, raw_line string""",
    "feed_ledger": "object_key string, last_modified_utc timestamp_ntz",
    "profile_snapshot": _PROFILE_SCHEMA,
    "profile_sent": _PROFILE_SCHEMA,
    "job_runs": """
        run_id bigint, job_id bigint, href string, created_at string, should_start_at string,
        started_at string, is_scheduled boolean""",
    "run_responses": """
        response_id bigint, run_id bigint, kind string, fetched_at_utc timestamp_ntz,
        body string""",
}


def scan_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, optionally selecting a subset of columns.

    Reads the Parquet file or directory ``<data_dir>/<name>.parquet``. If ``data_dir`` is
    ``catalog:<schema>``, reads the table or view ``<schema>.<name>``, which may use any format.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = read_catalog_table(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}", SCHEMAS[name]
        )
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [scan_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream an input table from Parquet files arriving in the ``inbox`` directory."""
    # By default Spark ignores files that are a week older than the newest it has seen.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFileAge", "36500d")
        .parquet(inbox)
    )
