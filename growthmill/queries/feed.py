"""Validation and load queries for the event feed, read from the ``feed_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, substring_index

from growthmill.operators import feed
from growthmill.plans.ingest import stage_and_load, stage_feed, validate_feed
from growthmill.sources.inputs import scan_table, scan_tables
from growthmill.sources.tables import Warehouse


def list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files not yet loaded, their staged names, and whether a key cursor would find them."""
    lines, ledger = scan_tables(spark, data_dir, "feed_lines", "feed_ledger")
    return feed.list_new_files(feed.file_listing_from_lines(lines), ledger)


def last_loaded_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last loaded file according to the ledger."""
    return feed.last_loaded_file(scan_table(spark, data_dir, "feed_ledger"))


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's line counts and columns to expose schema drift."""
    return feed.feed_file_report(
        feed.inspect_feed_lines(scan_table(spark, data_dir, "feed_lines"))
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their file, line number and rejection reason."""
    return validate_feed(
        Warehouse.scratch(spark), scan_table(spark, data_dir, "feed_lines")
    )


def stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as CSV and return each staged file's name and header."""
    return stage_feed(scan_table(spark, data_dir, "feed_lines")).select(
        substring_index("uri", "/", -1).alias("file_name"),
        array_join("header", ",").alias("header"),
    )


def load_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lines as CSV, load them by header and return the events."""
    return stage_and_load(
        Warehouse.scratch(spark), scan_table(spark, data_dir, "feed_lines")
    )
