"""Ingest the event feed from a stream of file notifications, one row per new file.

Spark's file source would either track every feed file it has seen in memory or ignore late files.
Instead, the ledger table tracks which files are loaded. The stream reads only notification files,
which are always newly written, so Spark can safely expire them from its state.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from growthmill.operators.feed import FEED_FIELDS, unloaded_files
from growthmill.operators.ordering import top_n_per_group
from growthmill.plans.ingest import load_files, read_ledger
from growthmill.runtime import materialize, scratch_scope
from growthmill.sources import files
from growthmill.sources.feed import LISTING_SCHEMA, FeedFolder
from growthmill.sources.tables import Warehouse
from growthmill.streaming.batches import for_each_batch

NOTIFICATION_DIR = "feed_notices"
FILES_PER_LOAD = 1_000_000


def publish_file_notifications(
    warehouse: Warehouse, feed: FeedFolder, files_per_load: int = FILES_PER_LOAD
) -> int:
    """Write a notification for each file not in the ledger, regardless of age. Return the count."""
    with scratch_scope():
        pending = materialize(unloaded_files(feed.list_files(), read_ledger(warehouse)))
        if n_files := pending.count():
            notifications = pending.repartitionByRange(
                -(-n_files // files_per_load), "last_modified_utc"
            )
            writer = notifications.write.option(
                "maxRecordsPerFile", files_per_load
            ).mode("append")
            writer.parquet(f"{warehouse.path}/{NOTIFICATION_DIR}")
    return n_files


def watch_feed(warehouse: Warehouse, feed: FeedFolder) -> DataStreamWriter:
    """Poll the feed and publish notifications on each trigger, for stores that emit none."""
    ticks = warehouse.spark.readStream.format("rate").load()
    return for_each_batch(
        ticks,
        warehouse,
        "feed_watch",
        lambda _batch, _batch_id: publish_file_notifications(warehouse, feed),
    )


def read_file_notifications(warehouse: Warehouse) -> DataFrame:
    """Stream the output of ``publish_file_notifications``, one notification file per trigger."""
    folder = f"{warehouse.path}/{NOTIFICATION_DIR}"
    files.make_dir(warehouse.spark, folder)
    reader = warehouse.spark.readStream.schema(LISTING_SCHEMA)
    return reader.option("maxFilesPerTrigger", 1).parquet(folder)


def stream_event_feed(
    warehouse: Warehouse,
    notifications: DataFrame,
    fields: Mapping[str, str] = FEED_FIELDS,
) -> DataStreamWriter:
    """Load each file in a notification stream once, ignoring duplicate notifications.

    ``notifications`` must have ``LISTING_SCHEMA`` and can come from ``read_file_notifications`` or
    the store's own notification queue. There is no watermark: duplicate events resolve to the one
    with the greatest object key, regardless of arrival time or batch boundaries.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        latest = top_n_per_group(
            batch, ["object_key"], [desc("last_modified_utc"), "uri"], 1
        )
        listing = materialize(latest.drop("position"), warehouse.spark)
        load_files(warehouse, listing, fields, late_files_win=False)

    return for_each_batch(notifications, warehouse, "event_feed", process_batch)
