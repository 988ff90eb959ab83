"""Shared streaming helpers for checkpointing in the warehouse and idempotent batch writes.

Each job returns an unstarted writer, so the caller chooses the trigger:
``stream_event_feed(warehouse, feed).trigger(availableNow=True).start()``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from growthmill.runtime import scratch_scope
from growthmill.sources.tables import Table, Warehouse

_LAST_BATCH_KEY = "last_batch"


def checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint location. Always reset the checkpoint and its tables together."""
    return f"{warehouse.path}/checkpoints/{job_name}"


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a checkpointed ``foreachBatch`` writer that clears scratch data after each batch."""

    def process_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_path(warehouse, job_name)
    )
    return writer.foreachBatch(process_and_clean_up)


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the commit metadata that records the batch id for an idempotent write."""
    return {_LAST_BATCH_KEY: batch_id}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, meaning this is a replay."""
    last_batch_id = table.notes().get(_LAST_BATCH_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {last_batch_id}, but the checkpoint is at {batch_id}"
        )
    return last_batch_id == batch_id
