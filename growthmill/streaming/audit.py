"""Incrementally update the audit history from a stream of metadata responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from growthmill.operators.audit import (
    add_run_metadata,
    flatten_responses,
    latest_usable_responses,
)
from growthmill.plans.audit import AUDIT_LAYOUTS, RUN_PARTITIONING, Kind, history_table
from growthmill.runtime import materialize
from growthmill.sources.tables import Warehouse
from growthmill.streaming.batches import for_each_batch


def stream_audit_history(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    kind: Kind,
    loaded_at: datetime | None = None,
) -> DataStreamWriter:
    """Replace a run's history rows whenever a usable response with a higher id arrives.

    Applied response ids are tracked in a separate table, because an empty response produces no
    history row to store its id. That table is written last, so an interrupted batch is reprocessed
    in full. Rows are timestamped with ``loaded_at``, which defaults to the batch processing time.
    """
    history = history_table(warehouse, kind)
    applied_table = warehouse.table(f"applied_{kind}_responses", RUN_PARTITIONING)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        incoming = materialize(latest_usable_responses(batch, kind), warehouse.spark)
        applied_ids = applied_table.read(
            "run_id bigint, applied_id bigint", applied_table.partitions_of(incoming)
        )
        is_newer = col("applied_id").isNull() | (col("response_id") > col("applied_id"))
        updates = materialize(
            incoming.join(applied_ids, "run_id", "left").filter(is_newer)
        )
        elements = flatten_responses(add_run_metadata(updates, runs), kind)
        history_rows = AUDIT_LAYOUTS[kind](elements, loaded_at or datetime.now(UTC))
        history.upsert(
            history_rows, "run_id", replaced=updates.select("run_id"), keys_move=False
        )
        new_applied_ids = updates.select(
            "run_id", col("response_id").alias("applied_id")
        )
        applied_table.upsert(new_applied_ids, "run_id", keys_move=False)

    return for_each_batch(responses, warehouse, f"audit_{kind}", process_batch)
