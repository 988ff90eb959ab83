"""Sync a stream of profile updates to a receiver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from growthmill.operators.frames import empty_as_null
from growthmill.operators.ordering import top_n_per_group
from growthmill.operators.profiles import require_unique_users
from growthmill.plans.sync import Receiver, send_pending_profiles, state_table
from growthmill.runtime import materialize
from growthmill.sources.tables import Warehouse
from growthmill.streaming.batches import for_each_batch


def stream_profile_sync(
    warehouse: Warehouse,
    profiles: DataFrame,
    receiver: Receiver,
    version_column: str = "updated_at_utc",
) -> DataStreamWriter:
    """Send the profiles that are due as they arrive, and advance the last-sent state.

    Of a user's rows in one batch, the one with the greatest ``version`` counts. A failed delivery
    stops the stream with the state untouched, so a restart sends that batch again.
    """
    state = state_table(warehouse)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        latest = top_n_per_group(
            batch, ["user_id"], [desc(version_column), "row_hash"], 1
        ).drop("position")
        current = materialize(empty_as_null(latest), warehouse.spark)
        require_unique_users(current, "the batch")
        partition_rows = state.read(current.schema, state.partitions_of(current))
        previous = partition_rows.join(current, "user_id", "left_semi")
        result = send_pending_profiles(warehouse, current, previous, receiver)
        result.raise_on_failure()
        if result.outcome == "sent":
            state.upsert(result.due.drop("reason"), "user_id", keys_move=False)

    return for_each_batch(profiles, warehouse, "profile_sync", process_batch)
