"""Jobs that build user profiles and sync them to an analytics tool."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthmill.functions.bgbb import Params
from growthmill.functions.times import time_literal
from growthmill.operators import profiles
from growthmill.operators.delivery import DeliveryPolicy, deliver_batches
from growthmill.operators.frames import empty_as_null, union_all
from growthmill.operators.orders import first_order_times
from growthmill.operators.payloads import (
    BATCH_SIZE,
    DISPLAY_NAMES,
    batch_payloads,
    profile_payloads,
)
from growthmill.operators.scoring import residual_lifetime_value
from growthmill.plans.lifetime import summarise_customers
from growthmill.runtime import materialize, scratch_scope
from growthmill.sources.delimited import read_snapshot, write_snapshot
from growthmill.sources.inputs import SCHEMAS
from growthmill.sources.tables import Table, Warehouse, range_partition_expr
from growthmill.sources.transports import Transport

PROFILE_TABLE = "user_profiles"
EXPORT_FOLDER = "profile_export"
STATE_TABLE = "profile_state"
RECEIPT_TABLE = "profile_receipts"
REVIEW_FOLDER = "profile_review"


class DeliveryError(RuntimeError):
    """Raised when the receiver does not accept every batch."""


@dataclass(frozen=True)
class Receiver:
    """Destination, delivery and payload settings for the profile sync."""

    transport: Transport
    token: str = field(repr=False)
    policy: DeliveryPolicy = DeliveryPolicy()
    batch_size: int = BATCH_SIZE
    display_names: Mapping[str, str] = field(default_factory=DISPLAY_NAMES.copy)


@dataclass(frozen=True)
class SyncResult:
    """Result of a sync run.

    ``rows`` holds the profiles selected for sending; ``due`` adds their ``reason`` column.
    """

    outcome: Literal["nothing_to_send", "sent", "failed"]
    n_due: int
    n_batches: int
    due: DataFrame
    rows: DataFrame

    def raise_on_failure(self) -> None:
        """Raise ``DeliveryError`` if delivery failed."""
        if self.outcome == "failed":
            raise DeliveryError(
                f"not every batch arrived; see the table {RECEIPT_TABLE}"
            )


def state_table(warehouse: Warehouse) -> Table:
    """Return the state table, which holds the last-sent version of each profile."""
    return warehouse.table(STATE_TABLE, range_partition_expr("user_id"))


def seed_state(
    warehouse: Warehouse, path: str, schema: str = SCHEMAS["profile_sent"]
) -> bool:
    """Seed the state from a pipe-delimited gzip file of last-sent profiles to avoid resending them.

    Existing state is left unchanged. Returns whether the file was loaded.
    """
    state = state_table(warehouse)
    if state.version():
        return False
    with scratch_scope():
        state.replace(read_snapshot(warehouse.spark, path, schema))
    return True


def build_user_profiles(
    warehouse: Warehouse,
    users: DataFrame,
    orders: DataFrame,
    mart: DataFrame,
    details: DataFrame,
    params: Params,
    first_orders: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the profile table with the user properties that the sync sends.

    The mart also needs ``first_order_times(orders)``. Passing the same ``first_orders`` to both
    avoids an extra scan of the orders.
    """
    if first_orders is None:
        first_orders = first_order_times(orders)
    customers = summarise_customers(
        orders, details=["submitted_at_utc"], aggregates=profiles.purchase_totals()
    )
    scored = residual_lifetime_value(customers, params)
    user_profiles = profiles.build_user_profiles(
        users, scored, first_orders, mart, details
    )
    return warehouse.table(PROFILE_TABLE).replace(user_profiles)


def _deliver_in_rounds(
    batches: DataFrame, n_batches: int, receiver: Receiver
) -> DataFrame:
    """Post the batches in sequential Spark jobs, each running one task per sender."""
    policy = replace(receiver.policy, senders=min(receiver.policy.senders, n_batches))
    batches_per_round = policy.senders * policy.batches_per_task
    if n_batches <= batches_per_round:
        return deliver_batches(batches, receiver.transport, policy)
    sorted_batches = materialize(batches.orderBy("batch_no"))
    rounds = (
        sorted_batches.filter(
            col("batch_no").between(start, start + batches_per_round - 1)
        )
        for start in range(1, n_batches + 1, batches_per_round)
    )
    receipts = (
        deliver_batches(round_df, receiver.transport, policy) for round_df in rounds
    )
    return union_all(map(materialize, receipts))


def send_pending_profiles(
    warehouse: Warehouse,
    current: DataFrame,
    previous: DataFrame,
    receiver: Receiver,
    update_all: bool = False,
) -> SyncResult:
    """Post pending profiles and store the receipts. The caller must update the state.

    With ``update_all``, every profile is sent, so the join with ``previous`` runs only if
    ``SyncResult.due`` is evaluated.
    """
    if update_all:
        pending = materialize(current)
        diff = profiles.snapshot_diff(pending, previous, update_all)
    else:
        diff = materialize(profiles.snapshot_diff(current, previous))
        pending = diff.drop("reason")
    n_pending = pending.count()
    n_batches = math.ceil(n_pending / receiver.batch_size)
    if not n_pending:
        return SyncResult("nothing_to_send", n_pending, n_batches, diff, pending)
    payloads = profile_payloads(pending, receiver.token, receiver.display_names)
    receipts = _deliver_in_rounds(
        batch_payloads(payloads, receiver.batch_size), n_batches, receiver
    )
    failures = (
        warehouse.table(RECEIPT_TABLE).replace(receipts).filter(~col("delivered"))
    )
    return SyncResult(
        "sent" if failures.isEmpty() else "failed", n_pending, n_batches, diff, pending
    )


def _send_and_update_state(
    warehouse: Warehouse,
    current: DataFrame,
    previous: DataFrame,
    receiver: Receiver,
    update_all: bool,
) -> SyncResult:
    profiles.require_unique_users(current, "the snapshot")
    profiles.require_unique_users(previous, "the last-sent state")
    result = send_pending_profiles(warehouse, current, previous, receiver, update_all)
    if result.outcome == "sent":
        state = state_table(warehouse)
        last_sent = state.read(current.schema)
        state.replace(profiles.update_snapshot(last_sent, result.rows))
    return result


def sync_profiles(
    warehouse: Warehouse,
    snapshot: DataFrame,
    receiver: Receiver,
    update_all: bool = False,
) -> SyncResult:
    """Send new and changed profiles, or all with ``update_all``, then update the sync state.

    The snapshot is exported first so that its rows cannot change during the run. The state is
    updated only if every batch is delivered; after a failure, the next run sends all profiles that
    are still pending.
    """
    export_path = f"{warehouse.path}/{EXPORT_FOLDER}"
    write_snapshot(snapshot, export_path)
    current = materialize(read_snapshot(warehouse.spark, export_path, snapshot.schema))
    previous = state_table(warehouse).read(snapshot.schema)
    return _send_and_update_state(warehouse, current, previous, receiver, update_all)


def sync_built_profiles(
    warehouse: Warehouse,
    receiver: Receiver,
    run_time: datetime,
    update_all: bool = False,
) -> SyncResult:
    """Sync the table written by ``build_user_profiles``, with ``run_time`` (UTC) as update time.

    Row hashes are recomputed from the profile values, because seeded state contains hashes
    generated by another system.
    """
    user_profiles = empty_as_null(warehouse.table(PROFILE_TABLE).read())
    hash_columns = ["user_id", *profiles.property_names(user_profiles)]
    timestamped = user_profiles.withColumn("updated_at_utc", time_literal(run_time))
    current = profiles.recompute_row_hash(timestamped, hash_columns)
    previous = profiles.recompute_row_hash(
        state_table(warehouse).read(current.schema), hash_columns
    )
    return _send_and_update_state(warehouse, current, previous, receiver, update_all)


def dry_run(
    warehouse: Warehouse, snapshot: DataFrame, update_all: bool = False
) -> DataFrame:
    """Write the current and next sync states to the review folder and return the next state.

    Nothing is sent, and the state table is not modified.
    """
    previous = state_table(warehouse).read(snapshot.schema)
    profiles.require_unique_users(snapshot, "the snapshot")
    current_state = warehouse.table(f"{REVIEW_FOLDER}/present").replace(previous)
    profiles.require_unique_users(current_state, "the last-sent state")
    next_state = profiles.preview_sync(
        empty_as_null(snapshot), current_state, update_all
    )
    return warehouse.table(f"{REVIEW_FOLDER}/next").replace(next_state)
