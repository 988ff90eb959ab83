"""Incrementally update lifetime value scores from a stream of orders and order corrections.

A state table stores each order's current contribution. A new version of an order retracts the old
contribution and adds its own, so a batch reduces to deltas per customer and month without rereading
the customer's other orders. Only changed customers are rescored, unless a period is added or
removed or the parameters change, which triggers a full rescore.
"""

from collections import Counter
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from growthmill.functions.bgbb import Params, require_positive_rate
from growthmill.operators.customers import purchases, add_pattern_features
from growthmill.operators.frames import union_all
from growthmill.operators.joins import semi_join_keys, anti_join_keys
from growthmill.operators.periods import Periods
from growthmill.operators.scoring import (
    DISCOUNT_RATE,
    SCORE_COLUMNS,
    residual_lifetime_value,
)
from growthmill.plans.purge import without_soft_deletes
from growthmill.runtime import materialize
from growthmill.sources.tables import Table, Warehouse, range_partition_expr
from growthmill.streaming.batches import (
    build_batch_metadata,
    for_each_batch,
    is_batch_committed,
)

LIVE_ORDER_TABLE = "live_orders"
LIVE_SCORE_TABLE = "live_customer_scores"

_VERSION_KEY_COLUMNS = ["order_id", "version"]
_ORDER_STATE_COLUMNS = ["version", "user_id", "month", "amount"]


def _get_latest_order_versions(orders: DataFrame, skip_deleted: bool) -> DataFrame:
    """Return the latest ``version`` of each order. User and month are null for non-purchases."""
    valid_purchases = purchases(
        without_soft_deletes(orders) if skip_deleted else orders, *_VERSION_KEY_COLUMNS
    )
    versions = union_all([valid_purchases, orders.select(*_VERSION_KEY_COLUMNS)])
    latest = versions.groupBy("order_id").agg(
        F.max(struct(*_ORDER_STATE_COLUMNS)).alias("order")
    )
    return latest.select("order_id", "order.*")


def _diff_orders(orders_table: Table, incoming: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` state of each order changed by the incoming versions."""
    existing = orders_table.read(incoming.schema, orders_table.partitions_of(incoming))
    order = struct(*_ORDER_STATE_COLUMNS)
    old = semi_join_keys(existing, incoming, "order_id").select(
        "order_id", order.alias("old")
    )
    joined = incoming.select("order_id", order.alias("new")).join(
        old, "order_id", "left"
    )
    is_current = struct("new.version") >= struct("old.version")
    return joined.filter(is_current & ~col("new").eqNullSafe(col("old")))


def _sum_by_customer_and_month(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_orders", "amount"))
    return df.groupBy("user_id", "month").agg(*sums)


def _compute_monthly_deltas(order_changes: DataFrame) -> DataFrame:
    """Compute the net change in purchase count and amount per customer and month."""

    def build_delta(order: Column, sign: int) -> Column:
        measures = lit(sign).alias("n_orders"), (order["amount"] * sign).alias("amount")
        return struct(
            order["user_id"].alias("user_id"), order["month"].alias("month"), *measures
        )

    deltas = order_changes.select(
        inline(array(build_delta(col("old"), -1), build_delta(col("new"), 1)))
    )
    return _sum_by_customer_and_month(deltas.filter(col("user_id").isNotNull()))


def _merge_customer_histories(table: Table, deltas: DataFrame) -> DataFrame:
    """Return the changed customers who still have a purchase, with all their active ``months``."""
    dfs = [deltas]
    if table.version():
        partition_rows = table.read(partitions=table.partitions_of(deltas))
        existing = semi_join_keys(partition_rows, deltas, "user_id")
        dfs.append(existing.select("user_id", inline("months")))
    active_months = _sum_by_customer_and_month(
        union_all(dfs).repartition("user_id")
    ).filter("n_orders > 0")
    return active_months.groupBy("user_id").agg(
        F.min("month").alias("cohort_month"),
        F.max("month").alias("last_month"),
        (count("*") - 1).cast("int").alias("x"),
        F.sum("amount").alias("revenue"),
        collect_list(struct("month", "n_orders", "amount")).alias("months"),
    )


def _update_scores(
    table: Table, deltas: DataFrame, batch_id: int, params: Params, rate: float
) -> None:
    """Apply monthly deltas to the score table.

    Each row stores enough history to be rescored. The table metadata records the periods and
    parameters that all scores depend on.
    """
    previous_notes = table.notes()
    count_deltas = (
        deltas.groupBy(col("month").cast("string")).agg(F.sum("n_orders")).collect()
    )
    # Counter addition drops months with no remaining purchases.
    monthly_counts = Counter(previous_notes.get("purchases")) + Counter(
        dict(count_deltas)
    )
    scoring_config = {"periods": sorted(monthly_counts), "rate": rate, **asdict(params)}
    periods = Periods(tuple(map(date.fromisoformat, scoring_config["periods"])))
    notes = {
        "basis": scoring_config,
        "purchases": dict(monthly_counts),
        **build_batch_metadata(batch_id),
    }

    def compute_scores(customers: DataFrame) -> DataFrame:
        scored = residual_lifetime_value(
            add_pattern_features(customers, periods), params, rate
        )
        return scored.select(*SCORE_COLUMNS, "last_month", "revenue", "months")

    changed = _merge_customer_histories(table, deltas)
    user_ids = deltas.select("user_id")
    if scoring_config == previous_notes.get("basis"):
        table.upsert(
            compute_scores(changed),
            "user_id",
            replaced=user_ids,
            keys_move=False,
            notes=notes,
        )
    else:
        existing = table.read(changed.schema).select(changed.columns)
        table.replace(
            compute_scores(
                anti_join_keys(existing, user_ids, "user_id").unionByName(changed)
            ),
            notes,
        )


def stream_lifetime_value(
    warehouse: Warehouse,
    orders: DataFrame,
    params: Params,
    rate: float = DISCOUNT_RATE,
    version_column: str = "synced_at_utc",
    skip_deleted: bool = False,
) -> DataStreamWriter:
    """Keep ``read_live_scores`` equal to the batch scores of all orders seen, including late ones.

    Orders are deduplicated by ``order_id``, keeping the highest ``version_column`` value; ties go
    to the later batch. Refunds, corrected totals and customer reassignments therefore update the
    scores, while duplicates and stale versions do not. With ``skip_deleted``, orders whose latest
    version is soft-deleted are excluded. Customers and periods with no purchases left are removed.
    """
    require_positive_rate(rate)
    orders_table = warehouse.table(LIVE_ORDER_TABLE, range_partition_expr("order_id"))
    scores_table = warehouse.table(LIVE_SCORE_TABLE, range_partition_expr("user_id"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = _get_latest_order_versions(
            batch.withColumn("version", batch[version_column]), skip_deleted
        )
        order_changes = materialize(
            _diff_orders(orders_table, materialize(incoming, warehouse.spark))
        )
        # Write the orders last, so that replaying an interrupted batch produces the same diff.
        if not is_batch_committed(scores_table, batch_id):
            _update_scores(
                scores_table,
                materialize(_compute_monthly_deltas(order_changes)),
                batch_id,
                params,
                rate,
            )
        orders_table.upsert(
            order_changes.select("order_id", "new.*"), "order_id", keys_move=False
        )

    return for_each_batch(orders, warehouse, "lifetime_value", process_batch)


def read_live_scores(warehouse: Warehouse) -> DataFrame:
    """Return the current scores with the same columns as the batch score table."""
    return warehouse.table(LIVE_SCORE_TABLE).read().select(SCORE_COLUMNS)
