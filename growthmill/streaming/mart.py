"""Incrementally update the performance mart from a stream of orders.

A late-arriving order can reclassify a user's first order as a repeat, in any past month. An order
placed after the user's first order is never reclassified. The state is therefore limited to running
totals and the orders up to each user's first (about one per user), and each batch re-aggregates
those orders only for the users it contains.
"""

from collections.abc import Callable
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from growthmill.functions.times import month_start
from growthmill.operators.frames import union_all
from growthmill.operators.joins import semi_join_keys
from growthmill.operators.mart import (
    GRAIN_COLUMNS,
    ORDER_AMOUNTS,
    ORDER_COUNTS,
    assemble_mart,
    densify_metrics,
    month_source_grid,
    orders_by_month_source,
    registrations_by_month_source,
)
from growthmill.operators.orders import attribute_first_touch, flag_first_order
from growthmill.operators.spend import spend_by_month_source
from growthmill.plans.marketing import publish_mart
from growthmill.runtime import materialize
from growthmill.sources.tables import Warehouse
from growthmill.streaming.batches import (
    build_batch_metadata,
    for_each_batch,
    is_batch_committed,
)

TOTALS_TABLE = "order_totals"
EARLY_ORDER_TABLE = "early_orders"
SPEND_REGISTRATIONS_TABLE = "spend_and_registrations"

_MEASURES = [*ORDER_COUNTS, *ORDER_AMOUNTS]


def _update_order_totals(
    warehouse: Warehouse, incoming: DataFrame, batch_id: int
) -> None:
    """Apply a batch to the totals, then to the early orders. Replays skip committed writes."""
    totals = warehouse.table(TOTALS_TABLE)
    early_orders = warehouse.table(EARLY_ORDER_TABLE)
    if is_batch_committed(early_orders, batch_id):
        return
    existing = materialize(
        semi_join_keys(early_orders.read(incoming.schema), incoming, "user_id")
    )
    combined = flag_first_order(
        union_all([existing, incoming.withColumn("arrives", lit(True))])
    )
    if not is_batch_committed(totals, batch_id):
        weight = col("n_orders")
        recomputed = orders_by_month_source(combined, weight)
        retractions = orders_by_month_source(
            flag_first_order(existing), weight
        ).withColumns({name: -col(name) for name in _MEASURES})
        subtotals = union_all([totals.read(recomputed.schema), recomputed, retractions])
        new_totals = subtotals.groupBy(GRAIN_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        totals.replace(new_totals, build_batch_metadata(batch_id))
    is_after_first_order = col("submitted_at_utc") > col("first_order_at")
    new_early_orders = combined.filter(
        col("arrives") & ~is_after_first_order.eqNullSafe(True)
    )
    early_orders.append(
        new_early_orders.select(incoming.columns), build_batch_metadata(batch_id)
    )


def _resolve_value[T](value: T | Callable[[], T]) -> T:
    return value() if callable(value) else value


def stream_performance_by_source(
    warehouse: Warehouse,
    spend: DataFrame | Callable[[], DataFrame],
    users: DataFrame | Callable[[], DataFrame],
    orders: DataFrame,
    mapping: DataFrame | Callable[[], DataFrame],
    start: date,
    as_of: date | Callable[[], date],
) -> DataStreamWriter:
    """Publish the mart after every batch of ``orders``.

    For long-running jobs, pass the other inputs and ``as_of`` as callables. Users are then reloaded
    for every batch, and months, spend and registrations are refreshed whenever the date changes.
    If the source can deliver duplicate orders, pass ``orders.dropDuplicates(["order_id"])``.
    """

    @lru_cache(maxsize=1)
    def refresh_metrics_grid(as_of_date: date) -> DataFrame:
        metrics_grid = densify_metrics(
            month_source_grid(_resolve_value(mapping), start, as_of_date),
            spend_by_month_source(_resolve_value(spend)),
            registrations_by_month_source(_resolve_value(users)),
        )
        return warehouse.table(SPEND_REGISTRATIONS_TABLE).replace(metrics_grid)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The filter turns the join into an inner join, so a small batch avoids shuffling the users.
        incoming = (
            attribute_first_touch(batch, _resolve_value(users))
            .filter(col("source").isNotNull() & col("submitted_at_utc").isNotNull())
            .groupBy("user_id", "source", "submitted_at_utc", "status")
            .agg(
                count("*").alias("n_orders"), F.sum("order_total").alias("order_total")
            )
            .withColumn("month", month_start("submitted_at_utc"))
        )
        _update_order_totals(
            warehouse, materialize(incoming, warehouse.spark), batch_id
        )
        totals = warehouse.table(TOTALS_TABLE).read()
        publish_mart(
            warehouse,
            assemble_mart(refresh_metrics_grid(_resolve_value(as_of)), totals),
        )

    return for_each_batch(orders, warehouse, "performance_by_source", process_batch)
