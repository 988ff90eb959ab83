"""First-order flags and first-touch marketing attribution for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from growthmill.functions.times import month_start
from growthmill.operators.joins import KEY_COUNT_COLUMN, lookup_join, measured

RECEIVED, FAILED = "received", "failed"


def successful_orders(
    orders: DataFrame, status: str = RECEIVED, status_col: str = "status"
) -> DataFrame:
    """Return the orders whose status column exactly matches ``status``."""
    return orders.filter(col(status_col) == status)


def first_order_times(orders: DataFrame) -> DataFrame:
    """Compute ``first_order_at``, the submission time of each user's earliest received order.

    It is null for guests and users with no received order. The same pass counts each user's orders
    in ``KEY_COUNT_COLUMN`` for skew detection. A large result is materialized, so a job can
    compute it once and reuse it across steps.
    """
    is_eligible = (col("status") == RECEIVED) & col("user_id").isNotNull()
    first_order_at = F.min(when(is_eligible, col("submitted_at_utc"))).alias(
        "first_order_at"
    )
    return measured(
        orders.groupBy("user_id").agg(
            first_order_at, count("*").alias(KEY_COUNT_COLUMN)
        )
    )


def user_sources(users: DataFrame) -> DataFrame:
    """Return the ``source`` recorded at sign-up for each user."""
    return users.select("user_id", col("first_touch_source").alias("source"))


def join_by_user(
    orders: DataFrame, *user_dimensions: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Join orders to dimensions with one row per user, salting skewed user IDs.

    Skew is detected from ``KEY_COUNT_COLUMN`` in ``counts`` if available, otherwise by sampling.
    """
    spread_by = ["submitted_at_utc", "order_total"]
    return lookup_join(
        orders, *user_dimensions, on="user_id", spread_by=spread_by, sample_from=counts
    )


def _with_first_order(
    orders: DataFrame,
    *user_dimensions: DataFrame,
    first_orders: DataFrame | None = None
) -> DataFrame:
    """Flag first orders, finding first order times and skewed user IDs in a single pass."""
    summary = first_order_times(orders) if first_orders is None else first_orders
    joined = join_by_user(
        orders, summary.drop(KEY_COUNT_COLUMN), *user_dimensions, counts=summary
    )
    return joined.withColumn(
        "is_first_order", col("submitted_at_utc") == col("first_order_at")
    )


def flag_first_order(orders: DataFrame) -> DataFrame:
    """Add ``first_order_at`` and ``is_first_order``.

    Only timestamps are compared, so all tied orders are flagged regardless of status. The flag
    is null for guests, orders with no timestamp and users with no received order.
    """
    return _with_first_order(orders)


def attribute_first_touch(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add the first-touch ``source`` of each order's user; null for guests and unknown users."""
    return join_by_user(orders, user_sources(users))


def attribute_orders(
    orders: DataFrame, users: DataFrame, first_orders: DataFrame | None = None
) -> DataFrame:
    """Flag first orders and add ``source`` and ``month``, shuffling the orders at most once.

    Pass the ``first_order_times`` of these orders as ``first_orders`` to avoid recomputing it.
    """
    attributed_orders = _with_first_order(
        orders, user_sources(users), first_orders=first_orders
    )
    return attributed_orders.withColumn("month", month_start("submitted_at_utc"))
