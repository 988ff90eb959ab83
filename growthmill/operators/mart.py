"""The performance mart at month and source grain, and the reports derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from growthmill.functions.keys import surrogate_key
from growthmill.functions.series import running_total
from growthmill.functions.times import date_spine, month_gap, month_start
from growthmill.operators.frames import money_as_double, round_and_fill, union_all
from growthmill.operators.orders import (
    FAILED,
    RECEIVED,
    attribute_first_touch,
    attribute_orders,
    successful_orders,
    user_sources,
)
from growthmill.operators.spend import spend_by_month_source

GRAIN_COLUMNS = ["month", "source"]
ORDER_COUNTS = ["n_new_orders", "n_repeat_orders", "n_failed_orders"]
ORDER_AMOUNTS = ["amt_new_orders", "amt_repeat_orders", "amt_failed_orders"]
MEASURES = ["spend", "n_registrations", *ORDER_COUNTS, *ORDER_AMOUNTS]


def source_labels(mapping: DataFrame) -> DataFrame:
    """Return the distinct ``source`` labels used in reports."""
    return mapping.select(col("source_label").alias("source")).distinct()


def month_source_grid(mapping: DataFrame, start: date, as_of: date) -> DataFrame:
    """Build one row per source for every month from ``start`` that is complete at ``as_of``."""
    month = explode(date_spine(start, as_of)).alias("month")
    return source_labels(mapping).select(month, "source")


def _registrations(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        month_start("registered_at_utc").alias("month"),
        col("first_touch_source").alias("source"),
    )


def registrations_by_month_source(users: DataFrame) -> DataFrame:
    """Count users by registration month and first-touch source."""
    return (
        _registrations(users)
        .groupBy(GRAIN_COLUMNS)
        .agg(count("user_id").alias("n_registrations"))
    )


def orders_by_month_source(
    attributed_orders: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count and sum new, repeat and failed orders. A failed order can also count as new.

    ``weight`` is the number of orders that each row represents.
    """
    is_first = col("is_first_order")
    status = col("status")
    conditions = [is_first, ~is_first & (status == RECEIVED), status == FAILED]
    counts = [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for condition, name in zip(conditions, ORDER_COUNTS)
    ]
    amounts = [
        F.sum(when(condition, col("order_total"))).alias(name)
        for condition, name in zip(conditions, ORDER_AMOUNTS)
    ]
    return attributed_orders.groupBy(GRAIN_COLUMNS).agg(*counts, *amounts)


def densify_metrics(grid: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Left join aggregates to the grid, keeping every grid row and dropping data outside it."""
    for aggregate in aggregates:
        grid = grid.join(aggregate, GRAIN_COLUMNS, "left")
    return grid


def _costs() -> dict[str, Column]:
    spend = col("spend").cast("double")
    return {
        "cost_per_reg": try_divide(spend, "n_registrations"),
        "cac": try_divide(spend, "n_new_orders"),
    }


def acquisition_kpis(metrics: DataFrame) -> DataFrame:
    """Add the conversion rate (capped at 1), cost per registration and customer acquisition cost.

    Each is null for a null input or a zero denominator, so apply this before zero-filling nulls.
    """
    conversion_rate = try_divide("n_new_orders", "n_registrations")
    capped_rate = when(conversion_rate > 1, 1.0).otherwise(conversion_rate)
    return metrics.withColumns({"cvr_reg_customer": capped_rate, **_costs()})


def assemble_mart(grid: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Build the mart from the grid and the spend, registration and order aggregates."""
    metrics = acquisition_kpis(densify_metrics(grid, *aggregates))
    filled = round_and_fill(metrics, ORDER_AMOUNTS, ["n_registrations", *ORDER_COUNTS])
    return money_as_double(filled).select(
        surrogate_key(*GRAIN_COLUMNS).alias("key"),
        *GRAIN_COLUMNS,
        *MEASURES,
        "cvr_reg_customer",
        *_costs()
    )


def performance_by_source(
    spend: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    mapping: DataFrame,
    start: date,
    as_of: date,
    first_orders: DataFrame | None = None,
) -> DataFrame:
    """Compute monthly cost and acquisition metrics by source from labelled spend, users and orders.

    Pass the ``first_order_times`` of these orders as ``first_orders`` to avoid recomputing it.
    """
    return assemble_mart(
        month_source_grid(mapping, start, as_of),
        spend_by_month_source(spend),
        registrations_by_month_source(users),
        orders_by_month_source(attribute_orders(orders, users, first_orders)),
    )


def performance_by_channel(mart: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll the mart up to channels. A source in several channels uses the first alphabetically."""
    channels = mapping.groupBy(col("source_label").alias("source")).agg(
        F.min("channel").alias("channel")
    )
    monetary_columns = ["spend", *ORDER_AMOUNTS]
    totals = (
        mart.withColumns(
            {name: col(name).cast("decimal(28,2)") for name in monetary_columns}
        )
        .join(channels, "source")
        .groupBy("month", "channel")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )
    return money_as_double(totals).withColumns(_costs())


def mart_reconciliation(
    spend: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    mapping: DataFrame,
    start: date,
    as_of: date,
) -> DataFrame:
    """Count the input rows included in the mart, and the excluded rows by reason."""
    inputs = {
        "ad_spend": spend.select(*GRAIN_COLUMNS, col("spend").alias("amount")),
        "app_users": _registrations(users).select(*GRAIN_COLUMNS),
        "app_orders": attribute_first_touch(orders, users).select(
            month_start("submitted_at_utc").alias("month"),
            "source",
            col("order_total").alias("amount"),
        ),
    }
    input_totals = (
        union_all(df.withColumn("table_name", lit(name)) for name, df in inputs.items())
        .groupBy("table_name", *GRAIN_COLUMNS)
        .agg(count("*").alias("n_rows"), F.sum("amount").alias("amount"))
        .join(
            source_labels(mapping).withColumn("is_known", lit(True)), "source", "left"
        )
    )
    inclusion_status = (
        when(col("source").isNull(), "no_source")
        .when(col("is_known").isNull(), "unknown_source")
        .when(array_contains(date_spine(start, as_of), col("month")), "in_mart")
        .otherwise("outside_months")
    )
    return input_totals.groupBy("table_name", inclusion_status.alias("fate")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("amount").cast("double").alias("amount")
    )


def cac_payback(
    spend: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    mapping: DataFrame,
    start: date,
    as_of: date,
) -> DataFrame:
    """Compute the months until each (month, source) cohort's revenue covers its spend."""
    user_months = (
        successful_orders(orders)
        .filter(
            col("user_id").isNotNull()
            & (col("submitted_at_utc") < as_of.replace(day=1))
        )
        .groupBy("user_id", month_start("submitted_at_utc").alias("order_month"))
        .agg(coalesce(F.sum("order_total"), lit(0)).alias("revenue"))
    )
    cohort_months = (
        user_months.withColumn(
            "month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
        .join(user_sources(users), "user_id")
        .groupBy(*GRAIN_COLUMNS, month_gap("month", "order_month").alias("age"))
        .agg(count("*").alias("n_buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("earned", running_total("revenue", "age", by=GRAIN_COLUMNS))
    )
    costs = densify_metrics(
        month_source_grid(mapping, start, as_of), spend_by_month_source(spend)
    )
    payback_age = when(col("earned") >= col("spend"), col("age"))
    return money_as_double(
        cohort_months.join(costs, GRAIN_COLUMNS)
        .groupBy(*GRAIN_COLUMNS, "spend")
        .agg(
            min_by("n_buyers", "age").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
            F.min(payback_age).alias("payback_months"),
        )
    )
