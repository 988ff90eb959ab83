"""Customer features for the lifetime value model, derived from orders.

"Activity" is any DataFrame with ``user_id``, ``month`` and ``amount`` columns. Unless documented
otherwise, its grain can be one row per purchase or one row per customer and month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from growthmill.functions.bgbb import PATTERN_COLUMNS
from growthmill.functions.documents import nested_literal
from growthmill.functions.keys import pattern_key
from growthmill.functions.series import running_total
from growthmill.functions.times import date_literal, month_start
from growthmill.operators.frames import money_as_double
from growthmill.operators.orders import successful_orders
from growthmill.operators.periods import Periods, Split

PAID_STATUS = "success"
FEATURE_COLUMNS = ["cohort_month", *PATTERN_COLUMNS, "x_tx_n"]


def purchases(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert known users' paid orders to activity by local month. Null totals default to 0."""
    return (
        successful_orders(orders, PAID_STATUS, "payment_status")
        .filter(col("user_id").isNotNull() & col("ordered_at_pt").isNotNull())
        .select(
            "user_id",
            month_start("ordered_at_pt").alias("month"),
            coalesce("order_total", lit(0)).alias("amount"),
            *extra_cols,
        )
    )


def customer_period_activity(activity: DataFrame) -> DataFrame:
    """Sum purchase amounts per customer and active month."""
    return activity.groupBy("user_id", "month").agg(F.sum("amount").alias("amount"))


def assign_cohorts(activity: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each customer's first purchase month as ``cohort_month``, plus any ``aggregates``."""
    return activity.groupBy("user_id").agg(
        F.min("month").alias("cohort_month"), *aggregates
    )


def add_pattern_features(customers: DataFrame, periods: Periods) -> DataFrame:
    """Add recency ``tx``, age ``n``, ``expected_amount`` and the pattern key to each customer.

    Requires ``cohort_month``, ``last_month``, ``x`` and ``revenue``. ``expected_amount`` is the
    mean revenue per active period and serves as the default transaction value.
    """
    first_period = periods.number("cohort_month")
    features = customers.withColumns(
        {
            "tx": periods.number("last_month") - first_period,
            "n": len(periods) - 1 - first_period,
            "expected_amount": col("revenue").cast("double") / (col("x") + 1),
        }
    )
    return features.withColumn("x_tx_n", pattern_key())


def recency_frequency(
    activity: DataFrame, periods: Periods, *aggregates: Column
) -> DataFrame:
    """Compute recency and frequency for customers acquired within ``periods``, in one shuffle.

    ``x`` counts active periods after the first. ``tx`` (last active period) and ``n`` (final
    period) are offsets from the first purchase. Later activity only affects ``aggregates``.
    """
    in_range = periods.covers("month")
    customers = assign_cohorts(
        activity.withColumn("_period", periods.number("month")),
        F.max(when(in_range, col("month"))).alias("last_month"),
        (periods.count_distinct(col("_period")) - 1).alias("x"),
        F.sum(when(in_range, col("amount"))).alias("revenue"),
        *aggregates,
    )
    return add_pattern_features(
        customers.filter(periods.covers("cohort_month")), periods
    )


def holdout_split(activity: DataFrame, split: Split) -> DataFrame:
    """Return training customers with their training features and test period actuals.

    Excludes the last training period's cohort, which has had no opportunity to repeat.
    """
    test_amount = when(split.test.covers("month"), col("amount")).otherwise(0)
    customers = recency_frequency(
        activity.withColumn("_test_period", split.test.number("month")),
        split.training,
        split.test.count_distinct(col("_test_period")).alias("test_periods"),
        F.sum(test_amount).alias("test_revenue"),
    )
    return customers.filter(col("n") > 0)


def attach_customer_features(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer features to monthly activity, keeping customers with no activity."""
    return customers.select("user_id", *FEATURE_COLUMNS).join(
        monthly, "user_id", "left"
    )


def pattern_counts(
    customers: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count customers per purchase pattern.

    These counts are the model's sufficient statistics. With p periods there are at most about
    p^3 / 6 patterns, regardless of the number of customers.
    """
    return customers.groupBy(*by, *PATTERN_COLUMNS).agg(
        count("*").alias("n_customers"), *aggregates
    )


def select_cohort(patterns: DataFrame, periods: Periods, cohort: Column) -> DataFrame:
    """Filter patterns to one cohort, identified by the age ``n`` that all its customers share."""
    return patterns.filter(col("n") == len(periods) - 1 - periods.number(cohort))


def order_matrix(activity: DataFrame, periods: Periods) -> DataFrame:
    """Pivot activity to one row per customer, with features followed by a column per period.

    Period totals are doubles, and are null where the customer was inactive.
    """
    period_cols = [f"t{month.isoformat()}" for month in periods.months]
    aggs = [
        F.max(when(col("month") == date_literal(month), col("amount"))).alias(name)
        for month, name in zip(periods.months, period_cols)
    ]
    monthly = money_as_double(customer_period_activity(activity))
    return recency_frequency(monthly, periods, *aggs).select(
        "user_id", *FEATURE_COLUMNS, *period_cols
    )


def unpivot_order_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the order matrix to long format, with one row per non-null amount."""
    period_cols = [
        name for name in matrix.columns if name not in ("user_id", *FEATURE_COLUMNS)
    ]
    amounts = posexplode(array(*period_cols).cast("array<double>")).alias(
        "place", "amount"
    )
    name = get(nested_literal(period_cols, "array<string>"), "place").alias(
        "month_column"
    )
    return (
        matrix.select("user_id", *FEATURE_COLUMNS, amounts)
        .filter(col("amount").isNotNull())
        .select("user_id", name, "amount", *FEATURE_COLUMNS)
    )


def cohort_retention(activity: DataFrame, periods: Periods) -> DataFrame:
    """Build the retention triangle: buyers and revenue per cohort and period since acquisition."""
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    by_cohort = (
        customer_period_activity(activity)
        .withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .agg(
            struct(count("*").alias("buyers"), F.sum("amount").alias("revenue")).alias(
                "cell"
            )
        )
        .groupBy("cohort_month")
        .agg(map_from_entries(collect_list(struct("month", "cell"))).alias("cells"))
    )
    metrics = col("cells")[col("month")]
    cohort_size = col("cells")[col("cohort_month")].buyers
    n_active = coalesce(metrics.buyers, lit(0))
    retention = (
        by_cohort.withColumn("month", explode(periods.as_array()))
        .filter(col("month") >= col("cohort_month"))
        .select(
            "cohort_month",
            "month",
            (periods.number("month") - periods.number("cohort_month")).alias("age"),
            cohort_size.alias("cohort_size"),
            n_active.alias("n_active"),
            (n_active / cohort_size).alias("retention"),
            coalesce(metrics.revenue, lit(0)).alias("revenue"),
        )
    )
    cuml_revenue = running_total("revenue", "month", by=["cohort_month"]).cast("double")
    return retention.withColumn(
        "cuml_revenue_per_customer", cuml_revenue / col("cohort_size")
    )
