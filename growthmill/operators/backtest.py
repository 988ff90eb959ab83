"""Backtests of the lifetime value model against training customers' holdout activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    element_at,
    first,
    get,
    lit,
)

from growthmill.functions.bgbb import PARAMETER_NAMES, Model, Params
from growthmill.functions.series import period_increments, running_total
from growthmill.operators.customers import (
    customer_period_activity,
    holdout_split,
    pattern_counts,
)
from growthmill.operators.fitting import fit_bgbb
from growthmill.operators.frames import money_as_double, union_all
from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.ordering import number_rows
from growthmill.operators.periods import HOLDOUT_PERIODS, Split
from growthmill.operators.scoring import expected_transactions, residual_lifetime_value
from growthmill.runtime import materialize


def holdout_activity(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers and sum their active test periods, revenue and multipliers per pattern."""
    return pattern_counts(
        customers,
        F.sum("test_periods").alias("actual"),
        F.sum("test_revenue").alias("actual_revenue"),
        F.sum("expected_amount").alias("total_multiplier"),
        by=by,
    )


def validate_patterns(
    patterns: DataFrame, params: Params, horizon: int = HOLDOUT_PERIODS
) -> DataFrame:
    """Add expected active test periods per customer (``ce``) and per pattern (``predicted``)."""
    scored = patterns.withColumn(
        "ce", Model(params).expected_transactions(lit(horizon))
    )
    return scored.withColumn("predicted", col("ce") * col("n_customers"))


def calibration(
    customers: DataFrame, params: Params, feature: str, horizon: int = HOLDOUT_PERIODS
) -> DataFrame:
    """Compare actual and predicted test transactions by cohort and ``feature``.

    ``feature`` is either frequency (``x``) or recency (``tx``).
    """
    patterns = validate_patterns(
        holdout_activity(customers, ["cohort_month"]), params, horizon
    )
    totals = patterns.groupBy("cohort_month", feature).agg(
        *(F.sum(name).alias(name) for name in ("n_customers", "actual", "predicted"))
    )
    per_customer_cols = {
        f"{name}_per_customer": col(name) / col("n_customers")
        for name in ("actual", "predicted")
    }
    return totals.withColumns(per_customer_cols)


def revenue_forecast(
    customers: DataFrame, params: Params, horizon: int = HOLDOUT_PERIODS
) -> DataFrame:
    """Return predicted and actual test revenue per customer, with residual (actual - predicted)."""
    actual = col("test_revenue")
    return residual_lifetime_value(customers, params, horizon=horizon).select(
        "user_id",
        "ce_nstar",
        "rev_nstar_pred",
        actual.alias("rev_nstar_actual"),
        (actual - col("rev_nstar_pred")).alias("residual"),
    )


def with_total_row(forecast: DataFrame) -> DataFrame:
    """Add a row without a user that holds the sums of all other columns."""
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in forecast.columns
        if name != "user_id"
    ]
    return union_all([forecast, forecast.agg(*sums)])


def holdout_revenue(
    activity: DataFrame, customers: DataFrame, split: Split
) -> DataFrame:
    """Sum training customers' revenue per test month, omitting months with no purchases."""
    return (
        customer_period_activity(activity.filter(split.test.covers("month")))
        .join(customers, "user_id", "left_semi")
        .groupBy("month")
        .agg(F.sum("amount").alias("rev_actual"))
    )


def monthly_revenue_forecast(
    activity: DataFrame,
    split: Split,
    params: Params,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return predicted and actual revenue per test period, with cumulative totals.

    Pass the split's training customers as ``customers`` to use multipliers other than their means.
    """
    customers = materialize(
        holdout_split(activity, split) if customers is None else customers
    )
    series = (
        expected_transactions(
            holdout_activity(customers), params, max(len(split.test), 1)
        )
        .groupBy("horizon")
        .agg(F.sum(col("ce") * col("total_multiplier")).alias("rev_pred_cuml"))
        .withColumn("month", element_at(split.test.as_array(), col("horizon")))
        .join(holdout_revenue(activity, customers, split), "month", "left")
        .fillna({"rev_actual": 0})
    )
    # Unpartitioned windows are safe here: there is only one row per test period.
    comparison = series.select(
        "horizon",
        "month",
        period_increments("rev_pred_cuml", "horizon").alias("rev_pred"),
        "rev_pred_cuml",
        "rev_actual",
        running_total("rev_actual", "horizon").alias("rev_actual_cuml"),
    )
    return comparison.withColumn("gap", col("rev_pred_cuml") - col("rev_actual_cuml"))


def value_decile_lift(forecast: DataFrame) -> DataFrame:
    """Compute actual revenue and lift by exact decile of predicted revenue (1 is the highest)."""
    ranked = number_rows(forecast, [desc("rev_nstar_pred"), "user_id"])
    n_rows, total = ranked.agg(
        count("*"), F.sum("rev_nstar_actual").cast("double")
    ).first()
    decile = call_function("div", 10 * (col("position") - 1), lit(n_rows)) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("n_customers"),
        F.sum("rev_nstar_pred").alias("predicted_revenue"),
        F.sum("rev_nstar_actual").alias("actual_revenue"),
    )
    total_revenue = lit(total or None).cast("double")
    # An unpartitioned window is safe here: there are at most ten rows.
    return deciles.withColumns(
        {
            "lift": col("actual_revenue") / total_revenue * n_rows / col("n_customers"),
            "cuml_actual_share": running_total("actual_revenue", "decile")
            / total_revenue,
        }
    )


def rolling_backtest(activity: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Fit the model on each split's training periods and aggregate its test period errors."""
    patterns = materialize(
        union_all(
            holdout_activity(holdout_split(activity, split)).withColumns(
                {
                    "fold": lit(fold),
                    "first_test_month": get(split.test.as_array(), 0),
                    "horizon": lit(len(split.test)),
                }
            )
            for fold, split in enumerate(splits, start=1)
        )
    )
    fit_cols = [*PARAMETER_NAMES, "neg_log_likelihood"]
    fits = measured(fit_bgbb(patterns, by=["fold"]).select("fold", *fit_cols))
    totals = (
        lookup_join(patterns, fits, on="fold")
        .withColumn("ce", Model().expected_transactions(col("horizon")))
        .groupBy("fold", "first_test_month")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            *(first(name).alias(name) for name in fit_cols),
            F.sum("actual").alias("actual_transactions"),
            F.sum(col("ce") * col("n_customers")).alias("predicted_transactions"),
            F.sum("actual_revenue").alias("actual_revenue"),
            F.sum(col("ce") * col("total_multiplier")).alias("predicted_revenue"),
        )
    )
    return money_as_double(totals).withColumn(
        "residual", col("actual_revenue") - col("predicted_revenue")
    )
