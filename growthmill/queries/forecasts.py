"""Lifetime value model backtests and forecasts by first-touch source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthmill.functions.bgbb import PATTERN_COLUMNS
from growthmill.functions.keys import pattern_key
from growthmill.operators import backtest, source_value
from growthmill.operators.customers import (
    holdout_split,
    purchases,
    recency_frequency,
    select_cohort,
)
from growthmill.operators.frames import money_as_double
from growthmill.operators.periods import HOLDOUT_PERIODS, period_index, split_periods
from growthmill.operators.scoring import residual_lifetime_value
from growthmill.operators.spend import label_spend
from growthmill.plans.lifetime import (
    summarise_customers,
    split_orders,
    training_customers,
)
from growthmill.queries.settings import (
    FIRST_COHORT,
    PUBLISHED_PARAMS,
    VALIDATION_COHORT,
)
from growthmill.sources.inputs import scan_table, scan_tables


def _training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_customers(scan_table(spark, data_dir, "app_orders"), FIRST_COHORT)


def _scored_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, users = scan_tables(spark, data_dir, "app_orders", "app_users")
    customers_with_source = source_value.with_source(summarise_customers(orders), users)
    return residual_lifetime_value(customers_with_source, PUBLISHED_PARAMS)


def cohort_holdout_validation(
    spark: SparkSession, data_dir: str, cohort: date = VALIDATION_COHORT
) -> DataFrame:
    """Compare predicted and actual holdout transactions for each purchase pattern in a cohort."""
    orders = scan_table(spark, data_dir, "app_orders")
    split = split_orders(orders, FIRST_COHORT)
    patterns = backtest.holdout_activity(holdout_split(purchases(orders), split))
    cohort_patterns = select_cohort(patterns, split.training, lit(cohort))
    return backtest.validate_patterns(cohort_patterns, PUBLISHED_PARAMS).select(
        *PATTERN_COLUMNS, pattern_key(), "n_customers", "ce", "predicted", "actual"
    )


def calibration_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual holdout transactions by cohort and number of repeat months."""
    return backtest.calibration(
        _training_customers(spark, data_dir), PUBLISHED_PARAMS, "x"
    )


def calibration_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual holdout transactions by cohort and last purchase period."""
    return backtest.calibration(
        _training_customers(spark, data_dir), PUBLISHED_PARAMS, "tx"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual holdout revenue per customer, plus a total row (null user_id)."""
    forecast = backtest.revenue_forecast(
        _training_customers(spark, data_dir), PUBLISHED_PARAMS
    )
    return money_as_double(backtest.with_total_row(forecast))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual revenue per holdout month, with running totals."""
    orders = scan_table(spark, data_dir, "app_orders")
    split = split_orders(orders, FIRST_COHORT)
    forecast = backtest.monthly_revenue_forecast(
        purchases(orders), split, PUBLISHED_PARAMS
    )
    return money_as_double(forecast)


def value_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual holdout revenue by decile of predicted revenue."""
    forecast = backtest.revenue_forecast(
        _training_customers(spark, data_dir), PUBLISHED_PARAMS
    )
    return money_as_double(backtest.value_decile_lift(forecast))


def rolling_backtest(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Refit and evaluate the model on rolling holdout windows, starting with the latest."""
    activity = purchases(scan_table(spark, data_dir, "app_orders"))
    periods = period_index(activity)
    splits = [
        split_periods(periods, FIRST_COHORT, dropped=1 + fold * HOLDOUT_PERIODS)
        for fold in range(folds)
    ]
    return backtest.rolling_backtest(activity, splits)


def value_to_cost_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's realised and predicted customer value with its total ad spend."""
    spend, mapping = scan_tables(spark, data_dir, "ad_spend", "source_mapping")
    return source_value.value_to_cost_by_source(
        _scored_by_source(spark, data_dir), label_spend(spend, mapping), mapping
    )


def revenue_outlook_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five months of buyers and revenue from existing customers, per source."""
    orders, users = scan_tables(spark, data_dir, "app_orders", "app_users")
    activity = purchases(orders)
    periods = period_index(activity)
    customers_with_source = source_value.with_source(
        recency_frequency(activity, periods), users
    )
    return source_value.revenue_outlook_by_source(
        customers_with_source, periods, PUBLISHED_PARAMS
    )


def top_customers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by residual value for each source."""
    return source_value.top_customers_by_source(_scored_by_source(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual value quantiles per source, as thresholds for value segments."""
    return source_value.approx_value_quantiles(_scored_by_source(spark, data_dir))
