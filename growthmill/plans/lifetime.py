"""Jobs that publish the lifetime value tables: features, parameters and scored customers."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from growthmill.functions.bgbb import (
    PARAMETER_NAMES,
    PATTERN_COLUMNS,
    Params,
    require_positive_rate,
)
from growthmill.operators.backtest import monthly_revenue_forecast
from growthmill.operators.customers import (
    FEATURE_COLUMNS,
    attach_customer_features,
    customer_period_activity,
    holdout_split,
    order_matrix,
    pattern_counts,
    purchases,
    recency_frequency,
)
from growthmill.operators.fitting import INITIAL_PARAMS, fit_bgbb
from growthmill.operators.frames import money_as_double
from growthmill.operators.multiplier import CLIPPED_SHARE, fit_value_multiplier
from growthmill.operators.periods import (
    HOLDOUT_PERIODS,
    Axis,
    Split,
    period_index,
    split_periods,
)
from growthmill.operators.scoring import (
    DISCOUNT_RATE,
    PARAMETER_SCHEMA,
    SCORE_COLUMNS,
    residual_lifetime_value,
)
from growthmill.runtime import create_literal_df, materialize
from growthmill.sources.tables import Warehouse

PARAMETER_TABLE = "bgbb_parameters"
SCORE_TABLE = "customer_scores"
FORECAST_TABLE = "lifetime_value"
MULTIPLIER_TABLE = "value_multipliers"
LEARNED_FORECAST_TABLE = "learnt_value_forecast"
MONTHLY_FORECAST_TABLE = "monthly_revenue_forecast"


def summarise_customers(
    orders: DataFrame,
    axis: Axis = "observed",
    details: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute recency and frequency features over all periods for each customer with a purchase.

    Additional per-customer ``aggregates`` may reference the order columns listed in ``details``.
    """
    activity = purchases(orders, *details)
    return recency_frequency(activity, period_index(activity, axis), *aggregates)


def split_orders(
    orders: DataFrame, first_cohort: date, holdout_periods: int = HOLDOUT_PERIODS
) -> Split:
    """Split the order history into training and test periods."""
    return split_periods(period_index(purchases(orders)), first_cohort, holdout_periods)


def training_customers(
    orders: DataFrame, first_cohort: date, holdout_periods: int = HOLDOUT_PERIODS
) -> DataFrame:
    """Return the training customers with their features and test-period actuals."""
    return holdout_split(
        purchases(orders), split_orders(orders, first_cohort, holdout_periods)
    )


def build_order_matrix(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Overwrite the customer-by-month matrix and its pattern counts, and return the matrix."""
    activity = purchases(orders)
    matrix = warehouse.table("order_matrix").replace(
        order_matrix(activity, period_index(activity))
    )
    warehouse.table("pattern_counts").replace(pattern_counts(matrix))
    return matrix


def build_holdout_sets(
    warehouse: Warehouse,
    orders: DataFrame,
    first_cohort: date,
    holdout_periods: int = HOLDOUT_PERIODS,
) -> DataFrame:
    """Overwrite the training and test sets and the training patterns; return the customers."""
    split = split_orders(orders, first_cohort, holdout_periods)
    activity = purchases(orders)
    customers = warehouse.table("training_customers").replace(
        holdout_split(activity, split)
    )
    for table_name, periods in (
        ("training_set", split.training),
        ("test_set", split.test),
    ):
        monthly_activity = customer_period_activity(
            activity.filter(periods.covers("month"))
        )
        warehouse.table(table_name).replace(
            attach_customer_features(monthly_activity, customers)
        )
    warehouse.table("training_patterns").replace(pattern_counts(customers))
    return customers


def fit_model(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Fit the BG/BB model and overwrite the parameter table. Empty input yields an empty table."""
    return warehouse.table(PARAMETER_TABLE).replace(fit_bgbb(pattern_counts(customers)))


def fit_segment_models(
    warehouse: Warehouse,
    customers: DataFrame,
    segment_col: str,
    min_customers: int = 100,
) -> DataFrame:
    """Fit one model per value of ``segment_col`` and overwrite the per-segment parameter table."""
    patterns = pattern_counts(customers, by=[segment_col])
    segment_params = fit_bgbb(patterns, by=[segment_col], min_customers=min_customers)
    return warehouse.table(f"{PARAMETER_TABLE}_by_{segment_col}").replace(
        segment_params
    )


def read_params(warehouse: Warehouse) -> Params | None:
    """Return the most recently fitted or used parameters, or None if none are stored."""
    row = (
        warehouse.table(PARAMETER_TABLE)
        .read(PARAMETER_SCHEMA)
        .select(*PARAMETER_NAMES)
        .first()
    )
    return row and Params(*row)


def score_customers(
    warehouse: Warehouse,
    orders: DataFrame,
    params: Params,
    discount_rate: float = DISCOUNT_RATE,
    values: DataFrame | None = None,
) -> DataFrame:
    """Score every customer on their full purchase history and overwrite the score table.

    ``values`` may supply a per-user ``expected_amount`` that overrides the mean per active month.
    """
    scored = residual_lifetime_value(
        summarise_customers(orders), params, discount_rate, values
    )
    return warehouse.table(SCORE_TABLE).replace(scored.select(SCORE_COLUMNS))


def _parameter_columns(params: Params) -> list[Column]:
    return [lit(float(value)).alias(name) for name, value in asdict(params).items()]


def lifetime_value(
    warehouse: Warehouse,
    orders: DataFrame,
    first_cohort: date,
    holdout_periods: int = HOLDOUT_PERIODS,
    discount_rate: float = DISCOUNT_RATE,
    params: Params | None = None,
    values: DataFrame | None = None,
) -> DataFrame:
    """Score the training customers from their orders, fitting the model unless ``params`` is set.

    The parameters used are stored and also included as columns on every row.
    """
    require_positive_rate(discount_rate)
    customers = training_customers(orders, first_cohort, holdout_periods)
    if params is None:
        customers = materialize(customers)
        fit_model(warehouse, customers)
        # With no customers nothing is fitted, and any parameters produce the same empty table.
        params = read_params(warehouse) or INITIAL_PARAMS
    else:
        params_df = create_literal_df(
            warehouse.spark, [asdict(params)], PARAMETER_SCHEMA
        )
        warehouse.table(PARAMETER_TABLE).replace(params_df)
    scored = residual_lifetime_value(
        customers, params, discount_rate, values, horizon=holdout_periods
    ).select(
        "user_id",
        *FEATURE_COLUMNS,
        "dert",
        "ce_nstar",
        "expected_amount",
        "rev_nstar_pred",
        "residual_value",
        *_parameter_columns(params),
    )
    return warehouse.table(FORECAST_TABLE).replace(scored)


def training_multipliers(
    activity: DataFrame,
    customers: DataFrame,
    split: Split,
    clipped_share: float = CLIPPED_SHARE,
) -> DataFrame:
    """Fit value multipliers on the training customers' activity in the training months."""
    monthly_activity = customer_period_activity(
        activity.filter(split.training.covers("month"))
    )
    training_activity = materialize(
        monthly_activity.join(customers, "user_id", "left_semi")
    )
    return fit_value_multiplier(training_activity, clipped_share)


def learnt_value_forecast(
    warehouse: Warehouse,
    orders: DataFrame,
    first_cohort: date,
    holdout_periods: int = HOLDOUT_PERIODS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Fit the purchase model and the value multipliers, and backtest their forecast.

    Both are stored, and the training customers are scored from the stored values. Revenue is
    forecast with the fitted multiplier and, as a baseline, with each customer's unadjusted mean.
    The forecast per test month is written to a separate table.
    """
    require_positive_rate(discount_rate)
    split = split_orders(orders, first_cohort, holdout_periods)
    activity = purchases(orders)
    customers = materialize(holdout_split(activity, split))
    fit_model(warehouse, customers)
    params = read_params(warehouse) or INITIAL_PARAMS
    fitted_multipliers = training_multipliers(activity, customers, split)
    multipliers = warehouse.table(MULTIPLIER_TABLE).replace(fitted_multipliers)
    amounts = multipliers.select("user_id", "mean_amount", "expected_amount")
    features = materialize(customers.drop("expected_amount").join(amounts, "user_id"))
    monthly_forecast = monthly_revenue_forecast(activity, split, params, features)
    warehouse.table(MONTHLY_FORECAST_TABLE).replace(money_as_double(monthly_forecast))
    actual_revenue = col("test_revenue").cast("double")
    scored = residual_lifetime_value(
        features, params, discount_rate, horizon=holdout_periods
    ).select(
        "user_id",
        *PATTERN_COLUMNS,
        "ce_nstar",
        "dert",
        "mean_amount",
        "expected_amount",
        "rev_nstar_pred",
        (col("ce_nstar") * col("mean_amount")).alias("rev_nstar_plain"),
        actual_revenue.alias("rev_nstar_actual"),
        (actual_revenue - col("rev_nstar_pred")).alias("residual"),
        "residual_value",
        *_parameter_columns(params),
    )
    return warehouse.table(LEARNED_FORECAST_TABLE).replace(scored)
