"""Customer feature, fitting and scoring queries for the lifetime value model."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from growthmill.functions.bgbb import PARAMETER_NAMES, PATTERN_COLUMNS, Params
from growthmill.functions.keys import pattern_key
from growthmill.operators import customers, equity, fitting, scoring
from growthmill.operators.customers import FEATURE_COLUMNS
from growthmill.operators.frames import money_as_double
from growthmill.operators.ordering import sort_report
from growthmill.operators.periods import HOLDOUT_PERIODS, period_index
from growthmill.operators.source_value import with_source
from growthmill.plans import lifetime
from growthmill.queries.settings import FIRST_COHORT, PUBLISHED_PARAMS
from growthmill.runtime import materialize
from growthmill.sources.inputs import scan_table
from growthmill.sources.tables import Warehouse

# Per-parameter grid values at which the objective function is evaluated.
GRID_VALUES = (0.5, 1.0, 2.0, 4.0)

SEARCH_STARTS = (
    Params(1, 1, 1, 1),
    Params(0.1, 0.1, 0.1, 0.1),
    Params(10, 10, 10, 10),
    Params(0.1, 10, 0.1, 10),
    Params(10, 0.1, 10, 0.1),
)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "app_orders")


def _load_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.training_customers(_read_orders(spark, data_dir), FIRST_COHORT)


def _load_training_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.pattern_counts(_load_training_customers(spark, data_dir))


def order_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored customer-by-month matrix to its populated cells and customer features."""
    matrix = lifetime.build_order_matrix(
        Warehouse.scratch(spark), _read_orders(spark, data_dir)
    )
    return customers.unpivot_order_matrix(matrix)


def recency_frequency_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's frequency, recency and age, counting months with no sales."""
    return lifetime.summarise_customers(
        _read_orders(spark, data_dir), "calendar"
    ).select("user_id", *FEATURE_COLUMNS)


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all customers per purchase pattern, sorted by descending age, recency and frequency."""
    counts = customers.pattern_counts(
        lifetime.summarise_customers(_read_orders(spark, data_dir))
    )
    return sort_report(counts, [desc("n"), desc("tx"), desc("x")]).select(
        *PATTERN_COLUMNS, pattern_key(), "n_customers", col("position").cast("int")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer by cohort and period."""
    activity = customers.purchases(_read_orders(spark, data_dir))
    return money_as_double(customers.cohort_retention(activity, period_index(activity)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training customers with their features and holdout actuals."""
    training_customers = lifetime.build_holdout_sets(
        Warehouse.scratch(spark), _read_orders(spark, data_dir), FIRST_COHORT
    )
    return money_as_double(training_customers).select(
        "user_id", *FEATURE_COLUMNS, "expected_amount", "test_periods", "test_revenue"
    )


def pattern_likelihood(
    spark: SparkSession, data_dir: str, params: Params = PUBLISHED_PARAMS
) -> DataFrame:
    """Compute the likelihood of each training pattern."""
    return scoring.pattern_likelihood(_load_training_patterns(spark, data_dir), params)


def negative_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the objective over a grid to inspect its surface and choose starting values."""
    grid = [Params(*point) for point in product(GRID_VALUES, repeat=4)]
    return scoring.negative_log_likelihood(
        _load_training_patterns(spark, data_dir), grid
    )


def expected_transactions(
    spark: SparkSession, data_dir: str, params: Params = PUBLISHED_PARAMS
) -> DataFrame:
    """Compute each training pattern's expected active periods for horizons of one to five."""
    scored = scoring.expected_transactions(
        _load_training_patterns(spark, data_dir), params, HOLDOUT_PERIODS
    )
    return scored.select(*PATTERN_COLUMNS, "horizon", "n_customers", "ce", "ce_total")


def discounted_transactions(
    spark: SparkSession,
    data_dir: str,
    params: Params = PUBLISHED_PARAMS,
    rate: float = scoring.DISCOUNT_RATE,
) -> DataFrame:
    """Compute discounted future transactions per training customer, at actual and maximum age."""
    training_customers = materialize(
        _load_training_customers(spark, data_dir).select("user_id", *PATTERN_COLUMNS)
    )
    max_age = training_customers.agg(F.max("n")).first()[0] or 0
    return scoring.discounted_transactions(
        training_customers, params, rate, shared_n=max_age
    )


def fit_bgbb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/BB model and return its four parameters with their standard errors."""
    fit = lifetime.fit_model(
        Warehouse.scratch(spark), _load_training_customers(spark, data_dir)
    )
    return fitting.parameter_errors(fit)


def fit_bgbb_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each first-touch source that has enough customers."""
    users = scan_table(spark, data_dir, "app_users")
    customers_with_source = with_source(
        _load_training_customers(spark, data_dir), users
    )
    return lifetime.fit_segment_models(
        Warehouse.scratch(spark), customers_with_source, "source"
    ).select(
        "source",
        "n_customers",
        *PARAMETER_NAMES,
        "neg_log_likelihood",
        "converged",
        "at_bound"
    )


def fit_bgbb_multistart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model from five starting points to check that they reach the same optimum."""
    fits = materialize(
        fitting.fit_bgbb(_load_training_patterns(spark, data_dir), starts=SEARCH_STARTS)
    )
    result_columns = [
        "start_objective",
        *PARAMETER_NAMES,
        "neg_log_likelihood",
        "converged",
    ]
    return fitting.mark_best_start(fits.select("start_no", *result_columns))


def fit_value_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training customer's spend per active month from the training months."""
    orders = _read_orders(spark, data_dir)
    split = lifetime.split_orders(orders, FIRST_COHORT)
    activity = customers.purchases(orders)
    return lifetime.training_multipliers(
        activity, customers.holdout_split(activity, split), split
    )


def lifetime_value(
    spark: SparkSession,
    data_dir: str,
    first_cohort: date = FIRST_COHORT,
    holdout: int = HOLDOUT_PERIODS,
    rate: float = scoring.DISCOUNT_RATE,
    params: Params | None = None,
) -> DataFrame:
    """Return training customers with their expected transactions, revenue and residual value."""
    return lifetime.lifetime_value(
        Warehouse.scratch(spark),
        _read_orders(spark, data_dir),
        first_cohort,
        holdout,
        rate,
        params,
    )


def residual_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    params: Params = PUBLISHED_PARAMS,
    values: DataFrame | None = None,
) -> DataFrame:
    """Compute P(alive), discounted transactions and residual value for every customer."""
    orders = _read_orders(spark, data_dir)
    return lifetime.score_customers(
        Warehouse.scratch(spark), orders, params, values=values
    )


def learnt_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and multiplier, then backtest holdout revenue per training customer."""
    orders = _read_orders(spark, data_dir)
    return lifetime.learnt_value_forecast(
        Warehouse.scratch(spark), orders, FIRST_COHORT
    )


def customer_equity_rollforward(
    spark: SparkSession, data_dir: str, params: Params = PUBLISHED_PARAMS
) -> DataFrame:
    """Compute monthly customer equity and the changes due to new, repeat and inactive customers."""
    activity = customers.purchases(_read_orders(spark, data_dir))
    return equity.equity_rollforward(activity, period_index(activity), params)
