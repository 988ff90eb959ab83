"""Customer value by first-touch source. Customers without a source are grouped under null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    col,
    count,
    desc,
    try_divide,
)

from growthmill.functions.bgbb import Params
from growthmill.functions.series import named_quantiles, period_increments
from growthmill.operators.customers import pattern_counts
from growthmill.operators.frames import money_as_double
from growthmill.operators.mart import source_labels
from growthmill.operators.ordering import top_n_per_group
from growthmill.operators.orders import user_sources
from growthmill.operators.periods import HOLDOUT_PERIODS, Periods
from growthmill.operators.scoring import expected_transactions


def with_source(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Add each customer's ``source``. Both sides have one row per user, so the join has no skew."""
    return customers.join(user_sources(users), "user_id", "left")


def value_to_cost_by_source(
    scored: DataFrame, spend: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compare realised plus residual customer value with ad spend for each reported source."""
    source_value = scored.groupBy("source").agg(
        count("*").alias("n_customers"),
        F.sum("revenue").alias("realised_value"),
        F.sum("residual_value").alias("residual_value"),
    )
    source_spend = spend.groupBy("source").agg(F.sum("spend").alias("spend"))
    sources = source_labels(mapping).join(source_value, "source", "left").fillna(0)
    total_value = col("realised_value") + col("residual_value")
    return money_as_double(sources.join(source_spend, "source", "left")).withColumns(
        {
            "cac": try_divide("spend", "n_customers"),
            "value_per_customer": try_divide(total_value, "n_customers"),
            "value_to_cost": try_divide(total_value, "spend"),
        }
    )


def revenue_outlook_by_source(
    customers: DataFrame,
    periods: Periods,
    params: Params,
    max_horizon: int = HOLDOUT_PERIODS,
) -> DataFrame:
    """Forecast monthly buyers and revenue from existing customers for each source."""
    patterns = pattern_counts(
        customers, F.sum("expected_amount").alias("amount"), by=["source"]
    )
    cumulative = (
        expected_transactions(patterns, params, max_horizon)
        .groupBy("source", "horizon")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("ce_total").alias("buyers"),
            F.sum(col("ce") * col("amount")).alias("revenue"),
        )
    )
    return cumulative.select(
        "source",
        "horizon",
        add_months(array_max(periods.as_array()), "horizon").alias("month"),
        "n_customers",
        period_increments("buyers", "horizon", by=["source"]).alias("expected_buyers"),
        period_increments("revenue", "horizon", by=["source"]).alias(
            "expected_revenue"
        ),
    )


def top_customers_by_source(scored: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` customers by residual value for each source."""
    top_customers = top_n_per_group(
        scored, ["source"], [desc("residual_value"), "user_id"], limit
    )
    return top_customers.select(
        "source", "position", "user_id", "p_alive", "dert", "residual_value"
    )


def approx_value_quantiles(scored: DataFrame) -> DataFrame:
    """Compute the mean and approximate quantiles of residual value for each source."""
    quantiles = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    return scored.groupBy("source").agg(
        count("*").alias("n_customers"),
        avg("residual_value").alias("mean_value"),
        *named_quantiles(col("residual_value"), quantiles),
    )
