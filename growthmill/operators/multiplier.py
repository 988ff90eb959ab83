"""Credibility-weighted estimates of each customer's transaction value.

Most customers have few active months, so their sample means are noisy. The credibility model of
Buehlmann and Straub (1970) shrinks each mean towards the global mean, with stronger shrinkage for
fewer observed months. Unlike a gamma-gamma model, it accepts months with zero or negative totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    var_pop,
)

# Fraction of monthly amounts winsorized in each tail when estimating the prior, so that outliers
# such as a trade account or a mistyped total do not distort the shrinkage for all customers.
CLIPPED_SHARE = 0.01


def _estimate_prior(
    monthly_activity: DataFrame, clipped_share: float
) -> tuple[float, float]:
    """Return the prior mean amount and its weight as an equivalent number of observed months."""
    bounds = monthly_activity.agg(
        percentile_approx("amount", [clipped_share, 1 - clipped_share])
    ).first()
    if bounds[0] is None:
        return 0.0, 0.0
    lower, upper = map(lit, bounds[0])
    clipped = least(greatest("amount", lower), upper).cast("double")
    months = col("months").cast("double")
    mean = col("mean")
    sums = (
        monthly_activity.groupBy("user_id")
        .agg(
            count("*").alias("months"),
            avg(clipped).alias("mean"),
            var_pop(clipped).alias("variance"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum(months).alias("months"),
            F.sum(months * months).alias("squared_months"),
            F.sum(months * mean).alias("amount"),
            F.sum(months * mean * mean).alias("squared_means"),
            F.sum(months * col("variance")).alias("within"),
        )
        .first()
    )
    global_mean = sums.amount / sums.months
    if sums.customers < 2 or sums.months == sums.customers:
        return global_mean, 0.0
    within_var = sums.within / (sums.months - sums.customers)
    between_sum_sq = (
        sums.squared_means
        - sums.months * global_mean**2
        - (sums.customers - 1) * within_var
    )
    between_var = between_sum_sq / (sums.months - sums.squared_months / sums.months)
    return global_mean, within_var / between_var if between_var > 0 else float("inf")


def fit_value_multiplier(
    monthly_activity: DataFrame, clipped_share: float = CLIPPED_SHARE
) -> DataFrame:
    """Estimate each customer's ``expected_amount`` per active month from stored monthly activity.

    ``credibility`` is the weight on the customer's ``mean_amount``; ``prior_amount`` gets the rest.
    Falls back to sample means if there is too little data to estimate the variance components.
    """
    if not 0 <= clipped_share < 0.5:
        raise ValueError(
            f"the clipped share must be from 0 to below a half, not {clipped_share}"
        )
    prior_mean, prior_months = _estimate_prior(monthly_activity, clipped_share)
    credibility = col("n_months") / (col("n_months") + prior_months)
    return (
        monthly_activity.groupBy("user_id")
        .agg(
            count("*").cast("int").alias("n_months"),
            avg(col("amount").cast("double")).alias("mean_amount"),
        )
        .withColumns(
            {
                "prior_amount": lit(prior_mean),
                "credibility": credibility,
                "expected_amount": credibility * col("mean_amount")
                + (1 - credibility) * prior_mean,
            }
        )
    )
