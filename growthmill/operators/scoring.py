"""BG/BB model scoring. Scores are computed once per pattern and joined back to customers."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, explode, lit, sequence

from growthmill.functions.bgbb import PARAMETER_NAMES, PATTERN_COLUMNS, Model, Params
from growthmill.operators.frames import cross_join_constants
from growthmill.operators.joins import lookup_join, measured
from growthmill.runtime import create_literal_df, materialize

DISCOUNT_RATE = 0.1
PARAMETER_SCHEMA = ", ".join(f"{name} double" for name in PARAMETER_NAMES)
SCORE_COLUMNS = [
    "user_id",
    "cohort_month",
    *PATTERN_COLUMNS,
    "expected_amount",
    "p_alive",
    "dert",
    "residual_value",
]


def pattern_likelihood(patterns: DataFrame, params: Params) -> DataFrame:
    """Add the likelihood and log-likelihood of a single customer's history for each pattern."""
    scored = patterns.withColumn("log_likelihood", Model(params).log_likelihood())
    return scored.select(
        *patterns.columns, exp("log_likelihood").alias("likelihood"), "log_likelihood"
    )


def negative_log_likelihood(
    patterns: DataFrame, param_grid: Sequence[Params]
) -> DataFrame:
    """Compute the negative log-likelihood for each parameter set, or 0 if there are no customers."""
    spark = patterns.sparkSession
    param_rows = [asdict(params) for params in dict.fromkeys(param_grid)]
    repartitioned = patterns.repartition(spark.sparkContext.defaultParallelism)
    terms = cross_join_constants(
        repartitioned, param_rows, PARAMETER_SCHEMA
    ).withColumn("term", -col("n_customers") * Model().log_likelihood())
    return (
        terms.unionByName(
            create_literal_df(spark, param_rows, PARAMETER_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy(*PARAMETER_NAMES)
        .agg(
            coalesce(F.sum("n_customers"), lit(0)).alias("n_customers"),
            coalesce(F.sum("term"), lit(0.0)).alias("neg_log_likelihood"),
        )
    )


def expected_transactions(
    patterns: DataFrame, params: Params, max_horizon: int
) -> DataFrame:
    """Forecast active periods by pattern and ``horizon`` (from 1), per customer and in total."""
    if max_horizon < 1:
        raise ValueError(f"at least one horizon is needed, not {max_horizon}")
    return (
        patterns.withColumn("horizon", explode(sequence(lit(1), lit(max_horizon))))
        .withColumn("ce", Model(params).expected_transactions(col("horizon")))
        .withColumn("ce_total", col("ce") * col("n_customers"))
    )


def attach_scores(customers: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Add score columns to customers, evaluating each expression once per distinct pattern."""
    materialized = materialize(customers)
    pattern_scores = (
        materialized.select(*PATTERN_COLUMNS).distinct().withColumns(dict(scores))
    )
    return lookup_join(
        materialized, measured(pattern_scores), on=PATTERN_COLUMNS
    ).select(*customers.columns, *scores)


def discounted_transactions(
    customers: DataFrame,
    params: Params,
    discount_rate: float = DISCOUNT_RATE,
    shared_n: int | None = None,
) -> DataFrame:
    """Add ``dert``, the present value of each customer's expected future transactions.

    If ``shared_n`` is set, also add ``dert_shared_n``, which applies the survival curve for that age
    to every customer. It overestimates recent cohorts, and exists to reconcile older reports.
    """
    model = Model(params)
    scores = {"dert": model.discounted_transactions(discount_rate)}
    if shared_n is not None:
        scores["dert_shared_n"] = model.discounted_transactions(
            discount_rate, age=lit(shared_n)
        )
    return attach_scores(customers, scores)


def with_value_multiplier(customers: DataFrame, values: DataFrame | None) -> DataFrame:
    """Override ``expected_amount`` with the non-null amounts in ``values`` (one row per user)."""
    if values is None:
        return customers
    overrides = values.select(
        "user_id", col("expected_amount").cast("double").alias("_given")
    )
    return (
        customers.join(overrides, "user_id", "left")
        .withColumn("expected_amount", coalesce("_given", "expected_amount"))
        .drop("_given")
    )


def residual_lifetime_value(
    customers: DataFrame,
    params: Params,
    discount_rate: float = DISCOUNT_RATE,
    values: DataFrame | None = None,
    horizon: int | None = None,
) -> DataFrame:
    """Add ``p_alive``, ``dert`` and ``residual_value``, plus a forecast if ``horizon`` is set."""
    model = Model(params)
    scores = {
        "p_alive": model.p_alive(),
        "dert": model.discounted_transactions(discount_rate),
    }
    value_columns = {"residual_value": col("dert") * col("expected_amount")}
    if horizon is not None:
        scores["ce_nstar"] = model.expected_transactions(lit(horizon))
        value_columns["rev_nstar_pred"] = col("ce_nstar") * col("expected_amount")
    return attach_scores(with_value_multiplier(customers, values), scores).withColumns(
        value_columns
    )
