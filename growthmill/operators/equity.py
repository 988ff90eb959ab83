"""Customer equity: the residual value of the whole customer base per period.

A customer's value is their pattern's score times their mean amount, and only the pattern's age
changes between purchases. Customers are therefore pre-aggregated by inter-purchase interval, and
only those aggregates are exploded by period and scored. Their count depends only on the periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lag,
    lead,
    row_number,
    sequence,
    when,
)

from growthmill.functions.bgbb import Model, Params
from growthmill.operators.customers import customer_period_activity
from growthmill.operators.periods import Periods
from growthmill.operators.scoring import DISCOUNT_RATE, attach_scores


def _patterns_by_period(activity: DataFrame, periods: Periods) -> DataFrame:
    """Count customers and sum their multipliers by period, pattern and ``buys_next``."""
    period = col("period")
    first_period = col("first")
    last_period = col("last")
    user_window = Window.partitionBy("user_id").orderBy("last")
    n_active = row_number().over(user_window)
    intervals = (
        customer_period_activity(activity)
        .withColumn("last", periods.number("month"))
        .select(
            F.min("last").over(user_window).alias("first"),
            "last",
            lead("last", 1, len(periods)).over(user_window).alias("next"),
            (n_active - 1).alias("x"),
            (F.sum("amount").over(user_window).cast("double") / n_active).alias(
                "multiplier"
            ),
        )
        .groupBy("first", "last", "next", "x")
        .agg(count("*").alias("customers"), F.sum("multiplier").alias("multiplier"))
    )
    return (
        intervals.withColumn("period", explode(sequence(last_period, col("next") - 1)))
        .groupBy(
            "period",
            "x",
            (last_period - first_period).alias("tx"),
            (period - first_period).alias("n"),
            (period + 1 == col("next")).alias("buys_next"),
        )
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("multiplier").alias("multiplier"),
        )
    )


def equity_rollforward(
    activity: DataFrame, periods: Periods, params: Params, rate: float = DISCOUNT_RATE
) -> DataFrame:
    """Compute customer equity as of each period, using only purchases up to that period.

    The change from ``opening_value`` to ``closing_value`` is broken down into the value of new
    customers and the changes in value of repeat and idle customers.
    """
    model = Model(params)
    scores = {"p_alive": model.p_alive(), "dert": model.discounted_transactions(rate)}
    customers = col("customers")
    value = col("dert") * col("multiplier")
    is_new = col("n") == 0
    is_idle = col("tx") < col("n")
    is_repeat = ~is_new & ~is_idle

    def sum_if(measure: Column, condition: Column) -> Column:
        return F.sum(when(condition, measure).otherwise(0))

    def lag_one_period(aggregate: Column) -> Column:
        # An unpartitioned window is safe here: there is only one row per period.
        return lag(aggregate, 1, 0.0).over(Window.orderBy("period"))

    repeat_change = sum_if(value, is_repeat) - lag_one_period(
        sum_if(value, col("buys_next"))
    )
    idle_change = sum_if(value, is_idle) - lag_one_period(
        sum_if(value, ~col("buys_next"))
    )
    return (
        attach_scores(_patterns_by_period(activity, periods), scores)
        .groupBy("period")
        .agg(
            get(periods.as_array(), "period").alias("month"),
            F.sum(customers).alias("n_customers"),
            sum_if(customers, is_new).alias("n_new"),
            sum_if(customers, is_repeat).alias("n_repeat"),
            F.sum(customers * col("p_alive")).alias("expected_alive"),
            lag_one_period(F.sum(value)).alias("opening_value"),
            sum_if(value, is_new).alias("new_value"),
            repeat_change.alias("repeat_change"),
            idle_change.alias("idle_change"),
            F.sum(value).alias("closing_value"),
        )
        .drop("period")
    )
