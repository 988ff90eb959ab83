"""Series aggregations. Window functions expect one row per month or period in each partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, percentile_approx


def running_total(value_col: str, order_col: str, by: Sequence[str] = ()) -> Column:
    """Return the cumulative sum up to and including each period."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window)


def period_increments(total_col: str, order_col: str, by: Sequence[str] = ()) -> Column:
    """Return the per-period change in a cumulative column (the inverse of ``running_total``)."""
    return col(total_col) - lag(total_col, 1, 0).over(
        Window.partitionBy(*by).orderBy(order_col)
    )


def named_quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Return approximate quantile aggregates (0.01% rank error) from one mergeable sketch."""
    quantiles = percentile_approx(value, list(probabilities.values()), accuracy=10_000)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
