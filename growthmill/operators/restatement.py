"""Report restatements of published marketing metrics caused by late-arriving orders and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, zeroifnull

from growthmill.functions.times import month_start
from growthmill.operators.frames import money_as_double
from growthmill.operators.mart import (
    GRAIN_COLUMNS,
    ORDER_AMOUNTS,
    ORDER_COUNTS,
    densify_metrics,
)
from growthmill.operators.spend import label_sources
from growthmill.operators.touches import TIME_COLUMN


def published_figures(
    mart: DataFrame, touches: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Add ``n_touches`` to the mart: the touch count per month and mapped UTM source."""
    counts = touches.groupBy(
        month_start(TIME_COLUMN).alias("month"), "utm_source"
    ).count()
    labelled = label_sources(counts, mapping, "utm_source")
    totals = labelled.groupBy(GRAIN_COLUMNS).agg(F.sum("count").alias("n_touches"))
    return densify_metrics(mart, totals).fillna({"n_touches": 0})


def restatement_report(at_close: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return each row of the refreshed ``published_figures`` with its deltas since period close.

    Amounts are compared in whole cents. Rows missing at close are compared against zero.
    """

    def compute_delta(name: str, dtype: str) -> Column:
        return col(name).cast(dtype) - zeroifnull(col("close")[name].cast(dtype))

    metric_types = dict.fromkeys(["n_touches", *ORDER_COUNTS], "bigint")
    metric_types |= dict.fromkeys(ORDER_AMOUNTS, "decimal(28,2)")
    deltas = {
        f"{name}_change": compute_delta(name, dtype)
        for name, dtype in metric_types.items()
    }
    baseline = at_close.select(
        *GRAIN_COLUMNS, struct("cac", *metric_types).alias("close")
    )
    report = refreshed.join(baseline, GRAIN_COLUMNS, "left").select(
        *GRAIN_COLUMNS,
        "spend",
        "n_new_orders",
        "cac",
        col("close.cac").alias("cac_at_close"),
        "n_touches",
        *(delta.alias(name) for name, delta in deltas.items()),
        greatest(*(delta != 0 for delta in deltas.values())).alias("is_restated"),
    )
    return money_as_double(report)
