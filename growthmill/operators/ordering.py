"""Operations on ordered rows that stay parallel when group sizes are skewed.

A window function sends each group to a single task. These operators instead range-partition on the
full sort key, group columns first, so a large group spans many similarly sized partitions. Each
partition needs only one value from the preceding ones, computed from one summary row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from growthmill.runtime import materialize

Order = Sequence[Column | str]

TRAILING_BLOCK_ROWS = 10_000

_RANGE, _CARRY = "_range", "_carry"


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding ``_range`` (partition ID) and ``_row`` (0-based offset).

    Range bounds are sampled, so the result is materialized to give all readers the same partitions.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        partitioned.withColumns({_RANGE: spark_partition_id(), "_row": row_index})
    )


def _add_prefix_aggregate(
    partitioned: DataFrame, partition_agg: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """Add ``_carry``: the aggregates of preceding partitions combined in order, null for the first.

    There is one aggregate row per shuffle partition, which bounds the window and broadcast sizes.
    """
    window = Window.partitionBy(col(_RANGE) >= 0).orderBy(_RANGE)
    prefix_agg = combine(_CARRY).over(window.rowsBetween(Window.unboundedPreceding, -1))
    prefixes = (
        partitioned.groupBy(_RANGE)
        .agg(partition_agg.alias(_CARRY))
        .withColumn(_CARRY, prefix_agg)
    )
    return partitioned.join(broadcast(prefixes), _RANGE)


def _cumulative_range_window():
    return (
        Window.partitionBy(_RANGE)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def number_rows(df: DataFrame, order: Order, output_col: str = "position") -> DataFrame:
    """Add consecutive global row numbers in the given order, starting at 1."""
    partitioned = _add_prefix_aggregate(_range_partition(df, order), count("*"), F.sum)
    return partitioned.select(
        *df.columns, (zeroifnull(_CARRY) + col("_row") + 1).alias(output_col)
    )


def sort_report(df: DataFrame, order: Order) -> DataFrame:
    """Sort a report and add ``position`` so the order can be restored after it is written."""
    return number_rows(df, order).orderBy("position")


def exclusive_cumulative_sum(
    df: DataFrame, order: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of a non-null integer ``weight`` over all preceding rows."""
    partitioned = _add_prefix_aggregate(
        _range_partition(df, order), F.sum(weight), F.sum
    )
    preceding_sum = (
        zeroifnull(_CARRY) + F.sum(weight).over(_cumulative_range_window()) - weight
    )
    return partitioned.select(*df.columns, preceding_sum.alias(output_col))


def trailing_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    size: int,
    aggregates: Mapping[str, Column],
    block_rows: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add aggregates over the preceding ``size`` rows in each row's group.

    Rows are processed in blocks. A block's last rows are replicated into the next for lookback.
    """
    position = col("_position")
    current_block = floor(position / block_rows)
    last_block = floor((position + size) / block_rows)
    trailing_window = (
        Window.partitionBy(*by, "_block").orderBy(position).rowsBetween(-size, -1)
    )
    return (
        number_rows(df, [*by, *order], "_position")
        .withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns(
            {name: expr.over(trailing_window) for name, expr in aggregates.items()}
        )
        .filter(col("_block") == current_block)
        .drop("_position", "_block")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    times: tuple[str, str],
    ids: tuple[str, str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    ``times`` and ``ids`` are (left, right) column names. Timestamp ties resolve to the highest
    right ID; the left ID lets tied rows span partitions. Unmatched left rows are kept.
    Both sides are unioned and sorted once, which avoids join fan-out.
    """

    def prepare_side(df: DataFrame, side: int, struct_name: str) -> DataFrame:
        return df.select(
            col(on).alias("_key"),
            col(times[side]).alias("_time"),
            lit(side).alias("_side"),
            col(ids[side]).alias("_id"),
            struct(*df.columns).alias(struct_name),
        )

    candidates = prepare_side(right.dropna(subset=[on, times[1]]), 1, "_right")
    merged = prepare_side(left, 0, "_left").unionByName(
        candidates, allowMissingColumns=True
    )
    partitioned = _add_prefix_aggregate(
        _range_partition(merged, ["_key", "_time", desc("_side"), "_id"]),
        max_by("_right", when(col("_side") == 1, col("_row"))),
        partial(last, ignorenulls=True),
    )
    latest_right = coalesce(
        last("_right", ignorenulls=True).over(_cumulative_range_window()), col(_CARRY)
    )
    match = when(col("_latest")[on] == col("_key"), col("_latest"))
    return (
        partitioned.withColumn("_latest", latest_right)
        .filter(col("_side") == 0)
        .select(
            "_left.*",
            *(match[name].alias(name) for name in right.columns if name != on),
        )
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark also applies limits of up to 1,000 on the map side, so large groups aren't fully shuffled.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)
