"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key maps to the first node clockwise from its
hash, and overflows to the next node while the current node's shard is full. This guarantees
balance, and adding a shard or new rows reassigns few existing rows.

Keys between the same two nodes share a probe sequence, so overflow is computed from one count per
node, a table whose size does not depend on the data. Rows are numbered in ring order by a parallel
sort, then assigned to shards by a range join on the row number. The data is processed only by
built-in Spark functions.
"""

import hashlib
import math
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from growthmill.llm.frames import constant_table
from growthmill.operators.ordering import number_rows

VIRTUAL_NODES = 256
# Bounds the number of counts collected to the driver and the number of ranges broadcast.
MAX_RING_NODES = 1 << 20

_RING_SIZE = 1 << 62


def ring_nodes(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return sorted ``(position, shard)`` nodes. Positions do not depend on ``n_shards``."""
    if n_shards < 1 or not 1 <= n_shards * virtual_nodes <= MAX_RING_NODES:
        raise ValueError(f"a ring needs from 1 to {MAX_RING_NODES} nodes in all")

    def hash_node(shard: int, node: int) -> int:
        return (
            int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest())
            % _RING_SIZE
        )

    nodes = range(virtual_nodes)
    return sorted(
        (hash_node(shard, node), shard) for shard in range(n_shards) for node in nodes
    )


def ring_position(key: Column | str) -> Column:
    """Hash a key to its position on the ring."""
    return pmod(xxhash64(key), lit(_RING_SIZE))


def shard_capacities(n_rows: int, n_shards: int, slack: float = 0.0) -> list[int]:
    """Return each shard's row capacity. Without slack the capacities sum to exactly ``n_rows``."""
    if slack < 0:
        raise ValueError("slack must not be negative")
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _assign_shard_ranges(
    node_shards: Sequence[int], arc_counts: Mapping[int, int], capacities: list[int]
) -> list[dict]:
    """Return row number ranges, each with its ``shard`` and the slot of its first row.

    All keys probe their primary node before any probes the next, so overflow never displaces a key.
    """
    pending, start = deque(), 0
    for arc in sorted(arc_counts):
        pending.append((arc, start, start + arc_counts[arc]))
        start += arc_counts[arc]
    shard_ranges, loads = [], [0] * len(capacities)
    while pending:
        node, start, end = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        if n_assigned := min(end - start, capacities[shard] - loads[shard]):
            assignment = {"shard": shard, "first_slot": loads[shard]}
            shard_ranges.append(
                {"start": start, "end": start + n_assigned, **assignment}
            )
            loads[shard] += n_assigned
        if start + n_assigned < end:
            pending.append((node + 1, start + n_assigned, end))
    return shard_ranges


def _join_ranges(
    df: DataFrame, value_col: str, ranges: Sequence[Mapping], fields_ddl: str
) -> DataFrame:
    """Join each row to the ``[start, end)`` range containing ``value_col``. Ranges are contiguous.

    Both sides are bucketed into as many equal-width bins as there are ranges to allow an equi-join.
    """
    bin_width = (
        max((entry["end"] for entry in ranges), default=0) // max(len(ranges), 1) + 1
    )

    def to_bin(value: Column) -> Column:
        return call_function("div", value, lit(bin_width).cast("bigint"))

    ranges_df = constant_table(
        df.sparkSession, ranges, f"start:bigint,end:bigint,{fields_ddl}"
    )
    bins = explode(sequence(to_bin(col("start")), to_bin(col("end") - 1)))
    return (
        df.withColumn("cell", to_bin(col(value_col)))
        .join(broadcast(ranges_df.withColumn("cell", bins)), "cell")
        .filter((col(value_col) >= col("start")) & (col(value_col) < col("end")))
    )


def _content_hash(df: DataFrame) -> Column:
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(lit(0), *(col("row")[name] for name in hashable_cols))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the consecutive row index within the shard. Both are zero-based.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer keys overflow their primary node. The result does not depend on the
    input partitioning. Null is treated as a regular key. Rows with duplicate keys are ordered by
    content hash and overflow like distinct keys, so a hot key cannot skew the shards.
    """
    nodes = ring_nodes(n_shards, virtual_nodes)
    # The final arc starts after the last node and wraps around to the first.
    arc_ends = [*(position + 1 for position, _ in nodes), _RING_SIZE + 1]
    arcs = [
        {"start": start, "end": end, "arc": arc}
        for arc, (start, end) in enumerate(zip([0, *arc_ends], arc_ends))
    ]
    packed = df.select(
        struct("*").alias("row"),
        ring_position(key).alias("position"),
        # Tie-breaker that lets the sort distribute exact duplicates across partitions.
        spark_partition_id().alias("origin"),
    ).withColumn("content", _content_hash(df))
    numbered = number_rows(packed, ["position", "content", "origin"], "number")
    with_arcs = _join_ranges(numbered, "position", arcs, "arc:int")
    arc_counts = dict(with_arcs.groupBy("arc").count().collect())
    capacities = shard_capacities(sum(arc_counts.values()), n_shards, slack)
    shard_ranges = _assign_shard_ranges(
        [shard for _, shard in nodes], arc_counts, capacities
    )
    zero_indexed = numbered.withColumn("number", col("number") - 1)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return _join_ranges(
        zero_indexed, "number", shard_ranges, "shard:int,first_slot:bigint"
    ).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("first_slot") + col("number") - col("start")).alias("slot"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
