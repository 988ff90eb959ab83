"""Connected components of a graph with integer nodes.

Implements randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Every node is merged into its lowest-hashed locally reachable node. Each
iteration is expected to remove at least a quarter of the nodes, so even a long chain converges in
O(log n) iterations, each on less data than the last.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from growthmill.operators.joins import lookup_join
from growthmill.runtime import materialize, register_module_by_value

# Arrow batches a task processes at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100

register_module_by_value(__name__)


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node via edges ``(a[i], b[i])``."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _local_component_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate leaders: each node's lowest-hashed reachable node within a chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.stack([edges["a"], edges["b"]]), return_inverse=True
        )
        hashes = hash_array(nodes ^ seed).view(np.int64)
        order = np.argsort(hashes)
        nodes, hashes, (a, b) = (
            nodes[order],
            hashes[order],
            np.argsort(order)[endpoints],
        )
        labels = min_reachable_nodes(a, b, len(nodes))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[labels], "hash": hashes[labels]}
        )


def relabel(
    df: DataFrame, column: str, leaders: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    return (
        lookup_join(df, leader_lookup, on=column, sample_from=sample_from)
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    ]
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``leader`` of its connected component.

    The leader is an arbitrary member of the component. Nodes linked to no other node are omitted.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        candidates = edges.mapInArrow(
            partial(_local_component_labels, seed=len(mappings)),
            "node bigint, leader bigint, hash bigint",
        )
        min_hash_leader = min_by("leader", "hash").alias("leader")
        leaders = materialize(candidates.groupBy("node").agg(min_hash_leader))
        mappings.append(leaders)
        partly_relabelled = relabel(edges, "a", leaders)
        edges = _normalize_edges(
            relabel(partly_relabelled, "b", leaders, sample_from=edges)
        )

    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for leaders in reversed(mappings):
        components = materialize(relabel(leaders, "leader", components))
    return components.select("node", "leader")
