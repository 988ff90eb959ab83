"""Near-duplicate detection by exact Hamming search on SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated first, so a group of duplicates costs the same as one document. The
distinct fingerprints are grouped into tiles by population count (popcount), and tiles are compared
with XOR and a bit count. The popcount difference is a lower bound on the Hamming distance, so tile
pairs whose popcounts differ by more than the radius are pruned.

The same bound holds for each segment of a fingerprint, and the per-segment differences add up.
Larger corpora are therefore tiled by the popcounts of more segments. At radius 4 this leaves 57% of
all pairs to compare with one segment, 9% with four and 0.5% with eight. The segment count does not
affect the result, but the cost is still superlinear in the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from growthmill.llm.frames import limit_arrow_batches, ensure_parallelism, exclude_keys
from growthmill.llm.text import utf8
from growthmill.operators.components import connected_components, min_reachable_nodes
from growthmill.operators.joins import lookup_join, measured
from growthmill.runtime import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 8192

_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 1 << 16
# Pairs compared per step, sized to keep the temporary arrays in the CPU cache.
_PAIRS_PER_STEP = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 20
# Popcounts are packed as the digits of one integer. The base leaves room for subtraction borrows.
_COUNT_BASE = 256
_MAX_SEGMENTS = 8
_TILES_PER_BLOCK = 128

register_module_by_value(__name__)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half the shingles. A short text is one shingle; a text with no words gives 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the ``fingerprint`` of a text column. Nulls map to 0."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(utf8(text))


def _choose_segment_count(n_fingerprints: int, tile_size: int) -> int:
    """Return the largest segment count that keeps a typical tile at least one-eighth full."""

    def estimate_bucket_count(segments: int) -> float:
        return (math.pi * _BITS / segments) ** (segments / 2)

    candidates = range(1, _MAX_SEGMENTS + 1)
    eligible = (
        s
        for s in candidates
        if 8 * n_fingerprints >= tile_size * estimate_bucket_count(s)
    )
    return max(eligible, default=1)


def _population_counts(fingerprint_col: str, segments: int) -> Column:
    """Pack a fingerprint's per-segment popcounts as the digits of one integer."""
    popcounts = lit(0).cast("bigint")
    for start, end in pairwise(_BITS * i // segments for i in range(segments + 1)):
        segment = shiftrightunsigned(
            shiftleft(fingerprint_col, start), _BITS - (end - start)
        )
        popcounts = popcounts * _COUNT_BASE + bit_count(segment)
    return popcounts


def _count_differences(segments: int, radius: int) -> list[int]:
    """Enumerate the packed per-segment popcount deltas whose L1 norm is at most ``radius``."""
    if not segments:
        return [0]
    max_delta = min(radius, _BITS)
    return [
        prefix * _COUNT_BASE + delta
        for delta in range(-max_delta, max_delta + 1)
        for prefix in _count_differences(segments - 1, radius - abs(delta))
    ]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs from two tiles within Hamming distance ``radius``, as ``(2, n)`` arrays."""
    chunk_size = max(1, _PAIRS_PER_STEP // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([chunk[rows], right[columns]])


def _spanning_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Reduce ``edges`` to at most one per fingerprint, preserving the connected components."""
    nodes, (a, b) = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[min_reachable_nodes(a, b, len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _split_into_tiles(
    block: np.ndarray, segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block sorted by segment popcounts, plus each tile's popcounts and size."""
    bounds = pairwise(_BITS * i // segments for i in range(segments + 1))
    masks = np.array([(1 << end) - (1 << start) for start, end in bounds], np.uint64)
    popcounts = np.bitwise_count(block.view(np.uint64)[:, None] & masks).astype(np.int8)
    order = np.lexsort(popcounts.T)
    starts = np.flatnonzero(np.diff(popcounts[order], axis=0, prepend=-1).any(axis=1))
    return block[order], popcounts[order[starts]], np.diff(starts, append=len(block))


def _find_close_pairs_in_blocks(
    left: np.ndarray, right: np.ndarray, radius: int, segments: int
) -> Iterator[np.ndarray]:
    """Yield close pairs from two blocks, pruning tile pairs by their popcounts."""
    is_same_block = left[0] in right
    left, left_popcounts, left_sizes = _split_into_tiles(left, segments)
    right, right_popcounts, right_sizes = _split_into_tiles(right, segments)
    right_tiles = pa.LargeListArray.from_arrays(
        np.append(0, right_sizes.cumsum()), right
    )
    for tile_index, tile in enumerate(np.split(left, left_sizes.cumsum()[:-1])):
        is_candidate = (
            np.abs(right_popcounts - left_popcounts[tile_index]).sum(axis=1) <= radius
        )
        is_candidate[: tile_index * is_same_block] = False
        candidates = right_tiles.filter(is_candidate).flatten().to_numpy()
        for start in range(0, len(candidates), TILE_SIZE):
            yield from _find_close_pairs(
                tile, candidates[start : start + TILE_SIZE], radius
            )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], radius: int, segments: int
) -> Iterator[pa.RecordBatch]:
    edges, n_buffered = [], 0
    for batch in batches:
        for block_pair in zip(batch["block"], batch["other_block"]):
            left, right = (block.values.to_numpy() for block in block_pair)
            for pairs in _find_close_pairs_in_blocks(left, right, radius, segments):
                edges.append(pairs)
                n_buffered += pairs.shape[1]
                if n_buffered >= _MAX_BUFFERED_EDGES:
                    yield _spanning_edges(edges)
                    edges, n_buffered = [], 0
    if edges:
        yield _spanning_edges(edges)


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``radius``.

    The result has the same connected components as all close pairs, with far fewer edges.
    Fingerprints are shuffled in large blocks keyed by few segments, which limits how often each
    block is replicated. Tasks split the blocks into tiles using more segments. Fingerprints with
    equal popcounts are hashed across as many blocks as needed, so block size stays bounded.
    """
    if radius < 0 or tile_size < 1:
        raise ValueError(
            "radius must not be negative, and tile_size must be at least 1"
        )
    n_fingerprints = fingerprints.count()
    block_size = _TILES_PER_BLOCK * tile_size
    segments = _choose_segment_count(n_fingerprints, block_size)
    with_popcounts = fingerprints.select(
        "fingerprint", _population_counts("fingerprint", segments).alias("counts")
    )
    n_parts = ceil(count("*") / block_size).alias("n_parts")
    part_counts = materialize(with_popcounts.groupBy("counts").agg(n_parts))
    blocks = materialize(
        lookup_join(with_popcounts, part_counts, on="counts", spread_by="fingerprint")
        .groupBy("counts", pmod(xxhash64("fingerprint"), "n_parts").alias("part"))
        .agg(collect_list("fingerprint").alias("block"))
    )
    nonnegative_deltas = [
        delta for delta in _count_differences(segments, radius) if delta >= 0
    ]
    deltas = from_json(lit(str(nonnegative_deltas)), "array<bigint>")
    block_pairs = (
        blocks.select("counts", "part", explode(deltas).alias("step"))
        .withColumn("other_counts", col("counts") + col("step"))
        .join(part_counts.toDF("other_counts", "n_parts"), "other_counts")
        .withColumn("other_part", explode(sequence(lit(0), col("n_parts") - 1)))
        .filter((col("step") > 0) | (col("other_part") >= col("part")))
        # Blocks are small but CPU-intensive to compare, so repartition even if they are broadcast.
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "counts", "part"
        )
    )
    tile_segments = _choose_segment_count(n_fingerprints, tile_size)
    compare = partial(_compare_blocks, radius=radius, segments=tile_segments)
    other_blocks = blocks.toDF("other_counts", "other_part", "other_block")
    return (
        block_pairs.join(blocks, ["counts", "part"])
        .join(other_blocks, ["other_counts", "other_part"])
        .select("block", "other_block")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id in the document's connected component. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids
    are ignored when choosing ``component_id``, which is null only if all ids in the component are.
    """
    limit_arrow_batches(documents.sparkSession)
    fingerprint_col = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(
        ensure_parallelism(documents).select("doc_id", fingerprint_col)
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, radius, tile_size)
    )
    members = materialize(
        distinct.join(components.toDF("fingerprint", "leader"), "fingerprint")
    )
    min_ids = measured(
        members.groupBy("leader").agg(F.min("first_id").alias("linked_id"))
    )
    component_ids = measured(
        lookup_join(members, min_ids, on="leader").select("fingerprint", "linked_id")
    )
    return lookup_join(
        hashed, distinct, component_ids, on="fingerprint", spread_by="doc_id"
    ).select(
        "doc_id", "fingerprint", coalesce("linked_id", "first_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group from ``near_duplicate_groups``.

    Rows are removed by id, so rows that share an id are kept or dropped together, and rows with a
    null id are always kept. All columns are returned unchanged.
    """
    groups = near_duplicate_groups(documents, shingle_words, radius)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return exclude_keys(documents, col("doc_id"), duplicate_ids)
