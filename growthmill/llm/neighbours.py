"""Approximate maximum inner product search using multi-index hashing.

A learned rotation (iterative quantisation; Gong and Lazebnik, CVPR 2011) encodes each vector as a
binary code. The code is split into ``m`` substrings, each with its own hash table. Two codes within
Hamming distance ``r`` must be within ``r // m`` in some substring, so probing the tables finds
every code within a radius (Norouzi, Punjani and Fleet, CVPR 2012). The candidates are then reranked
by exact inner product.

The index is split into shards and the queries into blocks, both of bounded size, and each task
searches one shard for one block. Rows are hash-partitioned by id, so duplicate vectors do not cause
skew. Shards are searched in batches of increasing size, and each batch looks only for rows that can
improve on the current top k. As a result, the radius shrinks as the index grows, and most shards
return no rows.
"""

import json
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthmill.llm.frames import bounded_sample
from growthmill.operators.ordering import top_n_per_group
from growthmill.runtime import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from growthmill.sources import files

CODE_BITS = 64
SAMPLE_ROWS = 10_000
SHARD_ROWS = 32_768
BLOCK_QUERIES = 32_768
TARGET_RECALL = 0.95

_ROTATION_STEPS = 30
_MEASURED_QUERIES, _MEASURED_NEIGHBOURS = 200, 20
# Limits on vector components per sample, shard or block, and per chunk of pairwise inner products.
_HELD_COMPONENTS = 1 << 23
_PAIR_COMPONENTS = 1 << 16
# Number of (query, row) pairs probed per query batch.
_GROUP_PAIRS = 1 << 21
_WAVE_GROWTH = 4
_TASKS_PER_PARTITION = 4
_ANGLES = np.linspace(0, math.pi, 721)
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Parallel arrays of query indices and row indices.
_Pairs = tuple[np.ndarray, np.ndarray]

register_module_by_value(__name__)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``dimension`` components."""
    vectors = pc.list_slice(pa.chunked_array(vectors).combine_chunks(), 0, dimension)
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=np.finfo(float).smallest_subnormal)


def learn_rotation(sample: np.ndarray, bits: int) -> np.ndarray:
    """Learn one orthonormal direction per bit to minimise the normalised sample's quantisation error.

    The subspace is spanned by random directions weighted by the sample's variance. Using only the
    top principal components would miss any cluster that lies outside their span.
    """
    rng = np.random.default_rng(0)
    unit_vectors = sample / _norms(sample)[:, None]
    gaussian = rng.normal(size=(sample.shape[1], bits))
    basis = np.linalg.qr(unit_vectors.T @ (unit_vectors @ gaussian) + gaussian).Q
    projected = unit_vectors @ basis
    rotation = np.linalg.qr(rng.normal(size=(bits, bits))).Q
    for _ in range(_ROTATION_STEPS if len(sample) else 0):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return basis @ rotation


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector with one bit per direction, set when its projection is positive."""
    bit_masks = np.uint64(1) << np.arange(rotation.shape[1], dtype=np.uint64)
    return (vectors @ rotation > 0) @ bit_masks


class SubstringTables:
    """Hash tables keyed by code substring, with about as many buckets as codes."""

    def __init__(self, codes: np.ndarray, bits: int):
        n_tables = math.ceil(bits / max(len(codes).bit_length(), 4))
        self._tables = []
        for start, end in pairwise(bits * i // n_tables for i in range(n_tables + 1)):
            buckets = np.arange(1 << (end - start))
            keys = ((codes >> np.uint64(start)) % np.uint64(len(buckets))).astype(
                np.int64
            )
            sizes = np.bincount(keys, minlength=len(buckets))
            flip_masks = [
                buckets[np.bitwise_count(buckets) == n]
                for n in range(bits // n_tables + 1)
            ]
            self._tables.append(
                (start, flip_masks, sizes, np.cumsum(sizes), np.argsort(keys))
            )

    def probe(self, codes: np.ndarray, step: int) -> _Pairs:
        """Return the query and row indices of the matches for one probe step.

        Each step increases the probe radius of one table by one bit. A row not matched in steps 0
        to ``r`` exceeds the probe radius in every substring, so its Hamming distance exceeds ``r``.
        """
        n_flips, table_idx = divmod(step, len(self._tables))
        start, flip_masks, sizes, ends, row_idx = self._tables[table_idx]
        query_keys = ((codes >> np.uint64(start)) % np.uint64(len(sizes))).astype(
            np.int64
        )
        buckets = query_keys[:, None] ^ flip_masks[n_flips]
        counts = sizes.take(buckets)
        offsets = (ends.take(buckets).ravel() - counts.cumsum()).repeat(counts.ravel())
        query_idx = np.arange(len(codes)).repeat(counts.sum(axis=1))
        return query_idx, row_idx.take(offsets + np.arange(len(offsets)))


def measure_neighbours(sample: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return (``_ANGLES`` index, Hamming distance) rows for exact nearest neighbours in a sample."""
    unit_vectors = sample / _norms(sample)[:, None]
    codes = binary_codes(sample, rotation)
    cosines = unit_vectors[:_MEASURED_QUERIES] @ unit_vectors.T
    nearest = np.argsort(-cosines)[:, 1 : _MEASURED_NEIGHBOURS + 1]
    angle_idx = _angle_steps(np.take_along_axis(cosines, nearest, axis=1))
    distances = np.bitwise_count(codes[:_MEASURED_QUERIES, None] ^ codes[nearest])
    return np.column_stack([angle_idx.ravel(), distances.ravel()])


def _angle_steps(cosines: np.ndarray) -> np.ndarray:
    return _ANGLES[:-1].searchsorted(np.arccos(cosines.clip(-1, 1)))


def _radius_by_angle(
    bits: int, target_recall: float, calibration: np.ndarray
) -> np.ndarray:
    """Return the Hamming radius needed to reach ``target_recall`` at each angle in ``_ANGLES``.

    The initial estimate assumes independent random bits. Learned bits only approximate that, so the
    radii are increased until each angle quartile of the ``calibration`` pairs also meets the target.
    """
    flip_prob = _ANGLES[:, None] / math.pi
    counts = np.arange(bits + 1)
    binomial_coeffs = np.array([float(math.comb(bits, count)) for count in counts])
    pmf = binomial_coeffs * flip_prob**counts * (1 - flip_prob) ** (bits - counts)
    radii = (np.cumsum(pmf, axis=1) < target_recall).sum(axis=1)
    angle_idx, distances = calibration[calibration[:, 0].argsort(kind="stable")].T
    quartiles = filter(len, np.array_split(distances - radii[angle_idx], 4))
    return radii + max(
        [0, *(np.quantile(q, target_recall, method="higher") for q in quartiles)]
    )


def _inner_products(left: np.ndarray, right: np.ndarray, pairs: _Pairs) -> np.ndarray:
    """Compute inner products of row pairs. Unlike matmul, identical pairs get identical scores."""
    products = np.empty(len(pairs[0]), left.dtype)
    chunk_size = _PAIR_COMPONENTS // left.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(products), chunk_size)
    ):
        operands = left.take(pairs[0][chunk], axis=0), right.take(
            pairs[1][chunk], axis=0
        )
        np.einsum("ij,ij->i", *operands, out=products[chunk])
    return products


class _CandidateFilter:
    """Prunes most candidates using float32 scores and deduplicates pairs across probe steps.

    When a row is first retrieved, one matrix product scores it against every query in the batch.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray):
        self._vectors = vectors
        self._queries = queries.astype(np.float32)
        self._scores = np.empty((len(vectors), len(queries)), np.float32)
        self._is_scored = np.zeros(len(vectors), bool)

    def passing(
        self, query_idx: np.ndarray, row_idx: np.ndarray, thresholds: np.ndarray
    ) -> _Pairs:
        """Return the new pairs whose approximate score meets their query's threshold."""
        unscored = np.unique(row_idx[~self._is_scored.take(row_idx)])
        self._scores[unscored] = self._vectors.take(unscored, axis=0) @ self._queries.T
        self._is_scored[unscored] = True
        flat_idx = row_idx * len(self._queries) + query_idx
        passed = np.flatnonzero(
            self._scores.take(flat_idx) >= thresholds.take(query_idx)
        )
        self._scores.put(flat_idx[passed], np.nan)
        return query_idx[passed], row_idx[passed]


class _Shard:
    """In-memory search index for one shard."""

    def __init__(
        self, rows: pa.Table, dimension: int, radius_by_angle: np.ndarray, bits: int
    ):
        self._ids = rows["vec_id"].to_numpy()
        self._codes = rows["code"].to_numpy().view(np.uint64)
        self._vectors = _to_matrix(rows["embedding"], dimension)
        self._tables = SubstringTables(self._codes, bits)
        self._radius_by_angle = radius_by_angle.clip(max=bits)
        norms = _norms(self._vectors)
        self._shortest = float(norms.min())
        self._longest = float(norms.max())
        self._rough_vectors = (self._vectors / self._longest).astype(np.float32)
        self._rough_error = (dimension + 2) * float(np.finfo(np.float32).eps)

    def search(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` rows found per query, pruning by its score threshold, ``bar``."""
        query_ids = batch["vec_id"].to_numpy()
        codes = batch["code"].to_numpy().view(np.uint64)
        queries = _to_matrix(batch["embedding"], self._vectors.shape[1])
        thresholds = np.array(batch["bar"])
        norms = _norms(queries)
        prefilter = _CandidateFilter(self._rough_vectors, queries / norms[:, None])
        hit_query_idx, hit_ids, scores = np.empty(0, int), np.empty(0, int), np.empty(0)
        for step in range(self._radius_by_angle.max() + 1):
            radii, approx_thresholds = self._limits(thresholds / norms)
            if radii.max() < step:
                break
            query_idx, row_idx = prefilter.passing(
                *self._retrieve(codes, radii, step), approx_thresholds
            )
            is_not_self = self._ids[row_idx] != query_ids[query_idx]
            query_idx = query_idx[is_not_self]
            row_idx = row_idx[is_not_self]
            hit_query_idx, hit_ids = np.append(hit_query_idx, query_idx), np.append(
                hit_ids, self._ids[row_idx]
            )
            scores = np.append(
                scores, _inner_products(queries, self._vectors, (query_idx, row_idx))
            )
            order = np.lexsort((hit_ids, -scores, hit_query_idx))
            ranks = np.arange(len(order)) - hit_query_idx[order].searchsorted(
                hit_query_idx[order]
            )
            np.fmax.at(
                thresholds,
                hit_query_idx[order[ranks == k - 1]],
                scores[order[ranks == k - 1]],
            )
            hit_query_idx, hit_ids, scores = (
                arr[order[ranks < k]] for arr in (hit_query_idx, hit_ids, scores)
            )
        return pa.record_batch(
            [query_ids[hit_query_idx], hit_ids, scores], schema=_FOUND
        )

    def _retrieve(self, codes: np.ndarray, radii: np.ndarray, step: int) -> _Pairs:
        """Return the candidates from one probe step that are within their query's radius."""
        active = np.flatnonzero(radii >= step)
        query_idx, row_idx = self._tables.probe(codes[active], step)
        distances = np.bitwise_count(
            self._codes.take(row_idx) ^ codes[active].take(query_idx)
        )
        in_radius = np.flatnonzero(
            distances <= radii[active].astype(np.uint8).take(query_idx)
        )
        return active.take(query_idx.take(in_radius)), row_idx.take(in_radius)

    def _limits(self, projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum radius and minimum approximate score for each projection on a query."""
        cosines = projections / np.where(projections > 0, self._longest, self._shortest)
        radii = self._radius_by_angle[_angle_steps(cosines)]
        return radii, projections / self._longest - self._rough_error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_zero = forall("embedding", lambda value: value == 0)
    valid_df = vectors.where(col("vec_id").isNotNull() & is_finite & ~is_zero)
    return valid_df.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")


def _encode_vectors(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Deduplicate valid vectors by id, add their binary ``code`` and materialize the result."""

    @arrow_udf("bigint")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            binary_codes(_to_matrix(embeddings, len(rotation)), rotation).view(np.int64)
        )

    return materialize(
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("code", encode("embedding"))
    )


def _cap_row_count(n_rows: int, dimension: int) -> int:
    """Cap ``n_rows`` so that vectors of this dimension fit within the memory budget."""
    return max(1, min(n_rows, _HELD_COMPONENTS // dimension))


@dataclass(frozen=True)
class CodeIndex:
    """A learned ``rotation`` and the indexed ``rows`` of ``vec_id``, ``embedding`` and ``code``.

    ``measured`` holds the angle indices and Hamming distances of exact nearest neighbours in the
    training sample, used to calibrate the search radius.
    """

    rotation: np.ndarray
    measured: np.ndarray
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> "CodeIndex":
        """Build an index over ``vec_id`` and ``embedding``, training on at most ``sample_rows`` rows.

        Rows are excluded from both the index and queries if the id is null, or if the vector is
        null, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded.
        Duplicate ids keep the lexicographically greatest vector. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        max_length, row_count = valid_df.agg(
            F.max(size("embedding")), F.count("*")
        ).first()
        dimension = max_length or 1
        sample_df = bounded_sample(
            valid_df,
            valid_df.columns,
            _cap_row_count(sample_rows, dimension),
            row_count,
        )
        sample = _to_matrix(sample_df.toArrow()["embedding"], dimension)
        rotation = learn_rotation(sample, min(CODE_BITS, dimension))
        return cls(
            rotation,
            measure_neighbours(sample, rotation),
            _encode_vectors(vectors, rotation),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write is complete."""
        self.rows.write.parquet(f"{folder}/rows")
        model_json = json.dumps([self.rotation.tolist(), self.measured.tolist()])
        files.publish_text(self.rows.sparkSession, folder, "learned.json", model_json)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CodeIndex":
        """Load a saved index."""
        rotation, calibration = json.loads(
            files.read_text(spark, f"{folder}/learned.json")
        )
        index_df = spark.read.parquet(f"{folder}/rows")
        return cls(
            np.array(rotation), np.array(calibration, int).reshape(-1, 2), index_df
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        radius: int | None = None,
        shard_rows: int = SHARD_ROWS,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

        ``queries`` must have ``vec_id`` and ``embedding``. A query never matches its own id. The
        score is the double-precision inner product, with ties broken by the smaller id. If there
        are fewer than ``k`` other rows, all of them are returned.

        Each query expands its radius until a row that outscores its ``k``-th result would fall
        within it with probability ``target_recall``. A fixed ``radius`` instead reranks exactly the
        codes within it and may return fewer than ``k`` rows. ``radius=CODE_BITS`` is an exact search.
        """
        if k < 1 or not 0 < target_recall < 1:
            raise ValueError("k must be at least 1, and target_recall between 0 and 1")
        dimension, bits = self.rotation.shape
        radii = _radius_by_angle(bits, target_recall, self.measured)
        if radius is not None:
            radii = np.full_like(radii, radius)

        def search_shard(rows: pa.Table, query_block: pa.Table) -> pa.Table:
            if not rows.num_rows or not query_block.num_rows:
                return _FOUND.empty_table()
            shard = _Shard(rows, dimension, radii, bits)
            query_batches = query_block.combine_chunks().to_batches(
                _GROUP_PAIRS // rows.num_rows + 1
            )
            results = [shard.search(batch, k) for batch in query_batches]
            return pa.Table.from_batches(results).combine_chunks()

        spark = queries.sparkSession
        encoded_queries = _encode_vectors(queries, self.rotation)
        n_shards = max(
            1, math.ceil(self.rows.count() / _cap_row_count(shard_rows, dimension))
        )
        min_blocks = math.ceil(
            encoded_queries.count() / _cap_row_count(block_queries, dimension)
        )

        def search_shard_batch(shard_ids: range, query_df: DataFrame) -> DataFrame:
            # Shards are replicated per block, so add extra blocks only to keep all cores busy.
            blocks_for_parallelism = math.ceil(
                spark.sparkContext.defaultParallelism / len(shard_ids)
            )
            n_blocks = max(blocks_for_parallelism, min_blocks)
            n_tasks = min(
                len(shard_ids) * n_blocks,
                _TASKS_PER_PARTITION * get_shuffle_partitions(spark),
            )
            index_df = self.rows.where(
                _hash_bucket(n_shards).between(shard_ids[0], shard_ids[-1])
            )
            shards = _group_by_shard_block(
                index_df,
                _hash_bucket(n_shards),
                _explode_range(range(n_blocks)),
                n_blocks,
                n_tasks,
            )
            blocks = _group_by_shard_block(
                query_df,
                _explode_range(shard_ids),
                _hash_bucket(n_blocks),
                n_blocks,
                n_tasks,
            )
            return shards.cogroup(blocks).applyInArrow(
                search_shard, from_arrow_schema(_FOUND)
            )

        first_batch, *remaining_batches = _shard_batches(n_shards)
        top_k = _rank_top_k(
            search_shard_batch(
                first_batch, encoded_queries.withColumn("bar", lit(-math.inf))
            ),
            k,
        )
        for shard_ids in remaining_batches:
            top_k = materialize(top_k)
            candidates = search_shard_batch(
                shard_ids,
                _with_score_thresholds(encoded_queries, top_k.where(col("rank") == k)),
            )
            top_k = _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)
        return top_k


def _shard_batches(n_shards: int) -> list[range]:
    ends = [_WAVE_GROWTH]
    while ends[-1] < n_shards:
        ends.append(ends[-1] * _WAVE_GROWTH)
    return [range(start, min(end, n_shards)) for start, end in pairwise([0, *ends])]


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(found, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _with_score_thresholds(queries: DataFrame, kth_results: DataFrame) -> DataFrame:
    """Add each query's k-th best score as ``bar``, or -inf if it has fewer than k results."""
    thresholds = kth_results.select(
        col("query_id").alias("vec_id"), col("score").alias("bar")
    )
    return queries.join(thresholds, "vec_id", "left").fillna(-math.inf, "bar")


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]).cast("bigint"), lit(numbers[-1])))


def _group_by_shard_block(
    df: DataFrame, shard: Column, block: Column, n_blocks: int, n_tasks: int
):
    """Group rows by (shard, block), distributing the groups evenly over ``n_tasks`` partitions."""
    return (
        df.select("*", shard.alias("shard"), block.alias("block"))
        .withColumn(
            "task", ((col("shard") * n_blocks + col("block")) % n_tasks).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "block")
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of an exact search's ``(query_id, vec_id)`` pairs present in ``found``."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact.select(*join_keys).join(
        found.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    match_rate = joined_df.agg(avg(zeroifnull("found"))).first()[0]
    return 1.0 if match_rate is None else match_rate
