"""Tests for multi-index hashing against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from growthmill.llm import neighbours, queries
from growthmill.llm.neighbours import CodeIndex, SubstringTables
from growthmill.llm.tables import read_table
from growthmill.runtime import materialize
from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbour_pairs(spark, ids, vectors, query_stride, k):
    pairs = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        ranked_ids = ids[np.lexsort((ids, -(vectors * vectors[query_idx]).sum(axis=1)))]
        pairs += [
            (int(ids[query_idx]), int(vec_id))
            for vec_id in ranked_ids[ranked_ids != ids[query_idx]][:k]
        ]
    return create_df(spark, "query_id bigint, vec_id bigint", pairs)


def test_recall_on_sample_embeddings(spark, data_root):
    rows = collect_sorted_rows(
        read_table(spark, f"{data_root}/sf0.1", "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    actual = queries.nearest_neighbours(spark, f"{data_root}/sf0.1")
    vectors_by_id = dict(zip(ids, vectors))
    exact = exact_neighbour_pairs(spark, ids, vectors, 20, 20)
    assert actual.count() == exact.count() and neighbours.recall(actual, exact) >= 0.95
    results = collect_sorted_rows(actual)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            vectors_by_id[query_id] @ vectors_by_id[vec_id], rel=1e-12
        )


@pytest.mark.parametrize("dimension, shift", [(5, 0), (64, 2), (200, 0)])
def test_recall_with_varying_norms_across_shards_and_blocks(spark, dimension, shift):
    rng = np.random.default_rng(dimension)
    vectors = (rng.normal(size=(900, dimension)) + shift) * rng.lognormal(
        0, 0.2, (900, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = CodeIndex.build(vectors_df, sample_rows=300)
    actual = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 10, shard_rows=400, block_queries=50
    )
    assert (
        neighbours.recall(
            actual, exact_neighbour_pairs(spark, np.arange(900), vectors, 10, 10)
        )
        >= 0.95
    )


@pytest.mark.parametrize("k", [3, 70])
def test_batched_shard_search_matches_brute_force_including_ties(spark, k):
    vectors = np.random.default_rng(k).choice([-2.0, -1.0, 1.0, 2.0], size=(200, 3))
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    actual = CodeIndex.build(vectors_df).search(
        queries_df, k, radius=neighbours.CODE_BITS, shard_rows=10
    )
    exact = exact_neighbour_pairs(spark, np.arange(200), vectors, 10, k)
    assert collect_sorted_rows(actual, "query_id", "vec_id") == collect_sorted_rows(
        exact
    )


def test_recall_when_earlier_shard_batches_narrow_search_radius(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = CodeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), 10, shard_rows=200
    )
    assert (
        neighbours.recall(
            actual, exact_neighbour_pairs(spark, np.arange(4000), vectors, 50, 10)
        )
        >= 0.95
    )


@pytest.mark.parametrize("bits, count", [(64, 3000), (64, 1), (13, 500), (1, 5)])
def test_probing_finds_all_codes_within_each_radius(bits, count):
    codes = np.random.default_rng(bits).integers(0, 2**bits, count, np.uint64)
    tables = SubstringTables(codes, bits)
    query_codes = np.array(
        [0, 2**bits - 1, int(codes[0]), int(codes[0]) ^ (2**bits - 1)], np.uint64
    )
    distances = np.bitwise_count(query_codes[:, None] ^ codes)
    is_candidate = np.zeros(distances.shape, bool)
    for radius in range(bits + 1):
        is_candidate[tables.probe(query_codes, radius)] = True
        assert is_candidate[distances <= radius].all()
        assert count < 1000 or radius > 10 or is_candidate.mean() < 0.2


def test_recall_on_more_orthogonal_clusters_than_bits(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    vectors = np.eye(384)[rng.integers(384, size=len(ids))]
    vectors += rng.normal(0, 0.02, vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = materialize(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)}))
    )
    actual = CodeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 200 = 0"), 20
    )
    assert (
        neighbours.recall(actual, exact_neighbour_pairs(spark, ids, vectors, 200, 20))
        >= 0.95
    )


def test_radius_widens_when_codes_omit_most_dimensions(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours, "learn_rotation", lambda sample, bits: np.eye(200)[:, :bits]
    )
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    vectors = np.eye(200)[rng.integers(200, size=len(ids))] + rng.normal(
        0, 0.02, (4000, 200)
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = CodeIndex.build(vectors_df).search(vectors_df.filter("vec_id % 50 = 0"), 5)
    assert (
        neighbours.recall(actual, exact_neighbour_pairs(spark, ids, vectors, 50, 5))
        >= 0.95
    )


def test_supports_mixed_dimensions_in_queries_and_index(spark):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        enumerate([[1.0, 2.0], [3.0, 1.0], [1.0, 1.0, 9.0], [-1.0]]),
    )
    index = CodeIndex.build(vectors_df)
    expected = [(0, 1, 5.0), (1, 0, 5.0), (2, 1, 4.0), (3, 0, -1.0)]
    assert (
        collect_sorted_rows(index.search(vectors_df, 1), "query_id", "vec_id", "score")
        == expected
    )
    higher_dim_query_df = create_df(spark, VECTORS_SCHEMA, [(9, [0.0, 0.0, 0.0, 1.0])])
    assert collect_sorted_rows(index.search(higher_dim_query_df, 2)) == [
        (9, 1, 0, 0.0),
        (9, 2, 1, 0.0),
    ]


def test_fixed_radius_reranks_exactly_the_codes_within_radius(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 16))
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = CodeIndex.build(vectors_df)
    codes = dict(collect_sorted_rows(index.rows, "vec_id", "code"))
    expected = [
        (vec_id,)
        for vec_id in codes
        if vec_id and (codes[0] ^ codes[vec_id]).bit_count() <= 5
    ]
    assert (
        expected
        and collect_sorted_rows(
            index.search(vectors_df.filter("vec_id = 0"), 200, radius=5), "vec_id"
        )
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = add_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "code", "shard", "score"
    )
    actual = CodeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 or vec_id >= 10"), 20
    )
    assert collect_sorted_rows(actual) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_reloaded_index_returns_same_results(spark, tmp_path):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(0).normal(size=(50, 8)).tolist()),
    )
    index = CodeIndex.build(vectors_df)
    index.save(str(tmp_path))
    loaded = CodeIndex.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        loaded.search(vectors_df, 3, radius=2)
    ) == collect_sorted_rows(index.search(vectors_df, 3, radius=2))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert CodeIndex.build(vectors_df).search(vectors_df, 3).collect() == []
