"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
import regex
import xxhash

from growthmill.llm import queries, simhash
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def pairs_within_hamming_radius(values, radius):
    pairs = combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_corpus_matches_reference(spark, data_dir):
    expected = reference_groups(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected_hex


def test_edge_cases_and_large_near_duplicate_group_match_reference(spark, large_scale):
    rows = edge_case_documents() + [
        (100 + n, f"{prose(9, 300)} edit{n % 40}") for n in range(150)
    ]
    documents = add_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    groups = simhash.near_duplicate_groups(documents)
    unsigned_rows = [
        (doc_id, value & UINT64_MASK, group)
        for doc_id, value, group in groups.collect()
    ]
    assert_same_rows(unsigned_rows, reference_groups(rows))


@pytest.mark.parametrize(
    "radius, tile_size", [(4, 8192), (4, 64), (4, 1), (0, 8), (7, 16)]
)
def test_connected_components_match_reference_for_any_tile_size(
    spark, radius, tile_size
):
    rng = Random(radius)
    values = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
            values.add(value - 2**63)
    fingerprints = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = simhash.build_fingerprint_edges(fingerprints, radius, tile_size).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, pairs_within_hamming_radius(values, radius)
    )


def test_deduplication_keeps_smallest_id_per_group(spark):
    rows = [(3, prose(1)), (2, prose(1).title()), (4, prose(2)), (5, None), (6, "")]
    deduped = simhash.drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, [*rows, (None, "")]))
    )
    assert collect_sorted_rows(deduped, "doc_id") == [(None,), (2,), (4,), (5,)]
    assert_conflicting_columns_preserved(deduped.first())


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
