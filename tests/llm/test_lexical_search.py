"""Test BM25 search against brute-force scoring of every item-document pair."""

import math
import re
from collections import Counter, defaultdict

import pytest

from growthmill.llm import lexical_search, queries
from growthmill.llm.lexical_search import Bm25, search
from growthmill.llm.queries_sql import BENCHMARK_SEARCH
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id string, text string"


def tokenize_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_bm25_search(documents, items, k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in documents
        if tokenize_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize_terms(text))

    def score(counts, terms):
        length_norm = 100 - b + b * counts.total() * len(doc_term_counts) // total_terms
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        best_scores = defaultdict(int)
        for doc_id, counts in doc_term_counts:
            best_scores[doc_id] = max(best_scores[doc_id], score(counts, terms))
        best_scores.pop(None, None)
        ranked = sorted(
            (-value, doc_id) for doc_id, value in best_scores.items() if value
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            yield item_id, rank, doc_id, -neg_score


def test_sample_corpus_search_matches_reference(spark, data_dir):
    results = queries.benchmark_search(spark, data_dir)
    assert_matches_sql(results, data_dir, BENCHMARK_SEARCH)
    documents = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(
        read_table(spark, data_dir, "benchmark"), "item_id", "text"
    )
    assert_same_rows(results.collect(), reference_bm25_search(documents, items))


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_edge_case_rows_and_ties_across_block_sizes(
    spark, large_scale, monkeypatch, block_bytes
):
    monkeypatch.setattr(lexical_search, "_CELLS", 50)
    duplicates = [(200 - i, prose(7)) for i in range(30)]
    near_misses = [
        (60, "x" * 99_999),
        (61, "someone ones"),
        (62, "苔" * 30),
        (63, "苔" * 31),
    ]
    documents = [*edge_case_documents(), *duplicates, *near_misses]
    items = [
        ("prose", prose(7)),
        ("merged", "One"),
        ("merged", "two, LONG"),
        (None, "é É ı"),
    ]
    items += [
        ("null", None),
        ("absent", "zzz"),
        ("vast", f"{'X' * 100_000} {'苔' * 30}"),
        items[1],
    ]
    results = search(
        add_conflicting_columns(
            create_documents_df(spark, documents), "score", "terms", "item_id", "found"
        ),
        add_conflicting_columns(
            create_df(spark, ITEMS_SCHEMA, items), "block", "before", "doc_id"
        ),
        k=3,
        block_bytes=block_bytes,
    )
    assert_same_rows(results.collect(), reference_bm25_search(documents, items, k=3))


def test_custom_bm25_parameters_match_reference(spark):
    documents = [(i, prose(i, 5 + 9 * i)) for i in range(20)]
    items = [(str(i), prose(-i, 6)) for i in range(4)]
    results = search(
        create_documents_df(spark, documents),
        create_df(spark, ITEMS_SCHEMA, items),
        50,
        Bm25(12, 75),
    )
    assert_same_rows(
        results.collect(), reference_bm25_search(documents, items, 50, 12, 75)
    )


def test_term_in_every_document_has_zero_idf(spark):
    documents = create_documents_df(spark, [(doc_id, "the") for doc_id in range(1000)])
    assert (
        search(documents, create_df(spark, ITEMS_SCHEMA, [("a", "the")])).collect()
        == []
    )


@pytest.mark.parametrize(
    "documents, items",
    [([], [("a", "word")]), ([(1, "word")], []), ([(1, None)], [("a", "b")])],
)
def test_empty_input_returns_no_results(spark, documents, items):
    results = search(
        create_documents_df(spark, documents), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert results.collect() == [] and results.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
