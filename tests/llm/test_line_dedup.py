"""Tests for line deduplication against a reference implementation, and for index maintenance."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from growthmill.llm import queries, queries_sql
from growthmill.llm.line_dedup import (
    LineIndex,
    estimate_bucket_count,
    dedupe_lines,
    hash_lines,
)
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    prose,
    sha256,
    add_conflicting_columns,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    fail_before_publish,
)

FOOTER = "All rights are reserved here"


def reference_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_sample_corpus_matches_reference(spark, data_dir):
    deduped = queries.deduped_lines(spark, data_dir)
    assert_matches_sql(deduped, data_dir, queries_sql.DEDUPED_LINES)
    reference_rows = reference_dedup(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, *counts, sha256(text or ""))
        for doc_id, text, *counts in reference_rows
    ]
    assert collect_sorted_rows(deduped) == expected


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_reference_for_any_batch_count(spark, large_scale, batches):
    rng = Random(0)
    lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f" {FOOTER}",
        "🌿" * 19,
        "🌿" * 20,
        "É" * 20,
        "",
    ]
    lines += ["é" * 20, *(prose(seed, 8) for seed in range(80))]
    rows = [(100 + n, "\n".join(rng.choices(lines, k=5))) for n in range(60)]
    rows += [
        *edge_case_documents(),
        (None, FOOTER),
        (50, FOOTER),
        (60, f"{FOOTER}\n" * 20_000),
    ]
    documents = add_conflicting_columns(create_documents_df(spark, rows), "n_lines")
    result = dedupe_lines(documents, batches=batches).collect()
    assert_conflicting_columns_preserved(result[0])
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result]
    assert_same_rows(actual, reference_dedup(rows))


def test_index_supports_compaction_reopening_and_idempotent_replay(
    spark, tmp_path, large_scale
):
    def open_index():
        return LineIndex(
            spark, f"{tmp_path}/it's an index", runs_per_level=2, buckets=2
        )

    batches = [
        create_documents_df(spark, [(n, f"{FOOTER}\n{prose(n, 8)}")], 1)
        for n in range(5)
    ]
    assert open_index().shared_lines().isEmpty()
    with fail_before_publish("it's an index"), pytest.raises(Stopped):
        open_index().add(batches[0], "0")
    levels = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        open_index().add(batches[batch_id], str(batch_id))
        levels.append(open_index().levels())
    assert levels == [[0], [1], [1], [1, 0], [2], [2, 0]]

    index = open_index()
    assert collect_sorted_rows(index.shared_lines(), "n_documents", "owner") == [(5, 0)]
    assert [index.clean(batch).first().n_dropped for batch in batches[:2]] == [0, 1]
    assert len(index.unused_paths()) == 7
    assert (
        max(len(list(run.glob("part-*"))) for run in tmp_path.rglob("first_seen")) == 2
    )
    plan = get_physical_plan(
        index.unseen(hash_lines(create_documents_df(spark, [(9, FOOTER)])))
    )
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    assert plan.count("Sort [") == 1
    operator_pairs = pairwise(get_physical_plan(index.shared_lines()).splitlines())
    assert all(
        "HashAggregate" in child
        for parent, child in operator_pairs
        if "Sort [" in parent
    )
    with pytest.raises(ValueError, match="min_length"):
        LineIndex(spark, f"{tmp_path}/it's an index", min_length=5)


def test_bucket_count_scales_with_line_count(spark):
    assert [
        estimate_bucket_count(spark, n_lines) for n_lines in (0, 10**9, 10**13)
    ] == [8, 125, 100_000]


def test_empty_input(spark):
    assert dedupe_lines(create_documents_df(spark, [])).collect() == []
