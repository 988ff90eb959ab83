"""Tests for the pipeline on a synthetic corpus with one injected test case per stage."""

import pytest

import corpus_pipeline
from growthmill.llm import bpe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

FOOTER = prose("footer", 10)


def write_corpus(spark, folder, documents, labels, benchmark):
    document_rows = [
        (doc_id, text, text and len(text) or 0) for doc_id, text in documents
    ]
    tables = {
        "documents": add_conflicting_columns(
            create_df(spark, f"{DOCUMENTS_SCHEMA}, n_chars bigint", document_rows),
            "n_lines",
        ),
        "labels": create_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", benchmark),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 150) for doc_id in range(60)}
    junk_texts = {
        doc_id: prose(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    injected_texts = {
        doc_id: f"{clean_texts[doc_id]}\n{FOOTER}" for doc_id in (0, 1, 2)
    }
    injected_texts |= {
        200: clean_texts[3].replace(" ", "  ", 1),
        201: f"{prose(201)} {prose('item', 12)}",
    }
    labels = [
        (doc_id, int(doc_id in clean_texts)) for doc_id in [*clean_texts, *junk_texts]
    ]
    documents = (clean_texts | junk_texts | injected_texts).items()
    folder = write_corpus(spark, tmp_path, documents, labels, [(0, prose("item", 30))])
    decoded = bpe.decode_tokens(
        corpus_pipeline.run(spark, folder), bpe.load_codec(spark)
    )
    expected = clean_texts | {2: injected_texts[2]}
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (n, expected[n].encode()) for n in expected
    ]


@pytest.mark.parametrize(
    "rows", [[], [*edge_case_documents(), *((n, FOOTER) for n in (70, 71, 72))]]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, tmp_path, rows):
    junk_rows = [
        (n, prose(n).upper().replace(" ", "!! ")) for n in range(100, 110) if rows
    ]
    labels = [(doc_id, 1) for doc_id, _ in rows] + [
        (doc_id, 0) for doc_id, _ in junk_rows
    ]
    rows = rows + junk_rows
    folder = write_corpus(
        spark, tmp_path, rows, labels, [(0, "long " * 12), (None, None)]
    )
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    n_chars = sum(len(text or "") for _, text in rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, folder)
        assert result.dtypes == documents.dtypes
        output_rows = result.collect()
        assert (
            not rows or 0 < sum(row.n_chars for row in output_rows) < n_chars
        ), "the stage takes effect"
        for row in output_rows:
            assert_conflicting_columns_preserved(row)
            assert row.n_lines == "n_lines" and row.n_chars == len(row.text or "")
    assert corpus_pipeline.tokenize(spark, documents, folder).count() == len(rows)
