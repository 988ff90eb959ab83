"""Tests for the compression classifier, including held-out accuracy. Junk texts are synthetic."""

import zlib
from statistics import fmean

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from growthmill.llm import quality, queries
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, n_words=60):
    return prose(seed, n_words).upper().replace(" ", "!! $$ ")


CORPUS = [(n, prose(n) if n % 4 else junk(n)) for n in range(200)]
GROUND_TRUTH_LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(spark, LABELS_SCHEMA, GROUND_TRUTH_LABELS)
    return quality.fit_quality_model(create_documents_df(spark, CORPUS), labels, 60)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    scores = queries.quality_scores(spark, data_dir).collect()
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        (row, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert fmean(row.predicted == label for row, label in held_out) >= 0.95
    assert fmean((row.score - label) ** 2 for row, label in held_out) <= 0.04


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, model):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *GROUND_TRUTH_LABELS,
            *GROUND_TRUTH_LABELS,
            (1, None),
            (2, 7),
            (None, 0),
            (999, 0),
        ],
    )
    documents = add_conflicting_columns(
        create_documents_df(spark, CORPUS[::-1] + CORPUS[:9], 7), "quality"
    )
    assert quality.fit_quality_model(documents, labels, 60) == model


def test_scores_every_row_using_only_its_text(spark, model):
    rows = edge_case_documents()
    documents = add_conflicting_columns(create_documents_df(spark, rows), "score")
    scored = quality.score_quality(documents, model).collect()
    assert len(scored) == len(rows)
    assert_conflicting_columns_preserved(scored[0])
    for row in scored:
        assert (
            0 <= row.score <= 1
            and row.score == model.scores([(row.text or "").encode()])[0]
        )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    quality.save_model(spark, model, str(tmp_path))
    with pytest.raises(FileExistsError):
        quality.save_model(spark, quality.QualityModel(b"", b""), str(tmp_path))
    assert quality.load_model(spark, str(tmp_path)) == model


def test_filter_considers_whole_text_regardless_of_length(spark, model):
    rows = [
        (1, prose(500, 20_000)),
        (2, f"{prose(501, 300)} {junk(502, 20_000)}"),
        (3, junk(503)),
    ]
    assert collect_sorted_rows(
        quality.filter_by_quality(create_documents_df(spark, rows), model), "doc_id"
    ) == [(1,)]


def test_learns_spam_from_duplicates_of_one_short_text(spark):
    rows = [(n, prose(n) if n < 100 else junk(0, 8)) for n in range(200)]
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(200)])
    model = quality.fit_quality_model(create_documents_df(spark, rows), labels)
    assert model.bad_dictionary == junk(0, 8).encode()
    scores = model.scores(text.encode() for _, text in rows)
    assert scores[100:].max() < quality.THRESHOLD <= scores[:100].min()


def test_margins_are_differences_of_compressed_sizes(model):
    def compressed_size(text, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(5, zstd_dict, write_dict_id=False)
        return sum(
            len(compressor.compress(text[offset : offset + 512]))
            for offset in range(0, len(text), 512)
        )

    texts = [
        prose(1).encode(),
        junk(2, 30).encode(),
        (prose(3) + junk(4, 500)).encode()[:2048],
    ]
    bytes_saved = [
        compressed_size(text, model.bad_dictionary)
        - compressed_size(text, model.good_dictionary)
        for text in texts
    ]
    assert list(model.margins(texts)) == [
        (n + 4) / len(text) for n, text in zip(bytes_saved, texts)
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents = create_documents_df(spark, [(1, "a"), (2, None)])
    model = quality.fit_quality_model(
        documents, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert (
        collect_sorted_rows(quality.score_quality(documents, model), "score")
        == [(score,)] * 2
    )
    assert quality.score_quality(documents.limit(0), model).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 1), st.integers(1, 5)), min_size=1
    )
)
def test_isotonic_curve_matches_max_min_formula(points):
    def weighted_mean(low, high):
        in_range = [(y, weight) for x, y, weight in points if low <= x <= high]
        return fmean(*zip(*in_range))

    xs = {x for x, *_ in points}
    for x, y in quality.fit_isotonic_curve(points):
        expected = max(
            min(weighted_mean(low, high) for high in xs if high >= x)
            for low in xs
            if low <= x
        )
        assert y == pytest.approx(expected)
