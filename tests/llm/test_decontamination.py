"""Test the positional index and benchmark overlap against brute-force text scans."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from growthmill.llm import decontamination, queries, queries_sql
from growthmill.llm.positional_index import PositionalIndex
from growthmill.llm.tables import read_table
from growthmill.runtime import materialize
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
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    session_settings,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(words, phrase, slop=0):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield start, end
                break


def reference_report(rows, items):
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            for offset in range(max(len(item_words) - 9, 1) if item_words else 0):
                for start, end in reference_matches(
                    words, item_words[offset : offset + 10]
                ):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def test_sample_corpus_overlap_matches_reference(spark, data_dir):
    overlap = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap, data_dir, queries_sql.BENCHMARK_OVERLAP)
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(
        read_table(spark, data_dir, "benchmark"), "item_id", "text"
    )
    ids_by_ngram = defaultdict(set)
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        for start in range(len(item_words) - 9):
            ids_by_ngram[*item_words[start : start + 10]].add(str(item_id))

    def build_expected_row(doc_id, words):
        starts = [i for i in range(len(words)) if (*words[i : i + 10],) in ids_by_ngram]
        ids = sorted(
            {item_id for i in starts for item_id in ids_by_ngram[*words[i : i + 10]]}
        )
        n_hit = len({i + offset for i in starts for offset in range(10)})
        return doc_id, len(words), n_hit, len(ids), sha256(",".join(ids)), n_hit > 0

    expected = [
        build_expected_row(doc_id, tokenize_words(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(overlap) == expected and any(row[-1] for row in expected)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, -1])
def test_edge_case_rows_with_and_without_broadcast(
    spark, large_scale, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("growthmill.llm.frames.BROADCAST_ROWS", broadcast_rows)
    passage = prose(7, 14)
    items = [(10, passage), (9, passage), (9, passage)]
    items += [(2, "Two, words!"), (None, "one"), (3, None)]
    items += [
        (4, "..."),
        (5, "long " * 11),
        (6, "É é"),
        (7, prose(2, 10)),
        (8, "never seen"),
    ]
    rows = [
        (100, f"before {passage.replace(' ', '--')}. Again: {passage}"),
        (101, prose(7, 9)),
    ]
    rows += [*edge_case_documents(), (102, f"{prose(7, 11)} two words")]
    index = decontamination.build_scratch_index(
        add_conflicting_columns(create_documents_df(spark, rows), "row_id")
    )
    benchmark = add_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    report = decontamination.contamination_report(index, benchmark)
    assert_same_rows(report.collect(), reference_report(rows, items))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_on_persisted_index(spark, tmp_path, slop):
    rng = Random(slop)
    texts = [rng.choices("aaabbcd", k=40) for _ in range(20)]
    phrases = {tuple(rng.choices("aabcd", k=rng.randint(1, 6))) for _ in range(40)}
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    PositionalIndex.build(create_documents_df(spark, rows), f"{tmp_path}/index")
    index = PositionalIndex(spark, f"{tmp_path}/index")
    phrases_df = create_df(
        spark, "words array<string>", [(words,) for words in [*phrases, None, ()]]
    )
    matches = index.search(phrases_df, slop).join(index.documents(), "row_id")
    expected = [
        (doc_id, list(phrase), *span)
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for span in reference_matches(words, phrase, slop)
    ]
    assert_same_rows(
        matches.select("doc_id", "words", "start", "end").collect(), expected
    )


def count_scanned_rows(df):
    """Execute the query and return the output row count of its first Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_index_stores_term_counts_and_prunes_scans(spark, tmp_path, request):
    rows = [
        (doc_id, f"{'the cat and the hat ' * 100} rare{doc_id}")
        for doc_id in range(1000)
    ]
    spark.conf.set("parquet.page.row.count.limit", "1000")
    request.addfinalizer(lambda: spark.conf.unset("parquet.page.row.count.limit"))
    index = PositionalIndex.build(create_documents_df(spark, rows), str(tmp_path))
    counts = Counter(word for _, text in rows for word in tokenize_words(text))
    terms = create_df(
        spark, "term string", [(term,) for term in [*counts, "absent", None]]
    )
    assert dict(collect_sorted_rows(index.lexicon(terms), "term", "count")) == counts
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rare_postings = index.postings(terms.filter("term like 'rare%'"))
        for result in (rare_postings, index.documents()):
            assert (
                result.count()
                == len(rows)
                <= count_scanned_rows(result)
                < counts.total() / 10
            )
        assert (
            count_scanned_rows(index.postings(terms.filter("term = 'cat'")))
            < counts.total() * 0.7
        )


@pytest.mark.parametrize("n_rows", [2000, 6000])
def test_segment_size_is_bounded_regardless_of_partition_size(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(
        "growthmill.llm.positional_index.SEGMENT_WORDS", 5000, raising=False
    )
    duplicates = [(7, prose(7, 50))] * (n_rows // 2)
    rows = [
        *duplicates,
        *((doc_id, prose(doc_id, 50)) for doc_id in range(n_rows // 2)),
    ]
    PositionalIndex.build(create_documents_df(spark, rows).coalesce(1), str(tmp_path))
    segments = (
        spark.read.parquet(f"{tmp_path}/postings")
        .groupBy("_metadata.file_name")
        .count()
    )
    sizes = [size for _, size in segments.collect()]
    assert max(sizes) < 10_000
    assert sum(sizes) == sum(len(tokenize_words(text)) + 1 for _, text in rows)


def test_edge_case_rows_across_multiple_segments(spark, monkeypatch):
    rows = [
        *edge_case_documents(),
        *[(None, prose(7, 14)), (1, prose(7, 14)), (2, None)] * 3,
    ]
    items = [(1, prose(7, 12)), (2, "one"), (3, None)]
    n_words = sum(len(tokenize_words(text)) for _, text in rows)
    words_per_segment = n_words / (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        "growthmill.llm.positional_index.SEGMENT_WORDS", words_per_segment
    )
    monkeypatch.setattr("growthmill.llm.positional_index.LAYOUT_SAMPLE", 1.0)
    index = decontamination.build_scratch_index(create_documents_df(spark, rows))
    report = decontamination.contamination_report(
        index, create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(report.collect(), reference_report(rows, items))


def test_shared_ngram_is_not_materialized_per_item(spark, monkeypatch):
    prefix = " ".join(f"stem{i}" for i in range(10))
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized := materialize(df)).count())
        return materialized

    for module in ("decontamination", "positional_index", "frames"):
        monkeypatch.setattr(
            f"growthmill.llm.{module}.materialize", materialize_and_count
        )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(n, f"{prefix} answer{n}") for n in range(2000)]
    )
    index = decontamination.build_scratch_index(
        create_documents_df(spark, [(1, f"{prefix} and " * 2000)])
    )
    report = decontamination.contamination_report(index, benchmark)
    assert collect_sorted_rows(report) == [(1, 22_000, 20_000, list(range(2000)), True)]
    assert max(row_counts) < 25_000


def test_drops_contaminated_documents(spark):
    rows = [(1, prose(1)), (2, prose(2)), (3, None), (None, prose(1))]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(0, prose(1, 12))])
    clean_df = decontamination.drop_contaminated(
        add_conflicting_columns(create_documents_df(spark, rows)), benchmark
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (3,)]
    assert_conflicting_columns_preserved(clean_df.first())


@pytest.mark.parametrize("rows, items", [([], [(0, "a")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    index = decontamination.build_scratch_index(create_documents_df(spark, rows))
    report = decontamination.contamination_report(
        index, create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(report.collect(), reference_report(rows, items))
