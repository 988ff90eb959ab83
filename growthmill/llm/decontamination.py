"""Detect benchmark contamination in a training corpus using a positional index.

A benchmark has ``item_id`` and ``text`` columns. Each sliding window of ``window_words`` words in
an item is a phrase query; a shorter item yields one phrase, and a null or wordless item yields
none. Matching ignores ASCII case, punctuation and spacing. ``slop`` is the maximum number of extra
words allowed within a phrase match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from growthmill.llm.frames import adaptive_join, exclude_keys
from growthmill.llm.positional_index import PositionalIndex
from growthmill.llm.text import words
from growthmill.runtime import materialize, create_scratch_dir

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct sliding windows as rows of ``item_id`` and ``words``."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    last_start = greatest(size("words") - window_words + 1, lit(1))
    return (
        benchmark.select("item_id", words("text").alias("words"))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window_words).alias("words"))
        .filter(size("words") > 0)
        .distinct()
    )


def contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by any match, and ``item_ids`` holds the sorted, distinct ids
    of matched items. Items with a null id count towards ``n_hit`` but are not listed. A null text
    has no words. Rows with null or duplicate ids are reported separately. An empty benchmark flags
    no rows.
    """
    match_window = Window.partitionBy("row_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(col("end") - greatest("start", previous_max_end), lit(0))
    windows = materialize(benchmark_windows(benchmark, window_words))
    matches = materialize(index.search(windows, slop))
    coverage_by_row = matches.select(
        "row_id", new_hit_count.alias("newly_hit")
    ).groupBy("row_id")
    hit_counts = coverage_by_row.agg(F.sum("newly_hit").alias("n_hit"))
    # Deduplicate first to avoid join fan-out: many items may share a window that occurs many times
    # in a document.
    item_matches = adaptive_join(
        matches.select("row_id", "words").distinct(), windows, "words"
    )
    items_by_row = item_matches.groupBy("row_id").agg(
        collect_set("item_id").alias("item_ids")
    )
    return (
        index.documents()
        .join(hit_counts.join(items_by_row, "row_id"), "row_id", "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def build_scratch_index(documents: DataFrame) -> PositionalIndex:
    """Build a positional index of the documents in shared scratch storage."""
    return PositionalIndex.build(
        documents, create_scratch_dir(documents.sparkSession, "word-index")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns.

    Rows with the same id, including null, are treated as one document and dropped together.
    """
    index = build_scratch_index(documents)
    matches = index.search(benchmark_windows(benchmark, window_words), slop)
    contaminated_docs = adaptive_join(
        index.documents(), matches.select("row_id").distinct(), "row_id"
    )
    join_key = struct(col("doc_id").cast("bigint").alias("id"))
    return exclude_keys(documents, join_key, contaminated_docs.select(join_key))
