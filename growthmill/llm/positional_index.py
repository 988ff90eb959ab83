"""A positional inverted index, with exact phrase and proximity search.

The index is partitioned by document (Manning, Raghavan and Schuetze, "Introduction to Information
Retrieval", chapters 2 and 20): the corpus is split into segments small enough to sort in memory,
and each is written as one Parquet file with postings clustered by term. Building the index shuffles
no postings, and even the most frequent term's posting list is distributed across all segments.

Each segment is sorted by bucket (the ``shelf`` column). Frequent terms are bucketed by frequency
and the rest by hash. A lexicon stores each term's bucket and exact count, so a search selects its
rarest terms without reading postings, and Parquet's page index skips irrelevant buckets. All data
processing uses built-in Spark functions.
"""

import math
from collections.abc import Set
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from growthmill.llm.frames import adaptive_join, ensure_parallelism
from growthmill.llm.text import words
from growthmill.operators.joins import lookup_join
from growthmill.runtime import materialize

# Maximum number of terms bucketed by frequency, and the fraction of documents sampled to find them.
# Both affect only the physical layout, never counts or matches.
FREQUENT_TERMS = 4096
LAYOUT_SAMPLE = 0.01
# Target words per segment. Sorting takes about 100 bytes per word, so a task uses under 200 MB.
SEGMENT_WORDS = 1_800_000

_DOCUMENT_BUCKET = 0
_HASH_BUCKETS = 64
_ORDER_BITS = 16

_POSTINGS_SCHEMA = "shelf int, term string, row_id bigint, position int, doc_id bigint"
_LEXICON_SCHEMA = "term string, shelf int, count bigint"
# Identifies a candidate phrase match. ``origin`` is the rarest term's position minus its offset.
_CANDIDATE_KEY = ["phrase", "row_id", "origin"]


class PositionalIndex:
    """An index of all word positions in a corpus, persisted in a folder for repeated searches.

    Each input row gets a unique ``row_id``, so rows with null or duplicate ids are indexed separately.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{folder}/postings"
        )
        self._lexicon = spark.read.schema(_LEXICON_SCHEMA).parquet(f"{folder}/lexicon")

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> "PositionalIndex":
        """Index the full ``text`` of every document in a new or empty folder."""
        # A trailing sentinel posting with a null term records the document's id and word count.
        terms = concat(words("text"), array(lit(None).cast("string")))
        sentinel_doc_id = when(col("term").isNull(), col("doc_id").cast("bigint"))
        bucket = coalesce(
            when(col("term").isNull(), _DOCUMENT_BUCKET),
            "frequent_shelf",
            shiftrightunsigned("hash", _ORDER_BITS) % _HASH_BUCKETS + 1,
        )
        # A single three-byte integer key lets Spark's radix sort finish in three passes.
        sort_key = shiftleft("shelf", _ORDER_BITS) + pmod(
            F.hash("term"), lit(1 << _ORDER_BITS)
        )
        sample_counts = _sample_term_counts(documents)
        (
            _partition_documents(ensure_parallelism(documents), sample_counts)
            .select("doc_id", "text", monotonically_increasing_id().alias("row_id"))
            .select("doc_id", "row_id", posexplode(terms).alias("position", "term"))
            .withColumn("hash", F.hash("term"))
            .join(broadcast(_frequent_term_buckets(sample_counts)), "hash", "left")
            .select(
                bucket.alias("shelf"),
                "term",
                "row_id",
                "position",
                sentinel_doc_id.alias("doc_id"),
            )
            .sortWithinPartitions(sort_key)
            .write.parquet(f"{folder}/postings")
        )
        spark = documents.sparkSession
        postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{folder}/postings")
        term_counts = (
            postings.filter(col("shelf") != _DOCUMENT_BUCKET)
            .groupBy("term", "shelf")
            .count()
        )
        term_counts.write.parquet(f"{folder}/lexicon")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``row_id``, ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self._entries.filter(col("shelf") == _DOCUMENT_BUCKET)
        return sentinels.select(
            "row_id", "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def lexicon(self, terms: DataFrame) -> DataFrame:
        """Return ``term``, ``shelf`` and ``count`` for the given terms that occur in the corpus."""
        return adaptive_join(
            self._lexicon, terms.select("term").distinct(), "term", "left_semi"
        )

    def postings(self, terms: DataFrame) -> DataFrame:
        """Return ``term``, ``row_id`` and ``position`` for every occurrence of the given terms."""
        return self._lists(self.lexicon(terms))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for each distinct ``words`` array and return ``words, row_id, start, end``.

        A match has all the words in order, with at most ``slop`` other words between them in total.
        Positions are zero-based word offsets, and ``end`` is exclusive. Each start is reported once,
        with its earliest end. Null and empty phrases match nothing.

        Candidates come from the postings of a phrase's rarest term, and the second rarest prunes
        nearly all of them. Longer posting lists are then joined only for the remaining documents.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        distinct_phrases = (
            phrases.select("words").filter(array_size("words") > 0).distinct()
        )
        keyed_phrases = materialize(
            distinct_phrases.withColumn("phrase", monotonically_increasing_id())
        )
        terms = self._terms_by_rarity(keyed_phrases)
        rarest = terms.filter(col("rarity") == 1).select("phrase", "term", "offset")
        second_rarest = terms.filter(col("rarity") == least(lit(2), "length"))

        rare_postings = materialize(self._lists(terms.filter(col("rarity") <= 2)))
        candidates = adaptive_join(rare_postings, rarest, "term").select(
            "phrase", "row_id", (col("position") - col("offset")).alias("origin")
        )
        pruned_candidates = materialize(
            _intersect_postings(candidates, second_rarest, rare_postings, slop)
            .select(*_CANDIDATE_KEY)
            .distinct()
        )
        postings = self._lists(
            terms, within=pruned_candidates.select("row_id").distinct()
        )
        matches = _match_word_sequences(
            _intersect_postings(pruned_candidates, terms, postings, slop), slop
        )
        return adaptive_join(materialize(matches), keyed_phrases, "phrase").select(
            "words", "row_id", "start", "end"
        )

    def _lists(self, terms: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Read postings for terms with a known bucket, optionally limited to row ids in ``within``."""
        term_buckets = materialize(terms.select("term", "shelf").dropna().distinct())
        buckets = {
            bucket for (bucket,) in term_buckets.select("shelf").distinct().collect()
        }
        postings = self._entries.filter(_in_buckets(buckets)).select(
            "term", "row_id", "position"
        )
        if within is not None:
            postings = adaptive_join(postings, within, "row_id", "left_semi")
        return adaptive_join(postings, term_buckets, "term", "left_semi")

    def _terms_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by corpus frequency, with ``rarity`` 1 for the least frequent."""
        terms = phrases.select(
            "phrase",
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
        frequencies = materialize(self.lexicon(terms))
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        terms_with_counts = lookup_join(
            terms, frequencies, on="term", spread_by="phrase"
        )
        return materialize(
            terms_with_counts.withColumn("rarity", row_number().over(rarity_window))
        )


def _sample_term_counts(documents: DataFrame) -> DataFrame:
    """Count occurrences of each term ``hash`` in a sample of the documents."""
    sample = documents.select("text").sample(LAYOUT_SAMPLE, seed=0)
    terms = sample.select(explode(words("text")).alias("term"))
    return materialize(terms.groupBy(F.hash("term").alias("hash")).count())


def _partition_documents(documents: DataFrame, sample_counts: DataFrame) -> DataFrame:
    """Repartition documents round-robin into segments of about ``SEGMENT_WORDS`` words.

    Postings are roughly twenty times the size of the stored text, so sorting a whole input split
    would spill. Repartitioning is skipped if the corpus has at most one segment per core.
    """
    n_words = sample_counts.agg(zeroifnull(F.sum("count"))).first()[0] / LAYOUT_SAMPLE
    n_segments = math.ceil(n_words / SEGMENT_WORDS)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return documents.repartition(n_segments) if n_segments > parallelism else documents


def _frequent_term_buckets(sample_counts: DataFrame) -> DataFrame:
    """Assign the top ``FREQUENT_TERMS`` term hashes to buckets, two per doubling of frequency."""
    bucket = (2 * log2("count")).cast("int") + _HASH_BUCKETS + 1
    frequent_terms = sample_counts.orderBy(desc("count"), "hash").limit(FREQUENT_TERMS)
    return materialize(frequent_terms.select("hash", bucket.alias("frequent_shelf")))


def _in_buckets(buckets: Set[int]) -> Column:
    """Build a predicate that matches ``buckets`` as contiguous ranges.

    With an IN list, Parquet would not skip any pages between the list's minimum and maximum.
    """
    range_starts = sorted(bucket for bucket in buckets if bucket - 1 not in buckets)
    range_ends = sorted(bucket for bucket in buckets if bucket + 1 not in buckets)
    return reduce(or_, map(col("shelf").between, range_starts, range_ends), lit(False))


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to the postings of ``terms`` within ``slop`` of their expected positions."""
    expected_position = col("origin") + col("offset")
    return (
        adaptive_join(
            candidates, terms.select("phrase", "length", "offset", "term"), "phrase"
        )
        .withColumn(
            "position",
            explode(sequence(expected_position - slop, expected_position + slop)),
        )
        .join(postings, ["row_id", "position", "term"])
    )


def _match_word_sequences(candidate_postings: DataFrame, slop: int) -> DataFrame:
    """Match phrases greedily from each start, taking the earliest position of each subsequent word."""

    def extend_match(acc: Column, posting: Column) -> Column:
        is_next_term = (posting["offset"] == acc["offset"] + 1) & (
            posting["position"] > acc["position"]
        )
        return when(is_next_term, posting).otherwise(acc)

    is_complete = col("last.offset") == col("length") - 1
    is_within_slop = col("last.position") - col("first.position") < col("length") + slop
    return (
        candidate_postings.groupBy(*_CANDIDATE_KEY, "length")
        .agg(sort_array(collect_list(struct("offset", "position"))).alias("places"))
        .withColumn(
            "first", explode(F.filter("places", lambda posting: posting["offset"] == 0))
        )
        .withColumn("last", aggregate("places", "first", extend_match))
        .filter(is_complete & is_within_slop)
        .groupBy("phrase", "row_id", col("first.position").alias("start"))
        .agg((F.min("last.position") + 1).alias("end"))
    )
