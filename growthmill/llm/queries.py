"""Predefined corpus queries. Each applies one operator to a full table in a data directory.

Large values, such as texts and token ids, are reported as SHA-256 digests so that results are easy
to compare across runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from growthmill.llm import bpe, decontamination, quality, secret_scan, simhash, warc
from growthmill.llm.lexical_search import search
from growthmill.llm.line_dedup import dedupe_lines
from growthmill.llm.neighbours import CodeIndex
from growthmill.llm.sharding import assign_shards
from growthmill.llm.tables import read_table
from growthmill.llm.text import utf8
from growthmill.runtime import create_scratch_dir

FOLDS = 5
NEIGHBOURS = 20
QUERY_EVERY = 20
SHARDS = 24
SEARCH_RESULTS = 10


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_quality(documents, quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id", "n_lines", "n_dropped", _sha256(utf8("text")).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the items matched."""
    index = decontamination.build_scratch_index(
        read_table(spark, data_dir, "documents")
    )
    report = decontamination.contamination_report(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    warc.write_archive(pages, archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(round_trip: DataFrame, *extra_cols: str) -> DataFrame:
    """Summarise ``token_ids`` and ``decoded`` per ``doc_id``, passing ``extra_cols`` through."""
    token_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(token_ids).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        *extra_cols,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return token_digests(bpe.round_trip(documents, bpe.load_codec(spark)))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return CodeIndex.build(embeddings).search(query_vectors, NEIGHBOURS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a regex-match digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERN_KINDS),
        _sha256(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS))).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_findings("literal"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards whose row counts differ by at most 1.

    ``size`` is the text's byte length plus 8 for the id. ``grown_shard`` is null because, with
    bounded loads, a row's shard in a larger ring also depends on the other rows.
    """
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("bigint") + 8).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(sizes, SHARDS).withColumn("grown_shard", lit(None).cast("int"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(documents, items, SEARCH_RESULTS)
