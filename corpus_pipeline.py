"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve the input
columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from growthmill.llm import bpe, decontamination, line_dedup, quality, queries, simhash
from growthmill.llm.tables import read_table
from growthmill.runtime import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Rows are scored on their full text, treating null as empty, so duplicates get the same result.
    """
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared across documents and update ``n_chars``, keeping documents left empty.

    Texts are split without truncation and nulls are preserved. Duplicate rows count as one
    document and are all retained.
    """
    other_columns = struct("*").dropFields("text").alias("others")
    deduped_df = line_dedup.dedupe_lines(docs.select("doc_id", "text", other_columns))
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_dropped") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(value.alias(name) for name, value in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group, including its duplicate rows.

    Fingerprints cover the full text. Null texts and texts with no words form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text at any position, regardless of document length.

    Null texts and texts with no words are kept. Rows with the same ID are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the IDs and decoded text.

    Every row is encoded in full, including duplicates. Null and empty texts produce no tokens.
    """
    return queries.token_digests(
        bpe.round_trip(docs, bpe.load_codec(spark)), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed to the shared directory as Parquet, so losing an executor
    recomputes only part of one stage. A stage's intermediate tables are deleted as soon as its
    output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
