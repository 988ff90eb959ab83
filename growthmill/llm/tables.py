"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<data_dir>/<name>.parquet``.

    The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
    (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
    ``conversations`` (conv_id, turn, role, text).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
