"""Read raw ad spend, delivered as one Parquet table per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.types import StructType

from growthmill.sources.inputs import SCHEMAS

TABLE_PREFIX = "spend_"


def read_spend_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the tables ``<folder>/table=spend_<short_name>``, tagging each row with its source.

    However many sources there are, this is a single scan.
    """
    output_schema = StructType.fromDDL(SCHEMAS["ad_spend"])
    file_schema = StructType(
        [field for field in output_schema if field.name != "short_name"]
    )
    tables_df = spark.read.schema(file_schema.add("table", "string")).parquet(folder)
    short_name = substr("table", lit(len(TABLE_PREFIX) + 1))
    spend_df = tables_df.filter(col("table").startswith(TABLE_PREFIX))
    return spend_df.withColumn("short_name", short_name).select(*output_schema.names)
