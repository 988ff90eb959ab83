"""Combine ad spend from all sources into one labelled table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthmill.operators.frames import union_all
from growthmill.operators.joins import lookup_join


def union_spend_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-source spend tables, tagging each row with its source's ``short_name``."""
    return union_all(
        table.select(lit(short_name).alias("short_name"), "spend_month", "spend")
        for short_name, table in tables.items()
    )


def label_sources(df: DataFrame, mapping: DataFrame, join_key: str) -> DataFrame:
    """Look up ``source`` and ``channel`` by the short name in ``join_key``; null if unmapped."""
    labels = mapping.select(
        col("short_name").alias(join_key),
        col("source_label").alias("source"),
        "channel",
    )
    return lookup_join(df, labels, on=join_key)


def label_spend(spend: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each spend record, rounded to whole cents, with its month, source and channel."""
    return label_sources(spend, mapping, "short_name").select(
        col("spend_month").alias("month"),
        "source",
        "channel",
        F.round("spend", 2).alias("spend"),
    )


def spend_by_month_source(spend: DataFrame) -> DataFrame:
    """Sum labelled spend per month and source."""
    return spend.groupBy("month", "source").agg(F.sum("spend").alias("spend"))
