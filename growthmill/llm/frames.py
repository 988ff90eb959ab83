"""DataFrame helpers shared by the corpus operators."""

import json
import pickle
from collections.abc import Mapping, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from growthmill.operators.joins import Keys, estimated_bytes, lookup_join
from growthmill.runtime import materialize

# Broadcast thresholds for ``adaptive_join``: maximum materialized file size and row count.
BROADCAST_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000

ARROW_BATCH_BYTES = 4 << 20

_HASH_STEPS = 1 << 40
# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a table with few input files so that expensive per-row work uses all cores.

    Only tables smaller than one row group per core are shuffled. Results are unaffected.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < cores * _ROW_GROUP_BYTES
    return (
        rows.repartition(cores)
        if is_small and 0 < 2 * len(rows.inputFiles()) <= cores
        else rows
    )


def enrich_by_key(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_columns: Mapping[str, Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per ``key``, and add ``output_columns``.

    Output expressions can reference the lookup columns, which are null for unmatched keys, and
    ``row``, a struct of the input columns. Input columns stay nested during the join to avoid name
    collisions. Skewed keys are salted; ``sample_from`` is a cheaper DataFrame to detect them in.
    """
    packed = rows.select(struct("*").alias("row"), key.alias("key"))
    joined = lookup_join(packed, lookup_df, on="key", sample_from=sample_from)
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in output_columns
    ]
    return joined.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in output_columns.items()),
    )


def exclude_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in the single-column DataFrame ``excluded_keys``."""
    packed = rows.select(struct("*").alias("row"), key.alias("key"))
    distinct_keys = excluded_keys.toDF("key").distinct()
    return adaptive_join(packed, distinct_keys, "key", "left_anti").select("row.*")


def adaptive_join(
    rows: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Materialize ``right``, which is usually small, and broadcast join it if it fits the limits.

    Otherwise, fall back to a shuffle join that salts the skewed keys of ``rows``.
    """
    materialized = materialize(right)
    if (
        estimated_bytes(materialized) <= BROADCAST_BYTES
        and materialized.count() <= BROADCAST_ROWS
    ):
        return rows.join(broadcast(materialized), on, how)
    return lookup_join(rows, materialized, on=on, how=how)


def bounded_sample(
    rows: DataFrame, by: Sequence[str], limit: int, total: int
) -> DataFrame:
    """Sample up to ``limit`` of the ``total`` rows, taking the lowest hashes of the ``by`` columns.

    The sample is independent of partitioning. A prefilter keeps the final sort near ``limit`` rows.
    """
    sample_hash = pmod(xxhash64(lit("sample"), *by), lit(_HASH_STEPS))
    fraction = min(1.0, (2 * limit + 100) / max(total, 1))
    return (
        rows.filter(sample_hash < fraction * _HASH_STEPS)
        .orderBy(sample_hash)
        .limit(limit)
    )


def constant_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Embed a small table of JSON values in the query plan. ``fields`` is a schema: ``a:int,...``."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts in Python workers, unless already configured."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


class _PayloadWithModules:
    """Wrapper that unpickles as its value and includes the code of modules registered by value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PayloadWithModules(value))
