"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from growthmill.runtime import materialize, get_shuffle_partitions

Keys = str | Sequence[str]

SAMPLE_FRACTION = 0.01
# Keys beyond this limit each account for under 0.1% of the rows and are not salted.
MAX_SALTED_KEYS = 1000
# Skewed keys are split into salt buckets, sized so that this many fill an average partition.
# Buckets are hash-partitioned, so they must be small to distribute evenly.
SALT_BUCKETS_PER_PARTITION = 32

# Column holding the fact row count in a summary with one row per key.
KEY_COUNT_COLUMN = "_key_rows"

# Bloom filter size in 64-bit words (bounds the broadcast), and the bits each key sets in its word.
FILTER_WORDS = 1 << 21
_FILTER_BITS = 5

_SALT_COLUMN = "_salt"


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def measured(df: DataFrame) -> DataFrame:
    """Materialize a dimension unless its size estimate already allows a broadcast.

    Use this when it is likely far smaller than its inputs, so joins are planned on its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def _row_counts(df: DataFrame, value: Column) -> DataFrame:
    """Count ``rows`` per ``value``, with the total under null. Sample unless ``df`` has counts."""
    if KEY_COUNT_COLUMN in df.columns:
        counts = df.select(value.alias("value"), col(KEY_COUNT_COLUMN).alias("rows"))
        return counts.union(counts.agg(lit(None), zeroifnull(F.sum("rows"))))
    sample = df.select(value.alias("value")).sample(SAMPLE_FRACTION, seed=0)
    return sample.rollup("value").agg(count("*").alias("rows"))


def _find_skewed_values(df: DataFrame, value: Column, min_share: float) -> dict:
    """Return the values whose share of rows exceeds ``min_share``, mapped to their shares."""
    counts = _row_counts(df, value).orderBy(desc("rows")).take(MAX_SALTED_KEYS + 1)
    total = max((row.rows for row in counts), default=0)
    shares = {row.value: row.rows / total for row in counts if row.value is not None}
    return {value: share for value, share in shares.items() if share > min_share}


def _build_salt_columns(
    facts: DataFrame, keys: Sequence[str], spread_by: Keys
) -> tuple[Column, Column] | tuple[None, None]:
    """Return the fact salt and the dimension salt array, or (None, None) if no key is skewed."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    skewed_shares = _find_skewed_values(facts, key_hash, min_share=0.5 / num_partitions)
    if not skewed_shares:
        return None, None
    bucket_counts = [
        math.ceil(share * num_partitions * SALT_BUCKETS_PER_PARTITION)
        for share in skewed_shares.values()
    ]
    buckets_by_hash = map_from_arrays(
        lit(list(skewed_shares)).cast("array<bigint>"), lit(bucket_counts)
    )
    num_salts = when(
        key_hash.isin(*skewed_shares), buckets_by_hash[key_hash]
    ).otherwise(1)
    # Unlike a random salt, this is deterministic across task retries. The input partition ID is
    # included so that even exact duplicates are spread across buckets.
    salt_hash = sum(
        (F.hash(name).cast("long") for name in _normalize_keys(spread_by)),
        spark_partition_id(),
    )
    return pmod(salt_hash, num_salts).cast("int"), sequence(lit(0), num_salts - 1)


def lookup_join(
    facts: DataFrame,
    *dimensions: DataFrame,
    on: Keys,
    how: str = "left",
    spread_by: Keys = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to dimensions that have one row per join key, handling skew in the facts.

    A dimension within the broadcast threshold is broadcast. Otherwise skewed keys, including null,
    are salted: their fact rows are split by input partition and the ``spread_by`` columns, and
    their dimension rows are replicated for each salt. All dimensions share that single shuffle.

    Skewed keys are detected by sampling, which affects partition balance but never the result.
    ``sample_from`` is a DataFrame with the same skewed keys that is cheaper to scan than the facts.
    If it is a summary with ``KEY_COUNT_COLUMN``, its exact counts are used instead of a sample.
    """
    keys = _normalize_keys(on)
    broadcast_flags = [fits_broadcast(dimension) for dimension in dimensions]
    fact_salt = dimension_salts = None
    if not all(broadcast_flags):
        fact_salt, dimension_salts = _build_salt_columns(
            facts if sample_from is None else sample_from, keys, spread_by
        )
    joined = facts if fact_salt is None else facts.withColumn(_SALT_COLUMN, fact_salt)
    for dimension, can_broadcast in zip(dimensions, broadcast_flags):
        if can_broadcast:
            joined = joined.join(broadcast(dimension), keys, how)
        elif fact_salt is None:
            joined = joined.join(dimension, keys, how)
        else:
            joined = joined.join(
                dimension.withColumn(_SALT_COLUMN, explode(dimension_salts)),
                [*keys, _SALT_COLUMN],
                how,
            )
    return joined.drop(_SALT_COLUMN)


def semi_join_keys(df: DataFrame, ids: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key is in ``ids``. Null keys never match."""
    distinct_keys = ids.select(*_normalize_keys(keys)).distinct()
    return lookup_join(df, distinct_keys, on=keys, how="left_semi").select(*df.columns)


def bloom_filter_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``ids``, plus some false positives, without shuffling ``df``.

    Builds a blocked Bloom filter of at most ``FILTER_WORDS`` rows, regardless of the number of IDs.
    The false positive rate is 1% at ten million IDs, and much lower with fewer.
    """
    key_col = col(key).cast(df.schema[key].dataType)
    word_index = pmod(F.hash(key_col), lit(FILTER_WORDS))
    bit_offsets = (
        shiftright(xxhash64(key_col), 6 * i).bitwiseAND(63) for i in range(_FILTER_BITS)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def anti_join_keys(df: DataFrame, ids: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key is not in ``ids``. Null keys never match."""
    distinct_keys = ids.select(*_normalize_keys(keys)).distinct()
    return lookup_join(df, distinct_keys, on=keys, how="left_anti").select(*df.columns)


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Keys, precedence: str | None = None
) -> DataFrame:
    """Upsert a batch by dropping the target rows with matching keys and appending all batch rows.

    Columns missing from either side are filled with null. If a ``precedence`` column is given,
    a batch row is ignored when the target has the same key with a greater value in that column.
    """
    if precedence:
        matched_by_key = semi_join_keys(target, batch, keys).groupBy(
            *_normalize_keys(keys)
        )
        target_precedence = measured(
            matched_by_key.agg(F.max(precedence).alias("_held"))
        )
        is_stale = (col(precedence) < col("_held")).eqNullSafe(True)
        batch = measured(
            lookup_join(batch, target_precedence, on=keys)
            .filter(~is_stale)
            .select(*batch.columns)
        )
    return anti_join_keys(target, batch, keys).unionByName(
        batch, allowMissingColumns=True
    )
