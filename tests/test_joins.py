"""Tests that join operators match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from growthmill.operators.joins import (
    KEY_COUNT_COLUMN,
    semi_join_keys,
    fits_broadcast,
    lookup_join,
    measured,
    bloom_filter_rows,
    upsert_by_key,
)
from growthmill.runtime import materialize
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

NUM_ROWS = 30_000


def create_skewed_fact_df(spark, heavy_key, num_partitions=16):
    """Create a fact DataFrame in which half the rows share one join key."""
    is_heavy = col("id") % 2 == 0
    return spark.range(0, NUM_ROWS, numPartitions=num_partitions).select(
        "id", when(is_heavy, lit(heavy_key)).otherwise(col("id") % 500).alias("key")
    )


def create_dimension_df(spark):
    return spark.range(400).select(
        col("id").cast("int").alias("key"), col("id").alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("heavy_key", [7, None])
def test_salted_lookup_matches_plain_join(spark, large_scale, how, heavy_key):
    fact_df = create_skewed_fact_df(spark, heavy_key)
    salted_df = lookup_join(fact_df, create_dimension_df(spark), on="key", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(create_dimension_df(spark), "key", how)
    )


@pytest.mark.parametrize("heavy_key", [7, None])
@pytest.mark.parametrize(
    "inputs, spread_by",
    [(1, "id"), (16, "id"), (64, ())],
    ids=["one file", "few files", "copies"],
)
def test_hot_key_is_distributed_across_partitions(
    spark, large_scale, heavy_key, inputs, spread_by
):
    fact_df = create_skewed_fact_df(spark, heavy_key, inputs)
    joined_df = lookup_join(
        fact_df, create_dimension_df(spark), on="key", spread_by=spread_by
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum("label")
    )
    assert max(row.rows for row in partition_stats_df.collect()) < NUM_ROWS / 5


@pytest.mark.parametrize("heavy_key", [7, None])
def test_detects_hot_key_from_exact_counts(spark, large_scale, heavy_key):
    fact_df = create_skewed_fact_df(spark, heavy_key)
    key_counts_df = fact_df.groupBy("key").agg(count("*").alias(KEY_COUNT_COLUMN))
    joined_df = lookup_join(
        fact_df,
        create_dimension_df(spark),
        on="key",
        spread_by="id",
        sample_from=key_counts_df,
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum("label")
    )
    partition_sizes = [row.rows for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 5


def test_multi_dimension_lookup_shuffles_fact_table_once(spark, large_scale):
    other_dimension_df = (
        create_dimension_df(spark).withColumnRenamed("label", "other").filter("key > 1")
    )
    fact_df = create_skewed_fact_df(spark, 7).withColumn("key", col("key").cast("int"))
    assert (
        get_physical_plan(
            lookup_join(
                fact_df, create_dimension_df(spark), other_dimension_df, on="key"
            )
        ).count("Exchange hash")
        == 3
    )


def test_broadcasts_only_small_dimensions(spark):
    fact_df = create_skewed_fact_df(spark, 7)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(fact_df, create_dimension_df(spark), on="key")
    )
    large_dimension_df = spark.range(10**10).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(fact_df, large_dimension_df, on="key")
    )


def test_small_aggregate_fits_broadcast_once_measured(spark):
    hashed_ids_df = materialize(spark.range(100_000).select(xxhash64("id").alias("id")))
    keys_df = hashed_ids_df.select((col("id") % 3).alias("key")).distinct()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not fits_broadcast(keys_df)
        assert fits_broadcast(measured(keys_df))


def test_upsert_keeps_duplicates_and_never_matches_null_keys(spark):
    target_df = create_df(
        spark, "origin string, id int", [("old", 1), ("old", 2), ("old", None)]
    )
    batch_df = create_df(
        spark, "origin string, id int", [("new", 2), ("new", 2), ("new", None)]
    )
    assert collect_sorted_rows(semi_join_keys(target_df, batch_df, "id")) == [
        ("old", 2)
    ]
    assert collect_sorted_rows(upsert_by_key(target_df, batch_df, "id")) == [
        *[("new", None), ("new", 2), ("new", 2)],
        *[("old", None), ("old", 1)],
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr("growthmill.operators.joins.FILTER_WORDS", 1000)
    keys_df = spark.range(0, 500_000, 100).select(col("id").cast("int"))
    filtered_df = bloom_filter_rows(spark.range(500_000), keys_df, "id")
    assert (
        filtered_df.filter("id % 100 = 0").count() == 5000
        and filtered_df.count() < 12_000
    )
    assert get_physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
