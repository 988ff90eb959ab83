"""Test the DataFrame helpers that control partitioning for the corpus operators."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from growthmill.llm import frames, quality
from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def cores(spark):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("needs more than one core")
    return spark.sparkContext.defaultParallelism


def round_trip_parquet(df, folder):
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.parquet(f"{folder}/rows")


def test_single_file_is_repartitioned_across_all_cores(spark, tmp_path, cores):
    df = round_trip_parquet(
        spark.range(10 * cores, numPartitions=1).select(lit("copy")), tmp_path
    )
    partition_sizes = (
        frames.ensure_parallelism(df).groupBy(spark_partition_id()).count()
    )
    assert collect_sorted_rows(partition_sizes, "count") == [(10,)] * cores


def test_many_files_are_not_shuffled(spark, tmp_path, cores):
    df = round_trip_parquet(spark.range(10 * cores, numPartitions=cores), tmp_path)
    assert frames.ensure_parallelism(df) is df


def test_file_with_many_row_groups_is_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 1)
    df = round_trip_parquet(spark.range(10_000, numPartitions=1), tmp_path)
    assert frames.ensure_parallelism(df) is df


def test_quality_filter_scores_after_repartitioning(spark, tmp_path, cores):
    documents = round_trip_parquet(
        create_documents_df(spark, edge_case_documents(), partitions=1), tmp_path
    )
    plan = get_physical_plan(
        quality.filter_by_quality(documents, quality.QualityModel(b"", b""))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Exchange RoundRobin")
