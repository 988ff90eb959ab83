"""Reports for the dashboard that monitors warehouse builds, data tests and source tables.

Run history can be skewed towards one job, so no report sends all of a job's rows to a single task.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from growthmill.functions.times import (
    local_time,
    parse_iso_utc,
    seconds_between,
    time_literal,
)
from growthmill.operators.audit import (
    ELEMENT_TYPES,
    add_test_metadata,
    response_elements,
    run_elements,
)
from growthmill.operators.frames import union_all
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordering import exclusive_cumulative_sum, trailing_aggregates
from growthmill.runtime import materialize

BASELINE_BUILDS = 10


def run_health_daily(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate runs, model errors, build time and test failures by job and local date."""

    def aggregate_daily(df: DataFrame, **measures: Column) -> DataFrame:
        run_date = col("run_started_at_pt").cast("date").alias("run_date_pt")
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        return df.groupBy("job_id", run_date).agg(*agg_exprs)

    daily_metrics = union_all(
        [
            aggregate_daily(
                runs.withColumn(
                    "run_started_at_pt", local_time(parse_iso_utc(runs.started_at))
                ),
                n_runs=count("*"),
                n_scheduled=count_if("is_scheduled"),
            ),
            aggregate_daily(
                run_elements(runs, responses, "models", ["status", "execution_time"]),
                n_models=count("*"),
                n_model_errors=count_if(col("status") == "error"),
                model_seconds=F.sum("execution_time"),
            ),
            aggregate_daily(
                run_elements(runs, responses, "tests", ["fail", "warn"]),
                n_tests=count("*"),
                n_tests_failed=count_if("fail"),
                n_tests_warned=count_if("warn"),
            ),
        ]
    )
    group_keys = ["job_id", "run_date_pt"]
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in daily_metrics.drop(*group_keys).columns
    )
    return daily_metrics.groupBy(group_keys).agg(*totals)


def model_timing_summary(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute outcome counts and the total, exact median and max build time per job and model.

    Builds are aggregated into a histogram of execution times. The median comes from the one or
    two bins that contain the midpoint of the model's range in the cumulative count.
    """
    columns = ["unique_id", "status", "skip", "execution_time"]
    builds = run_elements(runs, responses, "models", columns)
    seconds = when(col("status") == "success", col("execution_time")).alias("seconds")
    histogram = builds.groupBy(
        struct("job_id", "unique_id").alias("model"), seconds
    ).agg(
        count("*").alias("n_executions"),
        count_if(col("status") == "error").alias("n_errors"),
        count_if("skip").alias("n_skipped"),
    )
    timed_count = when(col("seconds").isNotNull(), col("n_executions")).otherwise(0)
    bins = materialize(
        exclusive_cumulative_sum(histogram, ["model", "seconds"], timed_count, "before")
    )
    midpoints = bins.groupBy("model").agg(
        (F.min("before") + F.sum(timed_count) / 2).alias("middle")
    )
    is_median_bin = col("middle").between(col("before"), col("before") + timed_count)
    model_stats = materialize(
        lookup_join(bins, midpoints, on="model")
        .groupBy("model.job_id", "model.unique_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_executions", "n_errors", "n_skipped")
            ),
            F.sum(col("seconds") * timed_count).alias("total_seconds"),
            avg(when(is_median_bin, col("seconds"))).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    job_totals = model_stats.groupBy("job_id").agg(
        F.sum("total_seconds").alias("job_seconds")
    )
    share = try_divide("total_seconds", "job_seconds").alias("share_of_job")
    return lookup_join(model_stats, job_totals, on="job_id").select(
        *model_stats.columns, share
    )


def model_timing_trend(
    runs: DataFrame, responses: DataFrame, baseline_builds: int = BASELINE_BUILDS
) -> DataFrame:
    """Compare each successful build time with the moving average of the model's previous builds."""
    builds = (
        run_elements(
            runs, responses, "models", ["unique_id", "status", "execution_time"]
        )
        .filter(col("status") == "success")
        .dropna(subset=["unique_id", "execution_time", "run_started_at"])
        .groupBy("job_id", "unique_id", "run_id", "run_started_at")
        .agg(F.max("execution_time").alias("execution_time"))
    )
    with_baseline = trailing_aggregates(
        builds,
        by=["job_id", "unique_id"],
        order=["run_started_at", "run_id"],
        size=baseline_builds,
        aggregates={
            "n_previous": count("*"),
            "baseline_seconds": avg("execution_time"),
        },
    )
    return with_baseline.withColumns(
        {
            "n_previous": col("n_previous").cast("int"),
            "slowdown": try_divide("execution_time", "baseline_seconds"),
        }
    )


def table_test_health(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate all data test results to date by job, tested table and test type."""
    columns = ["name", "column_name", "error", "fail", "warn", "skip"]
    return (
        add_test_metadata(run_elements(runs, responses, "tests", columns))
        .groupBy("job_id", "table_name", "test_type")
        .agg(
            count_distinct("name").alias("n_tests"),
            count("*").alias("n_results"),
            count_if("fail").alias("n_failed"),
            count_if("warn").alias("n_warned"),
            count_if("skip").alias("n_skipped"),
            count("error").alias("n_errors"),
            (count_if("fail") / count("*")).alias("fail_rate"),
            F.max(when(col("fail"), col("run_started_at"))).alias("last_failed_at"),
        )
    )


def failing_test_streaks(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive runs in which a test failed.

    Uses gaps and islands: results with the same number of preceding passes form one streak,
    including the pass that ends it. A streak without that pass is still open.
    """
    results = (
        run_elements(runs, responses, "tests", ["name", "fail", "skip"])
        .dropna(subset=["name", "run_started_at"])
        .filter(~col("skip").eqNullSafe(True))
        .groupBy("job_id", "name", "run_started_at", "run_id")
        .agg((count_if("fail") > 0).alias("failed"))
    )
    order = ["job_id", "name", "run_started_at", "run_id"]
    failure = when(col("failed"), struct("run_started_at", "run_id"))
    first_failure = F.min(failure)
    last_failure = F.max(failure)
    return (
        exclusive_cumulative_sum(
            results, order, (~col("failed")).cast("long"), "series"
        )
        .groupBy("job_id", "name", "series")
        .agg(
            first_failure.run_id.alias("first_run_id"),
            last_failure.run_id.alias("last_run_id"),
            first_failure.run_started_at.alias("first_failed_at"),
            last_failure.run_started_at.alias("last_failed_at"),
            count_if("failed").alias("n_runs"),
            bool_and("failed").alias("is_open"),
        )
        .filter(col("n_runs") > 0)
        .drop("series")
    )


def run_response_coverage(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Report, per run and response kind, whether a usable response exists or needs refetching."""
    sizes = [
        when(col("kind") == kind, array_size(response_elements(kind)))
        for kind in ELEMENT_TYPES
    ]
    kind_matches = col("kind") == col("answered_kind")
    usable_id = when(kind_matches & col("size").isNotNull(), col("response_id"))
    response_sizes = responses.select(
        "run_id",
        "response_id",
        col("kind").alias("answered_kind"),
        coalesce(*sizes).alias("size"),
    )
    counts = (
        union_all([response_sizes, runs.select("run_id", lit(True).alias("is_known"))])
        .withColumn("kind", explode(lit(list(ELEMENT_TYPES))))
        .groupBy("run_id", "kind")
        .agg(
            count_if(kind_matches).alias("n_responses"),
            count(usable_id).alias("n_usable"),
            F.max(usable_id).alias("response_id"),
            max_by("size", usable_id).alias("n_elements"),
            bool_or("is_known").alias("is_known"),
        )
    )
    coverage = (
        when(col("is_known").isNull(), "unknown_run")
        .when(col("n_responses") == 0, "never_fetched")
        .when(col("n_usable") == 0, "unusable")
        .when(col("n_elements") == 0, "empty")
        .otherwise("ok")
    )
    return counts.withColumn("coverage", coverage).drop("is_known")


def source_freshness(
    arrival_times: Mapping[str, DataFrame], checked_at: datetime
) -> DataFrame:
    """Report each table's row count and age, given a single-column DataFrame of arrival times."""
    latest_arrival = col("newest_at_utc")
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            F.max(df.columns[0]).alias("newest_at_utc"),
        )
        for name, df in arrival_times.items()
    ).withColumns(
        {
            "newest_at_pt": local_time(latest_arrival),
            "age_seconds": seconds_between(
                latest_arrival, time_literal(checked_at)
            ).cast("double"),
        }
    )
