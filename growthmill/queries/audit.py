"""Audit tables and monitoring reports for the jobs that build the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthmill.operators import audit, monitoring
from growthmill.operators.frames import select_and_rename, union_all
from growthmill.plans import data_tests
from growthmill.plans.audit import (
    ARRIVAL_COLUMNS,
    INSPECTION_TABLES,
    check_freshness,
    load_audit_history,
    load_latest_audit,
    monitoring_run,
)
from growthmill.queries.settings import LOAD_TIME
from growthmill.sources.inputs import scan_table, scan_tables
from growthmill.sources.tables import Warehouse

# Source-to-summary column mappings for each kind of monitoring table.
_OF_RUN = {
    "job_id": "job_id",
    "run_id": "run_id",
    "name": "name",
    "run_started_at_pt": "time_pt",
}
_SUMMARY_COLUMNS = {
    "models": {**_OF_RUN, "status": "outcome", "execution_time": "seconds"},
    "tests": {**_OF_RUN, "state": "outcome"},
    "freshness": {
        "table_name": "name",
        "age_seconds": "seconds",
        "newest_at_pt": "time_pt",
    },
}


def run_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``job_runs`` and ``run_responses`` tables."""
    return scan_tables(spark, data_dir, "job_runs", "run_responses")


def run_details(
    spark: SparkSession,
    data_dir: str,
    job_id: int | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Return the status and timing of every model in each job's latest scheduled run."""
    return load_latest_audit(
        Warehouse.scratch(spark),
        *run_history(spark, data_dir),
        "models",
        LOAD_TIME,
        job_id,
        run_id
    )


def audit_tests(
    spark: SparkSession,
    data_dir: str,
    job_id: int | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Return the outcome, type and table of every data test in each job's latest scheduled run."""
    return load_latest_audit(
        Warehouse.scratch(spark),
        *run_history(spark, data_dir),
        "tests",
        LOAD_TIME,
        job_id,
        run_id
    )


def run_details_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model results for all runs, including manual runs."""
    runs, responses = run_history(spark, data_dir)
    return load_audit_history(
        Warehouse.scratch(spark), runs, responses, "models", LOAD_TIME
    )


def audit_tests_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data test results for all runs, including manual runs."""
    runs, responses = run_history(spark, data_dir)
    return load_audit_history(
        Warehouse.scratch(spark), runs, responses, "tests", LOAD_TIME
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled runs among each job's last ten, flagging the latest scheduled start."""
    return audit.recent_runs(scan_table(spark, data_dir, "job_runs"))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, model errors, build time and test failures by job and Pacific date."""
    return monitoring.run_health_daily(*run_history(spark, data_dir))


def model_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise execution times and errors by job and model across all runs."""
    return monitoring.model_timing_summary(*run_history(spark, data_dir))


def model_timing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful build's duration with the average of the model's previous ten."""
    return monitoring.model_timing_trend(*run_history(spark, data_dir))


def table_test_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data test outcomes by job, tested table and test type."""
    return monitoring.table_test_health(*run_history(spark, data_dir))


def failing_test_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's streaks of consecutive failures, flagging those still ongoing."""
    return monitoring.failing_test_streaks(*run_history(spark, data_dir))


def run_response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs have a usable response and which need to be refetched."""
    return monitoring.run_response_coverage(*run_history(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since each source table last received a row."""
    sources = {name: scan_table(spark, data_dir, name) for name in ARRIVAL_COLUMNS}
    return check_freshness(Warehouse.scratch(spark), sources, LOAD_TIME)


def monitoring_production_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard and the latest manual run's inspection tables, then list all rows."""
    warehouse = Warehouse.scratch(spark)
    dashboard_tables = {kind: kind for kind in _SUMMARY_COLUMNS}
    monitoring_run(warehouse, data_dir, LOAD_TIME, dashboard_tables)
    manual_runs = scan_table(spark, data_dir, "job_runs").filter(~col("is_scheduled"))
    latest_run_id = manual_runs.agg(F.max("run_id")).first()[0]
    inspection_tables = {} if latest_run_id is None else INSPECTION_TABLES
    monitoring_run(
        warehouse, data_dir, LOAD_TIME, inspection_tables, run_id=latest_run_id
    )

    def read_summary(kind: str, target: str) -> DataFrame:
        summary = select_and_rename(
            warehouse.table(target).read(), _SUMMARY_COLUMNS[kind]
        )
        return summary.withColumn("target", lit(target))

    return union_all(
        read_summary(*table)
        for table in (*dashboard_tables.items(), *inspection_tables.items())
    ).select("target", "job_id", "run_id", "name", "outcome", "seconds", "time_pt")


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unique, not-null, accepted-values and relationship tests on the marketing sources."""
    return data_tests.run_data_tests(
        Warehouse.scratch(spark), partial(scan_table, spark, data_dir)
    )
