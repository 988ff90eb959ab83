"""Jobs that publish the audit tables for models, data tests and source freshness."""

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from growthmill.operators.audit import (
    data_test_audit_rows,
    latest_run_elements,
    model_audit_rows,
    run_elements,
)
from growthmill.operators.monitoring import source_freshness
from growthmill.sources.inputs import scan_table, scan_tables
from growthmill.sources.tables import Table, Warehouse, range_partition_expr

Kind = Literal["models", "tests"]

AUDIT_LAYOUTS = {"models": model_audit_rows, "tests": data_test_audit_rows}
# Tables read by the monitoring dashboard, and tables for inspecting a single job or run.
DASHBOARD_TABLES = {
    "models": "audit_models",
    "tests": "audit_tests",
    "freshness": "source_freshness",
}
INSPECTION_TABLES = {"models": "inspected_models", "tests": "inspected_tests"}

# Each run has many models and tests, so history tables use a narrower id range per partition.
RUN_PARTITIONING = range_partition_expr("run_id", width=1 << 16)

# The arrival timestamp column of each monitored source.
ARRIVAL_COLUMNS = {
    "web_events": "loaded_at_utc",
    "app_orders": "synced_at_utc",
    "feed_ledger": "last_modified_utc",
    "run_responses": "fetched_at_utc",
}


def history_table(warehouse: Warehouse, kind: Kind) -> Table:
    """Return the audit history table, which covers all runs."""
    return warehouse.table(f"audit_{kind}_history", RUN_PARTITIONING)


def load_latest_audit(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    kind: Kind,
    loaded_at: datetime,
    job_id: int | None = None,
    run_id: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite an audit table with a given run, or the latest scheduled run of one or every job."""
    elements = latest_run_elements(runs, responses, kind, job_id, run_id)
    audit_rows = AUDIT_LAYOUTS[kind](elements, loaded_at)
    return warehouse.table(target or DASHBOARD_TABLES[kind]).replace(audit_rows)


def load_audit_history(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    kind: Kind,
    loaded_at: datetime,
) -> DataFrame:
    """Overwrite the history table with all runs that have a valid response, including manual runs."""
    audit_rows = AUDIT_LAYOUTS[kind](run_elements(runs, responses, kind), loaded_at)
    return history_table(warehouse, kind).replace(audit_rows)


def check_freshness(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    checked_at: datetime,
    target: str = DASHBOARD_TABLES["freshness"],
) -> DataFrame:
    """Overwrite the freshness table with the status of the given source tables."""
    arrival_times = {
        name: table.select(ARRIVAL_COLUMNS[name]) for name, table in sources.items()
    }
    return warehouse.table(target).replace(source_freshness(arrival_times, checked_at))


def monitoring_run(
    warehouse: Warehouse,
    data_dir: str,
    loaded_at: datetime,
    targets: Mapping[str, str] = DASHBOARD_TABLES,
    job_id: int | None = None,
    run_id: int | None = None,
) -> None:
    """Load the ``models``, ``tests`` and ``freshness`` tables specified in ``targets``.

    No other table is written, so a single run can be inspected without affecting the dashboard.
    """
    if not targets.keys() <= DASHBOARD_TABLES.keys():
        raise ValueError(f"targets can be named for {', '.join(DASHBOARD_TABLES)}")
    spark = warehouse.spark
    runs, responses = scan_tables(spark, data_dir, "job_runs", "run_responses")
    for kind, target in targets.items():
        if kind in AUDIT_LAYOUTS:
            load_latest_audit(
                warehouse, runs, responses, kind, loaded_at, job_id, run_id, target
            )
        else:
            sources = {
                name: scan_table(spark, data_dir, name) for name in ARRIVAL_COLUMNS
            }
            check_freshness(warehouse, sources, loaded_at, target)
