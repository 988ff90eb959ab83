"""Run data tests and store their results and failing rows."""

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from growthmill.operators.data_tests import DataTest, failing_rows
from growthmill.runtime import run_concurrently, create_literal_df, scratch_scope
from growthmill.sources.tables import Table, Warehouse

RESULT_TABLE = "data_test_results"
FAILURE_FOLDER = "data_test_failures"

RESULT_SCHEMA = """
    test_type string, table_name string, column_name string, n_rows bigint, n_failing bigint,
    n_failing_values bigint, state string"""

ORDER_STATUSES = ("received", "failed", "pending", "cancelled")

# Data quality checks for the source tables of the marketing models.
SOURCE_TESTS = (
    DataTest("unique", "app_users", "user_id"),
    DataTest("unique", "app_orders", "order_id"),
    DataTest("unique", "web_events", "event_id"),
    DataTest("unique", "visitor_stitching", "visitor_id"),
    DataTest("not_null", "app_orders", "user_id"),
    DataTest("not_null", "app_orders", "submitted_at_utc"),
    DataTest("not_null", "ad_spend", "spend_month"),
    DataTest("accepted_values", "app_orders", "status", values=ORDER_STATUSES),
    DataTest("relationships", "app_orders", "user_id", parent="app_users.user_id"),
    DataTest(
        "relationships", "ad_spend", "short_name", parent="source_mapping.short_name"
    ),
    DataTest(
        "relationships",
        "app_users",
        "first_touch_source",
        parent="source_mapping.source_label",
    ),
)

logger = logging.getLogger(__name__)


def failure_table(warehouse: Warehouse, test: DataTest) -> Table:
    """Return the table of failing rows from a test's latest run."""
    return warehouse.table(f"{FAILURE_FOLDER}/{test.name}")


def run_data_tests(
    warehouse: Warehouse,
    read_table: Callable[[str], DataFrame],
    tests: Sequence[DataTest] = SOURCE_TESTS,
) -> DataFrame:
    """Run the tests, store their failing rows, and overwrite the result table with a row per test.

    ``state`` is ``fail`` if any row fails, otherwise ``pass``. A test that cannot run because its
    table or column is missing is logged and marked ``error``, without stopping the other tests.
    """
    if len({test.name for test in tests}) < len(tests):
        raise ValueError("a column can have each test only once")

    def evaluate_test(test: DataTest) -> dict:
        with scratch_scope():
            failures = failure_table(warehouse, test).replace(
                failing_rows(test, read_table)
            )
        n_failing, n_failing_values = failures.agg(
            count("*"), count_distinct(test.column)
        ).first()
        return {
            "n_rows": read_table(test.table).count(),
            "n_failing": n_failing,
            "n_failing_values": n_failing_values,
            "state": "fail" if n_failing else "pass",
        }

    def run_test(test: DataTest) -> dict:
        metadata = {
            "test_type": test.test_type,
            "table_name": test.table,
            "column_name": test.column,
        }
        try:
            return metadata | evaluate_test(test)
        except (PySparkException, KeyError):
            logger.exception("%s could not run", test.name)
            return metadata | {"state": "error"}

    results = run_concurrently(warehouse.spark, run_test, tests)
    result_table = warehouse.table(RESULT_TABLE)
    return result_table.replace(
        create_literal_df(warehouse.spark, results, RESULT_SCHEMA)
    )
