"""Helpers for building small inputs and comparing results."""

import gzip
import importlib
import io
import json
import math
import os
import tracemalloc
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.types import StructType

from growthmill.runtime import create_literal_df
from growthmill.sources import files
from growthmill.sources.inputs import SCHEMAS

at = datetime.fromisoformat

# Simulate large-scale query plans: disable automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return create_literal_df(spark, records, struct)


def make_event_line(event_id, **fields):
    """Return a valid JSON line for the event feed."""
    return json.dumps({"eventid": event_id, "eventtime": 0, **fields})


def write_feed_file(path, *lines, modified=None):
    """Write a gzipped feed file, optionally setting its modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    if modified is not None:
        os.utime(path, (modified, modified))


def response(response_id, run_id, test_names):
    """Build a response row for the named data tests, or an invalid one if `test_names` is None."""
    tests = test_names and [{"name": name} for name in test_names]
    return (
        response_id,
        run_id,
        "tests",
        at("2024-01-01"),
        json.dumps({"data": {"tests": tests}}),
    )


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.9g}" for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a float tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_approx_quantile(estimate, values, quantile):
    """Assert that the estimate is one of the values and within 0.2% of the quantile's rank."""
    ranks = [
        rank
        for rank, value in enumerate(sorted(values), 1)
        if _values_equal(value, estimate)
    ]
    assert any(
        abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1 for rank in ranks
    )


def run_duckdb_sql(data_dir, sql):
    """Run DuckDB SQL over the input tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"create view {path.stem} as from read_parquet('{pattern}')")
    return connection.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result."""
    expected = run_duckdb_sql(data_dir, sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as a string, without truncating metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def tasks_hold_at_most(spark, megabytes):
    """Assert that Arrow tasks run in the block and none exceeds the Python memory limit."""
    peak_memory_mb = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            # Arrow imports pandas lazily; import it first so it does not count as task memory.
            importlib.import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_memory_mb.add((tracemalloc.get_traced_memory()[1] / 2**20,))
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, trace_memory, schema)

    with patch.object(df_class, "mapInArrow", traced_map_in_arrow):
        yield
    assert (
        max(peak_memory_mb.value) <= megabytes
    ), f"a task held {max(peak_memory_mb.value):.0f} MB"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_publish(table_name):
    """Return a patch that fails a job between writing a table's files and publishing them."""
    original_publish = files.publish_text

    def publish_or_fail(spark, folder, name, text):
        if f"/{table_name}/" in folder:
            raise Stopped
        original_publish(spark, folder, name, text)

    return patch.object(files, "publish_text", publish_or_fail)


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the files in the given directories so that any scan of them fails."""
    contents = {
        path: path.read_bytes() for folder in folders for path in Path(folder).iterdir()
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"x" * len(content))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)
