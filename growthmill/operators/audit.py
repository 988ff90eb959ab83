"""Build audit rows from warehouse build job run history and ingested metadata responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, inline, struct, transform, when

from growthmill.functions.data_tests import classify_test, tested_table_name
from growthmill.functions.documents import evaluate_once, parse_json_object
from growthmill.functions.times import local_time, parse_iso_utc
from growthmill.operators.frames import (
    add_local_times,
    select_and_rename,
    add_load_timestamp,
)
from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.ordering import top_n_per_group

MODEL_TIME_COLUMNS = [
    "compile_started_at",
    "compile_completed_at",
    "execute_started_at",
    "execute_completed_at",
]

# Element schema for each response kind. The service returns these field names in camelCase.
ELEMENT_TYPES = {
    "models": {
        "unique_id": "string",
        "name": "string",
        "description": "string",
        "schema": "string",
        "error": "string",
        "status": "string",
        "skip": "boolean",
        **dict.fromkeys(MODEL_TIME_COLUMNS, "string"),
        "execution_time": "double",
        "run_elapsed_time": "double",
    },
    "tests": {
        "name": "string",
        "description": "string",
        "state": "string",
        "column_name": "string",
        "status": "string",
        "error": "string",
        "fail": "boolean",
        "warn": "boolean",
        "skip": "boolean",
    },
}


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _select_runs(runs: DataFrame, job_id: int | None, run_id: int | None) -> DataFrame:
    for column, value in (("job_id", job_id), ("run_id", run_id)):
        if value is not None:
            runs = runs.filter(col(column) == value)
    return runs


def recent_runs(
    runs: DataFrame,
    job_id: int | None = None,
    run_id: int | None = None,
    limit: int = 10,
    scheduled_only: bool = True,
) -> DataFrame:
    """Return each job's most recent runs, flagging the one with the latest scheduled start.

    The ``scheduled_only`` filter is applied after ``limit``.
    """
    timestamps = {
        name: parse_iso_utc(col(name)) for name in ("created_at", "should_start_at")
    }
    parsed_runs = _select_runs(runs, job_id, run_id).withColumns(timestamps)
    recent = top_n_per_group(
        parsed_runs, ["job_id"], [desc("created_at"), desc("run_id")], limit
    )
    if scheduled_only:
        recent = recent.filter("is_scheduled")
    sort_key = when(
        col("should_start_at").isNotNull(), struct("should_start_at", "run_id")
    )
    latest_run_id = F.max(sort_key).over(Window.partitionBy("job_id")).run_id
    is_latest = latest_run_id.eqNullSafe(col("run_id")).alias("is_latest")
    return recent.select("job_id", "run_id", "position", *timestamps, is_latest)


def resolve_run(
    runs: DataFrame, job_id: int | None = None, run_id: int | None = None
) -> DataFrame:
    """Return the given run, or else the latest scheduled run of the given job or of each job."""
    candidates = _select_runs(runs, job_id, run_id)
    if run_id is not None:
        return candidates
    parsed_runs = candidates.withColumn("_due", parse_iso_utc(col("should_start_at")))
    sort_order = [desc("_due"), desc("run_id")]
    latest_runs = top_n_per_group(
        parsed_runs.filter("is_scheduled"), ["job_id"], sort_order, 1
    )
    return latest_runs.filter(col("_due").isNotNull()).select(*runs.columns)


def response_elements(kind: str) -> Column:
    """Extract ``data.<kind>`` from the response body as JSON strings, or null if it is invalid.

    Only the envelope is validated; the contents of its elements never invalidate a response.
    """
    return parse_json_object(col("body"), f"data: struct<{kind}: array<string>>")[
        "data"
    ][kind]


def latest_usable_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return the id and ``elements`` of each run's latest valid response of the given kind."""
    elements = evaluate_once(response_elements(kind))
    valid_responses = (
        responses.filter(col("kind") == kind)
        .select("run_id", "response_id", elements.alias("elements"))
        .filter(col("elements").isNotNull())
    )
    return top_n_per_group(valid_responses, ["run_id"], [desc("response_id")], 1).drop(
        "position"
    )


def add_run_metadata(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add job id, link and start time to a DataFrame with one row per run, dropping unknown runs."""
    started_at = parse_iso_utc(col("started_at")).alias("run_started_at")
    run_metadata = runs.select("run_id", "job_id", "href", started_at)
    return df.join(run_metadata, "run_id").withColumn(
        "run_started_at_pt", local_time(col("run_started_at"))
    )


def flatten_responses(
    responses: DataFrame, kind: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Explode responses to one row per element, with ``columns`` (default: all) in snake_case.

    A field of the wrong type is null, as are all fields of an element that is not a JSON object.
    """
    field_types = ELEMENT_TYPES[kind]
    response_cols = {name: name for name in responses.columns if name != "elements"}
    element_cols = {_to_camel_case(name): name for name in columns or field_types}
    schema = ", ".join(
        f"`{field}` {field_types[name]}" for field, name in element_cols.items()
    )
    parsed = transform("elements", lambda element: from_json(element, schema))
    return select_and_rename(
        responses.select("*", inline(parsed)), response_cols | element_cols
    )


def run_elements(
    runs: DataFrame, responses: DataFrame, kind: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the models or tests of the given runs, with ``columns`` (default: all)."""
    return flatten_responses(
        add_run_metadata(latest_usable_responses(responses, kind), runs), kind, columns
    )


def latest_run_elements(
    runs: DataFrame,
    responses: DataFrame,
    kind: str,
    job_id: int | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Return the models or tests of the runs from ``resolve_run``, parsing only their responses."""
    selected_runs = measured(resolve_run(runs, job_id, run_id))
    kind_responses = responses.filter(col("kind") == kind)
    run_responses = lookup_join(
        kind_responses, selected_runs.select("run_id"), on="run_id", how="left_semi"
    )
    return run_elements(selected_runs, run_responses, kind)


def model_audit_rows(models: DataFrame, loaded_at: datetime) -> DataFrame:
    """Project models to the audit table schema, with each timestamp followed by its local time."""
    return add_load_timestamp(
        add_local_times(models, MODEL_TIME_COLUMNS), loaded_at
    ).select(
        "run_id",
        "job_id",
        "unique_id",
        "name",
        "description",
        "schema",
        "error",
        "status",
        "skip",
        *(
            name
            for time_col in MODEL_TIME_COLUMNS
            for name in (time_col, f"{time_col}_pt")
        ),
        "execution_time",
        "run_started_at",
        "run_started_at_pt",
        "run_elapsed_time",
        "href",
        "updated_at_pt",
    )


def add_test_metadata(tests: DataFrame) -> DataFrame:
    """Add each test's type and the table it tests."""
    test_name = col("name")
    return tests.withColumns(
        {
            "test_type": classify_test(test_name),
            "table_name": tested_table_name(test_name, col("column_name")),
        }
    )


def data_test_audit_rows(tests: DataFrame, loaded_at: datetime) -> DataFrame:
    """Project data tests to the audit table schema."""
    return add_load_timestamp(add_test_metadata(tests), loaded_at).select(
        "run_id",
        "job_id",
        *ELEMENT_TYPES["tests"],
        "href",
        "run_started_at",
        "test_type",
        "table_name",
        "run_started_at_pt",
        "updated_at_pt",
    )
