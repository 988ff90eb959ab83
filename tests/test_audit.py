"""Tests for selecting runs and responses for the audit tables."""

import json

import pytest

from growthmill.operators import audit, monitoring
from growthmill.plans.audit import load_latest_audit
from tests.support import at, create_df, response, collect_sorted_rows

JOB_RUNS = [
    (1, 10, "a", "2024-01-01 00:00", "2024-01-01T05:00:00Z", None, True),
    (2, 10, "b", "2024-01-02 00:00", "2024-01-01T09:00:00+05:00", None, True),
    (3, 10, "c", "2024-01-03 00:00", "2024-01-03 00:00", None, False),
    (4, 20, "d", "2024-01-04 00:00", "2024-01-04 00:00", None, True),
    (5, 30, "e", "2024-01-05 00:00", "NaT", None, True),
]


@pytest.mark.parametrize(
    "choice, runs",
    [({}, [1, 4]), ({"job_id": 10}, [1]), ({"run_id": 3}, [3]), ({"job_id": 30}, [])],
)
def test_latest_audit_filters_by_job_or_run_id(spark, warehouse, choice, runs):
    responses_df = create_df(
        spark,
        "run_responses",
        [response(run_id, run_id, ["a"]) for run_id in range(1, 6)],
    )
    audit_df = load_latest_audit(
        warehouse,
        create_df(spark, "job_runs", JOB_RUNS),
        responses_df,
        "tests",
        at("2024-02-01"),
        **choice
    )
    assert collect_sorted_rows(audit_df, "run_id") == [(run_id,) for run_id in runs]


def test_manual_runs_count_toward_recent_runs_limit(spark):
    runs_df = create_df(spark, "job_runs", JOB_RUNS)
    scheduled_df = audit.recent_runs(runs_df, job_id=10, limit=2)
    assert collect_sorted_rows(scheduled_df, "run_id", "position", "is_latest") == [
        (2, 2, True)
    ]
    all_recent_df = audit.recent_runs(runs_df, job_id=10, limit=2, scheduled_only=False)
    assert collect_sorted_rows(all_recent_df, "run_id") == [(2,), (3,)]


def test_uses_latest_valid_response_even_if_empty(spark):
    responses = [response(1, 1, ["a", "a"]), response(2, 1, None)]
    responses += [
        response(3, 2, ["b"]),
        response(4, 2, []),
        response(5, 99, ["unknown run"]),
    ]
    tests_df = audit.run_elements(
        create_df(spark, "job_runs", JOB_RUNS),
        create_df(spark, "run_responses", responses),
        "tests",
    )
    assert collect_sorted_rows(tests_df, "run_id", "name") == [(1, "a"), (1, "a")]


def test_type_mismatch_nulls_only_affected_field(spark):
    elements = [{"name": "a", "warn": 0, "fail": True}, 7, {"name": "b", "skip": "no"}]
    latest_response = (
        2,
        1,
        "tests",
        at("2024-01-02"),
        json.dumps({"data": {"tests": elements}}),
    )
    body = '{"data": {"models": [{"runElapsedTime": "12.5", "executionTime": 2}]}}'
    responses = [
        response(1, 1, ["stale"]),
        latest_response,
        (3, 1, "models", at("2024-01-02"), body),
    ]
    input_dfs = create_df(spark, "job_runs", JOB_RUNS[:1]), create_df(
        spark, "run_responses", responses
    )
    test_rows = collect_sorted_rows(
        audit.run_elements(*input_dfs, "tests"), "name", "fail", "warn", "skip"
    )
    assert test_rows == [(None,) * 4, ("a", True, None, None), ("b", None, None, None)]
    models_df = audit.run_elements(*input_dfs, "models")
    assert collect_sorted_rows(models_df, "run_elapsed_time", "execution_time") == [
        (None, 2.0)
    ]
    coverage_df = monitoring.run_response_coverage(*input_dfs)
    assert collect_sorted_rows(coverage_df, "kind", "n_elements") == [
        ("models", 1),
        ("tests", 3),
    ]
    health_df = monitoring.run_health_daily(*input_dfs)
    assert collect_sorted_rows(health_df, "n_models", "n_tests", "n_tests_failed") == [
        (1, 3, 1)
    ]
