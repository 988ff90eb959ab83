"""Tests for the data test runner."""

import json

import pytest

from growthmill.cli import main
from growthmill.operators.data_tests import DataTest
from growthmill.plans.data_tests import failure_table, run_data_tests
from tests.support import create_df, collect_sorted_rows


def test_data_tests_store_failing_rows_and_run_independently(
    spark, warehouse, large_scale
):
    codes = ["a", "a", "A", "", None, None, "b "]
    tables = {
        "things": create_df(spark, "id int, code string", list(enumerate(codes))),
        "raw.known": create_df(spark, "name string", [("a",), ("a",), ("b",), (None,)]),
    }
    failing_ids = {
        DataTest("unique", "things", "code"): [0, 1],
        DataTest("unique", "things", "id"): [],
        DataTest("not_null", "things", "code"): [4, 5],
        DataTest("accepted_values", "things", "code", values=("A", "", None)): [
            0,
            1,
            6,
        ],
        DataTest("relationships", "things", "code", parent="raw.known.name"): [2, 3, 6],
    }
    invalid_tests = [
        DataTest("unique", "things", "absent"),
        DataTest("unique", "absent", "id"),
    ]
    results_df = run_data_tests(
        warehouse, tables.__getitem__, [*invalid_tests, *failing_ids]
    )
    for test, ids in failing_ids.items():
        assert collect_sorted_rows(failure_table(warehouse, test).read()) == [
            (n, codes[n]) for n in ids
        ]
    assert collect_sorted_rows(results_df) == [
        ("Accepted Values", "things", "code", 7, 3, 2, "fail"),
        ("Not Null", "things", "code", 7, 2, 0, "fail"),
        ("Relationships", "things", "code", 7, 3, 3, "fail"),
        ("Unique", "absent", "id", None, None, None, "error"),
        ("Unique", "things", "absent", None, None, None, "error"),
        ("Unique", "things", "code", 7, 2, 1, "fail"),
        ("Unique", "things", "id", 7, 0, 0, "pass"),
    ]


@pytest.mark.parametrize("kind", ["fresh", "accepted_values", "relationships"])
def test_rejects_invalid_test_definition(kind):
    with pytest.raises(ValueError):
        DataTest(kind, "things", "id")


def test_command_loads_test_definitions_from_file(warehouse, odd_dir, tmp_path):
    config_path = tmp_path / "tests.json"
    config_path.write_text(
        json.dumps([{"kind": "not_null", "table": "ad_spend", "column": "spend"}])
    )
    options = [
        "--warehouse",
        warehouse.path,
        "--data",
        odd_dir,
        "--tests",
        str(config_path),
    ]
    with pytest.raises(SystemExit, match="1 of 1 data tests"):
        main(["test", "--strict", *options])
