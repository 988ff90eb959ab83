"""Compare range-based operators with plain Python loops, using groups that span several ranges."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from growthmill.operators import ordering
from tests.support import create_df, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_scale")

SCHEMA = "team int, step int, score int"


@pytest.fixture
def rows():
    rng = Random(1)
    steps = rng.sample(range(300), 300)
    return [
        (rng.choice([1, 1, 1, 2, 3 + step]), step, rng.randrange(5)) for step in steps
    ]


def test_rows_are_numbered_without_gaps(spark, rows):
    report = ordering.sort_report(
        create_df(spark, SCHEMA, rows), [desc("team"), "step"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert list(map(tuple, report.collect())) == [
        (*row, n) for n, row in enumerate(sorted_rows, 1)
    ]


def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(create_df(spark, SCHEMA, []), ["step"]).collect() == []


def test_exclusive_cumulative_sum(spark, rows):
    scores = create_df(spark, SCHEMA, rows)
    result = ordering.exclusive_cumulative_sum(
        scores, ["team", "step"], col("score"), "n"
    )
    totals = accumulate((score for _, _, score in sorted(rows)), initial=0)
    assert collect_sorted_rows(result) == [
        (*row, total) for row, total in zip(sorted(rows), totals)
    ]
    assert "SinglePartition" not in get_physical_plan(result)


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_trailing_aggregates_span_block_boundaries(spark, rows, block_rows):
    aggregates = {"n": F.count("*"), "total": F.sum("score")}
    result = ordering.trailing_aggregates(
        create_df(spark, SCHEMA, rows), ["team"], ["step"], 5, aggregates, block_rows
    )
    expected = []
    for row in sorted(rows):
        preceding = [
            other[2] for other in sorted(rows) if other[0] == row[0] and other < row
        ][-5:]
        expected.append((*row, len(preceding), sum(preceding) if preceding else None))
    assert collect_sorted_rows(result) == expected


def test_as_of_join_selects_latest_match_and_breaks_ties_by_max_id(spark):
    rng = Random(2)

    def generate_rows(count):
        keys = [1, 1, 1, 1, 2, 3, None]
        times = [None, *range(12)]
        return [
            (row_id, rng.choice(keys), rng.choice(times)) for row_id in range(count)
        ]

    left = [*generate_rows(400), (400, 4, 5)]
    right = generate_rows(14)
    joined = ordering.as_of_join(
        create_df(spark, "id int, key int, time int", left),
        create_df(spark, "match int, key int, since int", right),
        on="key",
        times=("time", "since"),
        ids=("id", "match"),
    )

    def find_latest_match(key, time):
        non_null_rows = [row for row in right if None not in (*row, time)]
        candidates = [
            (since, match)
            for match, right_key, since in non_null_rows
            if right_key == key and since <= time
        ]
        return max(candidates, default=(None, None))

    assert collect_sorted_rows(joined, "id", "since", "match") == [
        (n, *find_latest_match(*rest)) for n, *rest in left
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark, rows):
    top_df = ordering.top_n_per_group(
        create_df(spark, SCHEMA, rows), ["team"], ["step"], 2
    )
    expected_steps = sorted(step for team, step, _ in rows if team == 1)[:2]
    assert collect_sorted_rows(top_df.filter("team = 1"), "position", "step") == list(
        enumerate(expected_steps, 1)
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
