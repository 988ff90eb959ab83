"""Tests for the BG/BB model: published values, closed forms, invariants and fitting."""

import math
from dataclasses import astuple
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from growthmill.functions.bgbb import Model, Params
from growthmill.operators import fitting, likelihood_search, scoring
from growthmill.queries.settings import PUBLISHED_PARAMS
from tests import closed_forms
from tests.support import assert_same_rows, create_df, collect_sorted_rows

COUNTS_SCHEMA = "x int, tx int, n int, n_customers bigint"

# The 11,104 donors from Fader, Hardie and Shang (2010): one row per recency, counts by frequency.
DONORS_BY_RECENCY = [
    [3464],
    [1091],
    [277, 613],
    [129, 255, 322],
    [78, 155, 181, 240],
    [119, 173, 225, 284, 335],
    [129, 234, 357, 512, 728, 1203],
]
DONORS = [
    (x, tx, 6, count)
    for tx, counts in enumerate(DONORS_BY_RECENCY)
    for x, count in enumerate(counts, start=min(tx, 1))
]


def test_scores_with_published_parameters(spark):
    expected = {
        (0, 0, 6): (0.311217743, 0.072802877, 0.114646996, 0.114646996),
        (3, 4, 6): (0.006349952, 1.034228498, 1.628660773, 1.628660773),
        (6, 6, 6): (0.112787648, 3.752115608, 5.908678320, 5.908678320),
        (1, 1, 2): (0.181598359, 1.214733541, 1.788598463, 2.040594263),
        (0, 0, 0): (1.000000000, 1.937707208, 2.700952964, 3.495328774),
    }
    model = Model(PUBLISHED_PARAMS)
    scores_df = create_df(spark, "x int, tx int, n int", expected).select(
        "*",
        exp(model.log_likelihood()),
        model.expected_transactions(lit(5)),
        model.discounted_transactions(0.1),
        model.discounted_transactions(0.1, age=lit(6)),
    )
    for row in scores_df.collect():
        assert row[3:] == pytest.approx(expected[row[:3]], abs=1e-9)


@pytest.mark.parametrize("rate", [0.002, 0.1, 50])
@pytest.mark.parametrize(
    "values", [(1, 1, 1, 1), (0.001, 1000, 0.001, 1000), (9, 0.01, 1000, 0.001)]
)
def test_expressions_match_closed_forms(spark, values, rate):
    patterns = [
        (0, 0, 0),
        (0, 0, 1),
        (1, 1, 1),
        (2, 5, 9),
        (300, 500, 600),
        (1, 1, 600),
    ]
    model = Model(Params(*values))
    scores_df = create_df(spark, "x int, tx int, n int", patterns).select(
        "*",
        model.log_likelihood(),
        model.expected_transactions(lit(5)),
        model.discounted_transactions(rate),
    )
    expected = [
        (
            *pattern,
            closed_forms.log_likelihood(values, *pattern),
            closed_forms.expected_transactions(values, *pattern),
            closed_forms.expected_transactions(values, *pattern, 20_000, rate),
        )
        for pattern in patterns
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_likelihoods_of_all_histories_sum_to_one(spark):
    histories = [
        (
            sum(purchases),
            max(
                (t for t, purchased in enumerate(purchases, 1) if purchased), default=0
            ),
            7,
            1,
        )
        for purchases in product([0, 1], repeat=7)
    ]
    scored_df = scoring.pattern_likelihood(
        create_df(spark, COUNTS_SCHEMA, histories), PUBLISHED_PARAMS
    )
    assert scored_df.agg(F.sum("likelihood")).first()[0] == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("bad", [0, -1, math.nan, math.inf])
def test_parameters_and_rates_must_be_positive(spark, bad):
    with pytest.raises(ValueError, match="positive"):
        Params(1, 1, bad, 1)
    with pytest.raises(ValueError, match="positive"):
        Model(PUBLISHED_PARAMS).discounted_transactions(bad)


def test_fit_recovers_published_estimates(spark):
    fit_df = fitting.fit_bgbb(create_df(spark, COUNTS_SCHEMA, DONORS))
    rows_by_param = {
        row.parameter: row for row in fitting.parameter_errors(fit_df).collect()
    }
    ordered_rows = [rows_by_param[name] for name in ("alpha", "beta", "gamma", "delta")]
    assert [r.estimate for r in ordered_rows] == pytest.approx(
        astuple(PUBLISHED_PARAMS), abs=5e-4
    )
    assert [r.se for r in ordered_rows] == pytest.approx(
        [0.0694, 0.0294, 0.0510, 0.3208], rel=2e-3
    )
    assert rows_by_param["alpha"].neg_log_likelihood == pytest.approx(
        33225.5813, abs=1e-4
    )
    assert all(
        row.converged and not row.at_bound and row.n_customers == 11104
        for row in ordered_rows
    )


def test_fit_handles_small_degenerate_and_unidentifiable_segments(spark):
    counts = [(None, 6, 6, 6, 500), ("small", 1, 1, 2, 99)]
    counts += [("young", 0, 0, 1, 60), ("young", 1, 1, 1, 40)]
    patterns_df = create_df(spark, f"segment string, {COUNTS_SCHEMA}", counts)
    fits_df = fitting.fit_bgbb(patterns_df, ["segment"], min_customers=100)
    fits = {fit.segment: fit for fit in fits_df.collect()}
    assert fits[None].at_bound and fits[None].converged and fits[None].gamma == 0.001
    assert fits["small"].n_customers == 99 and fits["small"].alpha is None
    assert fits["young"].errors == [None] * 4
    optimal_objective = -60 * math.log(0.6) - 40 * math.log(0.4)
    assert fits["young"].neg_log_likelihood == pytest.approx(optimal_objective)


def test_spark_objective_matches_optimizer_objective(spark):
    objective_df = scoring.negative_log_likelihood(
        create_df(spark, COUNTS_SCHEMA, DONORS), [Params(1, 1, 1, 1)]
    )
    assert collect_sorted_rows(objective_df) == [
        (1, 1, 1, 1, 11104, pytest.approx(37231.9767, abs=1e-4))
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-3, 3), min_size=4, max_size=4),
    st.lists(
        st.lists(st.integers(0, 120), min_size=3, max_size=3).map(sorted), min_size=1
    ),
)
def test_optimizer_objective_matches_closed_form(exponents, patterns):
    params = 10.0 ** np.array(exponents)
    objective = likelihood_search.Objective(
        *np.array(patterns).T, np.ones(len(patterns))
    )
    expected = -sum(
        closed_forms.log_likelihood(params, *pattern) for pattern in patterns
    )
    assert objective(params) == pytest.approx(expected, rel=1e-8, abs=1e-8)
