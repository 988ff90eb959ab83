"""Tests for customer features and the jobs that fit the lifetime value model to orders."""

from collections import Counter, defaultdict
from dataclasses import astuple
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from growthmill.operators import customers, periods
from growthmill.operators.multiplier import fit_value_multiplier
from growthmill.plans import lifetime
from growthmill.queries import forecasts, forecasts_sql, lifetime_sql
from growthmill.queries import lifetime as queries
from growthmill.queries.settings import FIRST_COHORT, PUBLISHED_PARAMS
from growthmill.sources.inputs import scan_table
from tests import closed_forms
from tests.support import (
    assert_approx_quantile,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)

ACTIVITY_SCHEMA = "user_id bigint, month date, amount decimal(18,2)"


def month(number):
    return date(2000 + number // 12, number % 12 + 1, 1)


def create_activity_df(spark, amounts):
    rows = [
        (user_id, month(month_index), Decimal(amount))
        for user_id, month_index, amount in amounts
    ]
    return create_df(spark, ACTIVITY_SCHEMA, rows)


def get_model_params(row):
    return row.alpha, row.beta, row.gamma, row.delta


def assert_is_local_minimum(params, objective_value, patterns):
    """Assert that ``params`` gives ``objective_value`` and no nearby in-bounds point is lower."""
    assert closed_forms.negative_log_likelihood(params, patterns) == pytest.approx(
        objective_value, rel=1e-9
    )
    for scale_factors in product([0.98, 1, 1.02], repeat=4):
        perturbed_params = np.clip(np.multiply(params, scale_factors), 0.001, 1000)
        assert closed_forms.negative_log_likelihood(
            perturbed_params, patterns
        ) >= objective_value * (1 - 1e-9)


@pytest.mark.parametrize(
    "axis, patterns",
    [
        ("observed", ["1_2_2", "0_0_1", "0_0_0"]),
        ("calendar", ["1_3_3", "0_0_2", "0_0_0"]),
    ],
)
def test_only_calendar_axis_counts_months_without_purchases(spark, axis, patterns):
    activity_df = create_activity_df(
        spark, [(1, 0, 5), (1, 0, 5), (1, 3, 5), (2, 1, 5), (3, 3, 5)]
    )
    summary_df = customers.recency_frequency(
        activity_df, periods.period_index(activity_df, axis)
    )
    assert collect_sorted_rows(summary_df, "user_id", "x_tx_n") == list(
        enumerate(patterns, 1)
    )


def test_recency_frequency_handles_hundreds_of_periods(spark):
    rows = [(1, month_index, 2) for month_index in range(200)] + [
        (2, n, 1) for n in (0, 63, 64, 64, 128)
    ]
    activity_df = create_activity_df(spark, rows)
    summary_df = customers.recency_frequency(
        activity_df, periods.period_index(activity_df)
    )
    expected = [("199_199_199", 2), ("3_128_199", 1.25)]
    assert collect_sorted_rows(summary_df, "x_tx_n", "expected_amount") == expected


@pytest.mark.parametrize("n_periods", [1024, 1025])
def test_period_counts_are_consistent_across_bitmask_size_limit(spark, n_periods):
    last = n_periods - 1
    activity_df = create_activity_df(
        spark, [(1, month_index, 1) for month_index in (0, 0, 64, last - 1, last, last)]
    )
    summary_df = customers.recency_frequency(
        activity_df, periods.period_index(activity_df, "calendar")
    )
    assert collect_sorted_rows(summary_df, "x", "tx", "n") == [(3, last, last)]


@pytest.mark.parametrize(
    "axis, pattern", [("observed", "2_2_2"), ("calendar", "2_119987_119987")]
)
def test_sentinel_dates_are_treated_as_regular_periods(spark, axis, pattern):
    months = [date(1, 1, 1), date(2020, 1, 1), date(2020, 1, 1), date(9999, 12, 1)]
    activity_df = create_df(
        spark, ACTIVITY_SCHEMA, [(1, period, Decimal(1)) for period in months]
    )
    summary_df = customers.recency_frequency(
        activity_df, periods.period_index(activity_df, axis)
    )
    assert collect_sorted_rows(summary_df, "x_tx_n") == [(pattern,)]


@pytest.mark.parametrize(
    "count, training, test", [(12, range(2, 6), range(6, 11)), (3, [], [0, 1])]
)
def test_split_periods_drops_last_period(count, training, test):
    axis = periods.Periods(tuple(map(month, range(count))))
    split = periods.split_periods(axis, first_cohort=month(2))
    assert split.training.months == tuple(map(month, training))
    assert split.test.months == tuple(map(month, test))


def test_order_matrix_has_one_column_per_period_in_chronological_order(spark):
    activity_df = create_activity_df(spark, [(1, 2, 5), (1, 2, 1), (2, 0, 0)])
    matrix_df = customers.order_matrix(activity_df, periods.period_index(activity_df))
    assert matrix_df.columns[-2:] == ["t2000-01-01", "t2000-03-01"]
    assert collect_sorted_rows(matrix_df, "user_id", *matrix_df.columns[-2:]) == [
        (1, None, 6),
        (2, 0, None),
    ]


def test_training_and_test_sets_include_training_features_for_all_customers(
    spark, warehouse, odd_dir
):
    orders_df = scan_table(spark, odd_dir, "app_orders")
    training_df = lifetime.build_holdout_sets(warehouse, orders_df, FIRST_COHORT)
    for name in ("training_set", "test_set"):
        features_df = (
            warehouse.table(name).read().select("user_id", "x_tx_n").distinct()
        )
        assert collect_sorted_rows(features_df) == collect_sorted_rows(
            training_df, "user_id", "x_tx_n"
        )
    patterns = run_duckdb_sql(odd_dir, lifetime_sql.TRAINING_PATTERNS).fetchall()
    assert_same_rows(warehouse.table("training_patterns").read().collect(), patterns)


def test_fit_is_local_minimum_and_matches_best_multistart_result(spark, tables):
    patterns = run_duckdb_sql(tables, lifetime_sql.TRAINING_PATTERNS).fetchall()
    fit = queries.fit_bgbb(spark, tables).collect()
    assert_is_local_minimum(
        [row.estimate for row in fit], fit[0].neg_log_likelihood, patterns
    )

    results = sorted(queries.fit_bgbb_multistart(spark, tables).collect())
    (best,) = [result for result in results if result.is_best]
    assert best.neg_log_likelihood == pytest.approx(fit[0].neg_log_likelihood, rel=1e-9)
    for result, initial_params in zip(results, queries.SEARCH_STARTS, strict=True):
        initial_objective = closed_forms.negative_log_likelihood(
            astuple(initial_params), patterns
        )
        assert (
            result.start_objective == pytest.approx(initial_objective)
            and result.converged
        )
        assert (
            best.neg_log_likelihood
            <= result.neg_log_likelihood
            <= result.start_objective
        )


def test_fits_one_model_per_source_with_enough_customers(spark, data_dir):
    patterns_by_source = defaultdict(list)
    counts_sql = f"""
        select first_touch_source, x, tx, n, count(*)
        from ({lifetime_sql.HOLDOUT_SPLIT}) left join app_users using (user_id) group by all"""
    for source, *pattern in run_duckdb_sql(data_dir, counts_sql).fetchall():
        patterns_by_source[source].append(pattern)
    fits = queries.fit_bgbb_by_source(spark, data_dir).collect()
    assert len(fits) == len(patterns_by_source) and any(fit.converged for fit in fits)
    for fit in fits:
        assert fit.n_customers == sum(
            pattern[-1] for pattern in patterns_by_source[fit.source]
        )
        if fit.n_customers < 100:
            assert set(fit[2:]) == {None}
        else:
            assert_is_local_minimum(
                get_model_params(fit),
                fit.neg_log_likelihood,
                patterns_by_source[fit.source],
            )


def test_lifetime_value_scores_with_fitted_parameters(spark, tables):
    scored_rows = queries.lifetime_value(spark, tables).collect()
    (params,) = {get_model_params(row) for row in scored_rows}
    patterns = run_duckdb_sql(tables, lifetime_sql.TRAINING_PATTERNS).fetchall()
    assert_is_local_minimum(
        params, closed_forms.negative_log_likelihood(params, patterns), patterns
    )
    expected_sql = f"""
        select user_id, cohort_month, x, tx, n, x_tx_n, dert, list_sum(chances), expected_amount,
            list_sum(chances) * expected_amount, dert * expected_amount
        from ({lifetime_sql.build_scoring_sql(lifetime_sql.HOLDOUT_SPLIT, params)})"""
    assert_same_rows(
        [row[:-4] for row in scored_rows],
        run_duckdb_sql(tables, expected_sql).fetchall(),
    )


def test_learnt_value_forecast_uses_both_stored_models(spark, warehouse, odd_dir):
    orders_df = scan_table(spark, odd_dir, "app_orders")
    scored_rows = lifetime.learnt_value_forecast(
        warehouse, orders_df, FIRST_COHORT
    ).collect()
    (params,) = {get_model_params(row) for row in scored_rows}
    assert params == astuple(lifetime.read_params(warehouse))
    multipliers_df = queries.fit_value_multiplier(spark, odd_dir)
    fitted_amounts = dict(
        collect_sorted_rows(multipliers_df, "user_id", "expected_amount")
    )
    reference_sql = f"""
        select user_id, x, tx, n, list_sum(chances), dert, expected_amount, test_revenue
        from ({lifetime_sql.build_scoring_sql(lifetime_sql.HOLDOUT_SPLIT, params)})"""

    def build_expected_row(user_id, x, tx, n, ce, dert, mean, actual):
        amount = fitted_amounts[user_id]
        revenues = ce * amount, ce * mean, actual, actual - ce * amount, dert * amount
        return user_id, x, tx, n, ce, dert, mean, amount, *revenues

    expected_rows = [
        build_expected_row(*row)
        for row in run_duckdb_sql(odd_dir, reference_sql).fetchall()
    ]
    assert_same_rows([row[:-4] for row in scored_rows], expected_rows)
    *_, last_month = sorted(
        warehouse.table(lifetime.MONTHLY_FORECAST_TABLE).read().collect()
    )
    assert last_month.gap == pytest.approx(-sum(row.residual for row in scored_rows))


def test_explicit_parameters_are_stored_without_refitting(spark, warehouse, odd_dir):
    orders_df = scan_table(spark, odd_dir, "app_orders")
    scored_df = lifetime.lifetime_value(
        warehouse, orders_df, FIRST_COHORT, 3, params=PUBLISHED_PARAMS
    )
    row = scored_df.first()
    params = astuple(PUBLISHED_PARAMS)
    assert lifetime.read_params(warehouse) == PUBLISHED_PARAMS
    expected = closed_forms.expected_transactions(
        params, row.x, row.tx, row.n, horizon=3
    )
    assert row.ce_nstar == pytest.approx(expected)


def test_empty_input_returns_no_fit_or_scores(spark, empty_dir):
    assert queries.fit_bgbb(spark, empty_dir).isEmpty()
    assert queries.lifetime_value(spark, empty_dir).isEmpty()


def test_custom_multiplier_overrides_mean_amount(spark, odd_dir):
    multipliers_df = create_df(
        spark, "user_id bigint, expected_amount double", [(7, 1000.0), (-1, 1.0)]
    )
    scored_df = queries.residual_lifetime_value(spark, odd_dir, values=multipliers_df)
    expected_sql = f"""
        select user_id, if(user_id = 7, 1000 * dert, residual_value)
        from ({lifetime_sql.RESIDUAL_LIFETIME_VALUE})"""
    actual = collect_sorted_rows(scored_df, "user_id", "residual_value")
    assert_same_rows(actual, run_duckdb_sql(odd_dir, expected_sql).fetchall())


def test_each_backtest_fold_uses_its_own_training_and_test_periods(spark, tables):
    histories = defaultdict(dict)
    for user_id, period, amount in run_duckdb_sql(
        tables, lifetime_sql.ACTIVITY
    ).fetchall():
        histories[user_id][period] = float(amount)
    months = sorted({period for history in histories.values() for period in history})
    folds = sorted(forecasts.rolling_backtest(spark, tables).collect())
    for fold, n_dropped in zip(folds, (1, 6, 11), strict=True):
        test_months = months[:-n_dropped][-5:]
        training_months = [
            period for period in months if FIRST_COHORT <= period < test_months[0]
        ]
        patterns, totals = Counter(), np.zeros(4)
        for history in (
            h for h in histories.values() if min(h) in training_months[:-1]
        ):
            active_indices = [
                index
                for index, period in enumerate(training_months)
                if period in history
            ]
            pattern = (
                len(active_indices) - 1,
                active_indices[-1] - active_indices[0],
                len(training_months) - 1 - active_indices[0],
            )
            patterns[pattern] += 1
            predicted = closed_forms.expected_transactions(
                get_model_params(fold), *pattern
            )
            mean = np.mean(
                [history[training_months[index]] for index in active_indices]
            )
            actual = [history[period] for period in test_months if period in history]
            totals += len(actual), predicted, sum(actual), predicted * mean
        assert (fold.first_test_month, fold.n_customers) == (
            test_months[0],
            patterns.total(),
        )
        assert fold[-5:] == pytest.approx((*totals, totals[2] - totals[3]))
        pattern_counts = [(*pattern, count) for pattern, count in patterns.items()]
        assert_is_local_minimum(
            get_model_params(fold), fold.neg_log_likelihood, pattern_counts
        )


def test_approx_value_quantiles_are_within_rank_tolerance(spark, tables):
    sql = f"select source, list(residual_value) from ({forecasts_sql.CUSTOMER_RESIDUAL_VALUES}) group by 1"
    values = dict(run_duckdb_sql(tables, sql).fetchall())
    report = forecasts.approx_value_quantiles(spark, tables).collect()
    assert len(report) == len(values)
    for source, n_customers, mean, *estimates in report:
        assert (n_customers, mean) == pytest.approx(
            (len(values[source]), np.mean(values[source]))
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_approx_quantile(estimate, values[source], quantile)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_fitted_multiplier_outperforms_mean_on_holdout_months(spark, data_root, scale):
    input_dir = f"{data_root}/{scale}"
    multipliers_df = queries.fit_value_multiplier(spark, input_dir)
    fitted_amounts = dict(
        collect_sorted_rows(multipliers_df, "user_id", "expected_amount")
    )
    holdout_sql = f"""
        select user_id, amount::double, expected_amount
        from ({lifetime_sql.ACTIVITY}) semi join ({lifetime_sql.TEST_PERIODS}) using (month)
        join ({lifetime_sql.HOLDOUT_SPLIT}) using (user_id)"""
    holdout_rows = run_duckdb_sql(input_dir, holdout_sql).fetchall()
    errors = np.abs(
        [
            (amount - fitted_amounts[user_id], amount - mean)
            for user_id, amount, mean in holdout_rows
        ]
    )
    for power in (1, 2):
        model_error, baseline_error = (errors**power).mean(axis=0)
        assert model_error < baseline_error


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([], []),
        ([(1, 0, 10), (1, 1, -4)], [(1, 3)]),
        ([(1, 0, 10), (2, 0, 20)], [(1, 10), (2, 20)]),
        ([(1, 0, 0), (1, 1, 20), (2, 0, 2), (2, 1, 22)], [(1, 11), (2, 11)]),
    ],
    ids=["no customers", "one customer", "no repeat months", "only noise"],
)
def test_fit_value_multiplier_handles_sparse_data(spark, amounts, expected):
    multipliers_df = fit_value_multiplier(create_activity_df(spark, amounts))
    assert collect_sorted_rows(multipliers_df, "user_id", "expected_amount") == expected
