"""DuckDB SQL equivalents of the lifetime value queries.

The BG/BB model is expressed with log-gamma functions, as in the paper, rather than the product form
used by the Spark expressions.
"""

PURCHASES = """
    select user_id, date_trunc('month', ordered_at_pt)::date as month,
        ifnull(order_total, 0) as amount, order_id, submitted_at_utc
    from app_orders
    where payment_status = 'success' and user_id is not null and ordered_at_pt is not null"""

ACTIVITY = (
    f"select user_id, month, sum(amount) as amount from ({PURCHASES}) group by all"
)

PERIODS = f"""
    select month, row_number() over (order by month)::int as period,
        row_number() over (order by month desc) as from_end
    from (select distinct month from ({PURCHASES}))"""

TRAINING_PERIODS = f"from ({PERIODS}) where from_end > 6 and month >= '2020-01-01'"

TEST_PERIODS = f"from ({PERIODS}) where from_end between 2 and 6"


def _recency_frequency_sql(periods_sql: str) -> str:
    return f"""
        select user_id, min(month) as cohort_month, (count(*) - 1)::int as x,
            max(period) - min(period) as tx,
            (select max(period) from ({periods_sql})) - min(period) as n, sum(amount) as revenue,
            sum(amount)::double / count(*) as expected_amount
        from ({ACTIVITY}) join ({periods_sql}) using (month) group by user_id"""


PATTERN_KEY = "concat_ws('_', x, tx, n) as x_tx_n"

CUSTOMERS = _recency_frequency_sql(PERIODS)

ORDER_MATRIX = f"""
    select user_id, 't' || month as month_column, amount::double as amount, cohort_month, x, tx, n,
        {PATTERN_KEY}
    from ({ACTIVITY}) join ({CUSTOMERS}) using (user_id)"""

RECENCY_FREQUENCY_CALENDAR = f"""
    select *, {PATTERN_KEY} from (
        select user_id, min(month) as cohort_month, (count(*) - 1)::int as x,
            date_diff('month', min(month), max(month))::int as tx,
            date_diff('month', min(month), (select max(month) from ({PERIODS})))::int as n
        from ({ACTIVITY}) group by user_id)"""

PATTERN_COUNTS = f"""
    select x, tx, n, {PATTERN_KEY}, count(*) as n_customers,
        row_number() over (order by n desc, tx desc, x desc)::int as position
    from ({CUSTOMERS}) group by x, tx, n"""

COHORT_RETENTION = f"""
    select cohort_month, month,
        (row_number() over (partition by cohort_month order by month) - 1)::int as age,
        count(*) as cohort_size, count(amount) as n_active, count(amount) / count(*) as retention,
        ifnull(sum(amount), 0)::double as revenue,
        (sum(sum(amount)) over (partition by cohort_month order by month))::double / count(*)
            as cuml_revenue_per_customer
    from ({CUSTOMERS}) join ({PERIODS}) on month >= cohort_month
    left join ({ACTIVITY}) using (user_id, month)
    group by cohort_month, month"""

HOLDOUT_SPLIT = f"""
    select user_id, cohort_month, x, tx, n, {PATTERN_KEY}, expected_amount,
        count(month)::int as test_periods, ifnull(sum(amount), 0)::double as test_revenue
    from ({_recency_frequency_sql(TRAINING_PERIODS)}) semi join ({CUSTOMERS}) using (user_id, cohort_month)
    left join (from ({ACTIVITY}) semi join ({TEST_PERIODS}) using (month)) using (user_id)
    where n > 0 group by all"""

TRAINING_PATTERNS = (
    f"select x, tx, n, count(*) as n_customers from ({HOLDOUT_SPLIT}) group by all"
)


def _log_beta_sql(a: str, b: str) -> str:
    return f"(lgamma({a}) + lgamma({b}) - lgamma({a} + {b}))"


def _purchase_term_sql(n_periods: str) -> str:
    return f"exp({_log_beta_sql('a + x', f'b + {n_periods} - x')} - {_log_beta_sql('a', 'b')})"


def _survival_term_sql(n_periods: str, churned: int = 0) -> str:
    return f"exp({_log_beta_sql(f'g + {churned}', f'd + {n_periods}')} - {_log_beta_sql('g', 'd')})"


def build_scoring_sql(
    input_sql: str, params: tuple = (1.204, 0.750, 0.657, 2.783)
) -> str:
    """Return SQL that adds ``likelihood``, ``p_alive``, ``dert`` and ``chances`` to each row.

    ``chances`` holds the purchase probability for each of the next five periods.
    """
    param_columns = ", ".join(
        f"{value!r}::double as {name}" for name, value in zip("abgd", params)
    )
    return f"""
        with given as ({input_sql})
        from given join (
            select x, tx, n, likelihood, p_alive, chances[:5] as chances,
                list_sum([chances[k] / 1.1::double ** k for k in range(1, 401)]) as dert
            from (
                select *, alive / likelihood as p_alive,
                    [alive / likelihood * (a + x) / (a + b + n) * {_survival_term_sql("n + k")}
                        / {_survival_term_sql("n")} for k in range(1, 401)] as chances
                from (
                    select *, {_purchase_term_sql("n")} * {_survival_term_sql("n")} as alive,
                        alive + ifnull(list_sum(
                            [{_purchase_term_sql("j")} * {_survival_term_sql("j", 1)} for j in range(tx, n)]), 0)
                            as likelihood
                    from (select distinct x, tx, n, {param_columns} from given)))) using (x, tx, n)"""


PATTERN_LIKELIHOOD = f"""
    select x, tx, n, n_customers, likelihood, ln(likelihood) as log_likelihood
    from ({build_scoring_sql(TRAINING_PATTERNS)})"""

_GRID = ", ".join(
    f"unnest([0.5, 1, 2, 4]::double[]) as grid_{name}({name})" for name in "abgd"
)

NEGATIVE_LOG_LIKELIHOOD = f"""
    select a as alpha, b as beta, g as gamma, d as delta,
        ifnull(sum(p.n_customers), 0)::bigint as n_customers,
        ifnull(-sum(p.n_customers * ln({_purchase_term_sql("n")} * {_survival_term_sql("n")} + ifnull(list_sum(
            [{_purchase_term_sql("j")} * {_survival_term_sql("j", 1)} for j in range(tx, n)]), 0))), 0)
            as neg_log_likelihood
    from (from {_GRID}) left join ({TRAINING_PATTERNS}) p on true group by all"""

EXPECTED_TRANSACTIONS = f"""
    select x, tx, n, horizon, n_customers, list_sum(chances[:horizon]) as ce,
        ce * n_customers as ce_total
    from (select *, unnest([1, 2, 3, 4, 5]) as horizon from ({build_scoring_sql(TRAINING_PATTERNS)}))"""

DISCOUNTED_TRANSACTIONS = f"""
    select user_id, x, tx, n, dert,
        chances[1] * arg_max(dert / chances[1], n) over () as dert_shared_n
    from ({build_scoring_sql(HOLDOUT_SPLIT)})"""

RESIDUAL_LIFETIME_VALUE = f"""
    select user_id, cohort_month, x, tx, n, expected_amount, p_alive, dert,
        dert * expected_amount as residual_value
    from ({build_scoring_sql(CUSTOMERS)})"""

_CUSTOMERS_BY_PERIOD = f"""
    select user_id, seen.month, (count(*) - 1)::int as x,
        max(bought.period) - min(bought.period) as tx, seen.period - min(bought.period) as n,
        sum(amount)::double / count(*) as expected_amount
    from (from ({ACTIVITY}) join ({PERIODS}) using (month)) bought
    join ({PERIODS}) seen on seen.period >= bought.period
    group by user_id, seen.month, seen.period"""

CUSTOMER_EQUITY_ROLLFORWARD = f"""
    select month, count(*) as n_customers, count(*) filter (n = 0) as n_new,
        count(*) filter (n > 0 and tx = n) as n_repeat, sum(p_alive) as expected_alive,
        ifnull(sum(earlier), 0) as opening_value, ifnull(sum(worth) filter (n = 0), 0) as new_value,
        ifnull(sum(worth - earlier) filter (tx = n), 0) as repeat_change,
        ifnull(sum(worth - earlier) filter (tx < n), 0) as idle_change, sum(worth) as closing_value
    from (
        select *, dert * expected_amount as worth,
            lag(worth) over (partition by user_id order by month) as earlier
        from ({build_scoring_sql(_CUSTOMERS_BY_PERIOD)}))
    group by month"""
