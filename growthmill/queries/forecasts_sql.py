"""DuckDB SQL equivalents of the backtest and forecast queries."""

from growthmill.queries.lifetime_sql import (
    ACTIVITY,
    CUSTOMERS,
    HOLDOUT_SPLIT,
    PERIODS,
    TEST_PERIODS,
    build_scoring_sql,
)
from growthmill.queries.marketing_sql import LABELLED_SPEND

_SCORED_HOLDOUT = (
    f"select *, list_sum(chances) as ce from ({build_scoring_sql(HOLDOUT_SPLIT)})"
)

COHORT_HOLDOUT_VALIDATION = f"""
    select x, tx, n, x_tx_n, count(*) as n_customers, ce, sum(ce) as predicted,
        sum(test_periods)::bigint as actual
    from ({_SCORED_HOLDOUT}) where cohort_month = '2020-05-01' group by all"""


def _calibration_sql(feature: str) -> str:
    return f"""
        select cohort_month, {feature}, count(*) as n_customers,
            sum(test_periods)::bigint as actual, sum(ce) as predicted,
            avg(test_periods) as actual_per_customer, avg(ce) as predicted_per_customer
        from ({_SCORED_HOLDOUT}) group by all"""


CALIBRATION_BY_FREQUENCY = _calibration_sql("x")

CALIBRATION_BY_RECENCY = _calibration_sql("tx")

_CUSTOMER_FORECASTS = f"""
    select user_id, ce as ce_nstar, ce * expected_amount as rev_nstar_pred,
        test_revenue as rev_nstar_actual, rev_nstar_actual - rev_nstar_pred as residual
    from ({_SCORED_HOLDOUT})"""

REVENUE_FORECAST = f"""
    select user_id, ifnull(sum(columns(* exclude user_id)), 0)
    from ({_CUSTOMER_FORECASTS}) group by rollup (user_id)"""

TEST_MONTH_REVENUE = f"""
    select month, sum(amount)::double as rev_actual
    from ({ACTIVITY}) semi join ({HOLDOUT_SPLIT}) using (user_id)
    semi join ({TEST_PERIODS}) using (month) group by month"""

MONTHLY_REVENUE_FORECAST = f"""
    with months as (
        select horizon, month, rev_pred, ifnull(rev_actual, 0) as rev_actual
        from (select horizon, sum(chances[horizon] * expected_amount) as rev_pred
            from (select *, unnest([1, 2, 3, 4, 5]) as horizon from ({_SCORED_HOLDOUT})) group by all)
        join ({TEST_PERIODS}) on from_end = 7 - horizon
        left join ({TEST_MONTH_REVENUE}) using (month))
    select horizon, month, rev_pred, sum(rev_pred) over (order by horizon) as rev_pred_cuml,
        rev_actual, sum(rev_actual) over (order by horizon) as rev_actual_cuml,
        rev_pred_cuml - rev_actual_cuml as gap
    from months"""

VALUE_DECILE_LIFT = f"""
    with ranked as (
        select *, (10 * (row_number() over (order by rev_nstar_pred desc, user_id) - 1)
            // count(*) over () + 1)::int as decile
        from ({_CUSTOMER_FORECASTS}))
    select decile, count(*) as n_customers, sum(rev_nstar_pred) as predicted_revenue,
        sum(rev_nstar_actual) as actual_revenue,
        avg(rev_nstar_actual) / (select nullif(avg(rev_nstar_actual), 0) from ranked) as lift,
        sum(sum(rev_nstar_actual)) over (order by decile)
            / (select nullif(sum(rev_nstar_actual), 0) from ranked) as cuml_actual_share
    from ranked group by decile"""

CUSTOMER_RESIDUAL_VALUES = f"""
    select c.*, first_touch_source as source, dert * expected_amount as residual_value
    from ({build_scoring_sql(CUSTOMERS)}) c left join app_users using (user_id)"""

VALUE_TO_COST_BY_SOURCE = f"""
    select *, spend / nullif(n_customers, 0) as cac,
        (realised_value + residual_value) / nullif(n_customers, 0) as value_per_customer,
        (realised_value + residual_value) / nullif(spend, 0) as value_to_cost
    from (
        select source, count(user_id) as n_customers,
            ifnull(sum(revenue), 0)::double as realised_value,
            ifnull(sum(residual_value), 0) as residual_value
        from (select distinct source_label as source from source_mapping)
        left join ({CUSTOMER_RESIDUAL_VALUES}) using (source) group by source)
    left join (select source, sum(spend)::double as spend from ({LABELLED_SPEND}) group by source)
        using (source)"""

REVENUE_OUTLOOK_BY_SOURCE = f"""
    select source, horizon,
        ((select max(month) from ({PERIODS})) + to_months(horizon))::date as month,
        count(*) as n_customers, sum(chances[horizon]) as expected_buyers,
        sum(chances[horizon] * expected_amount) as expected_revenue
    from (select *, unnest([1, 2, 3, 4, 5]) as horizon from ({CUSTOMER_RESIDUAL_VALUES}))
    group by source, horizon"""

TOP_CUSTOMERS_BY_SOURCE = f"""
    select source,
        row_number() over (partition by source order by residual_value desc, user_id)::int
            as position,
        user_id, p_alive, dert, residual_value
    from ({CUSTOMER_RESIDUAL_VALUES}) qualify position <= 100"""
