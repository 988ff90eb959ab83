"""DuckDB reference SQL for the intermediate job results."""

from growthmill.queries import audit_sql, forecasts_sql, lifetime_sql, marketing_sql
from growthmill.queries.lifetime_sql import (
    ACTIVITY,
    CUSTOMERS,
    HOLDOUT_SPLIT,
    PURCHASES,
)
from growthmill.queries.profiles_sql import SYNC_PROFILES
from growthmill.queries.touches_sql import UTM_TOUCHES

LABEL_SPEND = (
    f"select * replace (spend::double as spend) from ({marketing_sql.LABELLED_SPEND})"
)

SPEND_BY_MONTH_SOURCE = f"""
    select month, source, spend::double as spend from ({marketing_sql.MONTHLY_SPEND})"""

REGISTRATIONS_BY_MONTH_SOURCE = marketing_sql.REGISTRATIONS_BY_MONTH_SOURCE

ORDERS_BY_MONTH_SOURCE = marketing_sql.ORDERS_BY_MONTH_SOURCE

FLAG_FIRST_ORDER = """
    select *, submitted_at_utc = first_order_at as is_first_order
    from (
        select order_id, user_id, submitted_at_utc,
            (select min(submitted_at_utc) from app_orders
                where user_id = o.user_id and status = 'received') as first_order_at
        from app_orders o)"""

FILTER_UTM_HITS = (
    "from web_events where regexp_matches(referrer_url_querystring, '(?s)utm.')"
)

INCREMENTAL_LOOKBACK = f"""
    from web_events where event_time_utc >
        (select ifnull(max(event_time_utc) - interval 24 hour, '-infinity') from ({UTM_TOUCHES}))"""

SUCCESSFUL_ORDERS = (
    f"select user_id, month, amount::double as amount, order_id from ({PURCHASES})"
)

CUSTOMER_PERIOD_ACTIVITY = (
    f"select user_id, month, amount::double as amount from ({ACTIVITY})"
)

ASSIGN_COHORTS = f"select user_id, cohort_month from ({CUSTOMERS})"

PERIOD_INDEX = f"""
    select month, period - 1 as period,
        case when month in (select month from ({lifetime_sql.TRAINING_PERIODS})) then 'training'
            when month in (select month from ({lifetime_sql.TEST_PERIODS})) then 'test'
            else 'unused' end as role,
        n_purchases
    from ({lifetime_sql.PERIODS})
    join (select month, count(*) as n_purchases from ({PURCHASES}) group by all) using (month)"""

RECENCY_FREQUENCY = f"""
    select user_id, cohort_month, x, tx, n, {lifetime_sql.PATTERN_KEY} from ({CUSTOMERS})"""

ATTACH_CUSTOMER_FEATURES = f"""
    select user_id, cohort_month, x, tx, n, x_tx_n, month, amount::double as amount
    from ({HOLDOUT_SPLIT})
    left join (from ({ACTIVITY}) semi join ({lifetime_sql.TEST_PERIODS}) using (month))
        using (user_id)"""

HOLDOUT_ACTIVITY = f"""
    select x, tx, n, count(*) as n_customers, sum(test_periods)::bigint as actual,
        sum(test_revenue) as actual_revenue, sum(expected_amount) as total_multiplier
    from ({HOLDOUT_SPLIT}) group by all"""

HOLDOUT_REVENUE = forecasts_sql.TEST_MONTH_REVENUE

ATTACH_SCORES = f"""
    select user_id, x, tx, n, chances[1] as p_buys_next from ({lifetime_sql.build_scoring_sql(CUSTOMERS)})"""

SNAPSHOT_DIFF = f"select user_id, reason from ({SYNC_PROFILES})"

CHANGED_ROWS = f"from profile_sent semi join ({SNAPSHOT_DIFF}) using (user_id)"

UPSERT_BY_KEY = """
    from profile_snapshot union all from profile_sent anti join profile_snapshot using (user_id)"""

RESOLVE_RUN = f"from job_runs semi join ({audit_sql.LATEST_RUNS}) using (run_id)"

ATTACH_RUN = f"""
    select run_id, response_id, job_id, href, run_started_at, run_started_at_pt
    from ({audit_sql.LATEST_USABLE_RESPONSES}) join ({audit_sql.RUNS}) using (run_id)
    where kind = 'models'"""

FLATTEN_RESPONSES = f"""
    select run_id, response_id, e ->> 'name' as name, e ->> 'description' as description,
        e ->> 'state' as state, e ->> 'columnName' as column_name, e ->> 'status' as status,
        e ->> 'error' as error, {audit_sql.element_flag("fail")} as fail,
        {audit_sql.element_flag("warn")} as warn, {audit_sql.element_flag("skip")} as skip
    from (select *, unnest(elements) as e from ({audit_sql.LATEST_USABLE_RESPONSES})
        where kind = 'tests')"""
