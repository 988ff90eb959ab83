"""DuckDB reference SQL for the marketing queries."""

LABELLED_SPEND = """
    select spend_month as month, source_label as source, channel, round(spend, 2) as spend
    from ad_spend left join source_mapping using (short_name)"""

FLAGGED_ORDERS = """
    select order_id, user_id, status, order_total,
        date_trunc('month', submitted_at_utc)::date as month,
        first_touch_source as source,
        case when user_id is not null then submitted_at_utc =
            min(submitted_at_utc) filter (status = 'received') over (partition by user_id)
        end as is_first_order
    from app_orders left join app_users using (user_id)"""

ATTRIBUTED_ORDERS = f"""
    select * replace (order_total::double as order_total) from ({FLAGGED_ORDERS})"""

MONTH_SOURCE_GRID = """
    select unnest(range(date '2018-01-01', date '2022-03-01', interval 1 month))::date as month,
        source
    from (select distinct source_label as source from source_mapping)"""

MONTHLY_SPEND = (
    f"select month, source, sum(spend) as spend from ({LABELLED_SPEND}) group by all"
)

REGISTRATIONS_BY_MONTH_SOURCE = """
    select date_trunc('month', registered_at_utc)::date as month, first_touch_source as source,
        count(*) as n_registrations
    from app_users group by all"""

ORDERS_BY_MONTH_SOURCE = f"""
    select month, source,
        count(*) filter (is_first_order) as n_new_orders,
        count(*) filter (is_repeat) as n_repeat_orders,
        count(*) filter (status = 'failed') as n_failed_orders,
        sum(order_total) filter (is_first_order)::double as amt_new_orders,
        sum(order_total) filter (is_repeat)::double as amt_repeat_orders,
        sum(order_total) filter (status = 'failed')::double as amt_failed_orders
    from (select *, status = 'received' and not is_first_order as is_repeat from ({FLAGGED_ORDERS}))
    group by all"""

PERFORMANCE_BY_SOURCE = f"""
    select md5(month || '-' || source) as key, month, source, s.spend::double as spend,
        ifnull(columns('^(n|amt)_'), 0),
        if(o.n_new_orders > r.n_registrations, 1, o.n_new_orders / r.n_registrations)
            as cvr_reg_customer,
        s.spend::double / r.n_registrations as cost_per_reg,
        s.spend::double / nullif(o.n_new_orders, 0) as cac
    from ({MONTH_SOURCE_GRID})
    left join ({MONTHLY_SPEND}) s using (month, source)
    left join ({REGISTRATIONS_BY_MONTH_SOURCE}) r using (month, source)
    left join ({ORDERS_BY_MONTH_SOURCE}) o using (month, source)"""

MARKETING_PRODUCTION_RUN = f"""
    with ad_spend as (from main.ad_spend where _soft_deleted is not true),
        app_users as (from main.app_users where _soft_deleted is not true),
        app_orders as (from main.app_orders where _soft_deleted is not true)
    {PERFORMANCE_BY_SOURCE}"""

PERFORMANCE_BY_CHANNEL = f"""
    select month, channel, sum(m.spend) as spend, sum(columns('^n_'))::bigint,
        sum(columns('^amt_')),
        sum(m.spend) / nullif(sum(m.n_registrations), 0) as cost_per_reg,
        sum(m.spend) / nullif(sum(m.n_new_orders), 0) as cac
    from ({PERFORMANCE_BY_SOURCE}) m
    join (select source_label as source, min(channel) as channel from source_mapping group by all)
        using (source)
    group by month, channel"""

MART_RECONCILIATION = f"""
    with input_rows as (
        select 'ad_spend' as table_name, month, source, spend as amount from ({LABELLED_SPEND})
        union all
        select 'app_users', date_trunc('month', registered_at_utc)::date, first_touch_source, null
        from app_users
        union all
        select 'app_orders', month, source, order_total from ({FLAGGED_ORDERS}))
    select table_name,
        case when source is null then 'no_source'
            when source not in (select source_label from source_mapping) then 'unknown_source'
            when day(month) = 1 and month between '2018-01-01' and '2022-02-01' then 'in_mart'
            else 'outside_months' end as fate,
        count(*) as n_rows, sum(amount)::double as amount
    from input_rows group by 1, 2"""

CAC_PAYBACK = f"""
    with sales as (
        select user_id, first_touch_source as source, ifnull(order_total, 0) as amount,
            date_trunc('month', min(submitted_at_utc) over (partition by user_id))::date as month,
            date_diff('month', month, submitted_at_utc) as age
        from app_orders join app_users using (user_id)
        where status = 'received' and submitted_at_utc < '2022-03-01')
    select month, source, s.spend::double as spend, count(distinct user_id) as n_customers,
        sum(amount)::double as revenue, min(age) filter (earned >= s.spend)::int as payback_months
    from (select *, sum(amount) over (partition by month, source order by age) as earned from sales)
    join ({MONTH_SOURCE_GRID}) using (month, source)
    left join ({MONTHLY_SPEND}) s using (month, source)
    group by month, source, s.spend"""

_PURGED_TABLES = " union all ".join(f"""
    select '{table}' as table_name, true as purged, count(*) as rows_before,
        count(*) filter (_soft_deleted is not true) as rows_after, 0::bigint as flagged_left,
        count(*) filter (_soft_deleted is null) as null_flags_left
    from {table}""" for table in ("app_users", "app_orders"))

PURGE_SOFT_DELETES = f"""
    {_PURGED_TABLES}
    union all
    select 'visitor_stitching', false, count(*), count(*), null, null from visitor_stitching
    union all
    select 'ad_spend', false, count(*), count(*), count(*) filter (_soft_deleted),
        count(*) filter (_soft_deleted is null)
    from ad_spend"""
