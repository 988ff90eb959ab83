"""DuckDB reference SQL for the touch and attribution queries."""

UTM_COLUMNS = ", ".join(
    f"nullif(regexp_extract(referrer_url_querystring, 'utm_{name}=([^&]*)', 1), '') as utm_{name}"
    for name in ("source", "campaign", "medium", "content", "term")
)

VISITOR_USER_MAPPING = (
    "select visitor_id, min(user_id) as user_id from visitor_stitching group by all"
)

STITCHED_UTM_EVENTS = f"""
    select event_id, visitor_id, user_id, ifnull(user_id::varchar, visitor_id) as stitched_id,
        event_time_utc, {UTM_COLUMNS},
        ifnull(regexp_matches(referrer_url_querystring, '(?s)utm.'), false) as is_hit
    from (select distinct * from web_events) left join ({VISITOR_USER_MAPPING}) using (visitor_id)"""

_FLAGGED_HITS = f"""
    select *,
        lag(event_time_utc) over (
            partition by stitched_id, utm_source order by event_time_utc, event_id) as previous,
        previous is null
            or date_trunc('hour', event_time_utc) >= date_trunc('hour', previous) + interval 24 hour
            as is_touch
    from ({STITCHED_UTM_EVENTS}) where is_hit"""

_TOUCHES = f"from ({_FLAGGED_HITS}) where is_touch"

_TOUCH_COLUMNS = "event_id, stitched_id, event_time_utc, columns('^utm_')"

UTM_TOUCHES = f"select {_TOUCH_COLUMNS} {_TOUCHES}"

UTM_TOUCHES_ELAPSED = f"""
    select {_TOUCH_COLUMNS} from ({_FLAGGED_HITS})
    where previous is null or event_time_utc >= previous + interval 24 hour"""


def build_touches_sql(condition: str) -> str:
    """Build SQL that computes touches from the web events matching ``condition``."""
    return f"with web_events as (from main.web_events where {condition}) {UTM_TOUCHES}"


def merge_touches_sql(target_table: str, source_sql: str) -> str:
    """Build SQL for the result of incrementally merging ``source_sql`` into ``target_table``."""
    cutoff = f"(select ifnull(max(event_time_utc) - interval 24 hour, '-infinity') from {target_table})"
    return f"""
        from {target_table} where event_time_utc <= {cutoff}
        union all from ({source_sql}) where event_time_utc > {cutoff}"""


UTM_TOUCHES_INCREMENTAL = f"""
    with first_run as ({build_touches_sql("loaded_at_utc < '2022-01-01'")}),
        second_run as (
            {merge_touches_sql("first_run", build_touches_sql("loaded_at_utc < '2022-03-01'"))})
    {merge_touches_sql("second_run", UTM_TOUCHES)}"""

INCREMENTAL_TOUCH_DRIFT = f"""
    with rebuilt as ({UTM_TOUCHES}), maintained as ({UTM_TOUCHES_INCREMENTAL})
    select event_id, drift, stitched_id, utm_source, event_time_utc, loaded_at_utc
    from (select *, 'missing' as drift from rebuilt anti join maintained using (event_id)
        union all select *, 'stale' from maintained anti join rebuilt using (event_id))
    join (select distinct event_id, loaded_at_utc from web_events) using (event_id)"""

TOUCH_SESSIONS = f"""
    select min(event_id) filter (is_touch) as event_id, stitched_id, utm_source,
        min(event_time_utc) as started_at_utc, max(event_time_utc) as ended_at_utc,
        count(*) as n_hits, count(distinct utm_campaign) as n_campaigns
    from (select *, sum(is_touch::int) over (
            partition by stitched_id, utm_source order by event_time_utc, event_id) as session_no
        from ({_FLAGGED_HITS}))
    group by stitched_id, utm_source, session_no"""

CAMPAIGN_TOUCH_REPORT = f"""
    select date_trunc('month', event_time_utc)::date as month, utm_source, utm_medium, utm_campaign,
        source_label as source, channel, count(*) as n_touches,
        count(distinct stitched_id) as n_people
    from ({_TOUCHES}) left join source_mapping on short_name = utm_source group by all"""

FIRST_TOUCH_ATTRIBUTION = f"""
    select u.user_id, event_id as touch_event_id, event_time_utc as touch_time_utc, utm_source,
        source_label as derived_source, first_touch_source as recorded_source,
        source_label = first_touch_source as agrees
    from app_users u
    left join ({_TOUCHES} and utm_source is not null) t
        on t.user_id = u.user_id and event_time_utc <= registered_at_utc
    left join source_mapping on short_name = utm_source
    qualify row_number() over (partition by u.user_id order by event_time_utc, event_id) = 1"""

LAST_TOUCH_ORDERS = f"""
    select order_id, o.user_id, order_total::double as order_total, event_id as touch_event_id,
        event_time_utc as touch_time_utc, utm_source, utm_campaign
    from app_orders o
    left join ({_TOUCHES} and utm_source is not null) t
        on t.user_id = o.user_id and event_time_utc <= submitted_at_utc
    where status = 'received'
    qualify row_number() over (
        partition by order_id order by event_time_utc desc, event_id desc) = 1"""

TOUCH_FUNNEL_BY_SOURCE = f"""
    with people as (
        select stitched_id, utm_source, event_time_utc,
            max(user_id) over (partition by stitched_id) as user_id
        {_TOUCHES} and stitched_id is not null
        qualify row_number() over (partition by stitched_id order by event_time_utc, event_id) = 1)
    select utm_source, count(distinct stitched_id) as n_people,
        count(distinct p.user_id) as n_identified, count(distinct u.user_id) as n_registered,
        count(distinct o.user_id) as n_customers, ifnull(sum(order_total), 0)::double as revenue
    from people p
    left join app_users u on u.user_id = p.user_id and registered_at_utc >= event_time_utc
    left join (from app_orders where status = 'received') o
        on o.user_id = u.user_id and submitted_at_utc >= registered_at_utc
    group by utm_source"""

EXACT_SOURCE_REACH = f"""
    select utm_source, date_trunc('month', event_time_utc)::date as month,
        count(distinct stitched_id) as n_people, max(event_time_utc) as last_hit_utc
    from ({STITCHED_UTM_EVENTS}) where is_hit
    group by grouping sets ((utm_source, month), (utm_source))"""

IDENTITY_CLUSTERS = """
    with recursive links as (select distinct * from visitor_stitching where user_id is not null),
        reach as (
            from links
            union
            select r.visitor_id, other.user_id
            from reach r join links own using (user_id)
            join links other on other.visitor_id = own.visitor_id),
        clusters as (
            select visitor_id, min(user_id) as cluster_user_id, count(user_id) as n_users
            from (select distinct visitor_id from visitor_stitching) left join reach
                using (visitor_id)
            group by all)
    select *, if(n_users = 0, 1, count(*) over (partition by cluster_user_id)) as n_visitors
    from clusters"""
