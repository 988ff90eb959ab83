"""DuckDB reference SQL for the profile queries."""

from growthmill.queries.lifetime_sql import PURCHASES, RESIDUAL_LIFETIME_VALUE
from growthmill.queries.marketing_sql import FLAGGED_ORDERS, PERFORMANCE_BY_SOURCE

_STRING_COLUMNS = ("row_hash", "full_name", "email", "is_customer", "persona")
_AMOUNT_COLUMNS = ("total_revenue", "clv", "cac")
_PROPERTY_COLUMNS = (
    *_STRING_COLUMNS[1:],
    *_AMOUNT_COLUMNS,
    "n_purchases",
    "created_at_utc",
    "last_purchase_utc",
    "updated_at_utc",
)

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') as {name}" for name in _STRING_COLUMNS)

SNAPSHOT_EXPORT = f"select * replace ({_EMPTY_AS_NULL}) from profile_snapshot"

LAST_SENT = f"select * replace ({_EMPTY_AS_NULL}) from profile_sent"

_SYNC_ACTIONS = f"""
    select user_id,
        case when s.user_id is null then 'new' when c.user_id is null then 'retained'
            when c.row_hash = s.row_hash then 'unchanged' else 'changed' end as action
    from ({SNAPSHOT_EXPORT}) c full join ({LAST_SENT}) s using (user_id)"""

SYNC_PROFILES_DRY_RUN = f"""
    from ({_SYNC_ACTIONS}) join ({SNAPSHOT_EXPORT}) using (user_id) where action in ('new', 'changed')
    union all
    from ({_SYNC_ACTIONS}) join ({LAST_SENT}) using (user_id)
    where action in ('unchanged', 'retained')"""

NORMALIZED_CUSTOMER_FLAG = (
    "case is_customer when 't' then 'true' when 'f' then 'false' else is_customer end"
)

SYNC_PROFILES = f"""
    select user_id, action as reason,
        * exclude (user_id, action, row_hash) replace ({NORMALIZED_CUSTOMER_FLAG} as is_customer,
            {", ".join(f"if(isfinite({name}), {name}, null) as {name}" for name in _AMOUNT_COLUMNS)})
    from ({SYNC_PROFILES_DRY_RUN}) where action in ('new', 'changed')"""

SYNC_PROFILES_UPDATE_ALL = f"""
    select *, true as was_sent from ({SNAPSHOT_EXPORT})
    union all select *, false from ({LAST_SENT}) anti join profile_snapshot using (user_id)"""

PROFILE_CHANGE_REPORT = " union all ".join(
    f"""
    select '{name}' as property, count(*) filter (c.{name} <> s.{name}) as n_changed,
        count(c.{name}) filter (s.{name} is null) as n_filled,
        count(s.{name}) filter (c.{name} is null) as n_cleared,
        count(*) filter (c.{name} is not distinct from s.{name}) as n_same
    from ({SNAPSHOT_EXPORT}) c join ({LAST_SENT}) s using (user_id)"""
    for name in _PROPERTY_COLUMNS
)

CHANGED_BY_VALUE = f"""
    select user_id,
        s.user_id is null
            or {" or ".join(f"c.{name} is distinct from s.{name}" for name in _PROPERTY_COLUMNS)}
            as is_changed
    from profile_snapshot c left join profile_sent s using (user_id)"""

USER_PROFILE_VALUES = f"""
    select user_id, full_name, email, registered_at_utc as created_at_utc,
        if(p.user_id is null, 'f', 't') as is_customer, ifnull(p.n_purchases, 0) as n_purchases,
        p.last_purchase_utc, ifnull(p.total_revenue, 0) as total_revenue, residual_value as clv,
        m.cac, persona
    from app_users
    left join (select user_id, full_name, email, persona from profile_snapshot) using (user_id)
    left join (
        select user_id, count(*) as n_purchases, max(submitted_at_utc) as last_purchase_utc,
            sum(amount)::double as total_revenue
        from ({PURCHASES}) group by all) p using (user_id)
    left join ({RESIDUAL_LIFETIME_VALUE}) using (user_id)
    left join (select distinct user_id, month, source from ({FLAGGED_ORDERS}) where is_first_order)
        using (user_id)
    left join ({PERFORMANCE_BY_SOURCE}) m using (month, source)"""
