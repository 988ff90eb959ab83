"""DuckDB SQL equivalents of the audit and monitoring queries."""


def parse_utc(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9:.]+"
    return f"""try_cast(
        case when regexp_full_match({text}, '{pattern}') then {text} || '+00'
            when regexp_full_match({text}, '{pattern}(Z|[+-][0-9:]+)') then {text} end
        as timestamptz) at time zone 'UTC'"""


def to_pacific(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to Pacific local time."""
    return f"(({timestamp}) at time zone 'UTC') at time zone 'America/Los_Angeles'"


_LOAD_TIME = "timestamp '2022-03-21'"

RUNS = f"""
    select * replace ({parse_utc("created_at")} as created_at,
            {parse_utc("should_start_at")} as should_start_at),
        {parse_utc("started_at")} as run_started_at, {to_pacific("run_started_at")} as run_started_at_pt,
        {to_pacific(_LOAD_TIME)} as updated_at_pt
    from job_runs"""

LATEST_RUNS = f"""
    from ({RUNS}) where is_scheduled and should_start_at is not null
    qualify row_number() over (
        partition by job_id order by should_start_at desc, run_id desc) = 1"""

_PARSED_RESPONSES = """
    select run_id, kind, response_id,
        if(json_type(found) = 'ARRAY', found, null)::json[] as elements
    from (select *, try_cast(body as json) -> 'data' -> kind as found from run_responses
        where kind in ('models', 'tests'))"""

LATEST_USABLE_RESPONSES = f"""
    from ({_PARSED_RESPONSES}) where elements is not null
    qualify response_id = max(response_id) over (partition by run_id, kind)"""


def _elements(kind: str) -> str:
    return f"""
        select * exclude elements, unnest(elements) as e
        from ({LATEST_USABLE_RESPONSES}) join ({RUNS}) using (run_id) where kind = '{kind}'"""


def element_flag(field: str) -> str:
    """Return SQL that extracts a field of element ``e``, or null if it is not a JSON boolean."""
    return f"if(json_type(e -> '{field}') = 'BOOLEAN', e ->> '{field}', null)::boolean"


def _element_number(field: str) -> str:
    return f"try_cast((e -> '{field}')::varchar as double)"


_MODEL_TIMES = ", ".join(
    f"""{parse_utc(f"(e ->> '{step}{event.capitalize()}At')")} as {step}_{event}_at,
        {to_pacific(f"{step}_{event}_at")} as {step}_{event}_at_pt"""
    for step in ("compile", "execute")
    for event in ("started", "completed")
)

RUN_DETAILS_HISTORY = f"""
    select run_id, job_id, e ->> 'uniqueId' as unique_id, e ->> 'name' as name,
        e ->> 'description' as description, e ->> 'schema' as schema, e ->> 'error' as error,
        e ->> 'status' as status, {element_flag("skip")} as skip, {_MODEL_TIMES},
        {_element_number("executionTime")} as execution_time, run_started_at, run_started_at_pt,
        {_element_number("runElapsedTime")} as run_elapsed_time, href, updated_at_pt
    from ({_elements("models")})"""

RUN_DETAILS = f"from ({RUN_DETAILS_HISTORY}) semi join ({LATEST_RUNS}) using (run_id)"

AUDIT_TESTS_HISTORY = f"""
    select run_id, job_id, name, e ->> 'description' as description, e ->> 'state' as state,
        column_name, e ->> 'status' as status, e ->> 'error' as error,
        {element_flag("fail")} as fail, {element_flag("warn")} as warn,
        {element_flag("skip")} as skip, href, run_started_at,
        case prefix when 'unique_' then 'Unique' when 'not_null_' then 'Not Null'
            when 'accepted_values_' then 'Accepted Values'
            when 'relationships_' then 'Relationships' else 'Custom' end as test_type,
        ifnull(regexp_replace(rest, '(?s)_' || regexp_escape(column_name) || '(__.*)?$', ''), rest)
            as table_name,
        run_started_at_pt, updated_at_pt
    from (
        select *, e ->> 'name' as name, e ->> 'columnName' as column_name,
            regexp_extract(name, '^(unique|not_null|accepted_values|relationships)_') as prefix,
            name[len(prefix) + 1:] as rest
        from ({_elements("tests")}))"""

AUDIT_TESTS = f"from ({AUDIT_TESTS_HISTORY}) semi join ({LATEST_RUNS}) using (run_id)"

RECENT_RUNS = f"""
    select job_id, run_id, position, created_at, should_start_at,
        should_start_at is not null and row_number() over (
            partition by job_id order by should_start_at desc nulls last, run_id desc) = 1
            as is_latest
    from (select *, row_number() over (
            partition by job_id order by created_at desc nulls last, run_id desc)::int as position
        from ({RUNS}))
    where position <= 10 and is_scheduled"""

RUN_HEALTH_DAILY = f"""
    select job_id, run_started_at_pt::date as run_date_pt, count(*) as n_runs,
        count(*) filter (is_scheduled) as n_scheduled,
        ifnull(sum(columns('^n_model')), 0)::bigint, ifnull(sum(seconds), 0) as model_seconds,
        ifnull(sum(columns('^n_tests')), 0)::bigint
    from ({RUNS})
    left join (
        select run_id, count(*) as n_models, count(*) filter (status = 'error') as n_model_errors,
            sum(execution_time) as seconds
        from ({RUN_DETAILS_HISTORY}) group by all) using (run_id)
    left join (
        select run_id, count(*) as n_tests, count(*) filter (fail) as n_tests_failed,
            count(*) filter (warn) as n_tests_warned
        from ({AUDIT_TESTS_HISTORY}) group by all) using (run_id)
    group by 1, 2"""

MODEL_TIMING_SUMMARY = f"""
    select job_id, unique_id, count(*) as n_executions,
        count(*) filter (status = 'error') as n_errors, count(*) filter (skip) as n_skipped,
        sum(seconds) as total_seconds, median(seconds) as median_seconds,
        max(seconds) as max_seconds,
        sum(seconds) / nullif(sum(sum(seconds)) over (partition by job_id), 0) as share_of_job
    from (select *, if(status = 'success', execution_time, null) as seconds
        from ({RUN_DETAILS_HISTORY}))
    group by job_id, unique_id"""

MODEL_TIMING_TREND = f"""
    select *, (count(*) over earlier)::int as n_previous,
        avg(execution_time) over earlier as baseline_seconds,
        execution_time / nullif(baseline_seconds, 0) as slowdown
    from (
        select job_id, unique_id, run_id, run_started_at, max(execution_time) as execution_time
        from ({RUN_DETAILS_HISTORY})
        where status = 'success' and unique_id is not null and execution_time is not null
            and run_started_at is not null
        group by all)
    window earlier as (partition by job_id, unique_id order by run_started_at, run_id
        rows between 10 preceding and 1 preceding)"""

TABLE_TEST_HEALTH = f"""
    select job_id, table_name, test_type, count(distinct name) as n_tests, count(*) as n_results,
        count(*) filter (fail) as n_failed, count(*) filter (warn) as n_warned,
        count(*) filter (skip) as n_skipped, count(error) as n_errors,
        n_failed / n_results as fail_rate, max(run_started_at) filter (fail) as last_failed_at
    from ({AUDIT_TESTS_HISTORY}) group by 1, 2, 3"""

FAILING_TEST_STREAKS = f"""
    with results as (
            select job_id, name, run_id, run_started_at, bool_or(fail is true) as failed
            from ({AUDIT_TESTS_HISTORY})
            where name is not null and run_started_at is not null and skip is not true
            group by all),
        placed as (
            select *,
                row_number() over (partition by job_id, name order by run_started_at, run_id)
                    as place,
                row_number() over (
                    partition by job_id, name, failed order by run_started_at, run_id)
                    as place_among_alike,
                count(*) over (partition by job_id, name) as n_results
            from results)
    select job_id, name, arg_min(run_id, place) as first_run_id,
        arg_max(run_id, place) as last_run_id, min(run_started_at) as first_failed_at,
        max(run_started_at) as last_failed_at, count(*) as n_runs,
        bool_or(place = n_results) as is_open
    from placed where failed group by job_id, name, place - place_among_alike"""

RUN_RESPONSE_COVERAGE = f"""
    select run_id, kind, count(a.response_id) as n_responses, count(elements) as n_usable,
        max(a.response_id) filter (elements is not null) as response_id,
        (arg_max(len(elements), a.response_id) filter (elements is not null))::int as n_elements,
        case when count(job_id) = 0 then 'unknown_run' when n_responses = 0 then 'never_fetched'
            when n_usable = 0 then 'unusable' when n_elements = 0 then 'empty' else 'ok' end
            as coverage
    from (select run_id, unnest(['models', 'tests']) as kind
        from (select run_id from job_runs union select run_id from run_responses))
    left join job_runs using (run_id)
    left join ({_PARSED_RESPONSES}) a using (run_id, kind)
    group by run_id, kind"""

SOURCE_FRESHNESS = " union all ".join(
    f"""
    select '{table}' as table_name, count(*) as n_rows, max({column}) as newest_at_utc,
        {to_pacific("newest_at_utc")} as newest_at_pt,
        date_diff('microsecond', newest_at_utc, {_LOAD_TIME}) / 1e6 as age_seconds
    from {table}"""
    for table, column in (
        ("web_events", "loaded_at_utc"),
        ("app_orders", "synced_at_utc"),
        ("feed_ledger", "last_modified_utc"),
        ("run_responses", "fetched_at_utc"),
    )
)

_INSPECTED_RUN_FILTER = (
    "where run_id = (select max(run_id) from job_runs where not is_scheduled)"
)
_MODEL_SUMMARY = """
    job_id, run_id, name, status as outcome, execution_time as seconds,
    run_started_at_pt as time_pt"""
_TEST_SUMMARY = "job_id, run_id, name, state, null, run_started_at_pt"

MONITORING_PRODUCTION_RUN = f"""
    select 'models' as target, {_MODEL_SUMMARY} from ({RUN_DETAILS})
    union all select 'tests', {_TEST_SUMMARY} from ({AUDIT_TESTS})
    union all select 'inspected_models', {_MODEL_SUMMARY} from ({RUN_DETAILS_HISTORY}) {_INSPECTED_RUN_FILTER}
    union all select 'inspected_tests', {_TEST_SUMMARY} from ({AUDIT_TESTS_HISTORY}) {_INSPECTED_RUN_FILTER}
    union all
    select 'freshness', null, null, table_name, null, age_seconds, newest_at_pt
    from ({SOURCE_FRESHNESS})"""


def _data_test(test_type: str, table: str, column: str, failure_condition: str) -> str:
    return f"""
        select '{test_type}' as test_type, '{table}' as table_name, '{column}' as column_name,
            count(*) as n_rows, count(*) filter (fails) as n_failing,
            count(distinct value) filter (fails) as n_failing_values,
            if(n_failing > 0, 'fail', 'pass') as state
        from (select value, {failure_condition} as fails from (select {column} as value from {table}))"""


def _absent_from(table: str, column: str) -> str:
    return f"value is not null and not exists (from {table} where {column} = value)"


_IS_DUPLICATE = "count(value) over (partition by value) > 1"
_IS_INVALID_STATUS = "value not in ('received', 'failed', 'pending', 'cancelled')"
_IS_UNMAPPED_SOURCE = _absent_from("source_mapping", "source_label")

RUN_DATA_TESTS = " union all ".join(
    _data_test(*test)
    for test in [
        ("Unique", "app_users", "user_id", _IS_DUPLICATE),
        ("Unique", "app_orders", "order_id", _IS_DUPLICATE),
        ("Unique", "web_events", "event_id", _IS_DUPLICATE),
        ("Unique", "visitor_stitching", "visitor_id", _IS_DUPLICATE),
        ("Not Null", "app_orders", "user_id", "value is null"),
        ("Not Null", "app_orders", "submitted_at_utc", "value is null"),
        ("Not Null", "ad_spend", "spend_month", "value is null"),
        ("Accepted Values", "app_orders", "status", _IS_INVALID_STATUS),
        (
            "Relationships",
            "app_orders",
            "user_id",
            _absent_from("app_users", "user_id"),
        ),
        (
            "Relationships",
            "ad_spend",
            "short_name",
            _absent_from("source_mapping", "short_name"),
        ),
        ("Relationships", "app_users", "first_touch_source", _IS_UNMAPPED_SOURCE),
    ]
)
