"""DuckDB SQL equivalents of the feed queries."""

_TEXT_FIELDS = {
    "visitorid": "visitor_id",
    "eventname": "event_name",
    "pagepath": "page_path",
    "querystring": "query_string",
}

_BOM_STRIPPED_LINES = """
    select *, if(line_no = 1 and starts_with(raw_line, chr(65279)), raw_line[2:], raw_line) as line
    from feed_lines"""

PARSED_LINES = f"""
    select *, doc ->> 'eventid' as event_id,
        epoch_ms(if(verdict = 'good', millis, null)) as event_time,
        {", ".join(f"doc ->> '{field}' as {column}" for field, column in _TEXT_FIELDS.items())}
    from (
        select *, try_cast(doc ->> 'eventtime' as bigint) as millis,
            case when regexp_full_match(line, '[ \\t]*') then 'blank'
                when json_type(doc) is distinct from 'OBJECT' then 'not_an_object'
                when ifnull(json_type(doc, '$.eventtime'), 'NULL') = 'NULL' then 'missing_time'
                when json_type(doc, '$.eventtime') in ('BIGINT', 'UBIGINT')
                    and millis between 0 and 253402300799999 then 'good'
                else 'bad_time' end as verdict
        from (select *, try_cast(line as json) as doc from ({_BOM_STRIPPED_LINES})))"""

VALID_EVENTS = f"""
    select event_id, event_time, {", ".join(_TEXT_FIELDS.values())}, object_key
    from ({PARSED_LINES}) where verdict = 'good'"""

FEED_REJECTS = f"""
    select object_key, line_no, raw_line, verdict as reason
    from ({PARSED_LINES}) where verdict not in ('good', 'blank')"""

_PRESENT_COLUMNS = ", ".join(
    f"if(bool_or(verdict = 'good' and json_exists(doc, '$.{field}')), '{column}', null)"
    for field, column in {
        "eventid": "event_id",
        "eventtime": "event_time",
        **_TEXT_FIELDS,
    }.items()
)

FEED_FILE_REPORT = f"""
    select object_key, count(*) as n_lines, count(*) filter (verdict = 'good') as n_good,
        count(*) filter (verdict = 'blank') as n_blank, n_lines - n_good - n_blank as n_bad,
        concat_ws(',', {_PRESENT_COLUMNS}) as column_list,
        min(event_time) as first_event_time, max(event_time) as last_event_time
    from ({PARSED_LINES}) group by object_key"""

LOAD_STAGED_CSV = f"""
    select nullif(event_id, '') as event_id, event_time,
        nullif(columns(* exclude (event_id, event_time)), '')
    from ({VALID_EVENTS})"""

# Assumes no file is large enough to be staged in parts and no key is very long or deeply nested.
STAGE_CSV = rf"""
    select if(
        regexp_full_match(object_key, 'feed/main/events/([^\W_][\w=-]*/)*[^\W_][\w.=-]*\.gz'),
        split_part(name, '/', -1),
        regexp_replace(name, '\.csv$|[^A-Za-z0-9]+', '-', 'g') || '~' || md5(object_key) || '.csv'
    ) as file_name, column_list as header
    from (
        select *, regexp_replace(
            regexp_replace(object_key, '^feed/main/events/', ''), '[.]gz$', '.csv') as name
        from ({FEED_FILE_REPORT}) where n_good > 0)"""

LAST_LOADED_FILE = (
    "from feed_ledger order by last_modified_utc desc, object_key desc limit 1"
)

LIST_NEW_FILES = f"""
    select object_key, max(last_modified_utc) as last_modified_utc,
        regexp_replace(regexp_replace(object_key, '^feed/main/events/', ''), '[.]gz$', '.csv')
            as staged_name,
        ifnull(object_key > (select object_key from ({LAST_LOADED_FILE})), true) as after_cursor
    from feed_lines anti join feed_ledger using (object_key) group by object_key"""
