"""Parse raw event feed lines into events and rejected records, and list files not yet loaded."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    json_object_keys,
    lit,
    md5,
    printf,
    regexp_replace,
    right,
    struct,
    substr,
    when,
)

from growthmill.functions.documents import JsonFields, evaluate_once, parse_json_object
from growthmill.functions.times import epoch_millis_to_utc
from growthmill.operators.joins import lookup_join

FEED_PREFIX = "feed/main/events/"

# Maps source fields to output columns. The first two columns are required. Columns are strings
# unless the name has a type suffix, as in "cart_total:double".
FEED_FIELDS = {
    "eventid": "event_id",
    "eventtime": "event_time",
    "visitorid": "visitor_id",
    "eventname": "event_name",
    "pagepath": "page_path",
    "querystring": "query_string",
}

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253402300799999

GOOD, BLANK = "good", "blank"

# A newly loaded event replaces existing events with the same id. Events with a null id are replaced
# only when their source file is reloaded, which keeps loads idempotent.
UPSERT_KEY = "struct(event_id, if(event_id is null, object_key, null) as file)"

_FIELD_TYPES = {
    "string": JsonFields.as_text,
    "bigint": JsonFields.as_bigint,
    "double": JsonFields.as_double,
}


def _typed_columns(fields: Mapping[str, str]) -> dict[str, tuple[str, str]]:
    parts = {name: column.partition(":") for name, column in fields.items()}
    specs = {
        name: (column, dtype or "string") for name, (column, _, dtype) in parts.items()
    }
    if not {"event_id", "event_time"} <= {column for column, _ in specs.values()}:
        raise ValueError(
            "the kept fields must include the columns event_id and event_time"
        )
    if not {dtype for _, dtype in specs.values()} <= _FIELD_TYPES.keys():
        raise ValueError(
            f"the type of a kept field must be one of {', '.join(_FIELD_TYPES)}"
        )
    return specs


def event_types(fields: Mapping[str, str] = FEED_FIELDS) -> dict[str, str]:
    """Return the data type of each event column."""
    column_types = dict(_typed_columns(fields).values())
    return column_types | {"event_time": "timestamp_ntz", "object_key": "string"}


def _json_text() -> Column:
    """Return ``raw_line``, stripping any leading byte-order mark (BOM) from a file's first line."""
    line = col("raw_line")
    has_bom = (col("line_no") == 1) & line.startswith("\ufeff")
    return when(has_bom, substr(line, lit(2))).otherwise(line)


def parse_feed_lines(
    lines: DataFrame, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Parse each ``raw_line`` into an ``event`` and a ``verdict`` (good, blank or a reject reason).

    The event time must be a JSON integer. Values of a mismatched type are kept as JSON text in
    string columns and become null in numeric columns.
    """
    specs = _typed_columns(fields)
    line = col("_json")
    record = col("_record")
    millis = col("_millis")
    json_fields = JsonFields(line, record)
    time_field = next(
        name for name, (column, _) in specs.items() if column == "event_time"
    )
    parse_status = (
        when(millis.between(0, MAX_EPOCH_MILLIS), GOOD)
        .when(btrim(line, lit(" \t")) == "", BLANK)
        .when(record.isNull(), "not_an_object")
        .when(record[time_field].isNull(), "missing_time")
        .otherwise("bad_time")
    )

    def read_field(name: str, dtype: str) -> Column:
        return _FIELD_TYPES[dtype](json_fields, name)

    event_cols = [
        (
            epoch_millis_to_utc(millis)
            if name == time_field
            else read_field(name, dtype)
        ).alias(column)
        for name, (column, dtype) in specs.items()
    ]
    schema = ", ".join(f"`{name}`: string" for name in fields)
    return (
        lines.withColumn("_json", _json_text())
        .withColumn("_record", evaluate_once(parse_json_object(line, schema)))
        .withColumn("_millis", evaluate_once(read_field(time_field, "bigint")))
        .withColumn("verdict", parse_status)
        .withColumn("event", when(col("verdict") == GOOD, struct(*event_cols)))
        .drop("_json", "_record", "_millis")
    )


def select_valid_events(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the events from valid lines, with their source ``object_key``."""
    return parsed.filter(col("verdict") == GOOD).select(
        "event.*", "object_key", *extra_cols
    )


def select_rejected_lines(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected raw lines with their source file, line number and ``reason``."""
    rejected = parsed.filter(~col("verdict").isin(GOOD, BLANK))
    reason = col("verdict").alias("reason")
    return rejected.select("object_key", "line_no", "raw_line", reason, *extra_cols)


def dedupe_redeliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events across files, keeping each from the last file in ``object_key`` order.

    Duplicates within that file are preserved.
    """
    keyed = events.withColumn("_key", expr(UPSERT_KEY))
    last_files = keyed.groupBy("_key").agg(F.max("object_key").alias("object_key"))
    deduped = lookup_join(keyed, last_files, on=["_key", "object_key"], how="left_semi")
    return deduped.select(*events.columns)


def field_names() -> Column:
    """Return a parsed line's JSON keys as ``field_names``, or null unless the line is valid."""
    return when(col("verdict") == GOOD, json_object_keys(_json_text())).alias(
        "field_names"
    )


def inspect_feed_lines(
    lines: DataFrame, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Parse lines, adding ``field_names`` for the valid ones and dropping the raw text."""
    return parse_feed_lines(lines, fields).select(
        "object_key", "verdict", "event", field_names()
    )


def feed_file_report(
    inspected: DataFrame, fields: Mapping[str, str] = FEED_FIELDS
) -> DataFrame:
    """Report each file's line counts by verdict, columns in valid lines and event time range."""
    parse_status = col("verdict")
    present_cols = [
        when(bool_or(array_contains("field_names", name)), column)
        for name, (column, _) in _typed_columns(fields).items()
    ]
    return inspected.groupBy("object_key").agg(
        count("*").alias("n_lines"),
        count_if(parse_status == GOOD).alias("n_good"),
        count_if(parse_status == BLANK).alias("n_blank"),
        count_if(~parse_status.isin(GOOD, BLANK)).alias("n_bad"),
        concat_ws(",", *present_cols).alias("column_list"),
        F.min("event.event_time").alias("first_event_time"),
        F.max("event.event_time").alias("last_event_time"),
    )


def file_listing_from_lines(lines: DataFrame) -> DataFrame:
    """Build a file listing from a table of feed lines, without reading the line text."""
    return lines.groupBy("object_key").agg(
        F.max("last_modified_utc").alias("last_modified_utc")
    )


def last_loaded_file(ledger: DataFrame) -> DataFrame:
    """Return the load cursor: the ledger's most recently modified file, or no rows if empty."""
    return ledger.orderBy(desc("last_modified_utc"), desc("object_key")).limit(1)


def staged_file_name(key: Column, prefix: str = FEED_PREFIX) -> Column:
    """Strip the feed prefix from an object key and replace its ``.gz`` extension with ``.csv``."""
    return regexp_replace(
        regexp_replace(key, rf"\A{re.escape(prefix)}", ""), r"\.gz\z", ".csv"
    )


def unique_staged_name(key: Column, prefix: str = FEED_PREFIX) -> Column:
    """Return the ``staged_file_name``, sanitised if it could collide or be rejected by storage.

    A sanitised name is limited to safe characters, truncated and suffixed with the key's MD5 hash.
    """
    safe_re = rf"\A{re.escape(prefix)}(?:[^\W_][\w=-]{{0,99}}/){{0,6}}[^\W_][\w.=-]{{0,199}}\.gz\z"
    name = staged_file_name(key, prefix)
    stem = right(regexp_replace(name, r"\.csv\z|[^A-Za-z0-9]+", "-"), lit(100))
    return when(key.rlike(safe_re), name).otherwise(
        printf(lit("%s~%s.csv"), stem, md5(key))
    )


def unloaded_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files that are not in the ledger, regardless of key order."""
    return listing.join(
        ledger.select("object_key").distinct(), "object_key", "left_anti"
    )


def list_new_files(
    listing: DataFrame, ledger: DataFrame, prefix: str = FEED_PREFIX
) -> DataFrame:
    """List files not yet loaded. ``after_cursor`` is false for those a key cursor would skip."""
    cursor = last_loaded_file(ledger).select("object_key").scalar()
    return unloaded_files(listing, ledger).select(
        "object_key",
        "last_modified_utc",
        staged_file_name(col("object_key"), prefix).alias("staged_name"),
        coalesce(col("object_key") > cursor, lit(True)).alias("after_cursor"),
    )
