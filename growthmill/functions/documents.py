"""Strict JSON parsing and serialization that avoid Spark's permissive defaults."""

import json
import uuid
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode_outer,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Delimits numeric literals. Randomized to avoid collisions with the input text.
_NUMBER_MARKER = f"#{uuid.uuid4().hex}#"
# Matches the start of values whose numbers Spark may have reformatted as doubles or integers.
_REFORMATTED_VALUE_PATTERN = r'\A(?:-?\d+\.\d|0\z|"-?Infinity|[\[{])'


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, or null unless it is exactly one matching object.

    ``from_json`` ignores content after the first value and partially parses malformed input. To
    detect both cases, the text is parsed as an array element between two sentinels. Both sentinels
    must keep their positions and the record must not be flagged as corrupt. The sentinel is a hash
    of the text, so the text cannot contain it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        *(lit('{"items":[{"_mark":"'), sentinel, lit('"},')),
        text,
        *(lit(',{"_mark":"'), sentinel, lit('"}]}')),
    )
    schema = f"items array<struct<{fields}, _mark: string>>, damaged string"

    def extract_if_valid(parsed: Column) -> Column:
        before, value, after = (get(parsed["items"], index) for index in range(3))
        is_valid = (
            parsed["damaged"].isNull()
            & (before["_mark"] == sentinel)
            & (after["_mark"] == sentinel)
        )
        return when(is_valid, value.dropFields("_mark"))

    # Bind the result to a lambda variable so Spark parses the JSON only once.
    return transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]


class JsonFields:
    """Typed accessors for the top-level fields of a valid JSON object.

    ``record`` holds the fields as strings parsed by Spark, which does not distinguish numbers from
    quoted digits and reformats decimals as doubles. Only when that can affect the result, a field
    is reparsed from a copy of the text with its numeric literals marked.
    """

    def __init__(self, text: Column, record: Column):
        self._text, self._record = text, record
        self._marked_text = regexp_replace(
            text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        )

    def as_text(self, name: str) -> Column:
        """Return strings unchanged and other values as JSON, preserving number formatting."""
        value = self._record[name]
        unmarked = regexp_replace(
            self._marked(name), f'"?{_NUMBER_MARKER}([^#]*){_NUMBER_MARKER}"?', "$1"
        )
        return coalesce(when(value.rlike(_REFORMATTED_VALUE_PATTERN), unmarked), value)

    def as_bigint(self, name: str) -> Column:
        """Return the value if it is a JSON integer that fits in a bigint, otherwise null."""
        value = self._record[name]
        quoted_value = concat(lit('"'), value, lit('"'))
        may_be_string = self._text.contains(quoted_value) | self._text.contains(
            "\\u003"
        )
        is_number = when(
            may_be_string, self._marked(name).startswith(_NUMBER_MARKER)
        ).otherwise(True)
        return when(value.rlike(r"\A-?\d+\z") & is_number, value.try_cast("bigint"))

    def as_double(self, name: str) -> Column:
        """Return the value if it is a JSON number within the range of a double, otherwise null."""
        number = self._record[name].try_cast("double")
        return when(
            (F.abs(number) < float("inf"))
            & self._marked(name).startswith(_NUMBER_MARKER),
            number,
        )

    def _marked(self, name: str) -> Column:
        return get_json_object(self._marked_text, f"$['{name}']")


def to_lossless_json(value: Column) -> Column:
    """Serialize to JSON, preserving null fields and microsecond timestamp precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": f"{MICROSECOND_FORMAT}XXX",
        "timestampNTZFormat": MICROSECOND_FORMAT,
    }
    return to_json(value, options)


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested literal from JSON, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, default=date.isoformat)), data_type)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream filters.

    Use this for expensive expressions, such as JSON parsing, that are both filtered on and selected.
    """
    return explode_outer(array(value))
