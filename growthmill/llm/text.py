"""Text column expressions that are independent of locale and Unicode version."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Matches runs of digits, the letters a to z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lower-case only the ASCII letters A to Z."""
    # Fast path: on pure ASCII, lower() matches translate() and is many times faster.
    is_ascii = (octet_length(text) == length(text)) & is_valid_utf8(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column | str) -> Column:
    """Split text into lower-cased words on ASCII punctuation, whitespace and control characters."""
    return regexp_extract_all(ascii_lower(or_empty(text)), lit(_WORD), 0)
