"""The host and path of a URL in one normal form, however they are spelt, as built-in expressions.

Backslashes, dot segments, percent-escapes and Punycode are resolved as a browser would. Two
spellings are not: IPv4 addresses in other bases, and Unicode variants such as wide letters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    decode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    overlay,
    position,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    unhex,
    when,
)

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?i:https?:)/*+|(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?([^?#\s]*+)"
)
# The full stops of East Asian scripts, which separate labels too.
_UNICODE_DOTS = "[\u3002\uff0e\uff61]"

# Punycode's prefix, digits and parameters, from RFC 3492.
_ACE_PREFIX = "xn--"
_PUNYCODE_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"
_BASE = 36
_T_MIN = 1
_T_MAX = 26
_SKEW = 38
_DAMP = 700
_FIRST_BIAS = 72
_FIRST_CODE = 128
_SMALL_DELTA = (_BASE - _T_MIN) * _T_MAX // 2 + 1
# No valid label has a larger number in it. Capping there keeps nonsense from overflowing.
_LIMIT = 1 << 27


def _extract_url_part(url: str, group: int) -> Column:
    unbroken = regexp_replace(url, r"[\t\r\n]", "")
    return regexp_extract(replace(unbroken, lit("\\"), lit("/")), _URL_PATTERN, group)


def _percent_decode(text: Column) -> Column:
    """Undo percent-escapes, unless they are malformed, are not UTF-8 or stand for a slash."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%") & ~decoded.rlike("[/\ufffd]"), decoded).otherwise(
        text
    )


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value planned and computed once however often it is used."""
    return transform(array(value), use)[0]


def _next_bias(delta: Column) -> Column:
    """The bias after a damped ``delta``. The standard's loop of divisions is a logarithm here."""
    span = _BASE - _T_MIN
    rounds = greatest(floor(log(float(span), (delta + 0.5) / _SMALL_DELTA)) + 1, lit(0))
    rest = floor(delta / F.pow(span, rounds))
    return rounds * _BASE + _given(
        rest, lambda it: floor((span + 1) * it / (it + _SKEW))
    )


def _code_point_to_char(code: Column) -> Column:
    is_valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return when(is_valid, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))


def _decode_punycode(label: Column) -> Column:
    """The Unicode spelling of a label, or the label itself unless it is valid Punycode."""

    def state(text: Column, **numbers: Column | int) -> Column:
        longs = (
            lit(value).cast("bigint").alias(name) for name, value in numbers.items()
        )
        return struct(text.alias("text"), *longs)

    def insert(it: Column, delta: Column) -> Column:
        length = F.length(it.text) + 1
        code = it.code + floor((it.place + delta) / length)
        place = (it.place + delta) % length
        text = overlay(
            it.text, _given(code, _code_point_to_char), (place + 1).cast("int"), 0
        )
        damped = floor(delta / when(it.place == 0, _DAMP).otherwise(2))
        bias = _given(damped + floor(damped / length), _next_bias)
        return state(
            text, code=code, place=place + 1, bias=bias, delta=0, weight=1, k=_BASE
        )

    def take(it: Column, digit: Column) -> Column:
        threshold = least(greatest(it.k - it.bias, lit(_T_MIN)), lit(_T_MAX))
        delta = least(it.delta + digit * it.weight, lit(_LIMIT))
        weight = least(it.weight * (_BASE - threshold), lit(_LIMIT))
        kept = {"code": it.code, "place": it.place, "bias": it.bias}
        continued = state(it.text, **kept, delta=delta, weight=weight, k=it.k + _BASE)
        inserted = _given(delta, lambda whole: insert(it, whole))
        return when(digit >= threshold, continued).otherwise(inserted)

    layout = rf"\A{_ACE_PREFIX}(?=.{{1,59}}\z)(?:(.*)-)?([{_PUNYCODE_DIGITS}]+)\z"
    plain, digits = (regexp_extract(label, layout, group) for group in (1, 2))
    start = state(
        plain, code=_FIRST_CODE, place=0, bias=_FIRST_BIAS, delta=0, weight=1, k=_BASE
    )
    values = transform(
        split(digits, ""), lambda digit: position(digit, lit(_PUNYCODE_DIGITS)) - 1
    )
    decoded = aggregate(values, start, take, lambda it: when(it.k == _BASE, it.text))
    return coalesce(when(digits != "", decoded), label)


def extract_host(url: str) -> Column:
    """The host in lower-case Unicode, without user, port, wildcard or outer dots; null if none."""

    def in_unicode(host: Column) -> Column:
        labels = transform(split(host, r"\."), _decode_punycode)
        return when(host.contains(_ACE_PREFIX), array_join(labels, ".")).when(
            host != "", host
        )

    def plain(host: Column) -> Column:
        return btrim(
            lower(regexp_replace(_percent_decode(host), _UNICODE_DOTS, ".")), lit("*.")
        )

    return _given(_given(_extract_url_part(url, 1), plain), in_unicode)


def path_segments(url: str) -> Column:
    """The path's segments, with their case, once ``.``, ``..`` and empty ones are gone."""

    def follow(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(concat(path, array(segment)))

    def resolved(segments: Column) -> Column:
        followed = aggregate(segments, array().cast("array<string>"), follow)
        return when(array_contains(segments, ".."), followed).otherwise(segments)

    written = array_remove(
        transform(split(_extract_url_part(url, 2), "/"), _percent_decode), "."
    )
    return array_remove(_given(written, resolved), "")
