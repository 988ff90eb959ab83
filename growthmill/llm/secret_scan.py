"""Credential detection in text, using regex patterns and assignment analysis.

Three patterns match secrets with a recognisable format. The assignment lexer finds those without
one, such as a quoted passphrase or a key concatenated from variables with non-sensitive names. A
literal's score is the highest name sensitivity times value plausibility of any assignment using it.
"""

import math
import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from growthmill.llm import assignments as lexer
from growthmill.llm.assignments import Value, find_assignments
from growthmill.llm.frames import limit_arrow_batches, ensure_parallelism
from growthmill.llm.text import utf8
from growthmill.runtime import register_module_by_value

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
MIN_SCORE = 0.5

# Patterns for a credential assignment, a cloud access key and a long hexadecimal string.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# How strongly a name suggests a secret. Names are normalised to snake_case before matching, and
# the first matching rule applies.
_SENSITIVITY_WEIGHTS = [
    (re.compile(pattern), weight)
    for pattern, weight in (
        (
            r"_(file|path|dir|url|name|id|type|length|size|count|field|label|hint|prompt)$",
            0.0,
        ),
        (r"(^|_)(public|example|max|min)_", 0.0),
        (r"(password|passwd|passphrase|secret)s?(_|$)", 1.0),
        (
            r"(api|access|private|secret|signing|encryption|auth|master|account)_?key(_|$)",
            1.0,
        ),
        (r"(token|credentials?)(_|$)", 0.9),
        (r"(^|_)(pwd|pass|auth|authorization|bearer)$", 0.8),
    )
]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"none|null|nil|true|false|undefined|string|required|optional|password|secret|token|todo"
    r"|(your|example|dummy|placeholder|change_?me|redacted).*|[<\[{].*[>\]}]|%.*[%s]",
    re.IGNORECASE,
)
# Bits of entropy needed for a plausibility of 1. Unquoted values may be prose, so they need more.
_QUOTED_BITS, _BARE_BITS = 24, 36

_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double, name: string>>"

register_module_by_value(__name__)
register_module_by_value(lexer.__name__)


class Finding(NamedTuple):
    """A secret's span in code points, end exclusive. ``name`` is a literal's assignment target."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    name: str | None = None


def _pattern_findings(text: str) -> Iterator[Finding]:
    if "=" in text or ":" in text:
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Finding("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (Finding(kind, *match.span()) for match in pattern.finditer(text))


def _score_name_sensitivity(name: str) -> float:
    snake_name = "_".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVITY_WEIGHTS
            if pattern.search(snake_name)
        ),
        0.0,
    )


def _plausibility(text: str, value: Value, is_quoted: bool) -> float:
    if value.span and _PLACEHOLDER.fullmatch(text, *value.span):
        return 0.0
    if value.is_word and not is_quoted:
        return 0.0
    entropy_bits = value.length * math.log2(len(value.variety))
    return min(1.0, entropy_bits / (_QUOTED_BITS if is_quoted else _BARE_BITS))


def _literal_findings(text: str, min_score: float) -> Iterator[Finding]:
    # Cache the score, since one long literal can propagate to any number of names.
    score_plausibility = cache(partial(_plausibility, text))
    scored = [
        (score, assignment)
        for assignment in find_assignments(text)
        if (weight := _score_name_sensitivity(assignment.name))
        and (
            score := weight * score_plausibility(assignment.value, assignment.is_quoted)
        )
        >= min_score
    ]
    seen = set()
    for score, assignment in sorted(scored, key=lambda pair: -pair[0]):
        stack = [assignment.value]
        while stack:
            if (value := stack.pop()) not in seen:
                seen.add(value)
                stack += value.parts
                if value.span:
                    yield Finding("literal", *value.span, score, assignment.name)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return all findings, sorted by start offset and then by ``KINDS`` order. Spans may overlap.

    An ``assign`` finding spans the keyword and its value, and a ``literal`` only the value.
    """
    findings = [*_pattern_findings(text), *_literal_findings(text, min_score)]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``secrets``, an array of structs from running ``find_secrets`` on the full ``text``.

    Null and empty texts have no findings. Invalid UTF-8 is decoded as replacement characters.
    """
    limit_arrow_batches(documents.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array([find_secrets(text, min_score) for text in decoded], arrow_type)

    return ensure_parallelism(documents).withColumn("secrets", scan_udf(utf8("text")))
