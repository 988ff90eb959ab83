"""A lexer that extracts constant assignments from source code and configuration files.

It parses ``name = value`` with the operators ``=``, ``:``, ``:=``, ``=>``, ``+=`` and ``<-``, which
covers most programming languages, shell, INI, TOML, YAML and JSON. It also handles multiple
assignment, setter calls, YAML block scalars, XML elements, and settings with separate name and
value fields. A value is a concatenation of literals and variables, and each variable resolves to
the literals last assigned to it. Time and memory are linear in the length of the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

# Maximum number of distinct characters tracked per value.
MAX_DISTINCT_CHARS = 16

_ASSIGNMENT_TARGET = re.compile(
    r"""
    (?<![\w.-])(?P<name>[\w.-]++)
    (?: (?:\[\w*+\])?["']?\]?[ \t]*+
        (?: :?[ \t]*+&?(?:[Ss]tr(?:ing)?|bytes|Final(?:\[\w++\])?)[ \t]*+(?==) )?  # a type
        (?P<operator>:=|=>|\+=|<-|=(?!=)|:(?!:))[ \t]*+
      | >(?P<content>[^<>\n]++)(?=</(?P=name)>)
      | \([ \t]*+["'](?P<key>[\w.-]++)["'][ \t]*+,[ \t]*+
    )""",
    re.VERBOSE | re.ASCII,
)
# Functions whose first two arguments are the name of a setting and its value or default.
_SETTER = re.compile(
    r"(?:^|\.|_)(?:define|(?:set|put|add|get)[A-Za-z]*+)$", re.IGNORECASE
)
# Multiple assignment (``a, b, c = ...``): the names before the last one, and the value separator.
_PRECEDING_NAMES = re.compile(
    r"\n[ \t]*+(?:(?:var|let|const|local) )?((?:[\w.]++ *+, *+)++)\Z"
)
_MAX_NAME_LIST_LENGTH = 200
_NEXT_VALUE = re.compile(r"[ \t]*+,[ \t]*+(?!\w++[ \t]*+=|[\r\n])")
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t\r]*+\n(?P<indent> ++)(?P<lines>.*+(?:\n++(?P=indent).*+)*+)"
)
_TERM = re.compile(
    r"""
      [bfru@]{0,2}(?P<fence>"{3}|'{3})(?P<long>(?s:.*?))(?P=fence)
    | [bfru@]{0,2}(?P<quote>["'`])(?P<short>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&?<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]))\s*+|[ \t]*+(?=["'])"""
)
_OPENING_PAREN = re.compile(r"(?:\(\s*+)?")
_REFERENCE = re.compile(r"\$?\{([\w.-]++)\}|\$(\w++)", re.ASCII)

# Fields that hold the name of a setting, and the following field that holds its value.
_NAME_FIELDS = ("name", "key")
_VALUE_FIELD = "value"


@dataclass(frozen=True, eq=False, slots=True)
class Value:
    """A literal at ``span``, or a concatenation of ``parts``.

    Parts are referenced rather than copied, so repeated self-concatenation stays cheap.
    ``variety`` holds up to ``MAX_DISTINCT_CHARS`` distinct characters. ``is_word`` is true if the
    value contains only letters, ``.``, ``_`` and ``!``.
    """

    length: int
    variety: str
    is_word: bool
    span: tuple[int, int] | None = None
    parts: tuple["Value", ...] = ()


@dataclass(frozen=True)
class Assignment:
    """A name, its constant value, and whether a quote or tag marks that value as a string."""

    name: str
    value: Value
    is_quoted: bool


class _Expression(NamedTuple):
    """An expression's constant parts, quoted flag, end offset, and offset to resume scanning at."""

    parts: list[Value]
    is_quoted: bool
    end: int
    resume: int


def _distinct_chars(text: str) -> str:
    return "".join(islice(set(text), MAX_DISTINCT_CHARS))


def _literal(text: str, start: int, end: int) -> Value:
    characters = "".join(set(text[start:end]))
    is_word = all(character.isalpha() or character in "._!" for character in characters)
    return Value(end - start, _distinct_chars(characters), is_word, (start, end))


def _concat_values(parts: list[Value], max_length: int) -> Value:
    if len(parts) == 1:
        return parts[0]
    length = min(sum(part.length for part in parts), max_length)
    distinct_chars = _distinct_chars("".join(part.variety for part in parts))
    return Value(
        length, distinct_chars, all(part.is_word for part in parts), None, (*parts,)
    )


class _Lexer:
    def __init__(self, text: str):
        self._text = text
        self._constants: dict[str, Assignment] = {}
        self._block_end = 0

    def __iter__(self) -> Iterator[Assignment]:
        text, position, pending_name = self._text, 0, None
        while target := _ASSIGNMENT_TARGET.search(text, position):
            position = target.end()
            for name, (parts, is_quoted, _, position) in self._assigned(target):
                previous = self._constants.pop(name, None)
                if previous and target["operator"] == "+=":
                    parts = [previous.value, *parts]
                setting_name, pending_name = pending_name, None
                if not parts:
                    continue
                value = _concat_values(parts, len(text))
                if (
                    name.lower() in _NAME_FIELDS
                    and value.span
                    and value.span[0] >= target.start()
                ):
                    pending_name = text[slice(*value.span)]
                elif name.lower() == _VALUE_FIELD and setting_name:
                    name = setting_name
                self._constants[name] = Assignment(name, value, is_quoted)
                yield self._constants[name]

    def _assigned(self, target: re.Match) -> list[tuple[str, _Expression]]:
        """Return the (name, expression) pairs for a matched assignment target."""
        name, start = target["name"], target.end()
        if target["key"]:
            return (
                [(target["key"], self._expression(start))]
                if _SETTER.search(name)
                else []
            )
        if target["content"]:
            return [(name, self._enclosed(*target.span("content")))]
        if start > self._block_end and (
            block := _BLOCK_SCALAR.match(self._text, start)
        ):
            self._block_end = block.end()
            return [(name, self._enclosed(*block.span("lines")))]
        values = [self._expression(start)]
        names = [*self._names_before(target), name]
        while len(values) < len(names) and (
            comma := _NEXT_VALUE.match(self._text, values[-1].end)
        ):
            values.append(self._expression(comma.end()))
        return (
            list(zip(names, values))
            if len(values) == len(names)
            else [(name, values[0])]
        )

    def _names_before(self, target: re.Match) -> list[str]:
        end = target.start()
        if (
            target["operator"] not in ("=", ":=")
            or "," not in self._text[max(end - 3, 0) : end]
        ):
            return []
        start = max(end - _MAX_NAME_LIST_LENGTH, 0)
        match = _PRECEDING_NAMES.search(("" if start else "\n") + self._text[start:end])
        return match[1].replace(",", " ").split() if match else []

    def _enclosed(self, start: int, end: int) -> _Expression:
        return _Expression(self._interpolate(start, end), True, end, start)

    def _expression(self, start: int) -> _Expression:
        parts, terms, is_quoted = [], [], False
        position = _OPENING_PAREN.match(self._text, start).end()
        while term := _TERM.match(self._text, position):
            terms.append(term)
            if term["call"]:
                break
            if term["bare"] is None:
                parts += self._interpolate(
                    *term.span("short" if term["quote"] else "long")
                )
                is_quoted = True
            elif constant := self._constants.get(term["bare"].removeprefix("$")):
                parts.append(constant.value)
                is_quoted |= constant.is_quoted
            elif len(terms) == 1:
                parts += self._interpolate(*term.span("bare"))
            if not (concat_op := _CONCAT_OPERATOR.match(self._text, term.end())):
                break
            if term["bare"] and not concat_op[0].strip():
                break
            if term["bare"] and len(terms) == 1 and not constant:
                parts = []
            position = concat_op.end()
        # Also scan inside a single string literal: it may be a connection string or embedded JSON.
        is_single_string = len(terms) == 1 and terms[0]["bare"] is None
        end = terms[-1].end() if terms else start
        return _Expression(parts, is_quoted, end, start if is_single_string else end)

    def _interpolate(self, start: int, end: int) -> list[Value]:
        """Split a string into parts, resolving ``$name``, ``${name}`` and ``{name}``."""
        parts = []
        for reference in _REFERENCE.finditer(self._text, start, end):
            constant = self._constants.get(reference[1] or reference[2])
            # An unresolved ``$word`` inside a longer string is more likely part of a password.
            if constant or reference[1] or reference.span() == (start, end):
                parts.append(_literal(self._text, start, reference.start()))
                parts += [constant.value] if constant else []
                start = reference.end()
        parts.append(_literal(self._text, start, end))
        return [part for part in parts if part.length]


def find_assignments(text: str) -> Iterator[Assignment]:
    """Iterate over constant assignments in order, skipping calls and unresolved variables."""
    return iter(_Lexer(text) if any(char in text for char in "=:<(") else ())
