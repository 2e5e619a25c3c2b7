"""Lexer for assignments in source code and configuration, including snippets embedded in prose.

Corpus text is rarely a well-formed file, so lexing restarts at every assignment target, and an unmatched quote
affects only its own line.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE_ANNOTATION = r"(?:[ \t]*+:[ \t]*+&?(?i:str|string|bytes|text|any|final|optional)(?:\[\w++\])?|[ \t]++string|\[\d*+\])"

# Supported assignment syntaxes. Each captures the name as its only group and ends where the value begins.
TARGET_PATTERN = re.compile(
    "|".join(
        [
            # name="x" value="y" in XML, and name: x / value: y in YAML or JSON
            rf"""\b(?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<pair>{_NAME})["']?,?\s++["']?value["']?[ \t]*+[:=]""",
            # define("X", "y"), setProperty("x", "y") and similar calls
            rf"""\b(?:define|put|putenv|set\w*+)\([ \t]*+["'](?P<call>{_NAME})["'][ \t]*+,""",
            # setPassword("y")
            r"""\b(?:set|with)(?P<setter>[A-Z_]\w*+)\(""",
            # #define X "y", ENV X y, --x y
            rf"""(?:\#define[ \t]++|\bENV[ \t]++|(?<![\w-])--)(?P<directive>{_NAME})(?:=|[ \t](?![ \t]*+[=-]))""",
            # <x>y</x>
            rf"""<(?P<element>{_NAME})>(?=[^<\n]++</)""",
            # x = y, "x": y, x := y, x => y, x += y, map["x"] = y, x: str = y
            rf"""(?<![\w.-])(?P<plain>{_NAME})(?:["']\]?)?(?:{_TYPE_ANNOTATION}(?=[ \t]*+=))?[ \t]*+(?::=|=>|\+=|=(?!=)|:(?!:))""",
        ]
    ),
    re.ASCII,
)
# Credentials identified by context: the password in a URL, and the token after an HTTP authorization scheme.
IMPLICIT_CREDENTIAL_PATTERN = re.compile(
    r"""://[^\s/:@]*+:(?P<password>[^\s/@]++)@|:[ "']*+(?:Bearer|Basic) (?P<authorization>[\w.~+/=${}-]{16,})"""
)
# Cheap prefilter that matches every text containing an assignment target.
TARGET_PREFILTER = r"[:=(<]|#define|ENV[ \t]|--[A-Za-z_]"

_QUOTED_VALUE = re.compile(
    r"""[ \t(]*+(?:[bfru]{1,2}|@)?(?:
        "{3}((?:[^"]++|"(?!""))*+)"{3} | '{3}((?:[^']++|'(?!''))*+)'{3}
        | "((?:[^"\\\n]++|\\.)*+)" | '((?:[^'\\\n]++|\\.)*+)' | `([^`\n]*+)`
    )""",
    re.VERBOSE,
)
_UNQUOTED_VALUE = re.compile(
    r"""[ \t(]*+((?:\$\{\w++\}|[^\s"'`,;&?<>()\[\]{}])++)(?![(\[])"""
)
_LOOKUP_CALL = re.compile(r"""[ \t]*+[\w.]++\([ \t]*+["']\w++["'][ \t]*+,""")
_TERM_SEPARATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=\s)|\|\||\?\?|or\b)[\s\\]*+|[ \t]++(?=["'])"""
)
_REFERENCE = re.compile(
    r"\$\{(\w++)\}|\$([A-Za-z_]\w*+)|\{([A-Za-z_]\w*+)\}|%\((\w++)\)s"
)


class Term(NamedTuple):
    """Part of an assigned value: a span of the text, and the variable it may reference."""

    start: int
    end: int
    is_quoted: bool
    variable: str | None


class Assignment(NamedTuple):
    position: int
    name: str
    terms: list[Term]
    appends: bool = False


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, including those inside string literals such as connection strings."""
    return heapq.merge(
        _lex_named_assignments(text),
        _lex_implicit_assignments(text),
        key=lambda assignment: assignment.position,
    )


def _lex_named_assignments(text: str) -> Iterator[Assignment]:
    position = 0
    while target := TARGET_PATTERN.search(text, position):
        terms, position = _lex_value(text, target.end())
        yield Assignment(
            target.start(), target[target.lastgroup], terms, target[0].endswith("+=")
        )


def _lex_implicit_assignments(text: str) -> Iterator[Assignment]:
    for match in IMPLICIT_CREDENTIAL_PATTERN.finditer(text):
        yield Assignment(
            match.start(),
            match.lastgroup,
            list(_split_interpolated(text, *match.span(match.lastgroup), True)),
        )


def _lex_value(text: str, position: int) -> tuple[list[Term], int]:
    """Return the concatenated or fallback terms at ``position``, and the offset for the next target search."""
    terms, resume_position = [], None
    # In getenv("NAME", "fallback") only the fallback is a value.
    if lookup := _LOOKUP_CALL.match(text, position):
        position = lookup.end()
    while match := _QUOTED_VALUE.match(text, position) or _UNQUOTED_VALUE.match(
        text, position
    ):
        start, end = match.span(match.lastindex)
        is_quoted = match.re is _QUOTED_VALUE
        terms.extend(_split_interpolated(text, start, end, is_quoted))
        resume_position = (
            start if is_quoted and resume_position is None else match.end()
        )
        if not (separator := _TERM_SEPARATOR.match(text, match.end())):
            break
        position = separator.end()
    # A single unquoted term may itself be an assignment target, as in "note: pin = 1" or "a = b = 1".
    if (
        len(terms) == 1
        and not terms[0].is_quoted
        and (nested_target := TARGET_PATTERN.match(text, terms[0].start))
    ):
        is_padding_or_data = (
            nested_target.end() < terms[0].end or text[terms[0].end - 1] == "="
        )
        if not is_padding_or_data or _QUOTED_VALUE.match(text, nested_target.end()):
            return [], terms[0].start
    return terms, position if resume_position is None else resume_position


def _split_interpolated(
    text: str, start: int, end: int, is_quoted: bool
) -> Iterator[Term]:
    """Split a literal at references such as ``${NAME}``. An unquoted word with none may itself be a variable."""
    position = start
    for reference in _REFERENCE.finditer(text, start, end):
        if position < reference.start():
            yield Term(position, reference.start(), is_quoted, None)
        yield Term(*reference.span(), is_quoted, reference[reference.lastindex])
        position = reference.end()
    if position < end:
        yield Term(
            position,
            end,
            is_quoted,
            None if is_quoted or position > start else text[start:end],
        )
