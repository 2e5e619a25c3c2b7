"""Credential detection using fixed patterns and data flow from literals into variables with sensitive names.

Assignments are lexed into names and terms. A term that references an earlier variable takes its value, so constants
propagate through copies, concatenation and interpolation. An assignment's score is the sensitivity of its name times
the plausibility of its value, and is propagated back to every literal that contributed to the value.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.assignments import TARGET_PREFILTER, lex_assignments
from stayline.llm.corpus import nest_rows, map_text

# Fixed patterns by kind: (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Lexing adds two kinds: a literal assigned directly to a sensitive name, and one propagated to it through variables.
KINDS = (*PATTERNS, "literal", "propagated")

# Words in a variable name, weighted by how strongly each suggests a credential.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        "password passwd passphrase pwd secret token apikey credential credentials".split(),
        1.0,
    ),
    **dict.fromkeys(
        "pass pw auth authorization bearer accesskey privatekey secretkey".split(), 0.8
    ),
}
# Words that indicate a credential when followed by 'key'.
KEY_QUALIFIERS = frozenset(
    "api access account app client encryption license master private session signing".split()
)
# Name suffixes that indicate metadata about a credential rather than the credential itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length limit message method mode name "
    "path pattern policy prefix prompt provider regex size timeout ttl type uri url user username".split()
)
# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"(?i)(?:change|replace)[-_ ]?me|your[-_ ].*|.*(?:example|placeholder|redacted|dummy).*|<.*>|\[.*\]|\{.*\}"
    r"|(?:password|secret|token|string|undefined|required|optional|disabled|enabled|default)\W?"
)
MIN_VALUE_LENGTH = 6
# Bits of character entropy needed for full plausibility, measured on the first MAX_SCORED_CHARS characters.
FULL_SCORE_BITS = 32
MAX_SCORED_CHARS = 256

_COMPILED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), group, min_length)
    for kind, (pattern, group, min_length) in PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join(
    [TARGET_PREFILTER, *(pattern for pattern, _, _ in PATTERNS.values())]
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_WORDLIKE = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+\W*+")
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, score: double, match_start: long>>"
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A detected secret's span in code points, end exclusive. Fixed-pattern matches score 1.

    ``match_start`` is where the full match begins: at the name for the kind 'assign', and otherwise at ``start``.
    """

    kind: str
    start: int
    end: int
    score: float
    match_start: int


def scan_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``secrets`` (see ``Secret``), ordered by start and then kind.

    Secret values are not included in the result. Null and empty texts have no secrets. Rows are scanned
    independently, regardless of their ids, without a shuffle.
    """

    def scan_batch(texts: pa.Array) -> dict:
        secrets_by_row: list[list[Secret]] = [[]] * len(texts)
        for row, text in _prefilter_texts(texts):
            secrets_by_row[row] = find_secrets(text, min_score)
        return {"secrets": pa.array(secrets_by_row, pa.list_(_SECRET_TYPE))}

    return docs.select(
        F.col("doc_id").cast("long"), map_text(lambda: scan_batch, _SECRETS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of secret characters in ``text`` with ``mask``, preserving all rows and columns.

    If given, ``length_column`` is updated to the length of the redacted text. Rows without secrets, including those
    with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> dict:
        redacted: list[str | None] = [None] * len(texts)
        for row, text in _prefilter_texts(texts):
            if secrets := find_secrets(text, min_score):
                redacted[row] = _mask_secrets(text, secrets, mask)
        return {"redacted": pa.array(redacted, pa.string())}

    nested_docs = nest_rows(docs, map_text(lambda: redact_batch, "redacted string"))
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length_column:
        length = F.char_length("redacted").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return nested_docs.select(row.alias("row")).select("row.*")


def find_secrets(text: str, min_score: float = 0.5) -> list[Secret]:
    """Find the secrets in one text, skipping literals whose exact span was already matched by a fixed pattern."""
    secrets = [
        Secret(kind, *match.span(group), 1.0, match.start())
        for kind, (pattern, group, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    seen_spans = {(secret.start, secret.end) for secret in secrets}
    for secret in _score_literals(text):
        if secret.score >= min_score and (secret.start, secret.end) not in seen_spans:
            seen_spans.add((secret.start, secret.end))
            secrets.append(secret)
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name such as 'dbPassword' or 'SIGNING_KEY' suggests a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    if any(
        first in KEY_QUALIFIERS and second == "key"
        for first, second in zip(words, words[1:])
    ):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def value_plausibility(value: str) -> float:
    """Score from 0 to 1 how much a value resembles a real credential. Sentences score low and placeholders score 0."""
    if len(value) < MIN_VALUE_LENGTH or PLACEHOLDER.fullmatch(value):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_sentence = value.count(" ") > 1 and max(map(len, value.split()), default=0) < 16
    return min(1.0, entropy_bits / FULL_SCORE_BITS) * (0.4 if is_sentence else 1.0)


@dataclass
class _Constant:
    """An assigned constant: its literal spans, the earlier constants it references, and a prefix of its value."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Constant] = field(default_factory=list)
    value: str = ""
    own_score: float = 0.0
    passed_score: float = 0.0

    def extend(self, suffix: str) -> None:
        self.value = (self.value + suffix)[:MAX_SCORED_CHARS]

    def use(self, source: _Constant) -> None:
        self.sources.append(source)
        self.extend(source.value)


def _score_literals(text: str) -> Iterator[Secret]:
    """Score literals with one forward pass to propagate constants and one backward pass to propagate scores."""
    scope: dict[str, _Constant] = {}
    constants = []
    for _, name, terms, is_append in lex_assignments(text):
        constant = _Constant()
        if is_append and name in scope:
            constant.use(scope[name])
        for start, end, is_quoted, variable in terms:
            term_text = text[start:end]
            if variable in scope:
                constant.use(scope[variable])
            elif _is_literal(
                term_text, is_quoted, variable, follows_literal=bool(constant.literals)
            ):
                is_adjacent = constant.literals and constant.literals[-1][1] == start
                constant.literals.append(
                    (constant.literals.pop()[0] if is_adjacent else start, end)
                )
                constant.extend(term_text)
        sensitivity = name_sensitivity(name)
        constant.own_score = sensitivity and sensitivity * value_plausibility(
            constant.value
        )
        scope[name] = constant
        constants.append(constant)

    for constant in reversed(constants):
        score = max(constant.own_score, constant.passed_score)
        for source in constant.sources:
            source.passed_score = max(source.passed_score, score)
        kind = (
            "literal" if constant.own_score >= constant.passed_score else "propagated"
        )
        yield from (
            Secret(kind, start, end, score, start)
            for start, end in constant.literals
            if score
        )


def _is_literal(
    term_text: str, is_quoted: bool, variable: str | None, follows_literal: bool
) -> bool:
    """Return whether an unresolved term is a literal rather than an external variable or a word of prose."""
    if variable in (None, term_text):
        return is_quoted or not _WORDLIKE.fullmatch(term_text)
    # A dollar sign in the middle of a password is not a variable reference.
    return follows_literal and term_text == f"${variable}" and not variable.isupper()


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs for the texts that may contain a pattern match or an assignment."""
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(rows, texts.take(rows).to_pylist())


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start > position or not parts:
            parts += [text[position : secret.start], mask]
        position = max(position, secret.end)
    return "".join(parts) + text[position:]
