"""Finding and masking credentials.

Three patterns catch secrets that give themselves away by their form. Many don't, so the literals
of all assignments are scored too, by the name that they end up in: in ``a = "x9"; pwd = a + "Kq7"``
both literals are parts of a password.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from epimart.llm.assignments import SIGNS, Assignment, Constant, assignments
from epimart.llm.tasks import from_texts

# Each kind of secret with its pattern, whose last group is the secret, and that group's least size.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
LITERAL = "literal"
KINDS = (*PATTERNS, LITERAL)

# How strongly words in a name, written in lower case with spaces between them, point to a secret.
NAME_WEIGHTS = (
    (re.compile(r"pass(word|wd|phrase)|secret|credential|\b(pwd|pass)\b"), 1.0),
    (
        re.compile(
            r"(api|access|private|signing|encryption|master|auth|license|ssh) ?key"
        ),
        1.0,
    ),
    (re.compile(r"token\b|\b(bearer|jwt|authorization|dsn|connection string)\b"), 0.9),
    (re.compile(r"\b(key|auth|salt|cookie|session|signature)\b"), 0.55),
)
# Last words of names that hold something about a secret, and not the secret.
DESCRIPTIVE_NAME = re.compile(
    r"\bpublic\b|\b(name|file|path|dir|url|type|length|size|count|field|label|hint|prompt|header"
    r"|policy|timeout|ttl|env)$"
)
# Values that stand in for a secret.
PLACEHOLDER = re.compile(
    r"none|null|nil|true|false|undefined|change_?me|example|password|todo|your[ _-].*"
    r"|<.*>|\[.*\]|\$?\{.*\}|%\(.*\)s|\$[a-z_]+|(.)\1*",
    re.IGNORECASE,
)
SHORTEST_SECRET = 6
STRONG_BITS = 80

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ANY_SIGN = "|".join([*map(re.escape, SIGNS), "AKIA", "[0-9a-f]{24}"])
_SPANS = (
    "array<struct<kind: string, start: long, end: long, name: string, score: double,"
    " match_start: long>>"
)
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``secrets``, by start and then in ``KINDS`` order.

    A secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``.
    One of kind ``literal`` also has the ``name`` it is assigned to; it is reported unless a pattern
    has found exactly the same characters. Secrets may overlap. ``match_start`` is where the whole
    match begins: at the keyword for the kind ``assign``, and else at ``start``.

    A null or empty text has none. Every row is scanned alone and whole, whatever its id.
    """
    scan = partial(_scan_slice, min_score=min_score)
    return docs.select(
        "doc_id", from_texts(docs.sparkSession, scan, _SPANS).alias("secrets")
    )


def mask_secrets(
    docs: DataFrame, mask: str = "<SECRET>", min_score: float = 0.5
) -> DataFrame:
    """All rows, with ``mask`` in place of each run of characters that ``find_secrets`` reports.

    Rows without secrets, null texts among them, stay as they are. In the others ``n_chars``, if
    there is such a column, becomes the new length.
    """
    rewrite = partial(_mask_slice, mask=mask, min_score=min_score)
    masked = from_texts(docs.sparkSession, rewrite, "string")
    changes = {"text": coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(changes)


def secret_spans(text: str, min_score: float) -> list[Span]:
    """The secrets of one text."""
    spans = [
        Span(kind, *match.span(pattern.groups), None, 1.0, match.start())
        for kind, (pattern, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= least
    ]
    taken = {(span.start, span.end) for span in spans}
    traced = set()
    for assignment in assignments(text):
        if (score := _score(assignment)) >= min_score:
            found = set(_literals(assignment.constant, traced)) - taken
            spans += [
                Span(LITERAL, at, end, assignment.name, score, at) for at, end in found
            ]
            taken |= found
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _score(assignment: Assignment) -> float:
    """The weight of the name, lowered for a value that is easy to guess or may be no literal."""
    value = assignment.constant.value
    name = " ".join(_NAME_WORD.findall(assignment.name)).lower()
    weight = next((weight for words, weight in NAME_WEIGHTS if words.search(name)), 0.0)
    if not weight or len(value) < SHORTEST_SECRET:
        return 0.0
    if DESCRIPTIVE_NAME.search(name) or PLACEHOLDER.fullmatch(value):
        return 0.0
    bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    may_be_a_name = not assignment.is_quoted and re.fullmatch(r"(?:[^\W\d]|\.)+", value)
    return (
        weight
        * (0.6 + 0.4 * min(1.0, bits / STRONG_BITS))
        * (0.45 if may_be_a_name else 1.0)
    )


def _literals(constant: Constant, traced: set[Constant]) -> Iterator[tuple[int, int]]:
    """The literals that flow into a constant, but not through constants already ``traced``."""
    waiting = [constant]
    while waiting:
        if (current := waiting.pop()) not in traced:
            traced.add(current)
            waiting += current.sources
            yield from current.literals


def _scanned(texts: pa.Array, min_score: float) -> Iterator[tuple[str, list[Span]]]:
    """Texts with their secrets. One in which nothing could start a secret is not even decoded."""
    for value, has_sign in zip(
        texts, pc.match_substring_regex(texts, _ANY_SIGN).to_pylist()
    ):
        text = value.as_py() if has_sign else ""
        yield text, secret_spans(text, min_score)


def _scan_slice(texts: pa.Array, min_score: float) -> pa.Array:
    return pa.array([spans for _, spans in _scanned(texts, min_score)], pa.list_(_SPAN))


def _mask_slice(texts: pa.Array, mask: str, min_score: float) -> pa.Array:
    """The masked texts, or null where nothing changes."""
    masked = []
    for text, spans in _scanned(texts, min_score):
        between, position = [], 0
        for span in spans:
            if span.start > position or not between:
                between.append(text[position : span.start])
            position = max(position, span.end)
        masked.append(mask.join([*between, text[position:]]) if spans else None)
    return pa.array(masked, pa.string())
