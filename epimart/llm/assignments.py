"""A lexer for assignments in source code and configuration files, with constant propagation.

The lexer is language-agnostic. It matches a name, an operator such as ``=`` or ``:``, and a value
made of string literals, bare words and variable references, optionally concatenated with ``+``.
Setters, calls such as ``getenv(name, default)`` and URL passwords also count as assignments.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Every assignment contains one of these markers, so text without any can skip lexing.
ASSIGNMENT_MARKERS = ("=", ":", "</", '("', "('", "#define", "ENV ")

_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
_TARGET = re.compile(
    rf"""
      \b(?:name|key)=["'](?P<attribute>{_NAME})["'][ \t]++value=
    | <(?P<element>{_NAME})>(?=[^<\n]++</)
    | (?:\#define|(?m:^)ENV)[ \t]++(?P<macro>{_NAME})[ \t]++(?![=:])
    | \b(?:(?:get|put|set)\w*+|define)\(["'](?P<argument>{_NAME})["'],\s*+
    | \bset(?P<setter>[A-Z_]\w*+)\(
    | (?<![A-Za-z0-9_.-])[.-]{{0,2}}(?P<variable>{_NAME})["']?\]?
      (?::[ \t]*+[&A-Za-z_][A-Za-z0-9_\[\]]*+(?=[ \t]++=[ \t]))?
      [ \t]*+(?P<sign>:=|=>|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
      [bfru]{0,2}(?:"{3}(?P<block>(?s:.*?))"{3}
                  | "(?P<double>(?:[^"\\\n]|\\.)*+)"
                  | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                  | `(?P<template>[^`\n]*+)`)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;<>()\[\]{}&])++)
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*+(?:\+|\|\||\.(?=[ \t]*+[\"'$]))\s*+|[ \t]++(?=[\"'])"
)
_OPEN_PAREN = re.compile(r"\(\s*+(?=[bfru]{0,2}[\"'])")
_CONCAT_OPERATOR_IN_PARENS = re.compile(r"\s*+(?:\+\s*+|(?=[bfru]{0,2}[\"']))")
_CLOSE_PAREN = re.compile(r"\s*+\)")
# The header and indented body of a YAML block scalar.
_BLOCK_SCALAR_HEADER = re.compile(r"[|>][+-]?[ \t]*+\r?\n(?=(?P<indent> ++))")
_BLOCK_SCALAR_BODY = re.compile(r"( ++)(?P<lines>[^\r\n]*+(?:[\r\n]++\1[^\r\n]*+)*+)")
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:(?P<password>[^\s/@\"']++)@")
_INTERPOLATION = re.compile(r"\$?\{(\w++)\}|\$(\w++)")
_END_OF_STATEMENT = re.compile(r"[ \t]*+(?:[,;}#\r\n]|\Z)")

# Values that reference each other can grow exponentially. A prefix this long is enough to classify one.
DESCRIBED_CHARS = 256


@dataclass(frozen=True, eq=False)
class Constant:
    """A resolved value, the spans of its literals, and the earlier constants it was built from."""

    value: str
    literals: tuple[tuple[int, int], ...] = ()
    sources: tuple["Constant", ...] = ()


@dataclass(frozen=True)
class Assignment:
    """A constant assigned to a name.

    ``is_quoted`` is false for a bare word, which could also be a variable or plain prose.
    """

    name: str
    constant: Constant
    is_quoted: bool


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield each constant assignment, resolving variable references to their most recent value."""
    if not any(marker in text for marker in ASSIGNMENT_MARKERS):
        return
    for password_match in _URL_PASSWORD.finditer(text):
        yield Assignment("password", _evaluate_term(password_match, {}), is_quoted=True)
    symbols: dict[str, Constant] = {}
    consumed = 0
    for target in _TARGET.finditer(text):
        if target.end() <= consumed:
            continue
        name_in_call = target["argument"] or target["setter"]
        declared_names = target.group("attribute", "element", "macro", "variable")
        # A call names a value but does not bind a variable, so it gets a throwaway scope.
        name, scope = (
            (name_in_call, {})
            if name_in_call
            else (next(filter(None, declared_names)), symbols)
        )
        if terms := _parse_value_terms(target):
            # A string literal, such as a connection string, may contain nested assignments.
            consumed = terms[-1].end() if _is_bare(terms[-1]) else terms[-1].start()
        if not terms or not _is_constant(target, terms):
            scope.pop(_unqualified_name(name), None)
            continue
        parts = tuple(_evaluate_term(term, symbols) for term in terms)
        value = "".join(part.value for part in parts)[:DESCRIBED_CHARS]
        scope[_unqualified_name(name)] = constant = Constant(value, sources=parts)
        is_bare_word = all(map(_is_bare, terms)) and any(
            part.literals for part in parts
        )
        yield Assignment(name, constant, is_quoted=not is_bare_word)


def _is_bare(term: re.Match) -> bool:
    return term.lastgroup == "bare"


def _is_constant(target: re.Match, terms: list[re.Match]) -> bool:
    """Reject a trailing bare word that is called, indexed, or starts a sentence after a colon."""
    text, end = target.string, terms[-1].end()
    is_prose = target["sign"] == ":" and not _END_OF_STATEMENT.match(text, end)
    return not (_is_bare(terms[-1]) and (is_prose or text.startswith(("(", "["), end)))


def _parse_value_terms(target: re.Match) -> list[re.Match]:
    """Parse the right-hand side: a YAML block scalar or an optionally parenthesized concatenation."""
    text, position = target.string, target.end()
    if header := _BLOCK_SCALAR_HEADER.match(text, position):
        target_indent = target.start() - text.rfind("\n", 0, target.start()) - 1
        return (
            [_BLOCK_SCALAR_BODY.match(text, header.end())]
            if len(header["indent"]) > target_indent
            else []
        )
    if open_paren := _OPEN_PAREN.match(text, position):
        terms = list(_iter_terms(text, open_paren.end(), _CONCAT_OPERATOR_IN_PARENS))
        return terms if terms and _CLOSE_PAREN.match(text, terms[-1].end()) else []
    return list(_iter_terms(text, position, _CONCAT_OPERATOR))


def _iter_terms(
    text: str, position: int, concat_pattern: re.Pattern
) -> Iterator[re.Match]:
    while term := _TERM.match(text, position):
        yield term
        if not (concat_match := concat_pattern.match(text, term.end())):
            return
        position = concat_match.end()


def _evaluate_term(term: re.Match, symbols: dict[str, Constant]) -> Constant:
    """Evaluate a term as a bare concatenation of known variables, or else as an interpolated literal."""
    content = term[term.lastgroup]
    if _is_bare(term):
        operands = tuple(
            symbols.get(_unqualified_name(name.lstrip("$")))
            for name in content.split("+")
        )
        if all(operands):
            return Constant(
                "".join(source.value for source in operands), sources=operands
            )
    sources = []

    def resolve_reference(reference: re.Match) -> str:
        if source := symbols.get(reference[reference.lastindex]):
            sources.append(source)
        return source.value if source else reference[0]

    value = _INTERPOLATION.sub(resolve_reference, content)
    has_literal_text = bool(_INTERPOLATION.sub("", content))
    return Constant(
        value, (term.span(term.lastgroup),) * has_literal_text, tuple(sources)
    )


def _unqualified_name(name: str) -> str:
    """Strip any qualifier, so ``self.key`` and ``settings.key`` both resolve to ``key``."""
    return name.rpartition(".")[2]
