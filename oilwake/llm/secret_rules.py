"""Regex patterns for secret detection: definite matches, and candidates for the model to score."""

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"
CONTEXT_CHARACTERS = 32

# Rule patterns: credential assignments, AWS access key IDs and long hexadecimal strings.
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Candidate patterns: long non-numeric tokens, assigned values and URL passwords.
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{16,}=*")
_VALUE = re.compile(
    r"""[:=] *["']?(?!//)([^\x00-\x20"',;:<>@=\x7f-\U0010ffff]{6,}=*)"""
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"]*:([^\s/"]+)@""")
# A whole value extends to its closing quote or to whitespace, so it may contain nested assignments.
_WHOLE_VALUE = re.compile(
    r"""://[^\s/"]*|[:=] *(?:"([^"\n]+)"|'([^'\n]+)'|["']?(\S+))"""
)
_WORDS = re.compile(r"(?:(?=[A-Za-z])[A-Z]*+[a-z]*+(?:\W++|$))++")
_NUMBER = re.compile(r"[0-9+/.-]+")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
        after = text[span.end : span.end + CONTEXT_CHARACTERS]
        return cls(before, text[span.start : span.end], after)


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches. Assignments span only the value."""
    spans = [Span("hex", *match.span()) for match in _HEX.finditer(text)]
    spans += (Span("access", *match.span()) for match in _ACCESS.finditer(text))
    if ":" in text or "=" in text:
        assignments = (
            match for match in _ASSIGN.finditer(text) if len(match[1]) >= _MIN_ASSIGNED
        )
        spans += (Span("assign", *match.span(1)) for match in assignments)
    return spans


def find_assignment_starts(text: str) -> dict[Span, int]:
    """Map each assigned value's span to the start offset of its credential name."""
    return {
        Span("assign", *match.span(1)): match.start()
        for match in _ASSIGN.finditer(text)
    }


def find_candidate_spans(text: str, rule_spans: list[Span]) -> list[Span]:
    """Return spans of values, URL passwords and tokens not contained in any of ``rule_spans``.

    The returned spans may be nested. Plain words are excluded only when they appear as standalone
    tokens, since a password can consist of plain words.
    """
    tokens = (
        match for match in _TOKEN.finditer(text) if not _NUMBER.fullmatch(match[0])
    )
    spans = [
        span
        for span in _trim_matches(tokens, ".")
        if not _WORDS.fullmatch(text, *span[1:])
    ]
    groups = [spans]
    if ":" in text or "=" in text:
        spans += _trim_matches(_VALUE.finditer(text), ".")
        spans += (
            Span(LEARNED_KIND, *match.span(1)) for match in _URL_PASSWORD.finditer(text)
        )
        whole_values = (
            match for match in _WHOLE_VALUE.finditer(text) if match.lastindex
        )
        groups.append(list(_trim_matches(whole_values, ".,;\"'")))
    return sorted(
        {span for group in groups for span in drop_nested_spans([*rule_spans, *group])}
    )


def drop_nested_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield the ``learned`` spans that are not contained in another span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.kind == LEARNED_KIND and span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _trim_matches(matches: Iterator[re.Match], punctuation: str) -> Iterator[Span]:
    """Strip trailing ``punctuation`` from each capture and yield its span if it is long enough."""
    for match in matches:
        group = match.lastindex or 0
        if (length := len(match[group].rstrip(punctuation))) >= _MIN_ASSIGNED:
            yield Span(LEARNED_KIND, match.start(group), match.start(group) + length)
