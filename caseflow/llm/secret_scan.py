"""Find credentials in texts, by stated patterns and by inferred formats.

Three patterns catch assignments (``password = ...``), access keys and long hex
strings. In every other run of credential characters, the automata of
``credential_formats`` score what starts at each place, so that a credential joined to
other text is found; it counts if the format that makes it most likely beats
characters drawn at random by a margin.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.llm.credential_formats import FormatAutomaton, example_credentials, infer_formats

KINDS = ("assign", "access", "hex", "format")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: Access keys, hex strings and all formats consist of these characters, so each lies in one such run.
RUN = re.compile(r"[A-Za-z0-9_-]{20,}")
LEAST_RUN = 20
#: How much likelier, per character and as a natural logarithm, a format must make a candidate than chance over 64 characters, or over 10 if all are digits.
MARGIN = 0.01

Span = tuple[str, int, int]


def _formatted(text: str, start: int, end: int, formats: dict[str, FormatAutomaton]) -> list[Span]:
    """Credentials of inferred formats between two positions, from left to right."""
    found: list[Span] = []
    while end - start >= LEAST_RUN:
        stop = start
        for automaton in formats.values():
            at, score = automaton.longest(text, start, end)
            if at - start >= LEAST_RUN and at > stop:
                chance = 10 if text[start:at].isdigit() else 64
                if score / (at - start) > MARGIN - math.log(chance):
                    stop = at
        if stop > start:
            found.append(("format", start, stop))
        start = max(stop, start + 1)
    return found


def find_secrets(text: str, formats: dict[str, FormatAutomaton]) -> list[Span]:
    """Kind, start and end of each credential, by start and then in the order of ``KINDS``.

    Positions count code points, and the end is exclusive. Matches of one kind do
    not overlap; inferred formats are only reported outside the patterns' matches.
    """
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    runs = [m.span() for m in RUN.finditer(text)]
    for start, end in runs:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in HEX_STRING.finditer(text, start, end)]
    known = sorted((s, e) for _, s, e in found) if runs else []
    for start, end in runs:
        for s, e in known:
            if s < end and start < e:
                found += _formatted(text, start, s, formats)
                start = max(start, e)
        found += _formatted(text, start, end, formats)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with each stretch of credentials replaced by a mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column | str, examples: dict[str, list[str]] | None = None) -> Column:
    """Credentials in each text as an array of (kind, start, end); null counts as empty.

    ``examples`` are labelled credentials by format name to infer automata from; by
    default they are drawn from public formats.
    """
    formats = infer_formats(examples or example_credentials())

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "", formats)] for t in texts],
            dtype=object,
        )

    return spans(text)


def without_secrets(text: Column | str, examples: dict[str, list[str]] | None = None) -> Column:
    """Each text with its credentials replaced by a mark; null stays null."""
    formats = infer_formats(examples or example_credentials())

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else redact(t, find_secrets(t, formats)) for t in texts], dtype=object)

    return masked(text)
