"""Secrets left in texts: assigned passwords and tokens, access keys, long hexadecimal strings, random strings.

Named formats are matched by pattern. Any other candidate string is judged by
its Shannon entropy: a window slides over the string, its character counts are
updated by one step at each move, and the string is reported when some window is
as random as its character class allows. An allow-list suppresses known
harmless forms.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import SPANS, EachText, add_fields, quoted, struct_function

KINDS = ("assign", "access", "hex", "random")
WINDOW = 20

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Character classes from narrow to wide, with the bits per character that a random window of 20 reaches.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # numbers are identifiers, not keys
    (re.compile(r"[a-z_/-]+|[A-Z_/-]+"), None),  # words, paths and slugs
    (re.compile(r"[A-Za-z_/-]+"), 3.8),
    (re.compile(r"[0-9a-fA-F-]+"), 3.2),
    (re.compile(r"[0-9A-Z]+|[0-9a-z]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
#: Harmless although random: UUIDs, slugs of words and numbers, and words written together with capitals.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?:[A-Za-z]+|[0-9]+)(?:[-_/=+](?:[A-Za-z]+|[0-9]+))+"),
    re.compile(r"[a-z]*(?:[A-Z]+[a-z]{2,})*[A-Z]*"),
)

_PART = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(value: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any ``window`` (at most 20) successive characters."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the counts of the window
    lowest = float("inf")
    for place, new in enumerate(value):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _PART[n + 1] - _PART[n]
        if place >= window:
            old = value[place - window]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
        if place >= window - 1:
            lowest = min(lowest, total)
    return max(0.0, log2(window) - lowest / window) if len(value) >= window else 0.0


def looks_random(value: str) -> bool:
    if any(form.fullmatch(value) for form in ALLOWED):
        return False
    limit = next(limit for form, limit in CLASSES if form.fullmatch(value))
    return limit is not None and highest_entropy(value) >= limit


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every find, by start, then kind; positions count code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end in found)
    at = 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if not (at < len(taken) and taken[at][0] < end) and looks_random(match[0]):
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _spans(text: str) -> tuple:
    return ([{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text)],)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of kind, start and end (exclusive), in code points.

    A null or empty text has no spans; very long ones are searched whole. Every row is answered by itself, so
    repeated rows get equal spans. A column named ``spans`` is replaced.
    """
    return add_fields(docs, struct_function(EachText(_spans), {"spans": SPANS})(F.col(quoted(text))), ["spans"])
