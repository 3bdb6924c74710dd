"""License notices in texts, exact or with a few typing errors.

Texts are lower-cased and cut into words. A notice that may hold k errors is
split into k + 1 pieces, one of which must stand unchanged in any such match
(pigeonhole). One Aho-Corasick pass finds the pieces; bounded-error matching
then verifies the notice around each and gives its exact span.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import EachText, add_fields, plain_words, quoted, struct_function

#: Phrases whose exact words name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices searched with errors: label and number of edits allowed.
NOTICES = {
    "gnu general public license": ("gpl", 2),
    "apache license": ("apache", 1),
    "mit license": ("mit", 1),
    "gnu lesser general public license": ("lgpl", 2),
    "mozilla public license": ("mpl", 2),
    "creative commons attribution": ("cc-by", 2),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 6),
    "redistribution and use in source and binary forms": ("bsd", 4),
    "this program is free software you can redistribute it": ("gpl", 4),
}

FOUND = "array<struct<label:string,word:bigint,words:bigint,edits:bigint,score:double,exact:boolean>>"
_FOUND_ARROW = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("word", pa.int64()),
            ("words", pa.int64()),
            ("edits", pa.int64()),
            ("score", pa.float64()),
            ("exact", pa.bool_()),
        ]
    )
)

def _pieces(notice: str, count: int) -> list[tuple[int, str]]:
    cuts = [len(notice) * i // count for i in range(count + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def _search() -> tuple[ahocorasick.Automaton, dict]:
    seeds: dict[str, list] = {}
    for phrase in PHRASES:
        seeds.setdefault(f" {phrase} ", []).append((phrase, None))
    matchers = {}
    for notice, (_, edits) in NOTICES.items():
        matchers[notice] = regex.compile(f"(?b)(?:{regex.escape(f' {notice} ', literal_spaces=True)}){{e<={edits}}}")
        for offset, piece in _pieces(f" {notice} ", edits + 1):
            seeds.setdefault(piece, []).append((notice, offset))
    machine = ahocorasick.Automaton()
    for piece, uses in seeds.items():
        machine.add_word(piece, (len(piece), uses))
    machine.make_automaton()
    return machine, matchers


def notices(text: str) -> tuple[int, list[dict]]:
    """The number of words, and every notice found, by word; a notice found exactly has no edits."""
    words = plain_words(text)
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")  # one character per byte
    machine, matchers = _search()
    found: dict[tuple[int, str], tuple[int, int, bool]] = {}
    done = dict.fromkeys(matchers, 0)
    for last, (size, uses) in machine.iter(joined):
        first = last + 1 - size
        for notice, offset in uses:
            if offset is None:
                found[first, notice] = (last + 1, 0, True)
                continue
            edits = NOTICES[notice][1]
            start = max(done[notice], first - offset - edits)
            if start > first:
                continue  # inside a notice that was found already
            match = matchers[notice].search(joined, start, first - offset + len(notice) + 2 + edits)
            if match:
                done[notice] = match.end() - 1  # the next notice may share the space
                if (match.start(), notice) not in found and not (notice in PHRASES and match[0] == f" {notice} "):
                    found[match.start(), notice] = (match.end(), sum(match.fuzzy_counts), False)
    result, counted, at = [], 0, 0
    for (start, notice), (end, edits, exact) in sorted(found.items()):
        counted += joined.count(" ", at, start + 1)
        at = start + 1
        result.append(
            {
                "label": PHRASES[notice] if exact else NOTICES[notice][0],
                "word": counted - 1,
                "words": len(joined[start:end].split()),
                "edits": edits,
                "score": 1 - edits / len(notice),
                "exact": exact,
            }
        )
    return len(words), result


def find_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``.

    A notice has its label, first word (from 0), number of words, edits, score
    (1 for no edits) and whether it is an exact phrase of ``PHRASES``. A null or
    empty text has no words. Every row is answered by itself. Columns named
    ``n_words`` or ``notices`` are replaced.
    """
    fields = {"n_words": "bigint", "notices": FOUND}
    return add_fields(docs, struct_function(EachText(notices), fields, {FOUND: _FOUND_ARROW})(F.col(quoted(text))), fields)
