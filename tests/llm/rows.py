"""Rows for the tests of the corpus operators. All texts, people, keys and addresses are made up."""

from __future__ import annotations

import random

WORDS = "amber basil cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge".split()


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(count))


def documents(spark, texts, **more):
    """A table of the given texts, numbered from 1; further columns hold one value each."""
    rows = [(number, text, *more.values()) for number, text in enumerate(texts, 1)]
    kinds = ["doc_id bigint", "text string", *(f"`{name}` string" for name in more)]
    return spark.createDataFrame(rows, ", ".join(kinds))


def odd_documents(spark):
    """Null, empty and very long texts, repeated rows, a row without id, and columns named like results."""
    long = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long), (4, long), (None, "a line of words"), (None, None), (7, "\x00 é ß 数据")]
    names = ["spans", "n_words", "hits", "score", "taken_by", "fingerprint", "found_fields", "quality", "Notices"]
    kinds = ", ".join(["doc_id bigint", "text string", *(f"{n} string" for n in names)])
    return spark.createDataFrame([(*row, *("x" for _ in names)) for row in rows], kinds)
