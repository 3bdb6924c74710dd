"""Quality of documents: hard rules and boosted trees over statistics of the text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.boosting import Trees, fit_trees
from cinerank.llm.texts import EachText, add_fields, quoted, struct_function

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")

#: Features of the trees and the direction in which each may move the quality (0: free).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "line_words": 0,
}


def text_statistics(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of a text; words are runs of characters other than ASCII white space."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = 0  # words before this place are counted
        for place, window in enumerate(windows):
            if counts[window] > 1:
                repeated += place + 3 - max(covered, place)
                covered = place + 3
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        len(set(words)),
    )


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of ``text``, all 0 for a null text; columns of these names are replaced."""
    fields = dict.fromkeys(STATISTICS, "bigint")
    return add_fields(docs, struct_function(EachText(text_statistics), fields)(F.col(quoted(text))), fields)


def features(statistics: list[np.ndarray]) -> np.ndarray:
    words, chars, symbols, lines, dup_lines, repeats, distinct = (np.asarray(s, np.float64) for s in statistics)
    some = np.maximum(words, 1)
    return np.stack(
        [
            np.log1p(words),
            chars / some,
            symbols / some,
            dup_lines / np.maximum(lines, 1),
            repeats / some,
            distinct / some,
            words / np.maximum(lines, 1),
        ],
        axis=1,
    )


def train_quality(
    statistics: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", label: str = "quality", max_rows: int = 20_000
) -> Trees:
    """Trees that tell good from bad documents, fitted on labelled rows.

    The sample is bounded: of more than ``max_rows`` labelled documents, a hash of
    the id chooses about that many. Rows without an id or label are left out; if
    none is left, or all labels agree, the trees return that one answer.
    """
    good = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    share = max_rows / max(1, good.count())
    place = F.pmod(F.xxhash64(doc_id), F.lit(1 << 20))
    chosen = good.where(place < int(share * (1 << 20))).groupBy(doc_id).agg(F.max(label).alias("good_document"))
    table = statistics.join(chosen, doc_id).orderBy(doc_id, *STATISTICS).select(*STATISTICS, "good_document").toArrow()
    x = features([table[name].to_numpy() for name in STATISTICS])
    y = table["good_document"].to_numpy().astype(np.float64)
    if not len(y):
        x, y = np.zeros((1, len(FEATURES))), np.ones(1)
    return fit_trees(x, y, tuple(FEATURES.values()))


def judge(statistics: DataFrame, trees: Trees) -> DataFrame:
    """``statistics`` (see ``add_statistics``) with ``quality``, from 0 to 1; a column of that name is replaced."""
    model = statistics.sparkSession.sparkContext.broadcast(trees)

    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(model.value.probability(features([c.to_numpy(zero_copy_only=False) for c in columns])))

    value = F.arrow_udf(score, "double")(*STATISTICS)
    return add_fields(statistics, F.struct(value.alias("quality")), ["quality"])
