"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on the executors and yields one matrix of log
probabilities, n-gram buckets by languages. Scoring broadcasts the matrix and
adds up the rows that a text's n-grams select, for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import add_fields, quoted, struct_function

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
_BLOCK_CHARS = 1 << 19
_STEP = 1 << 15  # characters scored at once
_LETTER = regex.compile(r"\p{L}")


def _buckets(chars: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that starts at each character but the last two."""
    size = len(chars) - 2
    value, found = np.zeros(size, np.uint32), []
    for order in range(max(ORDERS)):
        value = (value ^ chars[order : order + size]) * np.uint32(2654435761)
        value ^= value >> np.uint32(15)
        if order + 1 in ORDERS:
            found.append((value ^ np.uint32(order)) & np.uint32(BUCKETS - 1))
    return found


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of whole texts as (code points, start of each text); two zeros stand before and after each text."""
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size + len(texts[at]) <= _BLOCK_CHARS):
            block.append(texts[at].lower())
            size += len(texts[at])
            at += 1
        joined = "\0\0" + "\0\0".join(block) + "\0\0"
        lengths = np.fromiter((len(t) + 2 for t in block), np.int64, len(block))
        yield np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), np.cumsum(lengths) - lengths


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probability: np.ndarray  # buckets by languages

    def evidence(self, texts: list[str]) -> np.ndarray:
        """How much better each language explains each text than chance does, as a log ratio."""
        parts = [np.zeros((0, len(self.languages)))]
        for chars, starts in _blocks(texts):
            sums = np.zeros((len(starts), len(self.languages)))
            for low in range(0, len(chars) - 2, _STEP):
                buckets = _buckets(chars[low : low + _STEP + 2])
                rows = sum(self.log_probability[b] for b in buckets)
                first, last = np.searchsorted(starts, (low + 1, low + len(rows))) - (1, 0)
                cuts = np.maximum(starts[first:last] - low, 0)
                sums[first:last] += np.add.reduceat(rows, cuts, axis=0, dtype=np.float64)
            places = np.diff(np.append(starts, len(chars) - 2))
            parts.append(sums + (places * len(ORDERS) * np.log(BUCKETS))[:, None])
        return np.concatenate(parts)

    def score(self, texts: list[str]) -> np.ndarray:
        """The posterior of every language for each text."""
        evidence = self.evidence(texts)
        shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


class _Predict:
    def __init__(self, model, known_only: bool):
        self.model, self.known_only = model, known_only

    def __call__(self, texts: list) -> Iterator[tuple]:
        model = self.model.value
        readable = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
        result = [(UNKNOWN, 0.0)] * len(texts)
        evidence = model.evidence([texts[i] for i in readable])
        most = evidence.max(axis=1)
        scores = 1 / np.exp(evidence - most[:, None]).sum(axis=1)  # posterior of the best language
        for i, language, score, ratio in zip(readable, evidence.argmax(axis=1), scores, most, strict=True):
            if ratio > 0 or not self.known_only:
                result[i] = (model.languages[language], float(score))
        return iter(result)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    names: tuple[str, str] = ("lang_pred", "score"),
    known_only: bool = False,
) -> DataFrame:
    """``docs`` with the most likely language and its posterior, in two columns called ``names``.

    A null text or one without a letter is ``und`` with score 0. With ``known_only``,
    so is a text that every language explains worse than chance, such as one in
    another script or of random letters. Equal scores go
    to the first language by name. Every row is answered by itself. Columns of
    these names are replaced. The broadcast matrix has a fixed number of buckets
    for each language.
    """
    fields = dict(zip(names, ("string", "double"), strict=True))
    predict = struct_function(_Predict(docs.sparkSession.sparkContext.broadcast(model), known_only), fields)
    return add_fields(docs, predict(F.col(quoted(text))), fields)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
            for chars, _ in _blocks(texts):
                for buckets in _buckets(chars):
                    total += np.bincount(buckets, minlength=BUCKETS)
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
            names=["language", "bucket", "n"],
        )


def train_languages(
    docs: DataFrame, *, text: str = "text", language: str = "lang", rows_per_language: int = 2000, smoothing: float = 0.5
) -> LanguageModel:
    """A model of the languages named in ``docs``.

    It is fitted on a bounded sample: about ``rows_per_language`` rows of each
    language, chosen by a hash of the text, or all where there are fewer. Rows
    without text or language are left out. All languages are equally likely
    before a text is read. Raises ValueError if no row is left.
    """
    rows = docs.select(F.col(quoted(text)).alias("text"), F.col(quoted(language)).alias("language"))
    sizes = {r["language"]: r["count"] for r in rows.where("language is not null").groupBy("language").count().collect()}
    if not sizes:
        raise ValueError("no row has a language")
    share = F.coalesce(*(F.when(F.col("language") == k, F.lit(rows_per_language / n)) for k, n in sorted(sizes.items())))
    sample = rows.where("text is not null and language is not null").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counted = sample.mapInArrow(_count_batches, "language string, bucket bigint, n bigint")
    languages = tuple(sorted(sizes))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place = np.array([languages.index(name) for name in table["language"].to_pylist()], np.int64)
    counts[table["bucket"].to_numpy(), place] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))
