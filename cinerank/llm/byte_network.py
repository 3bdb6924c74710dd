"""A small convolutional network over the bytes of a text that tells good from bad documents.

A text is read as UTF-8 in chunks that overlap by one filter width less one byte, so
that every place of the whole text is seen once. Each learned filter gives its
strongest answer within a chunk; the answers are averaged over the chunks of a
document and weighed into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import add_fields, quoted, struct_function
from cinerank.session import materialize

CHUNK = 512  # places in a chunk at which a filter is tried
WIDTH = 6  # bytes a filter looks at
FILTERS = 16
_AT_ONCE = 48  # chunks scored at once


def cut(text: str) -> np.ndarray:
    """The chunks of a text as rows of bytes, zeros after its end; an empty text has one chunk of zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def _groups(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chunks of all texts in bounded groups, each with the number of the text it belongs to."""
    rows, waiting, size = [], [], 0
    for row, text in enumerate(texts):
        chunks = cut(text)
        for low in range(0, len(chunks), _AT_ONCE):
            part = chunks[low : low + _AT_ONCE]
            rows.append(np.full(len(part), row))
            waiting.append(part)
            size += len(part)
            if size >= _AT_ONCE:
                yield np.concatenate(rows), np.concatenate(waiting)
                rows, waiting, size = [], [], 0
    if size:
        yield np.concatenate(rows), np.concatenate(waiting)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -50, 50)))


@dataclass
class ByteNetwork:
    filters: np.ndarray  # width by byte values by filters: what each byte adds at each place of a filter
    bias: np.ndarray  # of each filter
    weight: np.ndarray  # of each filter's average answer
    offset: np.ndarray  # one number

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """The answers at every place: places by chunks by filters."""
        seen = chunks.T.astype(np.intp)
        found = self.filters[0].take(seen[:CHUNK], axis=0)
        for place in range(1, WIDTH):
            found += self.filters[place].take(seen[place : place + CHUNK], axis=0)
        return found

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good."""
        # Two neighbouring bytes are looked up at once.
        pairs = (self.filters[0::2, :, None] + self.filters[1::2, None]).reshape(WIDTH // 2, 1 << 16, -1)
        total, count = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        for rows, chunks in _groups(texts):
            bytes_ = chunks.T.astype(np.intp)
            seen = (bytes_[:-1] << 8) | bytes_[1:]
            found = pairs[0].take(seen[:CHUNK], axis=0)
            for place in range(1, len(pairs)):
                found += pairs[place].take(seen[2 * place : 2 * place + CHUNK], axis=0)
            np.add.at(total, rows, np.maximum(found.max(axis=0) + self.bias, 0))
            np.add.at(count, rows, 1)
        return _sigmoid(total / np.maximum(count, 1)[:, None] @ self.weight + self.offset)


def fit_network(texts: list[str], good: np.ndarray, *, epochs: int = 5, batch: int = 16, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """A network fitted to whole texts by stochastic gradient steps; ``good`` holds 0 or 1 for each text."""
    pick = np.random.default_rng(seed)
    share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
    network = ByteNetwork(
        pick.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.where(np.arange(FILTERS) % 2, 0.3, -0.3).astype(np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )
    values = [network.filters, network.bias, network.weight, network.offset]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    chunks = [cut(text) for text in texts]
    step = 0
    if len(set(good.tolist())) < 2:
        network.weight[:] = epochs = 0  # nothing to tell apart
    for _ in range(epochs):
        for rows in np.array_split(pick.permutation(len(texts)), -(-len(texts) // batch)):
            slopes = [np.zeros_like(v) for v in values]
            for row in rows:
                own = chunks[row]
                parts = [network.answers(own[low : low + _AT_ONCE]) for low in range(0, len(own), _AT_ONCE)]
                answer = np.concatenate([p.max(axis=0) for p in parts]) + network.bias
                at = np.concatenate([p.argmax(axis=0) for p in parts])
                mean = np.maximum(answer, 0).mean(axis=0)
                error = _sigmoid(mean @ network.weight + network.offset[0]) - good[row]
                back = (answer > 0) * (error * network.weight / len(own))
                for place in range(WIDTH):
                    seen = np.take_along_axis(own, at + place, axis=1)
                    np.add.at(slopes[0][place], (seen, np.arange(FILTERS)), back)
                slopes[1] += back.sum(axis=0)
                slopes[2] += error * mean
                slopes[3] += error
            step += 1
            for value, slope, m, v in zip(values, slopes, first, second, strict=True):  # Adam (Kingma and Ba, 2015)
                slope /= len(rows)
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 2000,
    max_bytes: int = 8_000_000,
    **options,
) -> ByteNetwork:
    """A network fitted to a bounded sample of the labelled documents.

    Hashes of the id choose about ``max_rows`` documents, or fewer where their texts
    would exceed ``max_bytes``; chosen texts are read whole. A null text counts as
    empty. Rows without an id or label are left out; of repeated labels of an id the
    largest counts, and repeated documents all do. If none is left, or all labels
    agree, the network gives every text the share of good ones.
    """
    place = F.pmod(F.xxhash64(F.col(quoted(doc_id)), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    known = labels.where(F.col(quoted(doc_id)).isNotNull() & F.col(quoted(label)).isNotNull()).groupBy(
        F.col(quoted(doc_id)).alias("labelled_id")
    ).agg(F.max(quoted(label)).alias("good_document"))
    texts = docs.select(F.col(quoted(doc_id)).alias("labelled_id"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"), place.alias("place"))
    count = texts.select("labelled_id").join(known, "labelled_id").count()
    chosen = materialize(texts.where(F.col("place") < max_rows / max(1, count)).join(known, "labelled_id"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        chosen = chosen.where(F.col("place") < max_rows / max(1, count) * max_bytes / size)
    table = chosen.orderBy("place", "text").select("text", "good_document").toArrow()
    return fit_network(table["text"].to_pylist(), table["good_document"].to_numpy().astype(np.float32), **options)


class _Score:
    def __init__(self, network):
        self.network = network

    def __call__(self, texts: list) -> Iterator[tuple]:
        return ((float(s),) for s in self.network.value.score([text or "" for text in texts]))


def score_documents(docs: DataFrame, network: ByteNetwork, *, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that each is good, from 0 to 1; a column of that name is replaced.

    Texts of any length are read whole, in bounded memory. A null text is scored as
    an empty one. Every row is judged by itself, so repeated rows get equal scores.
    """
    score = struct_function(_Score(docs.sparkSession.sparkContext.broadcast(network)), {into: "double"})
    return add_fields(docs, score(F.col(quoted(text))), [into])
