"""Passages that repeat within or across documents, by seed and extend.

Every window of ``window`` successive words has one seed: the smallest hash among
its short word runs (winnowing). Equal windows have equal seeds, so occurrences
are brought together by seed, and each match is extended to both sides window by
window as far as another occurrence agrees. Words under a window that occurs
elsewhere are removed.

The windows around one seed travel as one packed record. Copies that meet within
a block of documents are settled there and send one record for all of them, so
a passage found in a third of all documents doesn't gather them in one task.

A phrase shorter than a window can stand in very many documents, each time with
other words around it, and be the seed of all those windows. A first pass counts
the windows of each bucket of seeds. Windows of crowded buckets are dealt out one
by one, by their own hash: equal ones still meet, different ones no longer do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import add_fields, quoted, struct_function, unused_name
from cinerank.session import materialize

SEED_WORDS = 8
_BLOCK_WORDS = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LONGEST = 255  # windows in a record

_RECORD = np.dtype([("seed", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("windows", "u1"), ("settled", "u1")])
_RANGE = np.dtype([("doc", "<i8"), ("range", "<i8")])


class _WordHashes(dict):
    """Hash of each word; forgets all words when it has very many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << 32) | end.astype(np.int64)


class _Runs:
    """Hashes of word runs from prefix sums: equal words have equal hashes wherever they stand."""

    def __init__(self, words: np.ndarray):
        inverse = pow(_BASE, -1, 1 << 64)
        powers, self.back = (
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), np.uint64(b))])) for b in (_BASE, inverse)
        )
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def each(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length]

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class _Windows:
    """All windows within one document of a block, with the seed and the bucket of each."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, window: int, buckets: int):
        self.runs = _Runs(words)
        seed_words = min(SEED_WORDS, window)
        self.of = np.repeat(np.arange(len(lengths)), lengths)
        self.at = np.flatnonzero(self.of[: len(words) - window + 1] == self.of[window - 1 :])
        self.seeds = _lowest(self.runs.each(seed_words), window - seed_words + 1)[self.at]
        self.buckets = _deal(self.seeds, buckets)


def _deal(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)


def _joined_ranges(docs: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One range for each run of overlapping ones of a row; they come ordered by row and start."""
    if not len(row):
        return np.zeros(0, _RANGE)
    opens = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])
    first = np.flatnonzero(opens)
    found = np.zeros(len(first), _RANGE)
    found["doc"] = docs[first]
    found["range"] = _ranges(start[first], end[np.append(first[1:], len(row)) - 1])
    return found


def _pack(
    words: np.ndarray, lengths: np.ndarray, docs: np.ndarray, window: int, buckets: int, crowded: np.ndarray | None = None
) -> Iterator[tuple]:
    """(bucket, records, window hashes, settled ranges) of a block of documents of at least ``window`` words each.

    Settled ranges need no further comparison, so those of a block travel together to any bucket.
    """
    block = _Windows(words, lengths, window, buckets)
    at, of, seeds, bucket = block.at, block.of, block.seeds, block.buckets
    hashes = block.runs.each(window)[at]
    alone = np.isin(bucket, crowded) if crowded is not None and len(crowded) else np.zeros(len(at), bool)
    bucket = np.where(alone, _deal(hashes * _MIX >> np.uint64(32), buckets), bucket)
    opens = np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (of[at[1:]] != of[at[:-1]])]) | alone
    place = np.arange(len(at))
    opens |= (place - np.maximum.accumulate(np.where(opens, place, 0))) % _LONGEST == 0
    first = np.flatnonzero(opens)
    sizes = np.diff(np.append(first, len(at)))
    start, seeds, bucket = at[first], seeds[first], bucket[first]
    whole = block.runs.between(start, start + sizes + (window - 1)) * _MIX ^ seeds ^ sizes.astype(np.uint64)
    _, one, group, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)

    records = np.zeros(len(first), _RECORD)
    first_word = np.cumsum(lengths) - lengths
    records["seed"], records["doc"], records["start"] = seeds, docs[of[start]], start - first_word[of[start]]
    records["windows"], records["settled"] = sizes, copies[group] > 1
    sent = one[np.argsort(bucket[one], kind="stable")]
    ends = np.cumsum(sizes[sent])
    inner = np.repeat(first[sent] - (ends - sizes[sent]), sizes[sent]) + np.arange(ends[-1])
    packed = hashes[inner]

    values = np.unique(bucket[one])
    cuts = np.append(np.searchsorted(bucket[sent], values), len(sent))
    ends = np.concatenate([[0], ends])
    for value, low, high in zip(values, cuts, cuts[1:], strict=False):
        yield int(value), records[sent[low:high]].tobytes(), packed[ends[low] : ends[high]].tobytes(), b""
    settled = np.flatnonzero(records["settled"])
    if len(settled):
        own = records[settled]
        begin = own["start"].astype(np.int64)
        known = _joined_ranges(own["doc"], begin, begin + sizes[settled] + (window - 1), of[start[settled]])
        yield int(docs[0]) % buckets, b"", b"", known.tobytes()


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents as (hash of each word, number of words, document); shorter ones than a window are left out."""
    known = _WordHashes()
    hashes, lengths, docs, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = text.encode("utf-8", "replace").split()
            if len(words) < window:
                continue
            hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            lengths.append(len(words))
            docs.append(doc)
            size += len(words)
            if size >= _BLOCK_WORDS:
                yield np.concatenate(hashes), np.array(lengths), np.array(docs)
                hashes, lengths, docs, size = [], [], [], 0
    if size:
        yield np.concatenate(hashes), np.array(lengths), np.array(docs)


def _count_batches(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for words, lengths, _ in _blocks(batches, window):
        total += np.bincount(_Windows(words, lengths, window, buckets).buckets, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "windows"])


def _seed_batches(batches: Iterator[pa.RecordBatch], window: int, buckets: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    for block in _blocks(batches, window):
        columns = zip(*_pack(*block, window, buckets, crowded), strict=True)
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "records", "hashes", "settled"])


def _extend(table: pa.Table, window: int) -> pa.Table:
    """The ranges of words, by document, under windows that occur more than once in a bucket."""

    def joined(name: str) -> bytes:
        return b"".join(table[name].to_pylist())

    records, known = np.frombuffer(joined("records"), _RECORD), np.frombuffer(joined("settled"), _RANGE)
    if not len(records):
        return pa.table({"doc": known["doc"], "range": known["range"]})
    of = np.repeat(np.arange(len(records)), records["windows"])
    value = np.frombuffer(joined("hashes"), "<u8") ^ (records["seed"][of] * _MIX)
    order = np.argsort(value)
    ordered, settled = value[order], records["settled"][of].astype(bool)
    groups = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.add.reduceat(1 + settled[order].astype(np.int64), groups)  # a settled record stands for two copies or more
    repeated = np.zeros(len(of), bool)
    repeated[order] = np.repeat(times > 1, np.diff(np.append(groups, len(of))))
    repeated &= ~settled
    same = np.concatenate([[False], of[1:] == of[:-1]])
    before = np.concatenate([[False], repeated[:-1]]) & same
    after = np.concatenate([repeated[1:] & same[1:], [False]])
    opens, closes = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
    first = np.cumsum(records["windows"], dtype=np.int64) - records["windows"]
    own = records[of[opens]]
    start = own["start"] + (opens - first[of[opens]])
    found = _ranges(start, start + (closes - opens) + window)
    return pa.table(
        {"doc": np.concatenate([own["doc"], known["doc"]]), "range": np.concatenate([found, known["range"]])}
    )


def _kept(texts: list, ranges: list) -> Iterator[tuple]:
    for text, own in zip(texts, ranges, strict=True):
        words = (text or "").encode("utf-8", "replace").split()
        parts, done, removed = [], 0, 0
        for value in sorted(own or ()):
            start, end = value >> 32, value & 0xFFFFFFFF
            if end > done:
                if start > done:
                    parts.append(b" ".join(words[done:start]))
                removed += end - max(start, done)
                done = end
        if done < len(words):
            parts.append(b" ".join(words[done:]))
        yield b" ".join(parts).decode(), len(words), removed


def _deal_out(seeds: DataFrame, window: int, buckets: int, times: float, most: int) -> tuple[int, np.ndarray]:
    """How many buckets the windows need, and which of them are crowded.

    It is a multiple of ``buckets`` that leaves about ``most`` windows to each. Crowded
    buckets hold more than ``times`` an even share; there are fewer than 1 in ``times``.
    """
    run = partial(_count_batches, window=window, buckets=buckets)
    sizes = seeds.mapInArrow(run, "bucket bigint, windows bigint").groupBy("bucket").agg(F.sum("windows").alias("windows"))
    sizes = materialize(sizes)
    total = sizes.agg(F.sum("windows")).first()[0] or 0
    found = sizes.where(F.col("windows") > times * total / buckets).select("bucket").toArrow()["bucket"].to_numpy()
    parts = max(1, -(-total // (buckets * most)))
    # Buckets are dealt by remainder, so these parts are what one bucket splits into.
    return buckets * parts, (found[:, None] + buckets * np.arange(parts)).ravel()


def remove_repeats(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 35, crowded: float = 4.0,
    bucket_windows: int = 2_000_000,
) -> DataFrame:
    """``docs`` without the words of passages that occur elsewhere, with ``n_words`` and ``n_removed``.

    Each word goes that lies under ``window`` successive words of its document
    whose sequence also starts anywhere else, in the same or another document.
    All windows are judged on the texts as given, so no occurrence is spared.
    Words are runs of characters other than ASCII white space; the kept ones are
    joined by one space. A null text becomes an empty one. Repeated rows count as
    copies of each other. Columns named ``n_words`` or ``n_removed`` are replaced.

    Windows are compared by 64 bits of hash, in buckets of about ``bucket_windows``
    windows at most. So the memory of a task doesn't grow with the input. A bucket with more than ``crowded`` times an even share of the windows is
    spread over all buckets; the result is the same for any value.
    """
    key = F.xxhash64(quoted(doc_id), quoted(text))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeds = docs.where(F.col(quoted(text)).isNotNull()).select(key.alias("doc"), F.col(quoted(text)).alias("text"))
    buckets, full = _deal_out(seeds, window, 4 * tasks, crowded, bucket_windows)
    run = partial(_seed_batches, window=window, buckets=buckets, crowded=full)
    packed = seeds.mapInArrow(run, "bucket bigint, records binary, hashes binary, settled binary")
    if buckets > 4 * tasks:
        packed = packed.repartition(buckets // 4, "bucket")
    extend = partial(_extend, window=window)
    found = packed.groupBy("bucket").applyInArrow(lambda table: extend(table), "doc bigint, range bigint")
    own, ranges = unused_name(docs, "row_key"), unused_name(docs, "repeated_ranges")
    by_doc = found.groupBy(F.col("doc").alias(own)).agg(F.collect_list("range").alias(ranges))
    both = docs.withColumn(own, key).join(by_doc, own, "left")
    fields = {text: "string", "n_words": "bigint", "n_removed": "bigint"}
    kept = add_fields(both, struct_function(_kept, fields)(F.col(quoted(text)), F.col(ranges)), fields)
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return kept.select(*map(quoted, names), "n_words", "n_removed")
