"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so codes are the same on every run and machine.

Vectors are stored once, in chunks that a task handles by itself. For each part
position a chunk is sorted along a Hilbert curve and cut into flat blocks of
neighbours. A block keeps the smallest box around its vectors and their sum. In a
round, the distances from the box to the entries leave a short list of entries that
can be nearest to any vector inside. Blocks with one entry left are done with their
stored sum; only the vectors of the others are compared, with the listed entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions import is_usable
from cinerank.llm.texts import quoted
from cinerank.session import materialize

_CHUNK = 8192  # vectors in a chunk
_BLOCK = 64  # vectors in a block
_LIMIT = 1 << 15  # components below this keep every error within 64 bits
_CHUNK_FIELDS = ("rows", "place", "value", "low", "high", "total")


@dataclass(frozen=True)
class Codebooks:
    entries: np.ndarray  # parts by entries by components, whole numbers
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as comma-joined decimals, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def restore(self, code: bytes) -> np.ndarray:
        """The vector that ``code`` stands for."""
        parts = [entries[number] for entries, number in zip(self.entries, code, strict=True)]
        return np.concatenate(parts) / self.scale


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of whole-number points along a Hilbert curve through the box around them.

    Coordinates are first cut to as many bits as fit a 64-bit key; beyond 64
    dimensions the first 64 decide.
    """
    points = points[:, :64].astype(np.int64)
    dims = points.shape[1]
    bits = min(16, 64 // dims)
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).astype(np.uint64).T.copy()
    zero = np.uint64(0)
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):  # undo the turns of the curve, coarse to fine
        below = bit - np.uint64(1)
        for axis in x:
            high = (axis & bit) != 0
            swap = np.where(high, zero, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap if axis is not x[0] else zero
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & bit) != 0, bit - np.uint64(1), zero)
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(b)) & np.uint64(1))
    return np.argsort(key, kind="stable")


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Blocks by entries: whether an entry can be nearest to a vector in the block's box, ties included."""
    below, above = low[:, None] - entries[None], entries[None] - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.minimum(below, above) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _nearest(values: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and squared distance of each vector's nearest listed entry; the first of equally near ones."""
    number, least = np.zeros(len(values), np.uint8), np.full(len(values), np.iinfo(np.int64).max)
    for entry, own in enumerate(listed.T):
        rows = np.flatnonzero(own)
        distance = ((values[rows] - entries[entry]) ** 2).sum(axis=1)
        closer = distance < least[rows]
        rows = rows[closer]
        least[rows], number[rows] = distance[closer], entry
    return number, least


class _Chunk:
    """A chunk as stored: the other columns, and for every part position its sorted values and blocks."""

    def __init__(self, row: dict, parts: int):
        self.rows = row["rows"]
        read = lambda name, kind: np.frombuffer(row[name], kind).reshape(parts, -1)
        self.place = read("place", np.int32)
        size = self.place.shape[1]
        self.sizes = np.diff(np.append(np.arange(0, size, _BLOCK), size))
        shape = (parts, len(self.sizes), -1)
        self.value = read("value", np.int32).reshape(parts, size, -1)
        self.low, self.high = (read(name, np.int32).reshape(shape).astype(np.int64) for name in ("low", "high"))
        self.total = read("total", np.int64).reshape(shape)

    def sums(self, part: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many vectors each entry is nearest to, and their sum."""
        listed = shortlist(self.low[part], self.high[part], entries)
        done = listed.sum(axis=1) == 1
        only = listed.argmax(axis=1)
        open_rows = np.repeat(~done, self.sizes)
        values = self.value[part][open_rows].astype(np.int64)
        number, _ = _nearest(values, np.repeat(listed[~done], self.sizes[~done], axis=0), entries)
        count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        for entry in range(len(entries)):
            blocks, rows = done & (only == entry), number == entry
            count[entry] = self.sizes[blocks].sum() + rows.sum()
            total[entry] = self.total[part][blocks].sum(axis=0) + values[rows].sum(axis=0)
        return count, total

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector in its first order, and its squared distances summed over parts."""
        code, error = np.zeros(self.place.T.shape, np.uint8), np.zeros(self.place.shape[1], np.int64)
        for part, entries in enumerate(codebooks):
            listed = np.repeat(shortlist(self.low[part], self.high[part], entries), self.sizes, axis=0)
            number, distance = _nearest(self.value[part].astype(np.int64), listed, entries)
            code[self.place[part], part] = number
            error[self.place[part]] += distance
        return code, error


def _pack(rows: pa.Table, vectors: np.ndarray, parts: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    found: dict[str, list[np.ndarray]] = {name: [] for name in _CHUNK_FIELDS[1:]}
    starts = np.arange(0, len(vectors), _BLOCK)
    for own in np.split(vectors, parts, axis=1):
        order = hilbert_order(own)
        value = own[order]
        found["place"].append(order.astype(np.int32))
        found["value"].append(value)
        found["low"].append(np.minimum.reduceat(value, starts, axis=0))
        found["high"].append(np.maximum.reduceat(value, starts, axis=0))
        found["total"].append(np.add.reduceat(value, starts, axis=0, dtype=np.int64))
    columns = [sink.getvalue().to_pybytes(), *(np.stack(values).tobytes() for values in found.values())]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.large_binary()).cast(pa.binary()) for c in columns], names=_CHUNK_FIELDS)


def _chunks(frame: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _CHUNK):
                rows = pa.Table.from_batches([batch.slice(low, _CHUNK)])
                place = rows.schema.get_field_index(vector)
                values = rows.column(place).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = np.floor(values * scale).astype(np.int32).reshape(rows.num_rows, -1)
                yield _pack(rows.remove_column(place), whole, parts)

    return frame.mapInArrow(run, ", ".join(f"{name} binary" for name in _CHUNK_FIELDS))


def _rounds(chunks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """The codebooks after ``rounds`` rounds; every round brings one row for each component back to the driver."""
    codebooks = codebooks.copy()
    parts, size, width = codebooks.shape
    for _ in range(rounds):
        now = codebooks.copy()

        def run(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            found = np.zeros((parts, size, width + 1), np.int64)
            for batch in batches:
                for row in range(batch.num_rows):
                    chunk = _Chunk(batch.slice(row, 1).to_pylist()[0], parts)
                    for part in range(parts):
                        count, total = chunk.sums(part, now[part])
                        found[part, :, 0] += count
                        found[part, :, 1:] += total
            if found.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["place", "value"])

        sums = chunks.mapInArrow(run, "place bigint, value bigint").groupBy("place")
        rows = sums.agg(F.sum(F.col("value").cast("decimal(19,0)")).alias("value")).collect()
        flat = [0] * (parts * size * (width + 1))
        for row in rows:
            flat[row.place] = int(row.value)
        for at in range(parts * size):
            count, *total = flat[at * (width + 1) : (at + 1) * (width + 1)]
            if count:
                codebooks[divmod(at, size)] = [value // count for value in total]
    return codebooks


def compress_vectors(
    frame: DataFrame,
    *,
    vector: str = "embedding",
    order: str = "vec_id",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, Codebooks]:
    """``frame`` with a ``code`` of ``parts`` bytes in place of each vector, its ``error``, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. The codebook of a part
    position starts as that part of the first ``entries`` vectors by ``order``. In
    each round every entry moves to the mean of the parts it is nearest to, rounded
    down; an entry without any stays. Of equally near entries the first one counts.
    ``error`` is the squared distance between vector and code, in scaled numbers.

    Rows are left out whose vector is null, has a null, infinite or NaN component or
    one of 32,768 or more either way, or another length than the first vector. Rows
    without ``order`` come last, and rows that tie in it go by their vectors. Repeated
    rows all count. With fewer vectors than ``entries``, each is an entry. Other
    columns stay, but for those named ``code`` or ``error``, which are replaced.
    Raises ValueError if the length is no multiple of ``parts``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so there can be 1 to 256 entries")
    own = F.col(quoted(vector))
    usable = frame.where(is_usable(own) & F.forall(own, lambda x: F.abs(x) < _LIMIT))
    ordered = usable.orderBy(F.asc_nulls_last(quoted(order)), own)
    first = [row[0] for row in ordered.limit(entries).select(own).collect()]
    length = len(first[0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if first and any(len(v) != length for v in first):
        ordered = ordered.where(F.size(own) == length)
        first = [row[0] for row in ordered.limit(entries).select(own).collect()]

    others = [c for c in frame.columns if c != vector and c.lower() not in ("code", "error")]
    kept = frame.select(*map(quoted, others)).schema
    schema = T.StructType([*kept.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not length:
        return frame.sparkSession.createDataFrame([], schema), Codebooks(np.zeros((parts, 0, 0), np.int64), scale)

    start = np.floor(np.array(first, np.float64) * scale).astype(np.int64)
    start = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    same_length = usable.where(F.size(own) == length).select(*map(quoted, others), quoted(vector))
    chunks = materialize(_chunks(same_length, vector, parts, scale))
    codebooks = _rounds(chunks, start, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch.slice(row, 1).to_pylist()[0], parts)
                code, error = chunk.codes(codebooks)
                rows = pa.ipc.open_stream(chunk.rows).read_all()
                coded = pa.array([c.tobytes() for c in code], pa.binary())
                yield from rows.append_column("code", coded).append_column("error", pa.array(error)).combine_chunks().to_batches()

    return chunks.mapInArrow(run, schema), Codebooks(codebooks, scale)
