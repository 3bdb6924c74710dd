"""Near-duplicates by SimHash: fingerprints within a few bits, found by ball hashing.

Two fingerprints that differ in up to d bits meet in the middle: some value lies
within d/2 bits of both. So every distinct fingerprint stands for all variants
within half the distance, and fingerprints that share a variant are linked.

Variants are dealt out by their leading bits. A fingerprint is sent once to each
value those bits can take within the radius, and the task that owns the value
forms the variants of the other bits itself. That shuffles tens of rows for each
fingerprint instead of thousands, and finds the same collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import components
from cinerank.llm.texts import add_fields, quoted, struct_function, unused_name
from cinerank.session import materialize

SEED = 42
_SPLIT_BITS = 6
_BLOCK = 1 << 20  # variants formed at once
_NONE = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    n = len(words) - length + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n).astype(">u8").view(np.uint8)
    ones = np.zeros(64, np.int64)
    for low in range(0, 8 * n, 1 << 18):
        part = hashes[low : low + (1 << 18)]
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(texts: list, shingle_words: int) -> Iterator[tuple]:
    return ((fingerprint(text or "", shingle_words),) for text in texts)


def add_fingerprints(docs: DataFrame, *, text: str = "text", shingle_words: int = 4, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each text as a 64-bit number; a null text has that of an empty one."""
    run = struct_function(partial(_fingerprints, shingle_words=shingle_words), {into: "bigint"})
    return add_fields(docs, run(F.col(quoted(text))), [into])


def _masks(bits: int, most: int) -> list[tuple[int, int]]:
    """Every way to flip up to ``most`` of the lowest ``bits`` bits: the mask and its number of flips."""
    return [(sum(1 << b for b in chosen), n) for n in range(min(most, bits) + 1) for chosen in combinations(range(bits), n)]


def _collisions(prints: np.ndarray, flips: np.ndarray, bits: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints whose variants agree above the lowest ``bits`` bits.

    ``flips`` says how many bits each fingerprint has changed to get there. Of
    those that share a variant, all are linked to the smallest that is within
    half the distance, rounded down; no pair of a group is listed for itself.
    """
    reach = most - most // 2
    masks = _masks(bits, reach)
    sizes = [sum(n <= reach - f for _, n in masks) for f in range(reach + 1)]
    if len(prints) < 2:
        return
    if bits > _SPLIT_BITS and sum(sizes[f] * int((flips == f).sum()) for f in range(reach + 1)) > _BLOCK:
        rest = bits - _SPLIT_BITS
        own = (prints >> np.uint64(rest)) & np.uint64((1 << _SPLIT_BITS) - 1)
        for value in range(1 << _SPLIT_BITS):
            total = flips + np.bitwise_count(own ^ np.uint64(value))
            near = total <= reach
            yield from _collisions(prints[near], total[near], rest, most)
        return
    low_bits = np.uint64((1 << bits) - 1)
    variants, places, changed = [], [], []
    for mask, n in masks:
        at = np.flatnonzero(flips + n <= reach)
        variants.append((prints[at] & low_bits) ^ np.uint64(mask))
        places.append(at)
        changed.append(flips[at] + n)
    variant, place, change = (np.concatenate(x) for x in (variants, places, changed))
    order = np.argsort(variant)
    variant, place, change = variant[order], place[order], change[order]
    starts = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    sizes = np.diff(np.append(starts, len(variant)))
    own = prints[place]
    hubs = np.repeat(np.minimum.reduceat(np.where(change <= most // 2, own, _NONE), starts), sizes)
    linked = (np.repeat(sizes, sizes) > 1) & (hubs != _NONE) & (hubs != own)
    own, hubs = own[linked], hubs[linked]
    near = np.bitwise_count(own ^ hubs) <= most  # true by construction, but for the value that marks no hub
    yield own[near], hubs[near]


def _forest(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One link to the smallest reachable fingerprint for each linked one."""
    ends = [np.concatenate(x) for x in zip(*links, strict=True)] if links else [np.zeros(0, np.uint64)] * 2
    nodes, both = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = both[: len(ends[0])], both[len(ends[0]) :]
    root = np.arange(len(nodes))
    while True:
        old = root.copy()
        np.minimum.at(root, old[a], old[b])
        np.minimum.at(root, old[b], old[a])
        root = root[root]
        if (root == old).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _link_group(group: pa.Table, bits: int, most: int) -> pa.Table:
    prints = group["print"].to_numpy().view(np.uint64)
    found: list = []
    waiting = 0
    for link in _collisions(prints, group["flips"].to_numpy().astype(np.int64), bits, most):
        found.append(link)
        waiting += len(link[0])
        if waiting > _BLOCK:
            found = [_forest(found)]
            waiting = 0
    node, other = _forest(found)
    return pa.table({"node": node.view(np.int64), "other": other.view(np.int64)})


def link_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all of the distinct 64-bit values ``print`` within ``most`` bits.

    The number of leading bits that deal out the work follows the number of rows,
    so that a task's share stays the same at any size.
    """
    reach = most - most // 2
    variants = prints.count() * len(_masks(64, reach))
    lead = min(24, max(8, (variants // _BLOCK).bit_length()))
    keys = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(n).alias("flips")) for mask, n in _masks(lead, reach)))
    dealt = prints.select("print", F.explode(keys).alias("key")).select(
        F.shiftrightunsigned("print", 64 - lead).bitwiseXOR(F.col("key.mask")).alias("key"), "print", "key.flips"
    )
    run = partial(_link_group, bits=64 - lead, most=most)
    return dealt.groupBy("key").applyInArrow(lambda table: run(table), "node bigint, other bigint")


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` different bits. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows stay. Rows without an id take part;
    where a whole group has none, its ``component_id`` is null.
    """
    rows = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    rows = materialize(add_fingerprints(rows, shingle_words=shingle_words).select("doc_id", "fingerprint"))
    first = materialize(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")))
    roots = materialize(components(link_fingerprints(first.select("print"), max_bits)).withColumnRenamed("node", "print"))
    least = roots.join(first, "print").groupBy("root").agg(F.min("first").alias("least"))
    named = first.join(roots.join(least, "root"), "print", "left").select(
        F.col("print").alias("fingerprint"), F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id")
    )
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """(``print``, ``root``) for every distinct value of ``print``: linked ones have the same root."""
    links = components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    return prints.join(links, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Rows without an id come last, and a hash of the whole row decides among equal
    ids. So different texts under one id are judged each by itself, and of equal rows
    one stays. Null and empty texts are one group.
    """
    keys = [unused_name(docs, name) for name in ("row_key", "second_row_key")]
    columns = [F.col(quoted(c)) for c in docs.columns]
    keyed = docs.select("*", F.xxhash64(*columns).alias(keys[0]), F.xxhash64(F.lit(1), *columns).alias(keys[1]))
    rows = keyed.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"), *(F.col(k).alias(f"key{i}") for i, k in enumerate(keys)))
    rows = materialize(add_fingerprints(rows, shingle_words=shingle_words).drop("text"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key0", "key1")
    first = materialize(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(row).alias("first")))
    kept = _roots(first.select("print"), max_bits).join(first, "print").groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select("first.key0", "first.key1")
    times = materialize(rows.join(kept, ["key0", "key1"], "left_semi").groupBy("key0", "key1").agg(F.count("*").alias("times")))

    def chosen(which: DataFrame) -> DataFrame:
        return keyed.join(which, (F.col(keys[0]) == F.col("key0")) & (F.col(keys[1]) == F.col("key1")), "left_semi")

    # Only rows that stand there several times have to be brought together.
    repeated = chosen(times.where("times > 1")).dropDuplicates(keys)
    return chosen(times.where("times = 1")).unionByName(repeated).select(*map(quoted, docs.columns))
