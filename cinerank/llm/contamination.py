"""Benchmark items inside documents, by containment of their word shingles.

A short item inside a long document has a tiny Jaccard similarity, so whole
sketches of both can't be compared. Instead each item is searched by the
shingles with its lowest hashes (its MinHash sketch). Items are partitioned by
size, and each size class has a sketch just long enough that a document which
holds the required share of the item must hold one sketch shingle at least:
the search misses nothing. Every candidate is then verified by exact
containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cinerank.llm.texts import EachText, add_fields, plain_words, quoted, struct_function, unused_name
from cinerank.session import materialize


def _hits_type(item: str) -> tuple[str, pa.DataType]:
    """The type of a document's hits in SQL and in Arrow, for item ids of type ``item`` (bigint or string)."""
    fields = [("item", item), ("n_item_shingles", "bigint"), ("n_shared", "bigint"), ("containment", "double")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    sql = ",".join(f"{name}:{kind}" for name, kind in fields)
    return f"array<struct<{sql}>>", pa.list_(pa.struct([(name, kinds[kind]) for name, kind in fields]))


def shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(islice(words, start, None) for start in range(length)), strict=False))


class ItemIndex:
    """A block of items: their shingles, and the items to try for each sketch shingle."""

    def __init__(self, length: int, share: float):
        self.length, self.share = length, share
        self.items: list[tuple[int | str, frozenset[bytes]]] = []
        self.lengths: set[int] = set()
        self.sketch: dict[bytes, list[int]] = {}
        self.size = 0

    def add(self, item: int | str, text: str | None) -> None:
        words = plain_words(text or "")
        if not words:
            return
        length = min(self.length, len(words))  # a shorter item is one shingle
        own = frozenset(shingles(words, length))
        self.lengths.add(length)
        largest = 2 ** len(own).bit_length() - 1  # of the item's size class
        enough = math.floor((1 - self.share) * largest + 1e-9) + 1
        for shingle in sorted(own, key=xxhash.xxh64_intdigest)[:enough]:
            self.sketch.setdefault(shingle, []).append(len(self.items))
        self.items.append((item, own))
        self.size += len(own)

    def _all_shingles(self, words: list[bytes]) -> Iterator[bytes]:
        return chain.from_iterable(shingles(words, length) for length in self.lengths)

    def hits(self, text: str) -> list[dict]:
        words = plain_words(text)
        seeds = set(filter(self.sketch.__contains__, self._all_shingles(words)))
        if not seeds:
            return []
        there = set(self._all_shingles(words))
        found = []
        for item, own in (self.items[place] for place in sorted({i for seed in seeds for i in self.sketch[seed]})):
            size, shared = len(own), len(own & there)
            if shared >= self.share * size - 1e-9:
                found.append({"item": item, "n_item_shingles": size, "n_shared": shared, "containment": shared / size})
        return found


class _Search:
    def __init__(self, index):
        self.index = index

    def __call__(self, text: str) -> tuple:
        return (self.index.value.hits(text),)


def _blocks(rows: DataFrame, length: int, share: float, most: int) -> Iterator[ItemIndex]:
    """The items (id, text) in indexes of about ``most`` shingles; one at least, and one at a time."""
    block = ItemIndex(length, share)
    for key, value in rows.toLocalIterator():
        if block.size >= most:
            yield block
            block = ItemIndex(length, share)
        block.add(key, value)
    yield block


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "hits",
    shingle_words: int = 5,
    share: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """``docs`` with ``into``: the items of which a document holds at least ``share`` of the distinct shingles.

    Case and punctuation don't count. Items are indexed and broadcast in blocks of
    about ``block_shingles`` shingles. A benchmark of one block takes one pass over
    ``docs``. A larger one takes a pass for each block, whose hits are stored before
    the next block is formed, so memory doesn't grow with the benchmark.
    An item of fewer than ``shingle_words`` words is found where all its words stand
    in a row, so leave out items that are no more than a common word. Null and
    empty texts have no hits. Very long documents are searched whole. Items without
    an id are left out; of items that repeat an id, each different text is searched
    by itself. Ids that are no whole numbers are returned as text. A column named
    as ``into`` is replaced.
    """
    own_id = items.select(quoted(item_id)).schema[0].dataType
    id_type = "bigint" if isinstance(own_id, IntegralType) else "string"
    hits_type, arrow_type = _hits_type(id_type)
    rows = items.select(F.col(quoted(item_id)).cast(id_type), F.col(quoted(item_text))).dropna().dropDuplicates()
    blocks = _blocks(rows, shingle_words, share, block_shingles)
    content = F.col(quoted(text))

    def search(shared) -> Column:
        found = struct_function(EachText(_Search(shared)), {"hits": hits_type}, {hits_type: arrow_type})(content)["hits"]
        return F.array_sort(found)

    first, second = next(blocks), next(blocks, None)
    context = docs.sparkSession.sparkContext
    if second is None:
        return add_fields(docs, F.struct(search(context.broadcast(first)).alias(into)), [into])

    key, hits = unused_name(docs, "text_digest"), unused_name(docs, "found_hits")
    digest = F.sha2(content, 256).alias(key)
    parts = []
    for block in chain([first, second], blocks):
        shared = context.broadcast(block)
        parts.append(materialize(docs.select(digest, search(shared).alias(hits)).where(F.size(hits) > 0).dropDuplicates([key])))
        shared.destroy()
    by_text = reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.array_sort(F.flatten(F.collect_list(hits))).alias(hits))
    both = docs.select("*", digest).join(by_text, key, "left")
    return add_fields(both, F.struct(F.coalesce(hits, F.array().cast(hits_type)).alias(into)), [into]).drop(key, hits)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with their columns unchanged."""
    hits = unused_name(docs, "benchmark_hits")
    return contaminated(docs, items, into=hits, **options).where(F.size(hits) == 0).select(*map(quoted, docs.columns))
