"""Phrases whose words stand together more often than apart, from a weighted graph of word runs.

The runs of ``longest`` words are the edges of a de Bruijn graph: an edge joins the
run without its last word to the run without its first. Only edges are counted in
the texts. All edges that leave a node carry the node's count, but for the places
where a piece of text ends with it; those are sent along as short runs. So each
shorter count is a sum over the next longer one, down to single words.

Runs travel as packed lists, dealt out by a hash of the run. Every task adds up its
own runs first, so that a very common one is sent once for each block of texts.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.texts import quoted
from cinerank.session import materialize

_BLOCK_RUNS = 3 << 18  # different runs that a task holds before it sends them
_BUCKET_BYTES = 6_000_000  # text behind one bucket of runs
_ENDS = b".,;:!?\n\v\f\r"
#: Byte map: letters A-Z in lower case, a line feed for everything that ends a piece, a space for a tab.
_PLAIN = bytes(10 if c in _ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_PACKED = "lang string, bucket bigint, runs binary, counts binary, finished boolean"


def word_runs(text: str, longest: int) -> list[bytes]:
    """The run of up to ``longest`` words that starts at each word; it is shorter only where its piece ends."""
    runs: list[bytes] = []
    for piece in text.encode("utf-8", "replace").translate(_PLAIN).split(b"\n"):
        words = piece.split()
        if len(words) >= longest:
            runs += map(b" ".join, zip(*(words[i:] for i in range(longest)), strict=False))
        for length in range(min(longest - 1, len(words)), 0, -1):
            runs.append(b" ".join(words[-length:]))
    return runs


def _pack(language: str, counts: dict[bytes, int], buckets: int, finished: bool = False) -> pa.RecordBatch:
    """One row for each bucket, its runs in order so that they compress well."""
    runs = sorted(counts)
    bucket = np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets
    times = np.fromiter(map(counts.__getitem__, runs), np.int64, len(runs))
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    places = np.split(order, starts[1:]) if len(runs) else []
    columns = [
        pa.array([language] * len(values), pa.string()),
        pa.array(values, pa.int64()),
        pa.array([b"\n".join([runs[i] for i in own]) for own in places], pa.binary()),
        pa.array([times[own].tobytes() for own in places], pa.binary()),
        pa.array([finished] * len(values), pa.bool_()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "runs", "counts", "finished"])


def _unpack(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int]]]:
    for runs, counts in zip(rows.column("runs").to_pylist(), rows.column("counts").to_pylist(), strict=True):
        yield runs.split(b"\n"), np.frombuffer(counts, np.int64).tolist()


def _edges(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        held = 0
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = found.setdefault(language, Counter())
                held -= len(own)
                own.update(word_runs(text, longest))
                held += len(own)
                while held > _BLOCK_RUNS:
                    name = max(found, key=lambda n: len(found[n]))
                    held -= len(found[name])
                    yield _pack(name, found.pop(name), buckets)
        for name, own in found.items():
            yield _pack(name, own, buckets)

    return docs.mapInArrow(run, _PACKED)


def _shorten(packed: DataFrame, length: int, least: int, buckets: int) -> DataFrame:
    """Add up the runs of ``length`` words, mark those found ``least`` times as finished and send the flow of their nodes on."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        language = key[0].as_py()
        total: dict[bytes, int] = defaultdict(int)
        for runs, counts in _unpack(table.filter(pa.compute.invert(table["finished"]))):
            for name, count in zip(runs, counts, strict=True):
                total[name] += count
        common: dict[bytes, int] = {}
        nodes: dict[bytes, int] = defaultdict(int)
        for name, count in total.items():
            if name.count(b" ") == length - 1 and name:
                if count >= least:
                    common[name] = count
                name = name.rpartition(b" ")[0]
            nodes[name] += count
        done = table.filter(table["finished"]).combine_chunks().to_batches()
        return pa.Table.from_batches([*done, _pack(language, common, buckets, True), _pack(language, nodes, buckets)])

    return packed.groupBy("lang", "bucket").applyInArrow(lambda key, table: run(key, table), _PACKED)


def count_phrases(docs: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """(``lang``, ``phrase``, ``n``): every run of up to ``longest`` words found ``least`` times or more in a language.

    The phrase '' has the number of all words. Letters A-Z count as lower case. Words
    are separated by spaces and tabs, and no phrase reaches over ``.,;:!?`` or the end
    of a line. Null texts are empty; rows without a language share the language ``und``.
    """
    texts = docs.select(
        F.coalesce(F.col(quoted(language)).cast("string"), F.lit("und")).alias("lang"), F.coalesce(quoted(text), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    buckets = 1 + size // _BUCKET_BYTES
    packed = _edges(texts, longest, buckets)
    for length in range(longest, 0, -1):
        packed = _shorten(packed, length, least, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (runs, counts) in enumerate(_unpack(batch)):
                names = pa.array([batch.column("lang")[row].as_py()] * len(runs), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(runs, pa.binary()).cast(pa.string()), pa.array(counts)], names=["lang", "phrase", "n"])

    # What is left unfinished are the words of each bucket, added up under the empty phrase.
    return packed.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(words: Column, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def find_phrases(
    docs: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10, share: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts
    of its two parts), ``n`` (all words of the language) and ``score``, a million times
    a * a / (l * r), rounded down. A phrase is cut where that is lowest; of equal cuts
    the first one counts. See ``count_phrases`` for words and languages.

    Phrases have 2 to ``longest`` words and stand ``least`` times or more. One is
    folded into a longer phrase that holds at least ``share`` percent of its places;
    with 100, these are the graph's unary paths. Ties in score go by count and then by
    phrase. Repeated rows count each time. Without any phrase the result is empty.
    """
    counts = materialize(count_phrases(docs, text=text, language=language, longest=longest, least=least))
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    size = F.size("words")
    inner = [F.when(size > length, F.when(size >= start + length - 1, _part(F.col("words"), start, length)))
             for length in range(2, longest) for start in range(1, longest - length + 2)]
    kept = phrases
    if inner:
        within = phrases.select("lang", F.explode(F.array_distinct(F.array(*inner))).alias("phrase"), "a").where("phrase is not null")
        within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        kept = phrases.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    cuts = F.array(*(F.when(size > k, F.struct(F.lit(k).alias("k"), _part(F.col("words"), 1, k).alias("left"),
                                               _part(F.col("words"), k + 1, F.greatest(size - k, F.lit(0))).alias("right")))
                     for k in range(1, longest)))
    cut = kept.select("lang", "phrase", "a", F.explode(F.array_compact(cuts)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    both = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = {name: f"cast({name} as decimal(16,0))" for name in "alr"}
    score = F.expr(f"1000000 * ({exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    least_cut = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    best = least_cut.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
