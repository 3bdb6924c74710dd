"""Blocked dense products of factor vectors, run as vectorized tasks.

Vectors are grouped into blocks of at most a few thousand rows, which are stored once.
Each task reads some blocks of both sides, without a shuffle, and multiplies every pair
with NumPy inside ``mapInArrow``, emitting only what survives: the best k per left row,
or the pairs above a similarity threshold. Every pair is scored exactly once, and memory
per task is bounded no matter how large the tables grow.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

DEFAULT_BLOCK_ROWS = 1024
BUCKET_ROWS = 2048
# Right blocks that a task holds at most, and tasks for each core.
HELD_BLOCKS = 256
TASKS_PER_CORE = 4


def block_count(n_rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def blockify(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """(block, rows array<struct<id, features>>) from (id, features).

    Rows are spread over blocks by a hash of the id, so blocks hold about
    n / n_blocks rows each.
    """
    keyed = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"),
        "id",
        "features",
    )
    return keyed.groupBy("block").agg(
        F.collect_list(F.struct("id", "features")).alias("rows")
    )


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = rows.values
    ids = values.field("id").to_numpy(zero_copy_only=False)
    feats = values.field("features")
    dim = len(feats[0]) if len(feats) else 0
    mat = feats.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dim) if dim else np.zeros((len(ids), 0))
    return ids.astype(np.int64), mat.astype(np.float64)


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, places: int | None) -> np.ndarray:
    """Which candidates can be among their row's k best by score rounded to ``places`` descending, then id.

    Scores so near to a rounding limit that Spark may round them the other way always stay.
    """
    value, unsure = scores, np.zeros(len(scores), bool)
    if places is not None:
        scaled = scores * 10.0**places
        value = np.floor(scaled + 0.5)
        unsure = (np.abs(scaled - np.floor(scaled) - 0.5) < 1e-3) | (np.abs(scaled) > 2**43)
    order = np.lexsort((ids, -value, unsure, rows))
    sorted_rows = rows[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
    return order[(place < k) | unsure[order]]


def _top_k_kernel(k: int, positive_only: bool, places: int | None):
    names = ["uid", "mid", "score"]

    def run(batches):
        block = uid = None
        for batch in batches:
            for i, number in enumerate(batch.column("l_block").to_pylist()):
                if number != block:  # all right blocks of a left one come in a row
                    if block is not None:
                        yield pa.RecordBatch.from_arrays([pa.array(uid[rows]), pa.array(mids), pa.array(scores)], names=names)
                    block, (uid, u) = number, _unpack(batch.column("l_rows")[i])
                    rows, mids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
                    floor = np.full(len(uid), -np.inf)
                mid, m = _unpack(batch.column("r_rows")[i])
                if len(uid) == 0 or len(mid) == 0:
                    continue
                product = u @ m.T
                if len(rows) == 0 and len(mid) > k:
                    floor = np.partition(product, len(mid) - k, axis=1)[:, len(mid) - k] - 2e-6
                hit = product >= floor[:, None]
                if positive_only:
                    hit &= product > 0
                new, cols = np.nonzero(hit & np.isfinite(product))
                if len(new) == 0:
                    continue
                rows, mids, scores = (np.concatenate(x) for x in ((rows, new), (mids, mid[cols]), (scores, product[new, cols])))
                kept = _best(rows, mids, scores, k, places)
                rows, mids, scores = rows[kept], mids[kept], scores[kept]
                # Below a row's k-th best score, with a margin for rounding, nothing can enter its list.
                order = np.lexsort((-scores, rows))
                place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                kth = order[place == k - 1]
                floor[rows[kth]] = np.maximum(floor[rows[kth]], scores[kth] - 2e-6)
        if block is not None:
            yield pa.RecordBatch.from_arrays([pa.array(uid[rows]), pa.array(mids), pa.array(scores)], names=names)

    return run, "uid bigint, mid bigint, score double"


def _stored(blocks: DataFrame, parts: int, side: str) -> DataFrame:
    """``blocks`` (block, rows), stored in ``parts`` equal partitions."""
    dealt = blocks.repartitionById(parts, (F.col("block") % parts).cast("int"))
    return materialize(dealt.select(F.col("block").alias(f"{side}_block"), F.col("rows").alias(f"{side}_rows")))


def pair_blocks(
    left: DataFrame, right: DataFrame, n_left: int, n_right: int, upper_only: bool = False, held: int = HELD_BLOCKS,
) -> DataFrame:
    """Every left block beside every right block (with ``upper_only``, those not before it).

    Blocks are not copied for each pair: a task reads one partition of each side, with
    at most ``held`` right blocks.
    """
    tasks = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    l_parts = min(n_left, tasks)
    r_parts = min(n_right, max(math.ceil(n_right / held), math.ceil(tasks / l_parts)))
    l_blocks, r_blocks = _stored(left, l_parts, "l"), _stored(right, r_parts, "r")
    wanted = F.col("l_block") <= F.col("r_block") if upper_only else F.lit(True)
    return l_blocks.join(r_blocks.hint("shuffle_replicate_nl"), wanted)


def _block_pairs(left: DataFrame, right: DataFrame, n_left: int, n_right: int, upper_only: bool) -> DataFrame:
    """``pair_blocks`` of vectors."""
    return pair_blocks(blockify(left, n_left), blockify(right, n_right), n_left, n_right, upper_only)


def top_k_products(
    left: DataFrame, right: DataFrame, k: int, positive_only: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS, places: int | None = 6,
) -> DataFrame:
    """Candidates (uid, mid, score) holding each left row's k best dot products.

    ``left`` and ``right`` have columns (id, features). Each task emits about k
    rows per left row; the caller ranks them exactly, by score rounded to ``places``
    (None: unrounded) and then by id.
    """
    nl, nr = block_count(left.count(), block_rows), block_count(right.count(), block_rows)
    run, schema = _top_k_kernel(k, positive_only, places)
    return _block_pairs(left, right, nl, nr, upper_only=False).select("l_block", "l_rows", "r_rows").mapInArrow(run, schema)


def _similar_kernel(threshold: float):
    out_schema = pa.schema([("mid", pa.int64()), ("rid", pa.int64()), ("r", pa.float64())])

    def run(batches):
        for batch in batches:
            lb, rb = batch.column("l_block"), batch.column("r_block")
            left, right = batch.column("l_rows"), batch.column("r_rows")
            a_ids, b_ids, rs = [], [], []
            for i in range(batch.num_rows):
                ia, a = _unpack(left[i])
                ib, b = _unpack(right[i])
                if len(ia) == 0 or len(ib) == 0:
                    continue
                na = np.sqrt(np.einsum("ij,ij->i", a, a))
                nb = np.sqrt(np.einsum("ij,ij->i", b, b))
                cos = (a @ b.T) / np.outer(na, nb)
                same = lb[i].as_py() == rb[i].as_py()
                hit = cos > threshold
                if same:
                    hit &= ia[:, None] != ib[None, :]
                rows, cols = np.nonzero(hit)
                a_ids.append(ia[rows])
                b_ids.append(ib[cols])
                rs.append(cos[rows, cols])
                if not same:
                    a_ids.append(ib[cols])
                    b_ids.append(ia[rows])
                    rs.append(cos[rows, cols])
            if a_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a_ids)), pa.array(np.concatenate(b_ids)), pa.array(np.concatenate(rs))],
                    schema=out_schema,
                )

    return run, "mid bigint, rid bigint, r double"


def similar_pairs(vectors: DataFrame, threshold: float, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(mid, rid, r): ordered pairs of different ids with cosine above ``threshold``.

    Only block pairs with left <= right are multiplied, and each hit is
    emitted in both directions.
    """
    nb = block_count(vectors.count(), block_rows)
    run, schema = _similar_kernel(threshold)
    return _block_pairs(vectors, vectors, nb, nb, upper_only=True).select(
        "l_block", "r_block", "l_rows", "r_rows"
    ).mapInArrow(run, schema)


def _cross_kernel(threshold: float):
    def run(batches):
        for batch in batches:
            left, right = batch.column("l_rows"), batch.column("r_rows")
            a_ids, b_ids, rs = [], [], []
            for i in range(batch.num_rows):
                ia, a = _unpack(left[i])
                ib, b = _unpack(right[i])
                if len(ia) == 0 or len(ib) == 0:
                    continue
                na = np.sqrt(np.einsum("ij,ij->i", a, a))
                nb = np.sqrt(np.einsum("ij,ij->i", b, b))
                cos = (a @ b.T) / np.outer(na, nb)
                hit = (cos > threshold) & (ia[:, None] != ib[None, :])
                rows, cols = np.nonzero(hit)
                a_ids.append(ia[rows])
                b_ids.append(ib[cols])
                rs.append(cos[rows, cols])
            if a_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a_ids)), pa.array(np.concatenate(b_ids)), pa.array(np.concatenate(rs))],
                    names=["mid", "rid", "r"],
                )

    return run, "mid bigint, rid bigint, r double"


def cross_similar(left: DataFrame, right: DataFrame, threshold: float,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(mid, rid, r): pairs of a left and a different right vector with cosine above threshold."""
    nl, nr = block_count(left.count(), block_rows), block_count(right.count(), block_rows)
    run, schema = _cross_kernel(threshold)
    return _block_pairs(left, right, nl, nr, upper_only=False).select(
        "l_rows", "r_rows"
    ).mapInArrow(run, schema)


def band_keys(vectors: DataFrame, bits: int, bands: int, seed: int) -> DataFrame:
    """(id, features, band, key): one row per vector and band.

    The key packs the signs of the vector's projections on ``bits`` random
    hyperplanes; the hyperplanes depend only on ``seed`` and the dimension.
    """
    def run(batches):
        planes = None
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            feats = batch.column("features")
            if len(ids) == 0:
                continue
            dim = len(feats[0])
            mat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), dim)
            if planes is None:
                planes = np.random.default_rng(seed).standard_normal((dim, bits * bands))
            signs = (mat @ planes > 0).reshape(len(ids), bands, bits)
            keys = (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int64)
            band = np.tile(np.arange(bands, dtype=np.int32), len(ids))
            rows = np.repeat(np.arange(len(ids)), bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), feats.take(pa.array(rows)), pa.array(band), pa.array(keys.reshape(-1))],
                names=["id", "features", "band", "key"],
            )

    src = vectors.select("id", "features")
    return src.mapInArrow(run, f"id bigint, features {src.schema['features'].dataType.simpleString()}, band int, key bigint")


def _cell_kernel(threshold: float):
    def run(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy().astype(np.int64)
        feats = cell["features"].combine_chunks()
        mat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        mat /= np.sqrt(np.einsum("ij,ij->i", mat, mat))[:, None]
        subs, left, right = (cell[name].to_numpy() for name in ("sub", "l", "r"))
        a, b = np.flatnonzero(subs == left), np.flatnonzero(subs == right)
        rows, cols = np.nonzero(mat[a] @ mat[b].T > threshold - 1e-9)
        rows, cols = a[rows], b[cols]
        once = ids[rows] < ids[cols] if left[0] == right[0] else ids[rows] != ids[cols]
        rows, cols = rows[once], cols[once]
        # A block product may round a pair differently in each bucket; this sum doesn't.
        cos = np.einsum("ij,ij->i", mat[rows], mat[cols])
        rows, cols, cos = (x[cos > threshold] for x in (rows, cols, cos))
        low, high = np.minimum(ids[rows], ids[cols]), np.maximum(ids[rows], ids[cols])
        return pa.table({"mid": low, "rid": high, "r": cos})

    return run


def bucket_similar_pairs(keyed: DataFrame, threshold: float, block_rows: int = BUCKET_ROWS) -> DataFrame:
    """(mid, rid, r): ordered pairs above ``threshold`` among vectors sharing a (band, key) bucket, each once.

    A bucket larger than ``block_rows`` is split into sub-blocks by id hash, and
    each pair of its sub-blocks is multiplied on its own, so no task holds more
    than two. Only such buckets are listed and sent to every task.
    """
    large = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block_rows)
    large = large.select("band", "key", F.ceil(F.col("n") / F.lit(block_rows)).cast("int").alias("subs"))
    subs = keyed.join(F.broadcast(large), ["band", "key"], "left").withColumn("subs", F.coalesce("subs", F.lit(1)))
    subs = subs.withColumn("sub", F.pmod(F.xxhash64("id"), F.col("subs")).cast("int"))
    cells = subs.select("band", "key", "id", "features", "sub", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)).alias("other"))
    cells = cells.select("*", F.least("sub", "other").alias("l"), F.greatest("sub", "other").alias("r")).drop("other")
    found = cells.groupBy("band", "key", "l", "r").applyInArrow(_cell_kernel(threshold), "mid bigint, rid bigint, r double")
    once = found.groupBy("mid", "rid").agg(F.max("r").alias("r"))
    both = F.array(F.struct("mid", "rid"), F.struct(F.col("rid").alias("mid"), F.col("mid").alias("rid")))
    return once.select(F.explode(both).alias("pair"), "r").select("pair.mid", "pair.rid", "r")
