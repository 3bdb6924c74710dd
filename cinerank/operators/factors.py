"""Model factors: usable vectors, predictions, error and top-k lists from factor tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import dot, is_usable, is_usable_nonzero
from cinerank.operators import blocks
from cinerank.operators.genres import unique_catalog


def usable(factors: DataFrame, key: str) -> DataFrame:
    """(key, features) rows whose vector is non-null and all finite."""
    return factors.filter(is_usable(F.col("features"))).select(key, "features")


def predict_ratings(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """(uid, mid, prediction) for each distinct rated pair with both vectors usable."""
    pairs = ratings.select("uid", "mid").distinct()
    u = usable(user_factors, "uid").withColumnRenamed("features", "u")
    m = usable(movie_factors, "mid").withColumnRenamed("features", "m")
    return pairs.join(u, "uid").join(m, "mid").select(
        "uid", "mid", dot(F.col("u"), F.col("m")).alias("prediction")
    )


def rating_rmse(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """(rmse, n) over rating rows with a prediction; each row counts once."""
    u = usable(user_factors, "uid").withColumnRenamed("features", "u")
    m = usable(movie_factors, "mid").withColumnRenamed("features", "m")
    rows = ratings.filter(F.col("score").isNotNull()).select("uid", "mid", "score")
    err = rows.join(u, "uid").join(m, "mid").select(
        (F.col("score") - dot(F.col("u"), F.col("m"))).alias("e")
    )
    return err.agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def rank_top(candidates: DataFrame, key: str, item: str, score: str, k: int | None, places: int | None = 6) -> DataFrame:
    """Rank rows per key by score rounded to ``places`` (None: unrounded) descending, then item ascending."""
    value = F.col(score) if places is None else F.round(score, places)
    order = Window.partitionBy(key).orderBy(F.desc(value), F.asc(item))
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k) if k is not None else ranked


def user_recommendations(
    ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, catalog: DataFrame, k: int = 10,
    places: int | None = 6,
) -> DataFrame:
    """(uid, rank, mid, score): each active user's k best catalogue movies with score > 0.

    Already-rated movies stay eligible. Scoring is the blocked product of
    user and movie vectors, which keeps about k candidates per user and block.
    Scores that agree in ``places`` decimals (None: in all) are ties.
    """
    users = usable(user_factors, "uid").join(ratings.select("uid").distinct(), "uid", "left_semi")
    movies = usable(movie_factors, "mid").join(unique_catalog(catalog).select("mid"), "mid", "left_semi")
    cands = blocks.top_k_products(
        users.withColumnRenamed("uid", "id"), movies.withColumnRenamed("mid", "id"), k, positive_only=True, places=places
    ).filter(F.col("score") > 0)
    return rank_top(cands, "uid", "mid", "score", k, places).select("uid", "rank", "mid", "score")


def publish_lists(ranked: DataFrame, key: str, item: str, score: str) -> DataFrame:
    """(key, recs): ranked rows as one array of (rid, r) per key, in rank order."""
    return ranked.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", item, score))),
            lambda e: F.struct(e[item].alias("rid"), e[score].alias("r")),
        ).alias("recs")
    )


def similarity_vectors(movie_factors: DataFrame) -> DataFrame:
    """(id, features) of vectors a cosine is defined for: usable and not all zero."""
    return movie_factors.filter(is_usable_nonzero(F.col("features"))).select(
        F.col("mid").alias("id"), "features"
    )


def item_similarity(movie_factors: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(mid, rank, rid, r): all ordered pairs of different movies with cosine > threshold."""
    pairs = blocks.similar_pairs(similarity_vectors(movie_factors), threshold)
    return rank_top(pairs, "mid", "rid", "r", None).select("mid", "rank", "rid", "r")


def key_shape(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Sign bits in a key and number of keys for ``n`` vectors; see ``approximate_item_similarity``."""
    size = math.ceil(math.log2(max(n, 1)))
    bits = max(1, size - 11, min(3, size - 9))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def approximate_item_similarity(
    movie_factors: DataFrame, threshold: float = 0.6, seed: int = 7, recall: float = 0.92,
    block_rows: int = blocks.BUCKET_ROWS,
) -> DataFrame:
    """(mid, rid, r): pairs above the cosine threshold found by banded random-hyperplane LSH.

    Each vector gets keys of sign bits against random hyperplanes (fixed by
    ``seed``), one for each band, and pairs with an equal key are scored. Two
    vectors at angle t share a key with probability (1 - t / pi) ** bits. The
    number of bits follows the number of movies, so that a bucket of a large catalogue
    holds 1,000 to 2,000: multiplying them costs about as much as sending them there,
    and smaller buckets would need more bands, each with a copy of every vector. The
    number of bands is such that ``recall`` of the pairs at the threshold are found,
    more of the closer ones. Work grows with about the 1.5th power of the catalogue.
    Every reported r is the exact cosine.
    """
    bits, bands = key_shape(movie_factors.count(), threshold, recall)
    vecs = similarity_vectors(movie_factors)
    keyed = blocks.band_keys(vecs, bits, bands, seed)
    return blocks.bucket_similar_pairs(keyed, threshold, block_rows)
