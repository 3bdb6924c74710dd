"""Model jobs: ALS training and tuning, predictions, user lists and item similarity."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import dot
from cinerank.operators import als, factors
from cinerank.operators.realtime import LIKED_ABOVE, neighbours_of, recent_ratings
from cinerank.session import dataset_store, materialize
from cinerank.plans.stream_jobs import PARSE_RATING_EVENTS_SQL
from cinerank.sources.store import write_version
from cinerank.sources.tables import Tables
from cinerank.streaming.log import parse_rating_events


def train_als(
    spark: SparkSession, root: str, out_root: str | None = None, seed: int = 42, ratings: DataFrame | None = None,
) -> DataFrame:
    """ALS (rank 70, 5 iterations, regularization 0.01) on all ratings, published as
    (kind, id, features) rows with the original 64-bit ids; the model is saved.

    ``ratings`` stands for the stored rating table where given.
    """
    model, users, movies, rows = als.train(Tables(spark, root).ratings if ratings is None else ratings, seed=seed)
    out_root = out_root or dataset_store(spark, root)
    model.write().save(f"{out_root}/als_model/v={time.time_ns():020d}")
    uf, mf = als.factor_tables(model, users, movies)
    published = uf.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "features").unionByName(
        mf.select(F.lit("movie").alias("kind"), F.col("mid").alias("id"), "features")
    )
    path = write_version(published, out_root, "factors")
    rows.unpersist()
    return spark.read.parquet(path)


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Predicted score of every rated pair from the stored factors."""
    t = Tables(spark, root)
    return factors.predict_ratings(t.ratings, t.user_factors, t.movie_factors)


def rating_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the stored factors on the rating rows."""
    t = Tables(spark, root)
    return factors.rating_rmse(t.ratings, t.user_factors, t.movie_factors)


def user_recommendations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Top ten catalogue movies per active user from the stored factors.

    The lists are also published as ``user_lists``, one row for each user.
    """
    t = Tables(spark, root)
    ranked = materialize(factors.user_recommendations(t.ratings, t.user_factors, t.movie_factors, t.catalog))
    lists = factors.publish_lists(ranked, "uid", "mid", "score")
    write_version(lists, out_root or dataset_store(spark, root), "user_lists", cluster_by=["uid"], sort_by=["uid"])
    return ranked


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """All ordered movie pairs with factor cosine above 0.6."""
    return factors.item_similarity(Tables(spark, root).movie_factors)


def publish_movie_recs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each movie's full similar-movie list as one stored row, in rank order."""
    lists = factors.publish_lists(item_similarity(spark, root), "mid", "rid", "r")
    out_root = out_root or dataset_store(spark, root)
    path = write_version(lists, out_root, "movie_recs", cluster_by=["mid"], sort_by=["mid"])
    return spark.read.parquet(path)


# The tuning grid: ranks crossed with regularization values.
TUNE_RANKS = [30, 40, 50, 60, 70]
TUNE_REGS = [1.0, 0.1, 0.001]
# Fits that run side by side, so that one uses the cores that another leaves idle.
TUNE_FITS = 3


def tune_als(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Training error of every grid setting, with the best one marked.

    The ratings are indexed and dealt into blocks once; each of the 15 fits is itself
    a distributed job over these blocks, on the scores as stored, and its last step
    also gives the error. The strongest regularization pulls predictions towards 0.
    """
    _, _, rows = als.prepare(Tables(spark, root).ratings)
    links = als.link(rows)

    def error(setting: tuple[int, float]) -> tuple[int, float, float]:
        found = als.factorize(links, setting[0], reg=setting[1], seed=seed)
        rmse = als.training_rmse(found[0])
        for part in found:
            part.unpersist()
        return *setting, rmse

    with ThreadPoolExecutor(TUNE_FITS) as pool:
        results = list(pool.map(error, [(rank, reg) for rank in TUNE_RANKS for reg in TUNE_REGS]))
    links.unpersist()
    rows.unpersist()
    best = min(results, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame(
        [(rank, reg, rmse, (rank, reg) == best[:2]) for rank, reg, rmse in results],
        "rank int, reg double, rmse double, is_best boolean",
    )


def offline_recommender(spark: SparkSession, root: str, out_root: str | None = None, seed: int = 42) -> DataFrame:
    """The offline job: one ALS fit, then per-user top-ten lists and per-movie
    similar-movie lists, each stored as a new version."""
    t = Tables(spark, root)
    return store_recommendations(t.ratings, t.catalog, out_root or dataset_store(spark, root), seed)


def store_recommendations(ratings: DataFrame, catalog: DataFrame, out_root: str, seed: int = 42) -> DataFrame:
    """Fit ALS on ``ratings``, store factors, user lists and similar-movie lists, and return the user lists."""
    spark = ratings.sparkSession
    model, users, movies, rows = als.train(ratings, seed=seed)
    uf, mf = als.factor_tables(model, users, movies)
    uf_path = write_version(uf, out_root, "user_factors")
    mf_path = write_version(mf, out_root, "movie_factors")
    rows.unpersist()
    uf, mf = spark.read.parquet(uf_path), spark.read.parquet(mf_path)
    recs = factors.user_recommendations(ratings, uf, mf, catalog, places=None)
    user_lists = factors.publish_lists(recs, "uid", "mid", "score")
    path = write_version(user_lists, out_root, "user_recs", cluster_by=["uid"], sort_by=["uid"])
    movie_lists = factors.publish_lists(factors.item_similarity(mf), "mid", "rid", "r")
    write_version(movie_lists, out_root, "movie_recs", cluster_by=["mid"], sort_by=["mid"])
    return spark.read.parquet(path)


def recommendation_hits(spark: SparkSession, root: str) -> DataFrame:
    """How often users went on to rate, and to like, the movie at each position of their list."""
    live = parse_rating_events(Tables(spark, root).rating_log)
    seen = live.groupBy("uid", "mid").agg(F.max((F.col("score") > 3).cast("int")).alias("liked"))
    both = user_recommendations(spark, root).join(seen, ["uid", "mid"], "left")
    return both.groupBy("rank").agg(
        F.count(F.lit(1)).alias("lists"), F.count("liked").alias("rated"), F.count(F.when(F.col("liked") == 1, 1)).alias("liked")
    )


def explain_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each entry of the user lists with the liked movie that resembles it most; null where none is similar.

    Only neighbours of recommended movies are computed. Entries meet the user's liked movies
    first, which are far fewer than all neighbours of an entry in a large catalogue.
    """
    t = Tables(spark, root)
    entries = user_recommendations(spark, root).select("uid", "rank", "mid")
    liked = t.ratings.filter(F.col("score") > LIKED_ABOVE).select("uid", F.col("mid").alias("rid")).distinct()
    near = neighbours_of(entries.select("mid"), t.movie_factors)
    best = F.max(F.struct(F.round("r", 6).alias("near"), (-F.col("rid")).alias("first"), "rid", "r")).alias("best")
    reasons = entries.join(liked, "uid").join(near, ["mid", "rid"]).groupBy("uid", "mid").agg(best)
    return entries.join(reasons, ["uid", "mid"], "left").select("uid", "rank", "mid", F.col("best.rid").alias("reason"), "best.r")


def holdout_evaluation(spark: SparkSession, root: str, out_root: str | None = None, seed: int = 42) -> DataFrame:
    """Predictions for each user's newest rating by a model that never saw the pair.

    Every rating of a held-out (uid, mid) is kept from training. A prediction is
    null when the user or the movie has no other rating. The root mean squared
    error and that of always predicting the mean are stored as ``holdout_report``.
    """
    ratings = Tables(spark, root).ratings
    held = materialize(recent_ratings(ratings, 1).select("uid", "mid", "score"))
    model, users, movies, rows = als.train(ratings.join(held, ["uid", "mid"], "left_anti"), seed=seed)
    uf, mf = als.factor_tables(model, users, movies)
    pairs = held.join(uf.withColumnRenamed("features", "u"), "uid", "left").join(mf.withColumnRenamed("features", "m"), "mid", "left")
    predicted = materialize(pairs.select("uid", "mid", "score", dot(F.col("u"), F.col("m")).alias("prediction")))
    mean = rows.agg(F.avg("score")).first()[0]
    rows.unpersist()
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("score") - guess, F.lit(2))))
    report = predicted.filter("prediction is not null").agg(
        F.count(F.lit(1)).alias("n"), error(F.col("prediction")).alias("rmse"), error(F.lit(mean)).alias("mean_rmse")
    )
    write_version(report, out_root or dataset_store(spark, root), "holdout_report")
    return predicted


# SQL (DuckDB dialect) stating what the factor jobs return, over the tables as views; the tests compare each job with it.
_USABLE = ("features IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) "
           "OR isinf(x))) = 0")
_NONZERO = f"{_USABLE} AND len(list_filter(features, lambda x: x <> 0)) > 0"
_DOT = "list_sum(list_transform(list_zip(u.features, m.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))"

PREDICT_RATINGS_SQL = f"""
SELECT p.uid, p.mid, {_DOT} AS prediction
FROM (SELECT DISTINCT uid, mid FROM movie_ratings) p
JOIN (SELECT * FROM user_factors WHERE {_USABLE}) u ON u.uid = p.uid
JOIN (SELECT * FROM movie_factors WHERE {_USABLE}) m ON m.mid = p.mid
"""

RATING_RMSE_SQL = f"""
SELECT sqrt(avg((r.score - {_DOT}) * (r.score - {_DOT}))) AS rmse, count(*) AS n
FROM (SELECT * FROM movie_ratings WHERE score IS NOT NULL) r
JOIN (SELECT * FROM user_factors WHERE {_USABLE}) u ON u.uid = r.uid
JOIN (SELECT * FROM movie_factors WHERE {_USABLE}) m ON m.mid = r.mid
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH s AS (
  SELECT u.uid, m.mid, {_DOT} AS score
  FROM (SELECT * FROM user_factors WHERE {_USABLE} AND uid IN (SELECT uid FROM movie_ratings)) u,
       (SELECT * FROM movie_factors WHERE {_USABLE} AND mid IN (SELECT mid FROM movie_catalog)) m),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 6) DESC, mid) AS rank
      FROM s WHERE score > 0)
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score FROM r WHERE rank <= 10
"""

ITEM_SIMILARITY_SQL = f"""
WITH v AS (SELECT mid, features FROM movie_factors WHERE {_NONZERO}),
p AS (SELECT u.mid, m.mid AS rid,
             {_DOT} / (sqrt(list_sum(list_transform(u.features, lambda x: CAST(x AS DOUBLE) * x)))
                       * sqrt(list_sum(list_transform(m.features, lambda x: CAST(x AS DOUBLE) * x)))) AS r
      FROM v u, v m WHERE u.mid <> m.mid)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY round(r, 6) DESC, rid) AS INTEGER) AS rank,
       rid, r
FROM p WHERE r > 0.6
"""


def approximate_item_similarity(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Similar-movie pairs above cosine 0.6 found by banded LSH, each with its exact cosine."""
    return factors.approximate_item_similarity(Tables(spark, root).movie_factors, seed=seed)

PUBLISH_MOVIE_RECS_SQL = f"""
SELECT mid, list({{'rid': rid, 'r': r}} ORDER BY rank) AS recs FROM ({ITEM_SIMILARITY_SQL}) GROUP BY mid
"""

RECOMMENDATION_HITS_SQL = f"""
WITH u AS ({USER_RECOMMENDATIONS_SQL}), e AS ({PARSE_RATING_EVENTS_SQL}),
s AS (SELECT uid, mid, max(score) > 3 AS liked FROM e GROUP BY uid, mid)
SELECT u.rank, count(*) AS lists, count(s.liked) AS rated, count(*) FILTER (WHERE s.liked) AS liked
FROM u LEFT JOIN s ON s.uid = u.uid AND s.mid = u.mid GROUP BY u.rank
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH e AS ({USER_RECOMMENDATIONS_SQL}), n AS ({ITEM_SIMILARITY_SQL}),
l AS (SELECT DISTINCT uid, mid FROM movie_ratings WHERE score > 3),
b AS (SELECT e.uid, e.mid, l.mid AS reason, n.r,
             row_number() OVER (PARTITION BY e.uid, e.mid ORDER BY round(n.r, 6) DESC, l.mid) AS k
      FROM e JOIN l ON l.uid = e.uid JOIN n ON n.mid = e.mid AND n.rid = l.mid)
SELECT e.uid, e.rank, e.mid, b.reason, b.r FROM e LEFT JOIN b ON b.uid = e.uid AND b.mid = e.mid AND b.k = 1
"""
