import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.operators import blocks, factors
from cinerank.plans import models as md
from tests.sqlcheck import assert_same, duck

CASES = [
    (md.predict_ratings, md.PREDICT_RATINGS_SQL),
    (md.rating_rmse, md.RATING_RMSE_SQL),
    (md.user_recommendations, md.USER_RECOMMENDATIONS_SQL),
    (md.item_similarity, md.ITEM_SIMILARITY_SQL),
    (md.explain_recommendations, md.EXPLAIN_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def test_user_lists_are_published(spark, sf0001, workdir):
    from cinerank.sources.store import read_latest

    rows = md.user_recommendations(spark, sf0001, workdir)
    stored = read_latest(spark, workdir, "user_lists").select("uid", F.posexplode("recs").alias("pos", "e"))
    stored = stored.select("uid", (F.col("pos") + 1).alias("rank"), "e.rid", "e.r")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_similarity_golden(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None),
         (6, [float("nan"), 1.0])],
        "mid bigint, features array<float>",
    )
    rows = {(r.mid, r.rid, round(r.r, 6)) for r in factors.item_similarity(df).collect()}
    assert rows == {(1, 2, 0.707107), (2, 1, 0.707107), (2, 3, 0.707107), (3, 2, 0.707107)}


def test_rmse_golden(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 0), (1, 2, 2.0, 0)], "uid bigint, mid bigint, score double, timestamp bigint")
    uf = spark.createDataFrame([(1, [1.0])], "uid bigint, features array<float>")
    mf = spark.createDataFrame([(1, [3.0]), (2, [4.0])], "mid bigint, features array<float>")
    row = factors.rating_rmse(ratings, uf, mf).first()
    assert round(row.rmse, 6) == 1.581139 and row.n == 2


def test_block_products_keep_the_exact_lists_without_copying_blocks(spark):
    rng = np.random.default_rng(5)
    users, movies = rng.standard_normal((60, 4)), np.repeat(rng.standard_normal((40, 4)), 5, axis=0)  # each movie has four equals
    frame = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id bigint, features array<double>")
    found = blocks.top_k_products(frame(users), frame(movies), 3, block_rows=16)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    ranked = {}
    for uid, mid, score in found.collect():
        ranked.setdefault(uid, []).append((-round(score, 6), mid))
    for uid, scores in enumerate(users @ movies.T):
        expected = sorted((-round(score, 6), mid) for mid, score in enumerate(scores) if score > 0)[:3]
        assert sorted(ranked.get(uid, []))[:3] == expected


def test_reasons_are_looked_up_by_pair_not_among_all_neighbours(spark, sf0001):
    plan = md.explain_recommendations(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"Join Inner, \(\(mid#\d+L = mid#\d+L\) AND \(rid#\d+L = rid#\d+L\)\)", plan)


def test_best_candidates_keep_scores_that_may_round_either_way():
    scores = np.array([0.5, 0.5000001, 0.4999995, 0.4, 0.3])
    kept = blocks._best(np.zeros(5, np.int64), np.array([9, 3, 5, 1, 2]), scores, 1, 6)
    assert sorted(kept) == [1, 2]
    assert list(blocks._best(np.zeros(5, np.int64), np.array([9, 3, 5, 1, 2]), scores, 1, None)) == [1]


def test_train_als_law(spark, sf0001, workdir):
    out = md.train_als(spark, sf0001, out_root=workdir)
    from cinerank.sources.tables import Tables

    ratings = Tables(spark, sf0001).ratings.filter("score IS NOT NULL")
    assert out.filter("kind = 'user'").count() == ratings.select("uid").distinct().count()
    assert out.filter("kind = 'movie'").count() == ratings.select("mid").distinct().count()
    assert out.filter(F.size("features") != 70).count() == 0
    uf = out.filter("kind = 'user'").select(F.col("id").alias("uid"), "features")
    mf = out.filter("kind = 'movie'").select(F.col("id").alias("mid"), "features")
    rmse = factors.rating_rmse(ratings, uf, mf).first().rmse
    mean = ratings.agg(F.avg("score")).first()[0]
    base = ratings.agg(F.sqrt(F.avg((F.col("score") - mean) ** 2))).first()[0]
    assert rmse <= 0.8 * base


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_similarity_recall(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = md.item_similarity(spark, root).select("mid", "rid", "r").cache()
    approx = md.approximate_item_similarity(spark, root, seed=11).cache()
    assert approx.count() == approx.select("mid", "rid").distinct().count()
    joined = approx.join(exact.withColumnRenamed("r", "e"), ["mid", "rid"], "left")
    assert joined.filter(F.col("e").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("r") - F.col("e")) > 1e-9).count() == 0
    assert approx.count() >= 0.9 * exact.count()
    again = md.approximate_item_similarity(spark, root, seed=11)
    assert again.exceptAll(approx).count() == 0


def _mean_error(ratings):
    mean = ratings.agg(F.avg("score")).first()[0]
    return ratings.agg(F.sqrt(F.avg((F.col("score") - mean) ** 2))).first()[0]


def test_tune_als_grid(spark, sf0001):
    from cinerank.sources.tables import Tables

    out = md.tune_als(spark, sf0001).collect()
    assert sorted((r.rank, r.reg) for r in out) == sorted(
        (k, g) for k in md.TUNE_RANKS for g in md.TUNE_REGS)
    assert sum(r.is_best for r in out) == 1
    best = min(out, key=lambda r: (r.rmse, r.rank, r.reg))
    assert best.is_best
    ratings = Tables(spark, sf0001).ratings.filter("score IS NOT NULL")
    of_zero = ratings.agg(F.sqrt(F.avg(F.col("score") ** 2))).first()[0]
    assert all(r.rmse <= (of_zero if r.reg == 1 else _mean_error(ratings)) for r in out)


def test_offline_recommender_lists(spark, sf0001, workdir):
    from cinerank.sources.store import read_latest
    from cinerank.sources.tables import Tables

    out = md.offline_recommender(spark, sf0001, out_root=workdir)
    t = Tables(spark, sf0001)
    uf = read_latest(spark, workdir, "user_factors")
    mf = read_latest(spark, workdir, "movie_factors")
    want = factors.user_recommendations(t.ratings, uf, mf, t.catalog, places=None)
    got = out.select("uid", F.posexplode("recs").alias("pos", "e")).select(
        "uid", (F.col("pos") + 1).alias("rank"), F.col("e.rid").alias("mid"), F.col("e.r").alias("score"))
    assert got.count() > 0
    assert got.exceptAll(want.select("uid", "rank", "mid", "score")).count() == 0
    assert want.select("uid", "rank", "mid", "score").exceptAll(got).count() == 0
    ratings = t.ratings.filter("score IS NOT NULL")
    assert factors.rating_rmse(ratings, uf, mf).first().rmse <= 0.8 * _mean_error(ratings)
    sims = read_latest(spark, workdir, "movie_recs")
    assert sims.count() == factors.item_similarity(mf).select("mid").distinct().count()


def test_twice_the_movies_need_clearly_less_than_four_times_the_pairs():
    from cinerank.operators.factors import key_shape

    def pairs(n):
        bits, bands = key_shape(n, 0.6, 0.92)
        return bands * n * n / 2**bits

    assert all(pairs(2 * n) < 3.2 * pairs(n) for n in (1_000, 20_000, 1_000_000))


def test_approximate_similarity_sends_each_vector_to_few_buckets():
    """Every band holds a copy of each vector, so their number bounds what is shuffled."""
    from cinerank.operators.factors import key_shape

    assert key_shape(40_000, 0.6, 0.92)[1] < 20 and key_shape(2_400_000, 0.6, 0.92)[1] < 130


def test_buckets_split_into_parts_lose_no_pair(spark):
    """Made-up vectors, half of them copies of one, in buckets split into many parts."""
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in (rng.normal(size=4) if i % 2 else np.ones(4))]) for i in range(120)]
    df = spark.createDataFrame(vectors, "mid bigint, features array<float>")
    whole, parts = (
        {(r.mid, r.rid, round(r.r, 9)) for r in factors.approximate_item_similarity(df, block_rows=n).collect()} for n in (1000, 7))
    exact = {(r.mid, r.rid, round(r.r, 9)) for r in factors.item_similarity(df).collect()}
    assert whole == parts and whole <= exact and len(whole) >= 0.9 * len(exact)
