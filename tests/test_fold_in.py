"""Vectors of new users, and the lists published between two trainings, against plain NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators.fold_in import fold_in_users
from tests.sqlcheck import duck

RATINGS = "uid bigint, mid bigint, score double"
FACTORS = "mid bigint, features array<float>"

HISTORY_SQL = """
SELECT uid, mid, score FROM movie_ratings
UNION ALL
SELECT p.uid, q.mid, q.score
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '/rest/movies/rate/{mid}' ORDER BY request_id) q
JOIN user_profiles p USING (username) WHERE q.mid IS NOT NULL AND q.score IS NOT NULL
"""


def _usable(rows) -> dict:
    return {
        key: np.array(vector, float)
        for key, vector in rows
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }


def _expected(root: str) -> dict:
    """(uid, rank) to (mid, score, source), one user at a time."""
    con = duck(root)
    users = _usable(con.execute("SELECT uid, features FROM user_factors").fetchall())
    movies = _usable(con.execute("SELECT mid, features FROM movie_factors").fetchall())
    listed = sorted({m for (m,) in con.execute("SELECT mid FROM movie_catalog").fetchall()} & set(movies))
    matrix = np.array([movies[m] for m in listed])
    history = {}
    for uid, mid, score in con.execute(HISTORY_SQL).fetchall():
        own = history.setdefault(uid, [])
        if score is not None and math.isfinite(score) and mid in movies:
            own.append((movies[mid], score))
    found = {}
    for uid, own in history.items():
        vector, source = users.get(uid), "model"
        if vector is None:
            if not own:
                continue
            v, s = np.array([v for v, _ in own]), np.array([s for _, s in own])
            # Ridge regression as plain least squares with one more row for each dimension.
            extra = math.sqrt(0.01 * len(own)) * np.eye(v.shape[1])
            vector = np.linalg.lstsq(np.vstack([v, extra]), np.append(s, np.zeros(v.shape[1])), rcond=None)[0]
            source = "new"
        scores = matrix @ vector
        best = sorted((-round(x, 6), m, x) for m, x in zip(listed, scores, strict=True) if x > 0)[:10]
        found |= {(uid, rank): (mid, score, source) for rank, (_, mid, score) in enumerate(best, 1)}
    return found


def test_vector_of_one_user(spark):
    movies = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, None), (4, [float("nan"), 1.0])], FACTORS)
    rows = [(7, 1, 4.0), (7, 1, 2.0), (7, 2, 5.0), (7, 3, 5.0), (7, 4, 5.0), (7, 2, None), (7, 2, float("nan")), (7, 1, float("inf"))]
    rows += [(8, 3, 5.0), (8, 9, 1.0), (9, 1, None)]
    found = fold_in_users(spark.createDataFrame(rows, RATINGS), movies, reg=0.5).collect()
    # Three ratings count: (2 + 1.5) x = 6 and (4 + 1.5) y = 10.
    assert [r.uid for r in found] == [7]
    assert found[0].features == pytest.approx([6 / 3.5, 10 / 5.5])


def test_a_user_with_very_many_ratings_equals_the_same_ratings_once(spark):
    movies = spark.range(3000).select(F.col("id").alias("mid"), F.array(F.sin("id"), F.cos("id")).cast("array<float>").alias("features"))
    once = movies.select(F.lit(1).cast("bigint").alias("uid"), "mid", (F.col("mid") % 5 + 1).cast("double").alias("score"))
    often = once.crossJoin(spark.range(40)).select(F.lit(2).cast("bigint").alias("uid"), "mid", "score")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        found = {r.uid: r.features for r in fold_in_users(once.unionByName(often), movies).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[1] == pytest.approx(found[2])
