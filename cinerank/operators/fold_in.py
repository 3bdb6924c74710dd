"""Vectors for users whom a trained model lacks, fitted to its movie vectors.

With the movie vectors fixed, the best vector of one user is the solution of a
small ridge regression over the ratings of that user alone. So a new user gets
lists between two trainings without a new fit of everyone else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.als import REG
from cinerank.operators.factors import usable


def _solver(reg: float) -> Callable:
    # The annotations name real types, since Spark reads them to choose the streaming form.
    def solve(batches):
        uid, n, gram, pull = None, 0, 0.0, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = vectors.reshape(batch.num_rows, -1)
            times = batch.column("times").to_numpy()
            uid, n = batch.column("uid")[0].as_py(), n + int(times.sum())
            gram = gram + (vectors * times[:, None]).T @ vectors
            pull = pull + vectors.T @ batch.column("total").to_numpy()
        if n:
            own = np.linalg.solve(gram + reg * n * np.eye(len(pull)), pull)
            yield pa.RecordBatch.from_pydict({"uid": pa.array([uid], pa.int64()), "features": pa.array([own.tolist()], pa.list_(pa.float64()))})

    solve.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return solve


def fold_in_users(ratings: DataFrame, movie_factors: DataFrame, reg: float = REG) -> DataFrame:
    """(uid, features): for each user the vector u with the least regularized squared error.

    It minimizes the sum of (score - u.v)^2 over the user's n ratings with a finite
    score and a usable movie vector v, plus ``reg`` * n * |u|^2. Every rating row
    counts. A user without such a rating gets no row.

    Ratings of one movie by one user are added up before the shuffle, so a user sends
    at most one row for each movie, however many ratings there are. A task reads them
    batch by batch and keeps one small matrix.
    """
    finite = F.abs("score") < F.lit(float("inf"))  # false for NaN, which Spark orders above infinity
    merged = ratings.filter(finite).groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("times"), F.sum("score").alias("total")
    )
    rows = merged.join(usable(movie_factors, "mid").filter(F.size("features") > 0), "mid")
    return rows.select("uid", "times", "total", "features").groupBy("uid").applyInArrow(
        _solver(reg), "uid bigint, features array<double>"
    )
