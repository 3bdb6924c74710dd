"""Popularity statistics over the rating history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import year_month


def rating_months(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """(mid, score, year_month) per rating with a timestamp; month read in ``tz``."""
    return ratings.filter(F.col("timestamp").isNotNull()).select(
        "mid", "score", year_month(F.col("timestamp"), tz).alias("year_month")
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie. Partial counts are combined before the shuffle,
    so a movie with a large share of all ratings does not skew the job."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    return (
        rating_months(ratings, tz)
        .groupBy("mid", "year_month")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("mid", "year_month", "count")
    )


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie over non-null scores."""
    return (
        ratings.filter(F.col("score").isNotNull())
        .groupBy("mid")
        .agg(F.avg("score").alias("avg"))
    )


def active_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("uid").distinct()


def movie_month_partials(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """(mid, year_month, n, n_scored, score_sum): one pass over the ratings.

    Rating counts, monthly counts and averages all derive from this table,
    which has one row per movie and month, so the history is scanned and
    shuffled once instead of once per statistic. year_month is null for rows
    without a timestamp.
    """
    month = F.when(F.col("timestamp").isNotNull(), year_month(F.col("timestamp"), tz))
    return ratings.groupBy("mid", month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score").alias("n_scored"),
        F.sum("score").alias("score_sum"),
    )


def merged_partials(*parts: DataFrame) -> DataFrame:
    """The partial sums of several sets of ratings as those of all of them together."""
    sums = [F.sum(name).alias(name) for name in ("n", "n_scored", "score_sum")]
    return reduce(DataFrame.unionByName, parts).groupBy("mid", "year_month").agg(*sums)


def counts_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("mid").agg(F.sum("n").alias("count"))


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    return partials.filter(F.col("year_month").isNotNull()).select(
        "mid", "year_month", F.col("n").alias("count")
    )


def averages_from_partials(partials: DataFrame) -> DataFrame:
    per_movie = partials.groupBy("mid").agg(
        F.sum("n_scored").alias("n_scored"), F.sum("score_sum").alias("score_sum")
    )
    return per_movie.filter(F.col("n_scored") > 0).select(
        "mid", (F.col("score_sum") / F.col("n_scored")).alias("avg")
    )
