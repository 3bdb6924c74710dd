"""Catalogue clean-up, genre labels and per-genre top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import trim_ws
from cinerank.operators.stats import average_ratings

# The twenty fixed genre labels, in this order. A movie belongs to a label when
# its genres text contains the label as a case-insensitive substring.
GENRE_LABELS = [
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
    "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
    "Romance", "Science", "Tv", "Thriller", "War", "Western",
]


def unique_catalog(catalog: DataFrame) -> DataFrame:
    """One row per mid; catalogue rows sharing a mid are copies."""
    return catalog.dropDuplicates(["mid"])


def genre_labels_of(genres_text, labels: list[str] = GENRE_LABELS):
    """Array of the labels a genres text (or preference) contains, in label order."""
    lowered = F.lower(genres_text)
    return F.filter(
        F.array(*[F.lit(label) for label in labels]),
        lambda label: F.coalesce(lowered.contains(F.lower(label)), F.lit(False)),
    )


def genre_membership(catalog: DataFrame, labels: list[str] = GENRE_LABELS) -> DataFrame:
    """(genre, mid) for every label a movie's genres text contains.

    The twenty labels are a literal array evaluated per row, so this is a
    narrow transformation with no join.
    """
    return unique_catalog(catalog).select(
        F.explode(genre_labels_of(F.col("genres"), labels)).alias("genre"), "mid"
    )


def rated_movies(catalog: DataFrame, ratings: DataFrame, averages: DataFrame | None = None) -> DataFrame:
    """Catalogue movies with their average score; unrated movies drop out."""
    movies = unique_catalog(catalog).select(
        "mid", trim_ws("name").alias("name"), trim_ws("genres").alias("genres")
    )
    return movies.join(averages if averages is not None else average_ratings(ratings), "mid", "inner")


def genre_top_movies(
    catalog: DataFrame, ratings: DataFrame, k: int = 10, labels: list[str] = GENRE_LABELS,
    averages: DataFrame | None = None,
) -> DataFrame:
    """The k best-averaged rated movies per label: (genre, rank, mid, avg).

    Ranked with row_number over a window per label; Spark runs a partial
    top-k on each partition before the shuffle, so only k rows per label and
    partition move.
    """
    rated = rated_movies(catalog, ratings, averages)
    members = rated.select(
        F.explode(genre_labels_of(F.col("genres"), labels)).alias("genre"), "mid", "avg"
    )
    order = Window.partitionBy("genre").orderBy(F.desc(F.round("avg", 6)), F.asc("mid"))
    return (
        members.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("genre", "rank", "mid", "avg")
    )


def user_genre_affinity(
    catalog: DataFrame, ratings: DataFrame, k: int = 3, labels: list[str] = GENRE_LABELS
) -> DataFrame:
    """(uid, rank, genre, ratings, avg): each user's k most-rated genre labels.

    Labels come from the rated catalogue movies (substring rule, as for the
    genre lists); a rating of a movie with several labels counts for each.
    Ties go to the higher average score, then the label name. Counts are
    combined per (user, label) before the shuffle, and the per-user top-k is
    cut on each partition first, so a very active user stays cheap.
    """
    members = genre_membership(catalog, labels)
    scored = ratings.filter(F.col("score").isNotNull()).select("uid", "mid", "score")
    per_label = scored.join(members, "mid").groupBy("uid", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg")
    )
    order = Window.partitionBy("uid").orderBy(F.desc("ratings"), F.desc(F.round("avg", 6)), F.asc("genre"))
    return (
        per_label.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("uid", "rank", "genre", "ratings", "avg")
    )
