"""Catalogue lookups, tag text and the global movie lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import trim_ws
from cinerank.operators import requests as rq
from cinerank.operators.genres import unique_catalog
from cinerank.operators.stats import average_ratings, monthly_rating_counts, rating_counts


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """(mid, tags): a movie's distinct trimmed tags, sorted by code point, joined by '|'."""
    cleaned = tags.select("mid", trim_ws("tag").alias("tag")).filter(
        F.col("tag").isNotNull() & (F.col("tag") != "")
    )
    return (
        cleaned.distinct()
        .groupBy("mid")
        .agg(F.array_join(F.array_sort(F.collect_list("tag")), "|").alias("tags"))
    )


def movies_with_tags(catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """Every catalogue movie with its tag text, null when untagged."""
    movies = unique_catalog(catalog).select("mid", trim_ws("name").alias("name"))
    return movies.join(tags_per_movie(tags), "mid", "left")


def movie_details(requests: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Answer info requests with trimmed catalogue fields and the average, 0.0 when unrated.

    Ratings are first cut to the requested movies with a semi-join, so the
    average is computed only where it is asked for.
    """
    reqs = rq.route_requests(requests, rq.INFO).filter(F.col("mid").isNotNull())
    asked = reqs.select("mid").distinct()
    movies = unique_catalog(catalog).join(asked, "mid", "left_semi").select(
        "mid",
        trim_ws("name").alias("name"),
        trim_ws("genres").alias("genres"),
        trim_ws("issue").alias("issue"),
    )
    avgs = average_ratings(ratings.join(asked, "mid", "left_semi"))
    return (
        reqs.select("request_id", "mid")
        .join(movies, "mid", "inner")
        .join(avgs, "mid", "left")
        .select(
            "request_id", "mid", "name", "genres", "issue",
            F.coalesce(F.col("avg"), F.lit(0.0)).alias("score"),
        )
    )


def movie_tag_lookup(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Every stored tag event of each requested movie, repeats and nulls kept."""
    reqs = rq.route_requests(requests, rq.TAGS).filter(F.col("mid").isNotNull())
    return reqs.select("request_id", "mid").join(tags, "mid", "inner").select(
        "request_id", "uid", "tag", "timestamp"
    )


def most_rated_movies(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    reqs = rq.route_requests(requests, rq.MOST_RATED)
    ranked = rq.first_n_of_global_list(
        reqs, rating_counts(ratings), [F.desc("count"), F.asc("mid")]
    )
    return ranked.select("request_id", "rank", "mid", "count")


def hot_movies(requests: DataFrame, ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Newest month first, then count: a movie may recur for an earlier month."""
    reqs = rq.route_requests(requests, rq.HOT)
    ranked = rq.first_n_of_global_list(
        reqs,
        monthly_rating_counts(ratings, tz),
        [F.desc("year_month"), F.desc("count"), F.asc("mid")],
    )
    return ranked.select("request_id", "rank", "mid", "year_month", "count")


_RELEASE_TEXT = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"


def release_date(issue_trimmed):
    """'August 26, 1997' (month name in any case) as a date; any other form is null."""
    return F.when(
        issue_trimmed.rlike(_RELEASE_TEXT), F.try_to_date(issue_trimmed, "MMMM d, yyyy")
    )


def newest_movies(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    reqs = rq.route_requests(requests, rq.NEW)
    movies = unique_catalog(catalog).select("mid", trim_ws("issue").alias("issue"))
    movies = movies.withColumn("release_date", release_date(F.col("issue")))
    ranked = rq.first_n_of_global_list(
        reqs, movies, [F.desc_nulls_last("release_date"), F.asc("mid")]
    )
    return ranked.select("request_id", "rank", "mid", "issue", "release_date")
