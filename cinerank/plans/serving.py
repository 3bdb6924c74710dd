"""The serving job: every request of the server log answered by its route in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, feeds, search, users
from cinerank.operators import requests as rq
from cinerank.plans.loading import _new_events
from cinerank.plans.realtime import batch_stream_lists
from cinerank.plans.search import stored_search
from cinerank.sources.tables import Tables

# Every answer row: the request, its route, a position in the answer, the movie
# (when the answer is about one), a number and a text whose meaning depends
# on the route (score, count or average; source, tag, issue or genres).
ANSWER_COLUMNS = ["request_id", "route", "rank", "mid", "value", "text"]


def _shape(df: DataFrame, route: str, rank="rank", mid="mid", value=None, text=None) -> DataFrame:
    def col(c, kind):
        if c is None:
            return F.lit(None).cast(kind)
        return (F.col(c) if isinstance(c, str) else c).cast(kind)

    return df.select(
        F.col("request_id"), F.lit(route).alias("route"), col(rank, "int").alias("rank"),
        col(mid, "bigint").alias("mid"), col(value, "double").alias("value"), col(text, "string").alias("text"),
    )


def serve_request_log(spark: SparkSession, root: str) -> DataFrame:
    """One table of answers for the whole request log, route by route.

    Each route's operator runs over all of its requests at once; the answers
    are unioned into (request_id, route, rank, mid, value, text). Write
    routes (rate, add tag, register, genres) are answered with the rows they
    would store; this job stores nothing.
    """
    t = Tables(spark, root)
    req, prof, ratings, cat, tags = t.requests, t.profiles, t.ratings, t.catalog, t.tags
    index = stored_search(spark, root)
    parts = [
        _shape(feeds.offline_feed(req, prof, ratings, t.user_factors, t.movie_factors, cat), rq.OFFLINE,
               value="avg_score", text="source"),
        _shape(feeds.realtime_feed(req, prof, batch_stream_lists(spark, root), cat, ratings), rq.STREAM,
               value="avg_score", text="source"),
        _shape(catalog.hot_movies(req, ratings), rq.HOT, value="count", text="year_month"),
        _shape(catalog.most_rated_movies(req, ratings), rq.MOST_RATED, value="count"),
        _shape(catalog.newest_movies(req, cat), rq.NEW, text="issue"),
        _shape(search.fuzzy_name_search(req, index), rq.NAME_SEARCH, value="score"),
        _shape(search.fuzzy_genre_search(req, index), rq.GENRE_SEARCH, value="score"),
        _shape(catalog.movie_details(req, cat, ratings), rq.INFO, rank=F.lit(1), value="score", text="name"),
        _shape(feeds.hybrid_similar_movies(req, t.movie_factors, index), rq.SAME, value="r", text="source"),
        _shape(_new_events(req, prof, rq.ADD_TAG, "tagname"), rq.ADD_TAG, rank=F.lit(1), text="tagname"),
        _shape(catalog.movie_tag_lookup(req, tags), rq.TAGS, rank=None, mid=None, value="timestamp", text="tag"),
        _shape(_new_events(req, prof, rq.RATE, "score"), rq.RATE, rank=F.lit(1), value="score"),
        _shape(_registrations(req, prof), rq.REGISTER, rank=None, mid=None, value="uid", text="outcome"),
        _shape(users.update_user_genres(req, prof).join(
            rq.route_requests(req, rq.USER_GENRES).select("request_id", "username"), "username"),
            rq.USER_GENRES, rank=None, mid=None, value="uid", text=F.array_join("genres", "|")),
        _shape(users.user_rating_history(req, prof, ratings, cat), rq.MY_RATINGS, rank=None,
               value="score", text="name"),
        _shape(users.user_rating_histogram(req, prof, ratings), rq.MY_STATS, rank=None, mid=None,
               value="count", text="score"),
        _shape(users.user_movie_tags(req, prof, tags), rq.MY_TAGS, rank=None, mid=None,
               value="timestamp", text="tag"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _registrations(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each register request with its outcome: the first request of a new name registers it."""
    reqs = rq.route_requests(requests, rq.REGISTER).filter(F.col("username").isNotNull())
    fresh = users.register_users(requests, profiles)
    first = reqs.groupBy("username").agg(F.min_by("request_id", F.struct("requested_at", "request_id")).alias("first"))
    return (
        reqs.join(fresh.select("username", "uid"), "username", "left").join(first, "username")
        .select(
            "request_id",
            F.when(F.col("uid").isNull(), F.lit("exists"))
            .when(F.col("request_id") == F.col("first"), F.lit("registered"))
            .otherwise(F.lit("repeat")).alias("outcome"),
            "uid",
        )
    )
