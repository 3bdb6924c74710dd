"""Request tables: one row per request to answer, taken from the server's request log.

Every serving operator answers a whole table of requests in one job instead of
one request at a time, so lookups become joins and the work is distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.numbering import number_rows

# Route templates of the request log.
OFFLINE = "/rest/movies/offline"
STREAM = "/rest/movies/stream"
HOT = "/rest/movies/host"
MOST_RATED = "/rest/movies/rate"
NEW = "/rest/movies/new"
NAME_SEARCH = "/rest/movies/query"
GENRE_SEARCH = "/rest/movies/genres"
INFO = "/rest/movies/info/{mid}"
SAME = "/rest/movies/same/{mid}"
ADD_TAG = "/rest/movies/addtag/{mid}"
TAGS = "/rest/movies/tags/{mid}"
RATE = "/rest/movies/rate/{mid}"
REGISTER = "/rest/users/register"
USER_GENRES = "/rest/users/genres"
MY_RATINGS = "/rest/movies/myrate"
MY_STATS = "/rest/movies/stat"
MY_TAGS = "/rest/movies/mytag/{mid}"

# Ranks joined at once: a request meets a list in blocks of this many ranks.
RANK_BLOCK = 1024

# Up to this many rows of a global list are selected without sorting the rest.
FEW_ROWS = 10_000


def route_requests(requests: DataFrame, route: str) -> DataFrame:
    """Requests of one route; rows repeated under one request_id count once."""
    return requests.filter(F.col("route") == route).dropDuplicates(["request_id"])


def with_profile(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach uid and profile fields to requests whose username matches exactly."""
    users = profiles.select(
        "username", "uid", F.col("first").alias("p_first"), F.col("genres").alias("p_genres")
    )
    return requests.join(users, "username", "inner")


def with_num(requests: DataFrame) -> DataFrame:
    """Requests that ask for at least one row."""
    return requests.filter(F.col("num") >= 1)


def first_n_of_global_list(
    requests: DataFrame, candidates: DataFrame, order: list[Column]
) -> DataFrame:
    """Answer requests (request_id, num) with the first ``num`` rows of one global order.

    Where no request asks for more than ``FEW_ROWS``, every task selects that many of
    its own rows and only these are ranked. Otherwise the whole list is ranked in
    parallel. A request is then joined to the blocks of ranks it asks for, so that
    neither a long list nor a request for all of it lands in one task. ``order``
    must break every tie so the ranks are deterministic.
    """
    most = requests.agg(F.max("num")).first()[0] or 0
    if most <= FEW_ROWS:
        first = candidates.orderBy(*order).limit(max(most, 0))
        ranked = first.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("bigint") - 1)
    else:
        ranked = number_rows(candidates, order, "place")
    ranked = ranked.withColumn("block", F.floor(F.col("place") / RANK_BLOCK))
    length = ranked.agg(F.count(F.lit(1)).alias("length"))
    wanted = requests.select("request_id", "num").filter(F.col("num") >= 1).join(F.broadcast(length))
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.least("num", F.greatest("length", F.lit(1))) - 1) / RANK_BLOCK))
    asked = wanted.select("request_id", "num", F.explode(blocks).alias("block"))
    return asked.join(ranked, "block").filter(F.col("place") < F.col("num")).select(
        "request_id", (F.col("place") + 1).cast("int").alias("rank"), *candidates.columns
    )
