"""Feed jobs: blended similar-movie lists and user feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import factors, feeds
from cinerank.operators import requests as rq
from cinerank.operators.genres import GENRE_LABELS
from cinerank.plans.models import PUBLISH_MOVIE_RECS_SQL, USER_RECOMMENDATIONS_SQL, publish_movie_recs
from cinerank.plans.realtime import REALTIME_RECOMMENDATIONS_SQL, batch_stream_lists
from cinerank.plans.search import stored_search
from cinerank.plans.statistics import STATISTICS_REFRESH_SQL, statistics_refresh
from cinerank.session import dataset_store
from cinerank.sources.store import write_version
from cinerank.sources.tables import Tables


def hybrid_similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Similar-movie requests answered by blending factor and text similarity."""
    t = Tables(spark, root)
    return feeds.hybrid_similar_movies(t.requests, t.movie_factors, stored_search(spark, root))


def offline_feed(spark: SparkSession, root: str) -> DataFrame:
    """Offline requests answered with model lists or a genre fallback, with details."""
    t = Tables(spark, root)
    return feeds.offline_feed(t.requests, t.profiles, t.ratings, t.user_factors, t.movie_factors, t.catalog)


def realtime_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream requests answered with streaming lists or a genre fallback, with details."""
    t = Tables(spark, root)
    return feeds.realtime_feed(t.requests, t.profiles, batch_stream_lists(spark, root), t.catalog, t.ratings)


def stored_list_lookup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """User, similar-movie and genre requests answered straight from published lists.

    Publishes the lists of the stored factors and ratings, then looks up the first
    ``num`` entries of each requested key. An unknown key gives no rows.
    """
    t, out_root = Tables(spark, root), out_root or dataset_store(spark, root)
    ranked = factors.user_recommendations(t.ratings, t.user_factors, t.movie_factors, t.catalog)
    path = write_version(factors.publish_lists(ranked, "uid", "mid", "score"), out_root, "user_lists", cluster_by=["uid"])
    user_lists = spark.read.parquet(path)
    movie_lists, genre_lists = publish_movie_recs(spark, root, out_root), statistics_refresh(spark, root, out_root)
    ids = t.profiles.groupBy("username").agg(F.min("uid").alias("uid"))
    asked = {
        "user": (user_lists, rq.route_requests(t.requests, rq.OFFLINE).join(ids, "username"), "uid"),
        "movie": (movie_lists, rq.route_requests(t.requests, rq.SAME), "mid"),
        "genre": (genre_lists, rq.route_requests(t.requests, rq.GENRE_SEARCH), "genres"),
    }
    found = [
        feeds.lookup_recs(lists, requests, key).select("request_id", F.lit(kind).alias("kind"), "rank", "rid", "r")
        for kind, (lists, requests, key) in asked.items()
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


# SQL (DuckDB dialect) stating what the feed jobs return, over the tables as views; the tests compare each job with it.
_USABLE = ("features IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) "
           "OR isinf(x))) = 0")
_LABELS = str(list(GENRE_LABELS))

OFFLINE_FEED_SQL = f"""
WITH q AS (SELECT q.request_id, q.num, p.uid, p.genres
           FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '/rest/movies/offline'
                 ORDER BY request_id) q JOIN user_profiles p ON p.username = q.username WHERE q.num >= 1),
cat AS (SELECT DISTINCT ON (mid) * FROM movie_catalog ORDER BY mid),
av AS (SELECT mid, avg(score) AS avg FROM movie_ratings WHERE score IS NOT NULL GROUP BY mid),
s AS (SELECT u.uid, m.mid, list_sum(list_transform(list_zip(u.features, m.features),
                 lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS score
      FROM (SELECT * FROM user_factors WHERE {_USABLE} AND uid IN (SELECT uid FROM movie_ratings)
              AND uid IN (SELECT uid FROM q)) u,
           (SELECT * FROM movie_factors WHERE {_USABLE} AND mid IN (SELECT mid FROM cat)) m),
recs AS (SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY round(score, 6) DESC, mid) AS rank
         FROM s WHERE score > 0),
warm AS (SELECT q.request_id, r.rank, r.mid, 'als' AS source FROM q JOIN recs r USING (uid)
         WHERE r.rank <= q.num AND r.rank <= 10),
rated AS (SELECT c.mid, c.genres, a.avg FROM cat c JOIN av a USING (mid)),
tops AS (SELECT genre, mid, row_number() OVER (PARTITION BY genre ORDER BY round(avg, 6) DESC, mid) AS rank
         FROM rated, (SELECT unnest({_LABELS}) AS genre) l WHERE contains(lower(rated.genres), lower(l.genre))),
cold AS (SELECT q.*, list_filter({_LABELS}, lambda g: contains(lower(q.genres[(q.uid % len(q.genres) + len(q.genres)) % len(q.genres) + 1]), lower(g)))[1] AS genre
         FROM q WHERE q.uid NOT IN (SELECT uid FROM recs) AND len(q.genres) > 0),
fall AS (SELECT c.request_id, t.rank, t.mid, 'genre' AS source FROM cold c JOIN tops t USING (genre)
         WHERE t.rank <= c.num AND t.rank <= 10),
e AS (SELECT * FROM warm UNION ALL SELECT * FROM fall)
SELECT e.request_id, CAST(e.rank AS INTEGER) AS rank, e.mid, trim(c.name, ' \t\r\n') AS name,
       coalesce(a.avg, 0.0) AS avg_score, e.source
FROM e JOIN cat c USING (mid) LEFT JOIN av a USING (mid)
"""

STORED_LIST_LOOKUP_SQL = f"""
WITH q AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE num >= 1 ORDER BY request_id),
u AS ({USER_RECOMMENDATIONS_SQL}), m AS ({PUBLISH_MOVIE_RECS_SQL}), g AS ({STATISTICS_REFRESH_SQL}),
p AS (SELECT username, min(uid) AS uid FROM user_profiles GROUP BY username),
l AS (SELECT q.request_id, q.num, 'movie' AS kind, m.recs FROM q JOIN m USING (mid)
      WHERE route = '/rest/movies/same/{{mid}}'
      UNION ALL SELECT q.request_id, q.num, 'genre', g.recs FROM q JOIN g USING (genres) WHERE route = '/rest/movies/genres'),
e AS (SELECT request_id, num, kind, unnest(recs) AS e, generate_subscripts(recs, 1) AS rank FROM l)
SELECT request_id, kind, CAST(rank AS INTEGER) AS rank, e.rid AS rid, e.r AS r FROM e WHERE rank <= num
UNION ALL
SELECT q.request_id, 'user', CAST(u.rank AS INTEGER), u.mid, u.score
FROM q JOIN p USING (username) JOIN u ON u.uid = p.uid
WHERE q.route = '/rest/movies/offline' AND u.rank <= q.num
"""

REALTIME_FEED_SQL = f"""
WITH q AS (SELECT q.request_id, q.num, p.uid, p.genres
           FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '/rest/movies/stream'
                 ORDER BY request_id) q JOIN user_profiles p ON p.username = q.username WHERE q.num >= 1),
cat AS (SELECT DISTINCT ON (mid) * FROM movie_catalog ORDER BY mid),
av AS (SELECT mid, avg(score) AS avg FROM movie_ratings WHERE score IS NOT NULL GROUP BY mid),
s AS ({REALTIME_RECOMMENDATIONS_SQL}), g AS ({STATISTICS_REFRESH_SQL}),
cold AS (SELECT q.request_id, q.num, list_filter({_LABELS}, lambda g: contains(
                  lower(q.genres[(q.uid % len(q.genres) + len(q.genres)) % len(q.genres) + 1]), lower(g)))[1] AS genres
         FROM q WHERE len(q.genres) > 0 AND q.uid NOT IN (SELECT uid FROM s WHERE len(recs) > 0)),
l AS (SELECT request_id, num, recs, 'stream' AS source FROM q JOIN s USING (uid)
      UNION ALL SELECT request_id, num, recs, 'genre' FROM cold JOIN g USING (genres)),
e AS (SELECT request_id, num, source, unnest(recs) AS e, generate_subscripts(recs, 1) AS rank FROM l)
SELECT e.request_id, CAST(e.rank AS INTEGER) AS rank, c.mid, trim(c.name, ' \t\r\n') AS name,
       coalesce(a.avg, 0.0) AS avg_score, e.source
FROM e JOIN cat c ON c.mid = e.e.rid LEFT JOIN av a ON a.mid = c.mid WHERE e.rank <= e.num
"""
