"""User jobs: resolution, registration, preferences and per-user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import users
from cinerank.session import dataset_store
from cinerank.sources.store import read_latest, write_version
from cinerank.sources.tables import Tables


def resolve_users(spark: SparkSession, root: str) -> DataFrame:
    """Each request's username resolved to its profile, null when unknown."""
    t = Tables(spark, root)
    return users.resolve_users(t.requests, t.profiles)


def stored_users(spark: SparkSession, store: str, profiles: DataFrame) -> DataFrame:
    """The stored user table: its newest version, or the profiles before any update."""
    latest = read_latest(spark, store, "users")
    return latest if latest is not None else profiles.select("uid", "username", "first", "genres")


def register_users(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bulk registration: new profiles are appended to the stored user table,
    and uids shared by several usernames are reported.

    The new rows are decided against the given profiles; the stored table
    gains those of them it does not hold yet, so a rerun adds nothing.
    """
    t = Tables(spark, root)
    profiles = t.profiles
    fresh = users.register_users(t.requests, profiles)
    out_root = out_root or dataset_store(spark, root)
    path = write_version(fresh, out_root, "registered")
    fresh = spark.read.parquet(path)
    current = stored_users(spark, out_root, profiles)
    added = fresh.join(current.select("username"), "username", "left_anti")
    write_version(users.apply_profile_updates(current, added.limit(0), added), out_root, "users",
                  cluster_by=["uid"], sort_by=["uid"])
    write_version(users.registration_collisions(profiles, fresh), out_root, "uid_collisions")
    return fresh


def registration_collisions(spark: SparkSession, root: str) -> DataFrame:
    """uids that several distinct usernames map to after a bulk registration."""
    t = Tables(spark, root)
    profiles = t.profiles
    return users.registration_collisions(profiles, users.register_users(t.requests, profiles))


def update_user_genres(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Latest preferred-genres request per profile, written over the stored user table."""
    t = Tables(spark, root)
    profiles = t.profiles
    updated = users.update_user_genres(t.requests, profiles)
    out_root = out_root or dataset_store(spark, root)
    path = write_version(updated, out_root, "updated")
    updated = spark.read.parquet(path)
    current = stored_users(spark, out_root, profiles)
    write_version(users.apply_profile_updates(current, updated), out_root, "users",
                  cluster_by=["uid"], sort_by=["uid"])
    return updated


def user_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """My-ratings requests answered with every catalogue movie the user rated."""
    t = Tables(spark, root)
    return users.user_rating_history(t.requests, t.profiles, t.ratings, t.catalog)


def user_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rating-chart requests answered with ten half-star bucket counts."""
    t = Tables(spark, root)
    return users.user_rating_histogram(t.requests, t.profiles, t.ratings)


def user_movie_tags(spark: SparkSession, root: str) -> DataFrame:
    """My-tags requests answered with the tags this user gave this movie."""
    t = Tables(spark, root)
    return users.user_movie_tags(t.requests, t.profiles, t.tags)


# SQL (DuckDB dialect) stating what the user jobs return, over the tables as views; the tests compare each job with it.
_WS = "' \t\r\n'"


def _requests(route: str) -> str:
    return f"(SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '{route}' ORDER BY request_id)"


RESOLVE_USERS_SQL = """
SELECT r.request_id, r.username, p.uid, p.first, p.genres
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests
      WHERE username IS NOT NULL AND route <> '/rest/users/register' ORDER BY request_id) r
LEFT JOIN user_profiles p ON p.username = r.username
"""

# Java's String.hashCode over UTF-16 code units, as a signed 32-bit value.
_JAVA_HASH = """
(SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
  SELECT coalesce(list_reduce(list_prepend(0, flatten(list_transform(str_split(username, ''),
           lambda ch: CASE WHEN unicode(ch) > 65535
                      THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                      ELSE [unicode(ch)] END))),
         lambda acc, u: (acc * 31 + u) % 4294967296), 0) AS h))
"""

REGISTER_USERS_SQL = f"""
SELECT username, CAST({_JAVA_HASH} AS BIGINT) AS uid, true AS first, CAST([] AS VARCHAR[]) AS genres
FROM (SELECT DISTINCT username FROM api_requests
      WHERE route = '/rest/users/register' AND username IS NOT NULL) n
WHERE username NOT IN (SELECT username FROM user_profiles)
"""

REGISTRATION_COLLISIONS_SQL = f"""
WITH fresh AS ({REGISTER_USERS_SQL}),
both_rows AS (SELECT uid, username, false AS is_new FROM user_profiles
              UNION ALL SELECT uid, username, true FROM fresh)
SELECT uid, list_sort(list(DISTINCT username)) AS usernames FROM both_rows
GROUP BY uid HAVING count(DISTINCT username) >= 2 AND bool_or(is_new)
"""

UPDATE_USER_GENRES_SQL = f"""
WITH r AS (SELECT p.uid, p.username, q.genres, q.requested_at, q.request_id
           FROM {_requests('/rest/users/genres')} q JOIN user_profiles p ON p.username = q.username),
latest AS (SELECT uid, username, arg_max(genres, (requested_at, request_id)) AS text,
                  count(*) AS n FROM r GROUP BY uid, username)
SELECT uid, username, false AS first,
       list_filter(list_transform(string_split(coalesce(text, ''), '|'), lambda x: trim(x, {_WS})), lambda x: x <> '')
         AS genres
FROM latest
"""

USER_RATING_HISTORY_SQL = f"""
SELECT q.request_id, r.mid, trim(c.name, {_WS}) AS name, r.score, r."timestamp"
FROM {_requests('/rest/movies/myrate')} q JOIN user_profiles p ON p.username = q.username
JOIN movie_ratings r ON r.uid = p.uid
JOIN (SELECT DISTINCT ON (mid) * FROM movie_catalog ORDER BY mid) c ON c.mid = r.mid
"""

USER_RATING_HISTOGRAM_SQL = f"""
WITH q AS (SELECT q.request_id, p.uid FROM {_requests('/rest/movies/stat')} q
           JOIN user_profiles p ON p.username = q.username),
b AS (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS score),
c AS (SELECT uid, score, count(*) AS n FROM movie_ratings GROUP BY uid, score)
SELECT q.request_id, b.score, coalesce(c.n, 0) AS count
FROM q CROSS JOIN b LEFT JOIN c ON c.uid = q.uid AND c.score = b.score
"""

USER_MOVIE_TAGS_SQL = f"""
SELECT q.request_id, t.tag, t."timestamp"
FROM {_requests('/rest/movies/mytag/{mid}')} q JOIN user_profiles p ON p.username = q.username
JOIN movie_tags t ON t.uid = p.uid AND t.mid = q.mid
"""
