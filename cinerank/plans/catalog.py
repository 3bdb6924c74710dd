"""Catalogue jobs: tag text, movie lookups and the global movie lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import catalog
from cinerank.sources.tables import Tables


def tags_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's distinct tags as one sorted, pipe-joined text."""
    return catalog.tags_per_movie(Tables(spark, root).tags)


def movies_with_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue movie with its tag text, null when untagged."""
    t = Tables(spark, root)
    return catalog.movies_with_tags(t.catalog, t.tags)


def movie_details(spark: SparkSession, root: str) -> DataFrame:
    """Movie-info requests answered with catalogue fields and the average score."""
    t = Tables(spark, root)
    return catalog.movie_details(t.requests, t.catalog, t.ratings)


def movie_tag_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Movie-tags requests answered with every tag event of the movie."""
    t = Tables(spark, root)
    return catalog.movie_tag_lookup(t.requests, t.tags)


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Most-rated requests answered with the global top movies by rating rows."""
    t = Tables(spark, root)
    return catalog.most_rated_movies(t.requests, t.ratings)


def hot_movies(spark: SparkSession, root: str) -> DataFrame:
    """Hot-list requests answered with the newest months' most-rated movies."""
    t = Tables(spark, root)
    return catalog.hot_movies(t.requests, t.ratings)


def newest_movies(spark: SparkSession, root: str) -> DataFrame:
    """New-movie requests answered by parsed release date, newest first."""
    t = Tables(spark, root)
    return catalog.newest_movies(t.requests, t.catalog)


# SQL (DuckDB dialect) stating what the catalogue jobs return, over the tables as views; the tests compare each job with it.
_WS = "' \t\r\n'"
_CATALOG = "(SELECT DISTINCT ON (mid) * FROM movie_catalog ORDER BY mid)"


def _requests(route: str) -> str:
    return f"(SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '{route}' ORDER BY request_id)"


TAGS_PER_MOVIE_SQL = f"""
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (
  SELECT DISTINCT mid, trim(tag, {_WS}) AS tag FROM movie_tags
  WHERE tag IS NOT NULL AND trim(tag, {_WS}) <> ''
) GROUP BY mid
"""

MOVIES_WITH_TAGS_SQL = f"""
SELECT c.mid, trim(c.name, {_WS}) AS name, t.tags
FROM {_CATALOG} c LEFT JOIN ({TAGS_PER_MOVIE_SQL}) t USING (mid)
"""

MOVIE_DETAILS_SQL = f"""
SELECT r.request_id, c.mid, trim(c.name, {_WS}) AS name, trim(c.genres, {_WS}) AS genres,
       trim(c.issue, {_WS}) AS issue, coalesce(a.avg, 0.0) AS score
FROM {_requests('/rest/movies/info/{mid}')} r JOIN {_CATALOG} c ON c.mid = r.mid
LEFT JOIN (SELECT mid, avg(score) AS avg FROM movie_ratings WHERE score IS NOT NULL GROUP BY mid) a
  ON a.mid = c.mid
"""

MOVIE_TAG_LOOKUP_SQL = f"""
SELECT r.request_id, t.uid, t.tag, t."timestamp"
FROM {_requests('/rest/movies/tags/{mid}')} r JOIN movie_tags t ON t.mid = r.mid
"""

MOST_RATED_MOVIES_SQL = f"""
WITH c AS (SELECT mid, count(*) AS count FROM movie_ratings GROUP BY mid),
     ranked AS (SELECT mid, count, row_number() OVER (ORDER BY count DESC, mid) AS rank FROM c)
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k.mid, k.count
FROM {_requests('/rest/movies/rate')} r JOIN ranked k ON k.rank <= r.num
"""

HOT_MOVIES_SQL = f"""
WITH m AS (
  SELECT mid, CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                   + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS year_month
  FROM movie_ratings WHERE "timestamp" IS NOT NULL),
  c AS (SELECT mid, year_month, count(*) AS count FROM m GROUP BY mid, year_month),
  ranked AS (SELECT *, row_number() OVER (ORDER BY year_month DESC, count DESC, mid) AS rank FROM c)
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k.mid, k.year_month, k.count
FROM {_requests('/rest/movies/host')} r JOIN ranked k ON k.rank <= r.num
"""

NEWEST_MOVIES_SQL = f"""
WITH m AS (
  SELECT mid, trim(issue, {_WS}) AS issue,
         CASE WHEN regexp_matches(trim(issue, {_WS}), '^[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}$')
              THEN CAST(try_strptime(trim(issue, {_WS}), '%B %-d, %Y') AS DATE) END AS release_date
  FROM {_CATALOG}),
  ranked AS (SELECT *, row_number() OVER (ORDER BY release_date DESC NULLS LAST, mid) AS rank FROM m)
SELECT r.request_id, CAST(k.rank AS INTEGER) AS rank, k.mid, k.issue, k.release_date
FROM {_requests('/rest/movies/new')} r JOIN ranked k ON k.rank <= r.num
"""
