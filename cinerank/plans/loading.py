"""Loader and table jobs: raw files to base tables, stored-table I/O, appends."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import epoch_seconds
from cinerank.operators import requests as rq
from cinerank.operators.search import build_search_index, field_stats, term_stats
from cinerank.session import dataset_store, materialize
from cinerank.sources import raw_files as rf
from cinerank.sources.store import read_all_versions, write_version
from cinerank.sources.tables import SCHEMAS, Tables, read_table
from cinerank.streaming.log import rating_log_lines


def _load(spark, root, out_root, prefix, parser, columns, name, cluster_by, job) -> DataFrame:
    parsed = materialize(parser(rf.lines_of(Tables(spark, root).source_lines, prefix)))
    out_root = out_root or dataset_store(spark, root)
    write_version(rf.rejected(parsed), out_root, f"{name}_rejects")
    path = write_version(rf.accepted(parsed, columns), out_root, name,
                         cluster_by=cluster_by, sort_by=cluster_by)
    return spark.read.parquet(path)


def load_movie_file(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Raw caret-separated movie files parsed into trimmed catalogue rows; bad lines quarantined."""
    return _load(spark, root, out_root, "movies-", rf.parse_movie_lines, rf.MOVIE_COLUMNS,
                 "movies", ["mid"], "load_movie_file")


def load_rating_file(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Raw rating CSV files parsed into typed rating events; bad lines quarantined."""
    return _load(spark, root, out_root, "ratings-", rf.parse_rating_lines, rf.RATING_COLUMNS,
                 "ratings", ["mid", "uid"], "load_rating_file")


def load_tag_file(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Raw tag CSV files, quoted tags honoured, parsed into tag events; bad lines quarantined."""
    return _load(spark, root, out_root, "tags-", rf.parse_tag_lines, rf.TAG_COLUMNS,
                 "tags", ["mid", "uid"], "load_tag_file")


_KINDS = [
    ("movies-", rf.parse_movie_lines),
    ("ratings-", rf.parse_rating_lines),
    ("tags-", rf.parse_tag_lines),
]


def delivered_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id: the last delivered line wins as a whole, empty fields included."""
    place = [c for c in ("file", "line_no", "line_id") if c in movies.columns]
    last = F.max_by(F.struct(*rf.MOVIE_FIELDS), F.struct(*place))
    return movies.groupBy("mid").agg(last.alias("m")).select("mid", "m.*")


def store_corpus(movies: DataFrame, tags: DataFrame, out_root: str) -> DataFrame:
    """The search corpus of ``movies`` and ``tags``, stored in place of the earlier one."""
    terms = build_search_index(movies, tags.select("uid", "mid", "tag", "timestamp"))
    path = write_version(terms, out_root, "search_terms", cluster_by=["field", "term"], sort_by=["field", "term", "mid"])
    index = movies.sparkSession.read.parquet(path)
    write_version(field_stats(index), out_root, "search_field_stats")
    write_version(term_stats(index), out_root, "search_term_stats")
    return index


def bulk_load_corpus(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The search corpus of the delivered files alone: one document per movie, with its delivered tags."""
    lines = Tables(spark, root).source_lines
    movies = rf.accepted(rf.parse_movie_lines(rf.lines_of(lines, "movies-")), ["line_id", *rf.MOVIE_COLUMNS])
    tags = rf.accepted(rf.parse_tag_lines(rf.lines_of(lines, "tags-")), rf.TAG_COLUMNS)
    return store_corpus(delivered_movies(movies), tags, out_root or dataset_store(spark, root))


def bulk_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The loader job: every raw file parsed, base tables and rejects stored,
    and the search corpus rebuilt from the loaded movies and tags.

    Returns one row per file: lines, accepted and rejected counts. Every
    output is a new version, so a rerun replaces the tables with identical
    content and readers never see a half-written load.
    """
    lines = Tables(spark, root).source_lines
    out_root = out_root or dataset_store(spark, root)
    parsed = {prefix: materialize(parser(rf.lines_of(lines, prefix))) for prefix, parser in _KINDS}

    movies = rf.accepted(parsed["movies-"], ["line_id", *rf.MOVIE_COLUMNS])
    ratings = rf.accepted(parsed["ratings-"], rf.RATING_COLUMNS)
    tags = rf.accepted(parsed["tags-"], rf.TAG_COLUMNS)
    movies_path = write_version(movies, out_root, "movies", cluster_by=["mid"], sort_by=["mid"])
    ratings_path = write_version(ratings, out_root, "ratings", cluster_by=["mid", "uid"], sort_by=["mid", "uid"])
    tags_path = write_version(tags, out_root, "tags", cluster_by=["mid", "uid"], sort_by=["mid", "uid"])
    rejects = None
    for prefix, _ in _KINDS:
        r = rf.rejected(parsed[prefix])
        rejects = r if rejects is None else rejects.unionByName(r)
    rejects_path = write_version(rejects, out_root, "rejects")

    store_corpus(delivered_movies(spark.read.parquet(movies_path)), spark.read.parquet(tags_path), out_root)

    # The report counts the stored outputs, so no line is parsed again.
    stored = [spark.read.parquet(p).select("file") for p in (movies_path, ratings_path, tags_path)]
    accepted_rows = stored[0].unionByName(stored[1]).unionByName(stored[2])
    acc = accepted_rows.groupBy("file").agg(F.count(F.lit(1)).alias("accepted"))
    rej = spark.read.parquet(rejects_path).groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
    counts = acc.join(rej, "file", "full").fillna(0, ["accepted", "rejected"]).withColumn(
        "lines", F.col("accepted") + F.col("rejected"))
    path = write_version(counts.select("file", "lines", "accepted", "rejected"), out_root, "load_report")
    return spark.read.parquet(path)


def read_stored_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored rating history with its declared schema, registered for SQL as ``ratings``.

    A stored type that differs from the declared one raises instead of casting.
    """
    df = read_table(spark, Tables(spark, root).path("movie_ratings"), SCHEMAS["movie_ratings"])
    df.createOrReplaceTempView("ratings")
    return spark.table("ratings")


def write_clustered_ratings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The rating history rewritten clustered and sorted on mid.

    Rows are range-partitioned on (mid, uid), so each file covers a narrow
    mid range and a movie with a large share of ratings is split over
    several files instead of one oversized task. The new version becomes
    visible in one step.
    """
    out_root = out_root or dataset_store(spark, root)
    path = write_version(Tables(spark, root).ratings, out_root, "ratings_by_mid",
                         cluster_by=["mid", "uid"], sort_by=["mid", "uid"])
    return spark.read.parquet(path)


def _new_events(requests: DataFrame, profiles: DataFrame, route: str, value_col: str) -> DataFrame:
    reqs = rq.route_requests(requests, route)
    matched = reqs.join(profiles.select("username", "uid"), "username", "inner")
    return matched.filter(F.col("mid").isNotNull() & F.col(value_col).isNotNull()).select(
        "request_id", "uid", "mid", value_col, epoch_seconds(F.col("requested_at")).alias("timestamp")
    )


def _append_once(spark, events: DataFrame, store: str, name: str) -> None:
    """Append events whose request_id is not yet stored, as a new committed folder.

    Earlier folders are never rewritten; the table is the union of all folders.
    """
    done = read_all_versions(spark, store, name)
    fresh = events if done is None else events.join(done.select("request_id"), "request_id", "left_anti")
    write_version(fresh, store, name)


def append_rating_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rating requests turned into rating events and appended to the stored history once.

    The stored history is the base table plus the appended events; requests
    already appended are skipped, so reruns add nothing.
    """
    t = Tables(spark, root)
    events = _new_events(t.requests, t.profiles, rq.RATE, "score")
    store = store or dataset_store(spark, root)
    _append_once(spark, events, store, "appended_ratings")
    return events


def append_tag_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Tag requests turned into tag events (no trimming, no dedupe) and appended once."""
    t = Tables(spark, root)
    events = _new_events(t.requests, t.profiles, rq.ADD_TAG, "tagname").withColumnRenamed("tagname", "tag")
    store = store or dataset_store(spark, root)
    _append_once(spark, events, store, "appended_tags")
    return events


def rating_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored rating history: base ratings plus appended request events."""
    base = Tables(spark, root).ratings
    appended = read_all_versions(spark, store or dataset_store(spark, root), "appended_ratings")
    if appended is None:
        return base
    return base.unionByName(appended.select(*base.columns))


def publish_rating_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The rating history replayed as marked, pipe-joined log lines in a text folder."""
    lines = rating_log_lines(Tables(spark, root).ratings)
    out_root = out_root or dataset_store(spark, root)
    folder = f"{out_root}/rating_log_lines/v={time.time_ns():020d}"
    lines.write.mode("errorifexists").text(folder)
    return spark.read.text(folder)


# SQL (DuckDB dialect) stating what the loaders return, over the tables as views; the tests compare each job with it.
_WS = "' \t\r\n'"
_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END"


def _double(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_DEC}) AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


LOAD_MOVIE_FILE_SQL = f"""
WITH l AS (SELECT file, line_no,
                  string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r+$', ''), '^') AS f
           FROM source_lines WHERE starts_with(file, 'movies-')),
p AS (SELECT *, {_long(f"trim(f[1], {_WS})")} AS mid FROM l WHERE len(f) >= 10)
SELECT file, line_no, mid,
       {', '.join(f"trim(f[{i + 2}], {_WS}) AS {name}" for i, name in enumerate(rf.MOVIE_FIELDS))}
FROM p WHERE mid IS NOT NULL
"""

LOAD_RATING_FILE_SQL = f"""
WITH l AS (SELECT file, line_no, string_split(regexp_replace(line, '\\r+$', ''), ',') AS f
           FROM source_lines WHERE starts_with(file, 'ratings-')),
p AS (SELECT file, line_no, {_long(f"trim(f[1], {_WS})")} AS uid, {_long(f"trim(f[2], {_WS})")} AS mid,
             {_double(f"trim(f[3], {_WS})")} AS score, {_long(f"trim(f[4], {_WS})")} AS "timestamp"
      FROM l WHERE len(f) = 4)
SELECT * FROM p WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
"""

PUBLISH_RATING_LOG_SQL = """
SELECT 'USER_RATING_LOG_PREFIX:' || uid || '|' || mid || '|' || CAST(score AS VARCHAR) || '|' || "timestamp"
  AS value
FROM movie_ratings
WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
"""

READ_STORED_TABLE_SQL = "SELECT uid, mid, score, \"timestamp\" FROM movie_ratings"
