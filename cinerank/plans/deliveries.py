"""Partial deliveries of raw files, merged into the stored movies, ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import trim_ws
from cinerank.operators.catalog import tags_per_movie
from cinerank.operators.genres import unique_catalog
from cinerank.plans.loading import delivered_movies, store_corpus
from cinerank.session import dataset_store, materialize
from cinerank.sources import raw_files as rf
from cinerank.sources.store import latest_version, read_all_versions, write_version
from cinerank.sources.tables import Tables

# Each kind of line: how it is parsed, and the columns that are stored.
_PARSERS = {
    "movies": (rf.parse_movie_lines, ["line_id", *rf.MOVIE_COLUMNS]),
    "ratings": (rf.parse_rating_lines, ["line_id", *rf.RATING_COLUMNS]),
    "tags": (rf.parse_tag_lines, ["line_id", *rf.TAG_COLUMNS]),
}


def _take_in(lines: DataFrame, store: str, kind: str) -> bool:
    """Store the lines of one kind that no earlier delivery had, told apart by ``line_id``; whether there were any."""
    parse, columns = _PARSERS[kind]
    spark, name = lines.sparkSession, f"delivered_{kind}"
    parsed, new = parse(rf.lines_of(lines, f"{kind}-")), False
    for rows, table in ((rf.accepted(parsed, columns), name), (parsed.where("reason is not null").select("line_id", "file", "line_no", "line", "reason"), f"{name}_rejects")):
        known = read_all_versions(spark, store, table)
        fresh = materialize(rows if known is None else rows.join(known.select("line_id"), "line_id", "left_anti"))
        if known is None or not fresh.isEmpty():
            write_version(fresh, store, table)
            new = new or table == name
    return new


def merged_tables(spark: SparkSession, root: str, store: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored movies, ratings and tags with every delivery merged so far.

    A delivered movie replaces the stored one as a whole. Ratings and tags are
    added, so a delivery never rewrites the stored history.
    """
    t, store = Tables(spark, root), store or dataset_store(spark, root)
    movies, ratings, tags = (read_all_versions(spark, store, f"delivered_{kind}") for kind in _PARSERS)
    stored = unique_catalog(t.catalog)
    if movies is None:
        return stored, t.ratings, t.tags
    new = delivered_movies(movies)
    catalog = stored.join(new.select("mid"), "mid", "left_anti").unionByName(new.select(*stored.columns))
    return catalog, t.ratings.unionByName(ratings.select(*t.ratings.columns)), t.tags.unionByName(tags.select(*t.tags.columns))


def merge_delivery(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the delivered files into the stored tables and return every movie that they name.

    Each line counts once, however often it is delivered, and lines that can't be
    parsed are kept apart with a reason. If anything is new, the catalogue and the
    search corpus are stored anew. Returns mid, name, the number of the movie's
    ratings and their mean, and its joined tags.
    """
    store = store or dataset_store(spark, root)
    lines = Tables(spark, root).source_lines
    new = [_take_in(lines, store, kind) for kind in _PARSERS]
    catalog, ratings, tags = merged_tables(spark, root, store)
    if any(new) or latest_version(spark, store, "merged_catalog") is None:
        path = write_version(catalog, store, "merged_catalog", cluster_by=["mid"], sort_by=["mid"])
        store_corpus(spark.read.parquet(path), tags, store)

    own = lines.select("line_id").distinct()
    named = None
    for kind in _PARSERS:
        mids = read_all_versions(spark, store, f"delivered_{kind}").join(own, "line_id", "left_semi").select("mid")
        named = mids if named is None else named.unionByName(mids)
    named = materialize(named.distinct())
    rated = ratings.join(named, "mid", "left_semi").groupBy("mid").agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg"))
    tagged = tags_per_movie(tags.join(named, "mid", "left_semi"))
    names = catalog.select("mid", trim_ws("name").alias("name"))
    both = named.join(names, "mid", "left").join(rated, "mid", "left").join(tagged, "mid", "left")
    return both.select("mid", "name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "avg", "tags")
