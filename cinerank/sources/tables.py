"""Declared schemas of the recommender's tables and a checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FLOATS = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "movie_catalog": T.StructType(
        [T.StructField("mid", T.LongType())]
        + [
            T.StructField(name, T.StringType())
            for name in (
                "name", "descri", "timelong", "issue", "shoot",
                "language", "genres", "actors", "directors",
            )
        ]
    ),
    "movie_ratings": T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("mid", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("timestamp", T.LongType()),
        ]
    ),
    "movie_tags": T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("mid", T.LongType()),
            T.StructField("tag", T.StringType()),
            T.StructField("timestamp", T.LongType()),
        ]
    ),
    "user_profiles": T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("username", T.StringType()),
            T.StructField("first", T.BooleanType()),
            T.StructField("genres", T.ArrayType(T.StringType())),
        ]
    ),
    "movie_factors": T.StructType(
        [T.StructField("mid", T.LongType()), T.StructField("features", _FLOATS)]
    ),
    "user_factors": T.StructType(
        [T.StructField("uid", T.LongType()), T.StructField("features", _FLOATS)]
    ),
    "rating_log": T.StructType(
        [
            T.StructField("offset", T.LongType()),
            T.StructField("logged_at", T.TimestampNTZType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "api_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("route", T.StringType()),
            T.StructField("username", T.StringType()),
            T.StructField("mid", T.LongType()),
            T.StructField("num", T.IntegerType()),
            T.StructField("query", T.StringType()),
            T.StructField("genres", T.StringType()),
            T.StructField("tagname", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("cf_share", T.DoubleType()),
        ]
    ),
    "source_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}


class SchemaMismatch(TypeError):
    """A stored table's column types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table and check its stored types against ``schema``.

    Missing columns or different types raise SchemaMismatch instead of being
    cast. Extra stored columns are pruned.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


class Tables:
    """Lazy, checked access to the tables of one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    @property
    def catalog(self) -> DataFrame:
        return self.get("movie_catalog")

    @property
    def ratings(self) -> DataFrame:
        return self.get("movie_ratings")

    @property
    def tags(self) -> DataFrame:
        return self.get("movie_tags")

    @property
    def profiles(self) -> DataFrame:
        return self.get("user_profiles")

    @property
    def movie_factors(self) -> DataFrame:
        return self.get("movie_factors")

    @property
    def user_factors(self) -> DataFrame:
        return self.get("user_factors")

    @property
    def rating_log(self) -> DataFrame:
        return self.get("rating_log")

    @property
    def requests(self) -> DataFrame:
        return self.get("api_requests")

    @property
    def source_lines(self) -> DataFrame:
        return self.get("source_lines")
