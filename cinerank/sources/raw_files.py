"""Parsers for the raw loader files, delivered as a table of text lines.

Input rows are ``(file, line_no, line)``. Each parser returns one row per line
with the parsed fields and a ``reason``: null for an accepted line, otherwise
the class of the problem. Accepted rows become base tables; the others go to a
quarantine table with their text. Nothing is dropped silently and no bad line
fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse_double, parse_long, split_fields, trim_ws

MOVIE_FIELDS = [
    "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors",
]

# Parts of a CSV line that has a comma put before it: a field's first quoted part, a
# further quoted part (two quotes in a row stand for one), or an unquoted field. No
# group repeats, so that fields and lines may have any length.
_CSV_PART = r'\G(?:,"[^"]*+"|"[^"]*+"|,(?!")[^,]*+)'
# Marks field starts; where the text itself has the first character, an "a" follows it.
_MARK, _START = "\x01", "\x01b"


def _strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+$", "")


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's name, or null when every check passes."""
    out = F.lit(None).cast("string")
    for ok, name in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _origin(lines: DataFrame) -> list[str]:
    """The columns that say where a line comes from; ``line_id`` where there is one."""
    return [c for c in ("line_id", "file", "line_no", "line") if c in lines.columns]


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Caret-separated catalogue lines: a leading byte-order mark and trailing
    carriage returns are removed; at least 10 fields; extra fields ignored."""
    text = _strip_line_end(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    fields = split_fields(text, "^")
    mid = parse_long(trim_ws(F.get(fields, 0)))
    parsed = lines.select(
        *_origin(lines), fields.alias("_f"), mid.alias("mid"),
    )
    blank = trim_ws(F.col("line")) != ""
    parsed = parsed.withColumn(
        "reason",
        _reason((blank, "blank"), (F.size("_f") >= 10, "field_count"), (F.col("mid").isNotNull(), "bad_id")),
    )
    return parsed.select(
        *_origin(lines), "reason", "mid",
        *[trim_ws(F.get(F.col("_f"), i + 1)).alias(name) for i, name in enumerate(MOVIE_FIELDS)],
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Comma-separated ``uid,mid,score,timestamp`` lines; exactly 4 fields."""
    fields = split_fields(_strip_line_end(F.col("line")), ",")
    parsed = lines.select(
        *_origin(lines), fields.alias("_f"),
    ).select(
        *_origin(lines), F.size("_f").alias("_n"),
        parse_long(trim_ws(F.get(F.col("_f"), 0))).alias("uid"),
        parse_long(trim_ws(F.get(F.col("_f"), 1))).alias("mid"),
        parse_double(trim_ws(F.get(F.col("_f"), 2))).alias("score"),
        parse_long(trim_ws(F.get(F.col("_f"), 3))).alias("timestamp"),
    )
    numbers_ok = (
        F.col("uid").isNotNull() & F.col("mid").isNotNull()
        & F.col("score").isNotNull() & F.col("timestamp").isNotNull()
    )
    return parsed.withColumn(
        "reason",
        _reason(
            (trim_ws(F.col("line")) != "", "blank"),
            (F.col("_n") == 4, "field_count"),
            (numbers_ok, "bad_number"),
        ),
    ).select(*_origin(lines), "reason", "uid", "mid", "score", "timestamp")


def _csv_fields(text: Column) -> Column:
    """The fields of a CSV line, or null if its quoting is broken."""
    whole = F.concat(F.lit(","), F.replace(text, F.lit(_MARK), F.lit(_MARK + "a")))
    parts = F.regexp_extract_all(whole, F.lit(_CSV_PART), F.lit(0))
    marked = F.transform(parts, lambda p: F.when(p.startswith(","), F.concat(F.lit(_START), F.substr(p, F.lit(2)))).otherwise(p))
    fields = F.split(F.substr(F.array_join(marked, ""), F.lit(len(_START) + 1)), _START, -1)
    plain = F.transform(fields, lambda f: F.replace(_unquote_expr(f), F.lit(_MARK + "a"), F.lit(_MARK)))
    return F.when(F.length(F.array_join(parts, "")) == F.length(whole), plain)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Comma-separated ``uid,mid,tag,timestamp`` lines where a field in double
    quotes may hold commas and ``""`` stands for one quote."""
    base = lines.select(*_origin(lines), _csv_fields(_strip_line_end(F.col("line"))).alias("_u"))
    parsed = base.select(
        *_origin(lines), F.col("_u").isNotNull().alias("_quoting_ok"), F.size("_u").alias("_n"),
        parse_long(trim_ws(F.get(F.col("_u"), 0))).alias("uid"),
        parse_long(trim_ws(F.get(F.col("_u"), 1))).alias("mid"),
        F.trim(F.get(F.col("_u"), 2), F.lit(" \t")).alias("tag"),
        parse_long(trim_ws(F.get(F.col("_u"), 3))).alias("timestamp"),
    )
    numbers_ok = F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("timestamp").isNotNull()
    return parsed.withColumn(
        "reason",
        _reason(
            (trim_ws(F.col("line")) != "", "blank"),
            (F.col("_quoting_ok"), "bad_quoting"),
            (F.col("_n") == 4, "field_count"),
            (numbers_ok, "bad_number"),
        ),
    ).select(*_origin(lines), "reason", "uid", "mid", "tag", "timestamp")


def _unquote_expr(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(x)


def lines_of(source_lines: DataFrame, prefix: str) -> DataFrame:
    return source_lines.filter(F.col("file").startswith(prefix))


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file", "line_no", F.col("line").alias("text"), "reason"
    )


MOVIE_COLUMNS = ["file", "line_no", "mid", *MOVIE_FIELDS]
RATING_COLUMNS = ["file", "line_no", "uid", "mid", "score", "timestamp"]
TAG_COLUMNS = ["file", "line_no", "uid", "mid", "tag", "timestamp"]
