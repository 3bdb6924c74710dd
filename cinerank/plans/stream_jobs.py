"""Log jobs as batch reads: forwarding, parsing and rejects of the rating log.

The streaming forms of these jobs live in ``cinerank.streaming``; the same
transformations run here over the stored log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.tables import Tables
from cinerank.streaming import log


def rejected_rating_events(spark: SparkSession, root: str) -> DataFrame:
    """Marked log lines whose payload cannot be parsed, with a reason class."""
    return log.rejected_rating_events(Tables(spark, root).rating_log)


# SQL (DuckDB dialect) stating what the log jobs return, over the tables as views; the tests compare each job with it.
_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

_PAYLOAD_SQL = f"""
(SELECT "offset", logged_at, payload, f, len(f) AS n,
        CASE WHEN regexp_matches(f[1], {_INT}) THEN TRY_CAST(f[1] AS BIGINT) END AS uid,
        CASE WHEN regexp_matches(f[2], {_INT}) THEN TRY_CAST(f[2] AS BIGINT) END AS mid,
        CASE WHEN regexp_matches(f[3], {_DEC}) AND isfinite(TRY_CAST(f[3] AS DOUBLE))
             THEN TRY_CAST(f[3] AS DOUBLE) END AS score,
        CASE WHEN regexp_matches(f[4], {_INT}) THEN TRY_CAST(f[4] AS BIGINT) END AS "timestamp"
 FROM (SELECT "offset", logged_at, payload, string_split(payload, '|') AS f FROM (
         SELECT "offset", logged_at,
                trim(split_part(value, 'USER_RATING_LOG_PREFIX:', 2), ' \t\r\n') AS payload
         FROM rating_log WHERE contains(value, 'USER_RATING_LOG_PREFIX:'))))
"""

FILTER_RATING_LOG_SQL = """
SELECT "offset", 'log.' AS key, split_part(value, 'USER_RATING_LOG_PREFIX:', 2) AS value
FROM rating_log WHERE contains(value, 'USER_RATING_LOG_PREFIX:')
"""

PARSE_RATING_EVENTS_SQL = f"""
SELECT "offset", uid, mid, score, "timestamp", logged_at FROM {_PAYLOAD_SQL}
WHERE n = 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
"""

REJECTED_RATING_EVENTS_SQL = f"""
SELECT "offset", payload, CASE WHEN n <> 4 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM {_PAYLOAD_SQL}
WHERE n <> 4 OR uid IS NULL OR mid IS NULL OR score IS NULL OR "timestamp" IS NULL
"""
