import pytest

from cinerank.plans import catalog as ct
from cinerank.plans import users as us
from tests.sqlcheck import assert_same, duck

CASES = [
    (ct.tags_per_movie, ct.TAGS_PER_MOVIE_SQL),
    (ct.movies_with_tags, ct.MOVIES_WITH_TAGS_SQL),
    (ct.movie_details, ct.MOVIE_DETAILS_SQL),
    (ct.movie_tag_lookup, ct.MOVIE_TAG_LOOKUP_SQL),
    (ct.most_rated_movies, ct.MOST_RATED_MOVIES_SQL),
    (ct.hot_movies, ct.HOT_MOVIES_SQL),
    (ct.newest_movies, ct.NEWEST_MOVIES_SQL),
    (us.resolve_users, us.RESOLVE_USERS_SQL),
    (us.registration_collisions, us.REGISTRATION_COLLISIONS_SQL),
    (us.user_rating_history, us.USER_RATING_HISTORY_SQL),
    (us.user_rating_histogram, us.USER_RATING_HISTOGRAM_SQL),
    (us.user_movie_tags, us.USER_MOVIE_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_and_update_match_sql(spark, request, folder, workdir):
    root = request.getfixturevalue(folder)
    con = duck(root)
    assert_same(us.register_users(spark, root, out_root=workdir), con, us.REGISTER_USERS_SQL)
    assert_same(us.update_user_genres(spark, root, out_root=workdir), con, us.UPDATE_USER_GENRES_SQL)


def test_java_string_hash(spark):
    from pyspark.sql import functions as F
    from cinerank.functions import java_string_hash

    names = ["abc", "Aa", "BB", "polygenelubricants", "", "é😀"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]

    def jhash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    assert got == [jhash(n) for n in names]
    assert got[:4] == [96354, 2112, 2112, -2147483648]


def test_stored_user_table_keeps_both_updates(spark, sf001, workdir):
    from pyspark.sql import functions as F
    from cinerank.sources.store import read_latest
    from cinerank.sources.tables import Tables

    profiles = Tables(spark, sf001).profiles
    fresh = us.register_users(spark, sf001, out_root=workdir)
    updated = us.update_user_genres(spark, sf001, out_root=workdir)
    us.register_users(spark, sf001, out_root=workdir)
    stored = read_latest(spark, workdir, "users")
    assert stored.count() == profiles.count() + fresh.count()
    got = stored.join(updated.select("uid", F.col("genres").alias("g")), "uid")
    assert got.filter(F.col("genres") != F.col("g")).count() == 0
    assert got.filter(F.col("first")).count() == 0


def test_global_list_with_huge_num(spark):
    from pyspark.sql import functions as F
    from cinerank.operators.requests import first_n_of_global_list

    reqs = spark.createDataFrame([(1, 10**9), (2, 2), (3, 0)], "request_id bigint, num int")
    cands = spark.range(5).select(F.col("id").alias("mid"), (F.col("id") % 3).alias("count"))
    got = first_n_of_global_list(reqs, cands, [F.desc("count"), F.asc("mid")])
    rows = sorted((r.request_id, r.rank, r.mid) for r in got.collect())
    assert rows == [(1, 1, 2), (1, 2, 1), (1, 3, 4), (1, 4, 0), (1, 5, 3), (2, 1, 2), (2, 2, 1)]


def test_global_list_over_many_partitions(spark):
    from pyspark.sql import functions as F
    from cinerank.operators.requests import first_n_of_global_list

    reqs = spark.createDataFrame([(1, 10**9), (2, 1500)], "request_id bigint, num int")
    cands = spark.range(0, 5000, 1, 40).select(F.col("id").alias("mid"), (F.col("id") % 7).alias("count"))
    got = first_n_of_global_list(reqs, cands, [F.desc("count"), F.asc("mid")])
    want = [mid for _, mid in sorted((-(m % 7), m) for m in range(5000))]
    rows = {key: [r.mid for r in got.filter(F.col("request_id") == key).orderBy("rank").collect()] for key in (1, 2)}
    assert rows == {1: want, 2: want[:1500]}
