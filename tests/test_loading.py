import pytest
from pyspark.sql import functions as F

from cinerank.plans import loading as ld
from cinerank.sources import raw_files as rf
from cinerank.sources.tables import SchemaMismatch, Tables
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loaders_match_sql(spark, request, folder, workdir):
    root = request.getfixturevalue(folder)
    con = duck(root)
    assert_same(ld.load_movie_file(spark, root, out_root=workdir), con, ld.LOAD_MOVIE_FILE_SQL)
    assert_same(ld.load_rating_file(spark, root, out_root=workdir), con, ld.LOAD_RATING_FILE_SQL)


def _csv_by_hand(line):
    """Brute-force reading of one tag line by the quoting rules."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def test_tag_lines_match_hand_parser(spark):
    # Made-up tag lines for this test, including malformed ones.
    lines = [
        '3,44,slow ending,1200000000', '1,2,"a, b",3', '1,2,"say ""hi""",3', '1,2,,3',
        '1,2,x,3,', '1,2,"open,3', 'a,2,x,3', '1,2, \tpadded\t ,3\r', '', '1,2,x',
        '1,2,5",3', '  7 ,8,t,9', '1,2,x,3.0', '1,2,"",3',
    ]
    df = spark.createDataFrame([("tags-0.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file string, line_no bigint, line string")
    got = {r.line_no: (r.uid, r.mid, r.tag, r.timestamp) for r in
           rf.accepted(rf.parse_tag_lines(df), rf.TAG_COLUMNS).collect()}

    def as_long(x):
        x = x.strip(" \t\r\n")
        if x[:1] in "+-":
            body = x[1:]
        else:
            body = x
        return int(x) if body.isdigit() and body.isascii() and -2**63 <= int(x) < 2**63 else None

    want = {}
    for i, s in enumerate(lines):
        f = _csv_by_hand(s.rstrip("\r"))
        if f is None or len(f) != 4:
            continue
        uid, mid, ts = as_long(f[0]), as_long(f[1]), as_long(f[3])
        if None in (uid, mid, ts):
            continue
        want[i + 1] = (uid, mid, f[2].strip(" \t"), ts)
    assert got == want


def test_tag_lines_of_any_length(spark):
    # Made-up lines: long quoted texts, very many quotes, and nothing but commas.
    lines = ['1,2,"' + "a, b" * 25_000 + '",3', '1,2,"' + '""' * 50_000 + '",3', "," * 100_000, '1,2,"\x01a, \x01b",3']
    rows = [("tags-0.csv", i, line) for i, line in enumerate(lines)]
    parsed = rf.parse_tag_lines(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    found = [(r.reason, r.tag) for r in parsed.orderBy("line_no").collect()]
    assert found[:2] == [(None, "a, b" * 25_000), (None, '"' * 50_000)]
    assert found[2][0] == "field_count" and found[3] == (None, "\x01a, \x01b")


def test_movie_line_golden(spark):
    # A sample line in the loader's format, made up for this test.
    line = ("﻿907^Paper Lanterns (2003)^A clockmaker moves to the coast.^95 minutes^May 3, 2004^2003^English "
            "^Comedy|Family ^Ada Quill|Tom Ferrow^Ines Marlowe\r")
    df = spark.createDataFrame([("movies-0.dat", 1, line), ("movies-0.dat", 2, "mid^name")],
                               "file string, line_no bigint, line string")
    parsed = rf.parse_movie_lines(df)
    rows = rf.accepted(parsed, rf.MOVIE_COLUMNS).collect()
    assert len(rows) == 1 and rows[0].mid == 907 and rows[0].language == "English"
    assert rows[0].directors == "Ines Marlowe"
    assert [r.reason for r in rf.rejected(parsed).collect()] == ["field_count"]


def test_bulk_load_counts_every_line(spark, sf0001, workdir):
    report = ld.bulk_load(spark, sf0001, out_root=workdir)
    lines = Tables(spark, sf0001).source_lines
    total = lines.filter(F.col("file").rlike("^(movies|ratings|tags)-")).count()
    rows = report.collect()
    assert sum(r.lines for r in rows) == total
    assert all(r.accepted + r.rejected == r.lines for r in rows)


def test_read_stored_table_checks_types(spark, sf0001, workdir):
    df = ld.read_stored_table(spark, sf0001)
    assert df.count() == Tables(spark, sf0001).ratings.count()
    assert spark.sql("SELECT count(*) FROM ratings").first()[0] == df.count()
    bad = f"{workdir}/bad"
    Tables(spark, sf0001).ratings.withColumn("score", F.col("score").cast("float")).write.parquet(
        f"{bad}/movie_ratings.parquet")
    with pytest.raises(SchemaMismatch):
        ld.read_stored_table(spark, bad)


def test_clustered_rewrite_keeps_rows(spark, sf001, workdir):
    out = ld.write_clustered_ratings(spark, sf001, out_root=workdir)
    src = Tables(spark, sf001).ratings
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_append_requests_are_idempotent(spark, sf0001, workdir):
    first = ld.append_rating_requests(spark, sf0001, store=workdir)
    n = first.count()
    ld.append_rating_requests(spark, sf0001, store=workdir)
    hist = ld.rating_history(spark, sf0001, store=workdir)
    assert hist.count() == Tables(spark, sf0001).ratings.count() + n
    tags = ld.append_tag_requests(spark, sf0001, store=workdir)
    assert tags.count() == tags.select("request_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tag_file_matches_hand_parser(spark, request, folder, workdir):
    root = request.getfixturevalue(folder)
    got = {(r.file, r.line_no): (r.uid, r.mid, r.tag, r.timestamp)
           for r in ld.load_tag_file(spark, root, out_root=workdir).collect()}
    src = Tables(spark, root).source_lines.filter(F.col("file").startswith("tags-")).collect()

    def as_long(x):
        x = x.strip(" \t\r\n")
        body = x[1:] if x[:1] in "+-" else x
        if not (body.isascii() and body.isdigit()):
            return None
        v = int(x)
        return v if -2**63 <= v < 2**63 else None

    want = {}
    for r in src:
        text = r.line
        while text.endswith("\r"):
            text = text[:-1]
        f = _csv_by_hand(text)
        if f is None or len(f) != 4:
            continue
        uid, mid, ts = as_long(f[0]), as_long(f[1]), as_long(f[3])
        if None in (uid, mid, ts):
            continue
        want[(r.file, r.line_no)] = (uid, mid, f[2].strip(" \t"), ts)
    assert got == want and len(got) > 0


def test_clustered_files_cover_narrow_mid_ranges(spark, sf001, workdir):
    import glob

    import pyarrow.parquet as pq

    # Small data would be merged into one file; keep the range partitions apart here.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ld.write_clustered_ratings(spark, sf001, out_root=workdir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{workdir}/ratings_by_mid/v=*/*.parquet"))
    assert len(files) > 1
    ranges = []
    for path in files:
        col = pq.read_table(path, columns=["mid"]).column("mid").to_pylist()
        assert col == sorted(col)
        ranges.append((col[0], col[-1]))
    ranges.sort()
    # Consecutive files share at most a boundary movie (a hot movie may span files).
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    one = out.filter(F.col("mid") == ranges[0][0])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mid), EqualTo(mid," in plan


def test_equal_places_in_a_file_are_told_apart_by_line_id(spark):
    # Made-up lines.
    rows = [(2, "movies-1.dat", 1, "7^new" + "^x" * 8), (1, "movies-1.dat", 1, "7^old" + "^x" * 8)]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")
    movies = rf.accepted(rf.parse_movie_lines(lines), ["line_id", *rf.MOVIE_COLUMNS])
    assert [r.name for r in ld.delivered_movies(movies).collect()] == ["new"]
