"""Deliveries merged into the stored tables, against plain Python over the parsed lines."""

import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cinerank.plans import deliveries
from cinerank.plans import loading as ld
from cinerank.sources import raw_files as rf
from cinerank.sources.store import read_latest
from cinerank.sources.tables import Tables
from tests.sqlcheck import rows_of_spark

SPACE = " \t\r\n"


def plain_merge(spark, root):
    t = Tables(spark, root)
    parse = {"movies": rf.parse_movie_lines, "ratings": rf.parse_rating_lines, "tags": rf.parse_tag_lines}
    new = {kind: [r for r in run(rf.lines_of(t.source_lines, f"{kind}-")).collect() if r.reason is None] for kind, run in parse.items()}
    names = {r.mid: r.name for r in t.catalog.collect()}
    names |= {r.mid: r.name for r in sorted(new["movies"], key=lambda r: (r.file, r.line_no, r.line_id))}
    scores, tags = defaultdict(list), defaultdict(set)
    for r in [*t.ratings.collect(), *new["ratings"]]:
        scores[r.mid].append(r.score)
    for r in [*t.tags.collect(), *new["tags"]]:
        if r.tag and r.tag.strip(SPACE):
            tags[r.mid].add(r.tag.strip(SPACE))
    result = []
    for mid in {r.mid for rows in new.values() for r in rows}:
        known = [s for s in scores[mid] if s is not None]
        name = names.get(mid)
        joined = "|".join(sorted(tags[mid], key=str.encode)) or None
        result.append((mid, name and name.strip(SPACE), len(scores[mid]), round(sum(known) / len(known), 6) if known else None, joined))
    return sorted(result, key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_delivery_is_merged_once(spark, request, workdir, folder):
    root = request.getfixturevalue(folder)
    expected = plain_merge(spark, root)
    for _ in range(2):
        assert rows_of_spark(deliveries.merge_delivery(spark, root, workdir)) == expected
    catalog, ratings, tags = deliveries.merged_tables(spark, root, workdir)
    assert rows_of_spark(read_latest(spark, workdir, "search_terms")) == rows_of_spark(ld.build_search_index(catalog, tags))
    rejected = read_latest(spark, workdir, "delivered_ratings_rejects")
    assert rejected.count() > 0 and rejected.where("reason is null").isEmpty()


def test_parts_of_a_delivery_in_any_order_end_in_the_same_tables(spark, sf0001, workdir):
    for name in ("movie_catalog", "movie_ratings", "movie_tags"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{workdir}/{name}.parquet")
    lines = pq.read_table(f"{sf0001}/source_lines.parquet")
    half = lines.num_rows // 2
    for part in (lines.slice(half), lines.slice(0, half + 50), lines):
        pq.write_table(part, f"{workdir}/source_lines.parquet")
        found = deliveries.merge_delivery(spark, workdir, f"{workdir}/store")
    assert rows_of_spark(found) == plain_merge(spark, sf0001)
