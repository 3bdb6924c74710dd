import pytest

from cinerank.plans import feeds as fd
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_offline_feed_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fd.offline_feed(spark, root)
    n = assert_same(out, duck(root), fd.OFFLINE_FEED_SQL)
    assert n > 0
    assert {r.source for r in out.select("source").distinct().collect()} == {"als", "genre"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_realtime_feed_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fd.realtime_feed(spark, root)
    assert assert_same(out, duck(root), fd.REALTIME_FEED_SQL) > 0
    if folder == "sf001":
        assert {r.source for r in out.select("source").distinct().collect()} == {"stream", "genre"}
