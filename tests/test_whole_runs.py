"""Whole runs and published lists against their SQL, and their promises on a second run."""

import math

import pytest

from cinerank.plans import  models
from cinerank.sources.store import read_latest
from cinerank.sources.tables import Tables
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hits_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(models.recommendation_hits(spark, root), duck(root), models.RECOMMENDATION_HITS_SQL)


def test_held_out_ratings_are_predicted_without_leaks(spark, sf001, workdir):
    found = models.holdout_evaluation(spark, sf001, workdir).collect()
    ratings = [r for r in Tables(spark, sf001).ratings.collect()]
    held = {(r.uid, r.mid) for r in found}
    rest = [r for r in ratings if r.score is not None and (r.uid, r.mid) not in held]
    users, movies = {r.uid for r in rest}, {r.mid for r in rest}
    assert len(found) == len({r.uid for r in ratings if r.score is not None and r.timestamp is not None})
    assert all((r.prediction is None) == (r.uid not in users or r.mid not in movies) for r in found)
    assert all(math.isfinite(r.prediction) for r in found if r.prediction is not None)
    report = read_latest(spark, workdir, "holdout_report").first()
    assert report.rmse <= 2 * report.mean_rmse
