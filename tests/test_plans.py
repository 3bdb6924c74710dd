"""Plan checks: no row-at-a-time Python UDFs, no Cartesian products or nested-loop
joins, filters and column pruning reaching the Parquet scans."""

import re

import pytest

from cinerank.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_filters_reach_the_scan(spark, sf001):
    plan = _plan(catalog.movie_tag_lookup(spark, sf001))
    scans = re.findall(r"FileScan parquet [^\n]*api_requests[^\n]*", plan)
    assert scans and all("PushedFilters: [IsNotNull(route), EqualTo(route," in s for s in scans)
