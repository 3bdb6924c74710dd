"""Source mixes and URL verdicts."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from cinerank.llm import mixing, url_templates
from cinerank.llm.queries import source_mix
from tests.llm.rows import documents, odd_documents, prose


def test_quotas_share_all_and_stay_below_their_limit():
    sizes = {"a": 10, "b": 1000, None: 0, "c": 500}
    quotas = mixing.shared_quotas(sizes, {"a": 3, "b": 1, None: 2, "c": 1})
    assert quotas == {"a": 30.0, None: 0.0, "b": 740.0, "c": 740.0}


def test_routes_are_full_and_as_cheap_as_any():
    sizes, quotas = {("a",): 2, ("a", "b"): 2, ("b",): 1}, {"a": 5, "b": 4}
    found = mixing.route(sizes, quotas)
    given = {members: sum(shares.values()) for members, shares in found.items()}
    assert {s: sum(shares.get(s, 0) for shares in found.values()) for s in quotas} == quotas

    def cost(words, size):
        return sum(max(0, min(words, (use + 1) * size) - use * size) * use for use in range(3))

    best = min(
        cost(a + shared - shared, 2) + cost(shared, 2) + cost(b, 1)
        for a, shared, b in product(range(7), range(7), range(4))
        if a <= 5 and b <= 4 and a + b + shared == 9
    )
    assert sum(cost(given[m], sizes[m]) for m in sizes) == best


def test_a_mix_comes_near_its_targets_and_repeats(spark):
    docs = [(i, prose(i, 20 + i % 50), "abc"[i % 3] if i % 10 else None) for i in range(1500)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    rows = source_mix(frame).collect()
    assert len(rows) == 1500 and all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
    assert sorted(source_mix(frame.repartition(7)).collect(), key=str) == sorted(rows, key=str)


def test_documents_of_several_sources(spark):
    rows = [(i, ["a", "b"] if i % 2 else ["a"], 10) for i in range(400)] + [(900, None, 10), (901, [], None), (None, [None], 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, sources array<string>, size bigint")
    mixed = mixing.mix_sources(docs, {"a": 1000, "b": 3000, None: 5}).collect()
    taken = {s: sum(r.size * r.taken_by.count(s) for r in mixed if r.size) for s in ("a", "b", None)}
    assert taken["a"] == pytest.approx(1000, abs=20) and taken["b"] == pytest.approx(3000, abs=20) and taken[None] == 5
    assert all("b" not in r.taken_by for r in mixed if not (r.sources and "b" in r.sources)) and len(mixed) == 403


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("doc_id", "text", "spans as source")
    assert source_mix(docs).count() == 8
    assert source_mix(docs.limit(0)).count() == 0


def test_longest_rule_decides_and_addresses_are_cut_right(spark):
    urls = {
        "http://Shop.NET/x?q=/a": ("shop.net", "/x", "net/", "block"),
        "https://a.example.net/en/7#t": ("a.example.net", "/en/7", "example.net/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://x.org?/fr/": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, blocked string")
    found = url_templates.filter_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == urls
    assert url_templates.filter_urls(pages.limit(0), block=["net/"], allow=[]).count() == 0


def test_templates_learn_from_labelled_addresses(spark):
    rows = [("h", f"/bad/{i}", True if i < 90 else None) for i in range(100)]
    rows += [("h", f"/good/{i}.html", False if i < 90 else None) for i in range(100)]
    rows += [("h", f"/tag/{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}/x", True if i % 2 else None) for i in range(100)]
    rows += [("other", "/bad/1", None), (None, None, None), ("h", "/a/b/c/d/e/f/g", None)]
    judged = url_templates.judge_templates(spark.createDataFrame(rows, "host string, path string, blocked boolean")).collect()
    assert len(judged) == len(rows)
    shares = {r.template: r.block_share for r in judged if r.host == "h"}
    assert set(shares) == {"/bad/*", "/good/*.html", "/tag/*/x", "/a/b/c/d/**"}
    assert shares["/bad/*"] > 0.95 and shares["/tag/*/x"] > 0.95 and shares["/good/*.html"] < 0.05 and shares["/a/b/c/d/**"] == 0.5
    assert {r.block_share for r in judged if r.host != "h"} == {0.5}


def test_pages_are_judged_by_the_text_they_show(spark):
    good, bad = "Fresh bread & butter, daily!", "win CASH now"
    judged = [(good, False), (good, False), (good, True), (bad, True), (bad, False), (bad, None), ("...", True), (None, True)]
    judged = spark.createDataFrame(judged, "text string, bad boolean").select(url_templates.text_key(F.col("text")).alias("key"), "bad")
    page = "<html><nav>menu</nav><article class='a'><h1>Title</h1><p>{}</p></article><footer>end</footer></html>"
    html = {
        page.format("Fresh <b>bread</b> &amp; butter,<br>daily"): False,
        page.format("Win cash<br/>now"): True,
        "<p>win cash now</p>": True,
        page.format("win cash now and then"): None,
        page.format(""): None,
        "": None,
        None: None,
    }
    pages = spark.createDataFrame([(h, "own") for h in html for _ in range(2)], "html string, bad_text string")
    found = url_templates.judge_by_text(pages, judged).collect()
    assert len(found) == 2 * len(html) and all(r.bad_text is html[r.html] for r in found)


def test_what_is_known_of_pages_blocks_their_template(spark):
    rows = [(f"http://a.example/bad/{i}", True if i < 40 else None) for i in range(50)]
    rows += [(f"http://a.example/good/{i}", False if i < 40 else None) for i in range(50)]
    rows += [("http://b.example/x", True), ("http://ok.example/bad/1", True), ("http://a.example/bad/" + "9" * 50_000, None)]
    pages = spark.createDataFrame(rows, "url string, known boolean")
    found = url_templates.filter_urls(pages, block=[], allow=["ok.example/"], known="known").collect()
    assert len(found) == len(rows)
    assert all((r.verdict == "block") == r.url.startswith("http://a.example/bad/") for r in found)
