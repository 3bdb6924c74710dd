"""Repeated passages, near-duplicates and benchmark items against comparisons of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cinerank.llm import contamination, fingerprints, repeats
from cinerank.llm.components import components
from tests.llm.rows import documents, odd_documents, prose


def without_repeats(texts, window):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for own in words:
        gone = {i + j for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] > 1 for j in range(window)}
        result.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return result


@pytest.mark.parametrize("crowded,bucket_windows", [(0.0, 2_000_000), (4.0, 2_000_000), (0.0, 50), (1.5, 7)])
def test_repeated_passages_equal_a_count_of_all_windows(spark, crowded, bucket_windows):
    pick = random.Random(5)
    shared = [prose(100 + i, n) for i, n in enumerate((34, 35, 36, 60, 200))]
    texts = [None, "", "same " * 34, "same " * 36, "tick tock " * 400, prose(1, 35), prose(1, 35)]
    for i in range(60):
        parts = [prose(1000 + i, pick.randint(0, 90)), pick.choice(shared), prose(2000 + i, pick.randint(0, 40)), pick.choice(shared)]
        texts.append(" ".join(parts[: pick.randint(1, 4)]))
    near = texts[-1].split()
    near[len(near) // 2] = "changed"
    texts += [" ".join(near), texts[-1]]
    found = repeats.remove_repeats(documents(spark, texts).repartition(5), crowded=crowded, bucket_windows=bucket_windows).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in found] == without_repeats(texts, 35)


def test_repeats_within_one_block_and_across_blocks_agree():
    texts = [prose(i % 7, 120) + " " + prose(i, 50) for i in range(40)]
    lengths = np.array([len(t.split()) for t in texts])
    hashes = np.array([xxhash.xxh64_intdigest(w) for t in texts for w in t.split()], np.uint64)

    def ranges(cuts):
        rows = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            begin, end = lengths[:low].sum(), lengths[:high].sum()
            rows += repeats._pack(hashes[begin:end], lengths[low:high], np.arange(low, high), 35, 1)
        table = pa.table(dict(zip(("bucket", "records", "hashes", "settled"), map(list, zip(*rows, strict=True)), strict=True)))
        covered = set()
        for doc, value in zip(*(c.to_pylist() for c in repeats._extend(table, 35).columns), strict=True):
            covered |= {(doc, i) for i in range(value >> 32, value & 0xFFFFFFFF)}
        return covered

    assert ranges([0, 40]) == ranges(list(range(41))) == ranges([0, 3, 20, 40])


def test_windows_whose_hashes_differ_only_in_low_bits_are_no_repeats():
    words = np.random.default_rng(0).integers(0, 2**63, 35).astype(np.uint64)
    near = words.copy()
    near[0] += np.uint64(1)

    def ranges(*documents):
        hashes, lengths = np.concatenate(documents), np.full(len(documents), 35)
        assert len(set(repeats._Windows(hashes, lengths, 35, 1).seeds.tolist())) == 1
        rows = repeats._pack(hashes, lengths, np.arange(len(documents)), 35, 1)
        table = pa.table(dict(zip(("bucket", "records", "hashes", "settled"), map(list, zip(*rows, strict=True)), strict=True)))
        return repeats._extend(table, 35).num_rows

    assert ranges(words, near) == 0
    assert ranges(words, words) == 2


def test_windows_around_a_common_phrase_are_spread_over_buckets():
    phrase = prose(0, 30)
    texts = [f"{prose(2 * i + 1, 40)} {phrase} {prose(2 * i + 2, 40)}" for i in range(400)]
    buckets, window = 64, 35
    hashes = np.array([xxhash.xxh64_intdigest(w) for t in texts for w in t.split()], np.uint64)
    lengths = np.full(len(texts), 110)
    sizes = np.bincount(repeats._Windows(hashes, lengths, window, buckets).buckets, minlength=buckets)
    crowded = np.flatnonzero(sizes > 4 * sizes.mean())
    assert len(crowded)

    def largest(full):
        sent = np.zeros(buckets)
        for bucket, records, *_ in repeats._pack(hashes, lengths, np.arange(len(texts)), window, buckets, full):
            sent[bucket] += np.frombuffer(records, repeats._RECORD)["windows"].sum()
        return sent.max() / sent.mean()

    assert largest(None) > 5
    assert largest(crowded) < 5


def test_fingerprint_equals_a_vote_of_all_shingles():
    for text in ("", " \n", "One", "one Two three", prose(1, 4), prose(2, 301), "É é ß 数据 x y"):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprints.fingerprint(text) % 2**64 == expected


def groups_of(prints, most):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most:
                high, low = sorted((find(a), find(b)), reverse=True)
                root[high] = low
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("most", [0, 1, 3, 4])
def test_links_connect_exactly_the_near_fingerprints(spark, most):
    pick = random.Random(most)
    prints = [0, 2**64 - 1, 2**63]
    for _ in range(60):
        prints.append(pick.getrandbits(64))
        for _ in range(pick.randint(0, 4)):
            near = prints[-1]
            for bit in pick.sample(range(64), pick.randint(1, 6)):
                near ^= 1 << bit
            prints.append(near)
    prints = sorted(set(prints))
    signed = [p - 2**64 * (p >= 2**63) for p in prints]
    links = fingerprints.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print bigint"), most)
    place = {p: i for i, p in enumerate(signed)}
    root = {r.node: r.root for r in components(links).collect()}
    labels = [place[root.get(p, p)] for p in signed]
    expected = groups_of(prints, most)
    assert len(set(zip(labels, expected, strict=True))) == len(set(expected)) == len(set(labels))


def test_dense_groups_are_split_and_still_linked(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK", 5000)
    pick = random.Random(0)
    prints = sorted({sum(1 << b for b in pick.sample(range(40), pick.randint(0, 3))) for _ in range(400)})
    links = list(fingerprints._collisions(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), 56, 4))
    assert all((int(a) ^ int(b)).bit_count() <= 4 for x, y in links for a, b in zip(x, y, strict=True))
    _, root = fingerprints._forest(links)
    assert len(root) == len(prints) - 1 and set(root.tolist()) == {prints[0]}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 50)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain + star + ring, "node bigint, other bigint")).collect()}
    assert found == {n: n // 100 * 100 for edge in chain + star + ring for n in edge}
    assert components(spark.createDataFrame([], "node bigint, other bigint")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 300)
    near = text.rsplit(" ", 1)[0] + " other"
    docs = spark.createDataFrame(
        [(5, text, "a"), (3, near, "b"), (9, text, "c"), (4, prose(2, 300), "d"), (4, prose(2, 300), "d"), (7, None, "e"), (8, "", "f"), (None, text, "g"),
         (9, prose(5, 90), "h"), (None, prose(6, 90), "i"), (None, prose(6, 90), "i")],
        "doc_id bigint, text string, place_in_id string",
    )
    kept = fingerprints.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.place_in_id) for r in kept.collect()) == [(0, "i"), (3, "b"), (4, "d"), (7, "e"), (9, "h")]
    assert fingerprints.drop_near_duplicates(docs.limit(0)).count() == 0


def test_copies_in_odd_rows(spark):
    docs = odd_documents(spark)
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == 8 and sorted(r.n_removed for r in rows) == [0] * 6 + [30_000] * 2
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert fingerprints.near_duplicates(docs).count() == 8


def test_benchmark_items_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    items = {i: prose(i, pick.randint(3, 60)) for i in range(30)}
    texts = [None, ""]
    for i in range(120):
        own = items[pick.randrange(30)].upper().split()
        for _ in range(pick.randint(0, 3)):
            own[pick.randrange(len(own))] = "changed"
        texts.append(f"{prose(500 + i, 200)}. {', '.join(own)}! {prose(900 + i, 50)}")

    def grams(text):
        words = contamination.plain_words(text or "")
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = set()
    for number, text in enumerate(texts, 1):
        there = grams(text)
        expected |= {(number, i) for i, item in items.items() if grams(item) and len(grams(item) & there) >= 0.8 * len(grams(item))}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    for size in (500_000, 100):
        found = contamination.contaminated(documents(spark, texts), table, block_shingles=size)
        assert {(r.doc_id, h.item) for r in found.collect() for h in r.hits} == expected
    assert len(expected) > 30
    clean = contamination.remove_contaminated(documents(spark, texts, hits="own"), table)
    assert clean.columns == ["doc_id", "text", "hits"] and clean.count() == len(texts) - len({d for d, _ in expected})
