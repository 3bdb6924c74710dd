"""Mixing sources to target amounts, where a document may belong to several sources.

Documents are added up by the set of sources they belong to. A min-cost flow
sends the words of each set to the quotas of its sources; using a document again
costs more each time, so repeats come last. Then documents are chosen in a seeded
order until each route is full.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinerank.llm.texts import add_fields, quoted, unused_name

BUCKETS = 4096


@dataclass
class _Arc:
    to: object
    room: int
    cost: int
    back: "_Arc | None" = None


class _Network:
    def __init__(self):
        self.arcs: dict[object, list[_Arc]] = {}

    def connect(self, a, b, room: int, cost: int = 0) -> _Arc:
        there, back = _Arc(b, room, cost), _Arc(a, 0, -cost)
        there.back, back.back = back, there
        self.arcs.setdefault(a, []).append(there)
        self.arcs.setdefault(b, []).append(back)
        return there

    def fill(self, start, end) -> None:
        """Sends as much as possible from ``start`` to ``end``, along the cheapest free path each time."""
        while True:
            cost, via, queue = {start: 0}, {}, deque([start])
            while queue:
                node = queue.popleft()
                for arc in self.arcs[node]:
                    if arc.room and cost[node] + arc.cost < cost.get(arc.to, float("inf")):
                        cost[arc.to], via[arc.to] = cost[node] + arc.cost, arc
                        queue.append(arc.to)
            if end not in via:
                return
            path, node = [], end
            while node != start:
                path.append(via[node])
                node = via[node].back.to
            amount = min(arc.room for arc in path)
            for arc in path:
                arc.room -= amount
                arc.back.room += amount


def route(sizes: dict[tuple, int], quotas: dict, uses: int = 3) -> dict[tuple, dict]:
    """How many words each set of sources gives to each of its sources.

    ``sizes`` has the words of each set, which may be used up to ``uses`` times;
    the n-th use costs n - 1. Quotas are filled as far as their documents allow.
    """
    network, routes = _Network(), {}
    for members, size in sizes.items():
        for use in range(uses):
            network.connect("start", ("set", members), size, use)
        for source in members:
            routes[members, source] = network.connect(("set", members), ("source", source), uses * size)
    for source, quota in quotas.items():
        network.connect(("source", source), "end", round(quota))
    if sizes:
        network.fill("start", "end")
    result: dict[tuple, dict] = {members: {} for members in sizes}
    for (members, source), arc in routes.items():
        result[members][source] = arc.back.room
    return result


def shared_quotas(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    """The total of ``sizes`` shared out by weight, no quota above ``most`` times its source's size.

    What is above is shared again by weight among the others until none is above.
    """
    quotas, open_to, left = {}, list(sizes), float(sum(sizes.values()))
    while open_to:
        total = sum(weights[s] for s in open_to)
        above = [s for s in open_to if left * weights[s] / total > most * sizes[s]]
        if not above:
            return quotas | {s: left * weights[s] / total for s in open_to}
        for source in above:
            quotas[source] = most * sizes[source]
            open_to.remove(source)
        left -= sum(quotas[s] for s in above)
    return quotas


def mix_sources(
    docs: DataFrame, quotas: dict, *, sources: str = "sources", size: str = "size", doc_id: str = "doc_id", uses: int = 3, seed: int = 0
) -> DataFrame:
    """``docs`` with ``taken_by``: the source that takes each use of a document, so a document used twice has two.

    ``sources`` is an array column with the sources of a document; null is a source
    like any other, a null or empty array belongs to none. ``quotas`` gives the
    amount of ``size`` wanted for each source; what a source takes differs from its
    route by less than one document for each set of sources. No document is used
    more than ``uses`` times. The same rows, quotas and seed give the same mix.

    One row for each distinct set of sources goes to the driver. A column named
    ``taken_by`` is replaced.
    """
    names = ("source_set", "seeded_order", "seeded_bucket", "amount", "amount_before", "words_before", "total", "parts")
    members, order, bucket, amount, before, earlier, total, parts = (unused_name(docs, n) for n in names)
    own = F.array_sort(F.array_distinct(F.coalesce(F.col(quoted(sources)), F.array().cast("array<string>"))))
    placed = docs.select(
        "*",
        F.to_json(F.struct(own.alias("s"))).alias(members),
        F.xxhash64(F.lit(seed), F.col(quoted(doc_id))).alias(order),
        F.coalesce(F.col(quoted(size)), F.lit(0)).cast("bigint").alias(amount),
    ).withColumn(bucket, F.pmod(order, F.lit(BUCKETS)))
    by_bucket = placed.groupBy(members, bucket).agg(F.sum(amount).alias(total))
    totals = dict(by_bucket.groupBy(members).agg(F.sum(total)).collect())
    sets = {key: tuple(json.loads(key)["s"]) for key in totals}
    routes = route({sets[key]: n for key, n in totals.items()}, quotas, uses)

    plan = {members: [], total: [], parts: []}
    for key, n in sorted(totals.items()):
        at, cuts = 0, []
        for source, words in routes[sets[key]].items():
            cuts.append({"source": source, "low": 2 * at, "high": 2 * (at + words)})
            at += words
        for column, value in zip(plan, (key, n, cuts), strict=True):
            plan[column].append(value)
    cut = pa.struct([("source", pa.string()), ("low", pa.int64()), ("high", pa.int64())])
    kinds = pa.schema([(members, pa.string()), (total, pa.int64()), (parts, pa.list_(cut))])
    planned = docs.sparkSession.createDataFrame(pa.table(plan, schema=kinds))

    past = Window.partitionBy(members).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select(members, bucket, F.coalesce(F.sum(total).over(past), F.lit(0)).alias(earlier))
    inside = Window.partitionBy(members, bucket).orderBy(order, quoted(doc_id), amount).rowsBetween(Window.unboundedPreceding, -1)
    lined_up = placed.withColumn(before, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    lined_up = lined_up.join(offsets, [members, bucket]).join(planned, members)

    def takers(use):
        middle = 2 * (use * F.col(total) + F.col(earlier) + F.col(before)) + F.col(amount)
        return F.transform(F.filter(parts, lambda p: (p["low"] <= middle) & (middle < p["high"])), lambda p: p["source"])

    taken = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(uses - 1)), takers))
    return add_fields(lined_up, F.struct(taken.alias("taken_by")), ["taken_by"]).select(
        *(quoted(c) for c in docs.columns if c.lower() != "taken_by"), "taken_by"
    )
