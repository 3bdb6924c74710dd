"""URL filters: host and path rules first, then templates learned from labelled addresses.

The paths of a host form a tree. Segments that vary (numbers, ids, or one of very
many children) become wildcards, so that addresses of one kind share a template.
Sibling branches whose labelled addresses don't differ statistically pool their
evidence. A template is blocked when the smoothed share of blocked addresses
among its labelled ones is high enough; one without evidence is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import add_fields, quoted, unused_name
from cinerank.session import materialize

#: Upper-case ASCII letters and their lower-case forms.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: same host or a subdomain, and the path starts like it; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        same = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _shape(segment: Column) -> Column:
    """A wildcard for a number or an id, its ending kept; else the segment."""
    number = F.regexp_replace(segment, r"^[0-9]+(?=$|\.)", "*")
    is_id = F.regexp_like(segment, F.lit(r"^(?=[^.]*[0-9])[0-9a-fA-F-]{8,}(\.|$)"))
    return F.when(is_id, F.regexp_replace(segment, r"^[^.]*", "*")).otherwise(number)


def _branch(host: str, segments: Column) -> Column:
    return F.concat(F.col(host), F.lit("/"), F.array_join(segments, "/"))


def judge_templates(
    pages: DataFrame,
    *,
    host: str = "host",
    path: str = "path",
    blocked: str = "blocked",
    levels: int = 4,
    most_children: int = 50,
    smoothing: float = 2.0,
) -> DataFrame:
    """``pages`` with ``template`` and ``block_share``, the smoothed share of blocked addresses of that template.

    ``blocked`` is true or false for labelled addresses and null for others. A
    segment becomes a wildcard if it is a number or an id, or if its place in the
    tree of its host has more than ``most_children`` different segments; segments
    below ``levels`` share one wildcard. Sibling templates whose labelled shares
    lie within two standard errors of their common share are judged together. An
    unlabelled template has a share of one half. Null hosts and paths count as
    empty. Columns named ``template`` or ``block_share`` are replaced.

    The tree is built on one row for each host and path shape, never on the rows
    of a host.
    """
    key = unused_name(pages, "path_shape")
    clean = F.coalesce(F.col(quoted(host)), F.lit(""))
    parts = F.transform(F.filter(F.split(F.coalesce(F.col(quoted(path)), F.lit("")), "/"), lambda s: s != ""), _shape)
    parts = F.when(F.size(parts) > levels, F.concat(F.slice(parts, 1, levels), F.array(F.lit("**")))).otherwise(parts)
    shaped = pages.withColumn(key, F.struct(clean.alias("host"), parts.alias("segments")))
    label = F.col(quoted(blocked))
    tree = shaped.groupBy(f"{key}.host", F.col(f"{key}.segments").alias("shape")).agg(
        F.count(label).alias("labelled"), F.count(F.when(label, 1)).alias("bad")
    )
    tree = materialize(tree.withColumn("segments", F.col("shape")))
    for level in range(levels):
        above = _branch("host", F.slice("segments", 1, level))
        tree = tree.withColumn("above", above)
        children = tree.groupBy("above").agg(F.approx_count_distinct(F.get("segments", F.lit(level))).alias("children"))
        wide = children.where(F.col("children") > most_children).select("above", F.lit(True).alias("wide"))
        own = F.when(F.col("wide"), F.lit(level)).otherwise(-1)
        segments = F.transform("segments", lambda s, i: F.when(i == own, F.lit("*")).otherwise(s))
        tree = tree.join(wide, "above", "left").withColumn("segments", segments).drop("wide", "above")

    template = tree.groupBy("host", "segments").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    template = template.withColumn("above", _branch("host", F.slice("segments", 1, F.greatest(F.size("segments") - 1, F.lit(0)))))
    common = template.groupBy("above").agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("common"))
    template = template.join(common, "above")
    error = F.sqrt(F.col("common") * (1 - F.col("common")) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - F.col("common")) <= 2 * error)
    template = template.withColumn("group", F.when(alike, F.col("above")).otherwise(_branch("host", F.col("segments"))))
    template = template.withColumn("alike", alike)
    share = (F.sum("bad") + smoothing / 2) / (F.sum("labelled") + smoothing)
    judged = template.join(template.groupBy("group", "alike").agg(share.alias("block_share")), ["group", "alike"])
    found = tree.join(judged.select("host", "segments", "block_share"), ["host", "segments"]).select(
        F.struct("host", F.col("shape").alias("segments")).alias(key),
        F.struct(F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template"), "block_share").alias("judged"),
    )
    own = unused_name(pages, "judged")
    both = shaped.join(found.withColumnRenamed("judged", own), key)
    return add_fields(both, F.col(own), ["template", "block_share"]).drop(key, own)


def text_key(text: Column) -> Column:
    """A hash of the letters and digits of a text, word by word; null if it has none."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def _main_text(html: Column) -> Column:
    """The article of a page without its heading and markup; all of the page where it has no article."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*+>(?:\s*+<h1\b.*?</h1>)?(.*?)</article>", 1)
    return F.regexp_replace(F.when(article != "", article).otherwise(html), r"<[^>]*+>|&#?\w++;", " ")


def judge_by_text(pages: DataFrame, judged: DataFrame, *, html: str = "html", into: str = "bad_text") -> DataFrame:
    """``pages`` with ``into``: whether the text of a page is that of a bad document.

    ``judged`` holds the ``text_key`` of documents as ``key``, and a boolean ``bad``; rows
    with a null count for nothing. Whole texts are compared by their words; case,
    punctuation and markup don't matter. Where equal texts are judged differently, the
    majority decides, and a tie counts as bad. Pages that match no judged text, or
    have none, get null. A column named ``into`` is replaced.
    """
    key, known = unused_name(pages, "text_key"), unused_name(pages, "known_text")
    rows = judged.where(F.col("key").isNotNull() & F.col("bad").isNotNull())
    by_text = rows.groupBy(F.col("key").alias(key)).agg((F.avg(F.col("bad").cast("int")) >= 0.5).alias(known))
    both = pages.withColumn(key, text_key(_main_text(F.col(quoted(html))))).join(by_text, key, "left")
    return add_fields(both, F.struct(F.col(known).alias(into)), [into]).drop(key, known)


def filter_urls(
    pages: DataFrame, *, block: list[str], allow: list[str], url: str = "url", known: str | None = None, most_blocked: float = 0.9
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (block or allow).

    The longest rule that fits decides. Templates decide the rest. They are learned
    from the addresses that rules decide and, where ``known`` names a boolean column,
    from what it says of the others: true for a bad page, null for an unknown one.
    An address that is null or has no ``://`` has an empty host and path. Columns
    named like results are replaced.
    """
    host, path = url_parts(F.col(quoted(url)))
    parts = add_fields(pages, F.struct(host.alias("host"), path.alias("path")), ["host", "path"])
    ruled = add_fields(parts, F.struct(matching_rule(F.col("host"), F.col("path"), [*block, *allow]).alias("rule")), ["rule"])
    label = unused_name(ruled, "blocked")
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block))
    evidence = F.coalesce(by_rule, F.col(quoted(known))) if known else by_rule
    judged = judge_templates(ruled.withColumn(label, evidence), blocked=label)
    bad = F.coalesce(by_rule, F.col("block_share") >= most_blocked)
    verdict = F.struct(F.when(bad, F.lit("block")).otherwise(F.lit("allow")).alias("verdict"))
    return add_fields(judged, verdict, ["verdict"]).drop(label)
