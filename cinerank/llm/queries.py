"""The operators applied to stored tables: one function of (spark, folder of tables) for each."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    byte_network,
    contamination,
    credentials,
    fingerprints,
    languages,
    licenses,
    mixing,
    personal_data,
    phrases,
    quality,
    repeats,
    url_templates,
    vector_codes,
)
from cinerank.llm.texts import long_size, span_text, spans_of
from cinerank.session import materialize

#: Domains and folders that are blocked or allowed before anything is learned.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def word_count(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_mix(docs: DataFrame, uses: int = 3) -> DataFrame:
    """A mix as large as ``docs`` in which sources weigh 1, 2, 3, 1, ... in order of name.

    Returns doc_id, size (words), source_size, target (words wanted from its
    source) and taken (words used, repeats counted). Null is the last source.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = materialize(sized)
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).collect())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    quotas = mixing.shared_quotas(sizes, {name: 1 + i % 3 for i, name in enumerate(names)}, uses)
    mixed = mixing.mix_sources(sized.withColumn("sources", F.array("source")), quotas, uses=uses)
    rows = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_size": pa.array([sizes[n] for n in names], pa.int64()),
            "target": pa.array([quotas[n] for n in names], pa.float64()),
        }
    )
    targets = docs.sparkSession.createDataFrame(rows)
    both = mixed.join(targets, F.col("source").eqNullSafe(F.col("name")))
    taken = (F.col("size") * F.size("taken_by")).alias("taken")
    return both.select("doc_id", "size", "source_size", "target", taken, "source")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document is used in a weighted mix of all sources."""
    return source_mix(read(spark, tables, "documents"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without passages of 35 words or more that also stand elsewhere, as a digest."""
    docs = repeats.remove_repeats(read(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _digest(spans: Column) -> Column:
    return F.sha2(span_text(spans), 256)


def scan_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: numbers of finds by kind, and all spans."""
    docs = personal_data.find_personal_data(read(spark, tables, "documents").select("doc_id", "text"))
    base = personal_data.KINDS[:4]
    return docs.select(
        "doc_id",
        *(long_size(spans_of(F.col("spans"), kind)).alias(f"n_{kind}") for kind in base),
        _digest(spans_of(F.col("spans"), *base)).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of each document and whether it is kept, by hard rules and then by the trained trees."""
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    docs = materialize(quality.add_statistics(documents.select("doc_id", "text")).drop("text"))
    judged = quality.judge(docs, quality.train_quality(docs, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    found = fingerprints.near_duplicates(read(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, from a model that never saw a fifth of them."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.train_languages(docs.where(~held_out))
    named = languages.identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: numbers of finds by kind, and all spans."""
    docs = credentials.find_secrets(read(spark, tables, "documents").select("doc_id", "text"))
    base = credentials.KINDS[:3]
    return docs.select(
        "doc_id",
        *(long_size(spans_of(F.col("spans"), kind)).alias(f"n_{kind}") for kind in base),
        _digest(spans_of(F.col("spans"), *base)).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def find_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    hits = contamination.contaminated(docs, read(spark, tables, "benchmark")).select("doc_id", F.explode("hits").alias("hit"))
    return hits.select("doc_id", F.col("hit.item").alias("item_id"), "hit.n_item_shingles", "hit.n_shared", "hit.containment")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in each document: places of exact phrases, and labels of all finds."""
    docs = licenses.find_notices(read(spark, tables, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda n: n["exact"])
    words = F.transform(exact, lambda n: n["word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    return docs.select(
        "doc_id",
        "n_words",
        long_size(exact).alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of each page is blocked, by rule or by what is learned about its template.

    Pages whose text is a labelled document tell good templates from bad ones.
    """
    labels = read(spark, tables, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    texts = read(spark, tables, "documents").select("doc_id", url_templates.text_key(F.col("text")).alias("key"))
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    pages = url_templates.judge_by_text(pages, texts.join(labels, "doc_id")).drop("html")
    judged = url_templates.filter_urls(pages, block=BLOCKED_URLS, allow=ALLOWED_URLS, known="bad_text")
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "block_share")


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """A short code for each vector, with its error and that of all vectors of its label."""
    coded, books = vector_codes.compress_vectors(read(spark, tables, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    both = coded.join(by_label, F.col("label").eqNullSafe(F.col("own_label")))
    code = F.lower(F.hex("code")).alias("code")
    return both.select("vec_id", code, "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is a good one, from a network that never saw the labels of a third of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = byte_network.train_network(docs.where(~held_out), read(spark, tables, "labels").where(~held_out))
    scored = byte_network.score_documents(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(read(spark, tables, "documents").select("text", "lang"))
