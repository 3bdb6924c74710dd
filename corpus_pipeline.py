"""From raw documents to a training mix, in stages that each store their result.

Unreadable documents, near-duplicates and documents that hold benchmark items go,
personal data is masked, and the rest is mixed by source. ``run`` applies all
stages to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import contamination, fingerprints, languages, personal_data, queries
from cinerank.llm.texts import quoted, unused_name
from cinerank.session import new_run_dir


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that some documents name; null texts, texts without a letter and unreadable ones go."""
    try:
        model = languages.train_languages(docs)
    except ValueError:  # no document names a language, so there is nothing to tell apart
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    names = unused_name(docs, "found_language"), unused_name(docs, "found_score")
    named = languages.identify_languages(docs, model, names=names, known_only=True)
    return named.where(F.col(names[0]) != languages.UNKNOWN).drop(*names)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return fingerprints.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.remove_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*map(quoted, docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document; see ``queries.source_mix``."""
    return queries.source_mix(docs)


STAGES = [
    ("language", keep_readable),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the stored documents. Every stage is written to the shared folder and read again by the next."""
    docs, folder = queries.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
