"""Held-out accuracy of the trained models, and the promises of their parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import languages, quality
from cinerank.llm.boosting import fit_trees
from cinerank.llm.queries import judge_quality, predict_languages, read
from tests.llm.rows import documents, prose


def test_languages_of_documents_never_trained_on(spark, sf001):
    found = predict_languages(spark, sf001).where("held_out").join(read(spark, sf001, "documents"), "doc_id")
    right, total = found.agg(F.count(F.when(F.col("lang_pred") == F.col("lang"), 1)), F.count("lang")).first()
    assert total > 100 and right >= 0.97 * total


def test_texts_without_letters_have_no_language(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("lost", None)]
    model = languages.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en")
    found = languages.identify_languages(documents(spark, [None, "", "12 + 3²", "und der", "and the"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "de", "en"]
    with pytest.raises(ValueError):
        languages.train_languages(spark.createDataFrame([], "text string, lang string"))


def test_scores_do_not_depend_on_the_batch():
    model = languages.LanguageModel(("a", "b", "c"), np.random.default_rng(0).normal(size=(languages.BUCKETS, 3)).astype("float32") / 50)
    texts = ["x", prose(1, 9000), "short text", prose(2, 40), prose(3, 20_000), "é"]
    together = model.score(texts)
    assert np.allclose(together, np.concatenate([model.score([t]) for t in texts]))


def test_trees_learn_and_keep_their_directions():
    random = np.random.default_rng(1)
    x = random.uniform(size=(4000, 3))
    y = (random.uniform(size=4000) < np.clip(x[:, 0] - 0.5 * np.sin(9 * x[:, 1]) ** 2, 0.02, 0.98)).astype(float)
    trees = fit_trees(x, y, (1, -1, 0))
    base = x[:200]
    for feature, direction in ((0, 1), (1, -1)):
        steps = np.stack([trees.margin(np.where(np.arange(3) == feature, v, base)) for v in np.linspace(0, 1, 41)])
        assert (np.diff(steps, axis=0) * direction >= -1e-9).all()
    free = fit_trees(x, y, (0, 0, 0)).probability(x)
    assert ((free > 0.5) == (y > 0.5)).mean() > 0.7


def test_quality_agrees_with_labels(spark, sf001):
    judged = judge_quality(spark, sf001).where("not base_failed").join(read(spark, sf001, "labels").withColumnRenamed("quality", "good"), "doc_id")
    right, total = judged.agg(F.count(F.when(F.col("kept") == (F.col("good") == 1), 1)), F.count("*")).first()
    assert total > 100 and right >= 0.95 * total


def test_quality_without_labels_keeps_all(spark):
    docs = quality.add_statistics(documents(spark, [prose(1, 80), None]))
    labels = spark.createDataFrame([(None, 1), (9, 1)], "doc_id bigint, quality int")
    judged = quality.judge(docs, quality.train_quality(docs, labels))
    assert [r.quality > 0.9 for r in judged.collect()] == [True, True]
