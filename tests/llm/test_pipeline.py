"""Every stage of the corpus pipeline on odd rows and empty tables, and the whole run."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import prose

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, lang_pred string, hits string, fingerprint string"


def tables(spark, folder, rows):
    """A folder with the given documents and one benchmark item; the item is made up."""
    docs = spark.createDataFrame([(*row, None if row[1] is None else len(row[1]), "own", "own", "own", "own") for row in rows], KINDS)
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, prose(77, 30)), (2, None), (None, "x")], "item_id bigint, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_on_odd_rows(spark, workdir):
    rows = [
        (1, prose(1, 400), "en", "a"),
        (2, prose(1, 400), "en", None),  # a copy
        (3, f"{prose(3, 200)} {prose(77, 30)}", "en", "a"),  # holds the item
        (4, f"{prose(4, 100)} write to a@b.example", None, "b"),
        (5, None, "en", "b"),
        (6, "", None, None),
        (7, "12 34", "de", "a"),
        (8, prose(8, 30_000), "de", None),
        (8, prose(8, 30_000), "de", None),
        (None, prose(9, 50), None, "c"),
        (10, "\u0416\u0449\u044a\u044e \u042d\u0444\u0451\u0439 " * 20, None, "c"),  # letters of no known language
    ]
    docs = tables(spark, workdir, rows)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, workdir)
        assert found.schema.names == docs.schema.names
        assert stage(spark, docs.limit(0), workdir).count() == 0
        found.write.parquet(f"{workdir}/{len(kept)}.parquet")
        docs = spark.read.parquet(f"{workdir}/{len(kept)}.parquet")
        kept[name] = sorted(r.doc_id or 0 for r in docs.collect())
    assert list(kept.values()) == [[0, 1, 2, 3, 4, 8, 8], [0, 1, 3, 4, 8], [0, 1, 4, 8], [0, 1, 4, 8]]
    masked = docs.filter("doc_id = 4").first()
    assert masked.text.endswith("write to [email]") and masked.n_chars == len(masked.text) and masked.spans == "own"
    mix = corpus_pipeline.mix(spark, docs, workdir)
    assert mix.count() == 4 and corpus_pipeline.mix(spark, docs.limit(0), workdir).count() == 0
    assert sorted(map(str, corpus_pipeline.run(spark, workdir).collect())) == sorted(map(str, mix.collect()))
