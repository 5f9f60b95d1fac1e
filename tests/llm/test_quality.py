"""Quality scores of documents held out from the fit, and of small sites."""

from __future__ import annotations

from pyspark.sql import functions as F

from mastery.llm.quality import fit_quality, score_quality


def test_held_out_labels(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = score_quality(docs.where(held_out), fit_quality(docs.where(~held_out)), "source", "lang")
    c = {(r.quality, r.predicted): r["count"] for r in found.groupBy("quality", "predicted").count().collect()}
    assert c[1, 1] > 0.97 * (c[1, 1] + c.get((1, 0), 0)) and c[0, 0] > 0.8 * (c[0, 0] + c.get((0, 1), 0)), c


def test_sites_shift_scores_by_their_size(spark):
    good, poor = "Plain words stand in this short text about nothing.", "!!! ### $$$ ZZZ ZZZ ZZZ 123"
    rows = [(i, good, 1, "a", "x") for i in range(60)] + [(100 + i, poor, 0, "b", None) for i in range(60)]
    rows += [(500, good, None, "b", None), (501, good, None, "new", "x"), (502, None, None, None, None), (None, "", None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, source string, SCORE string")
    found = {r.doc_id: r for r in score_quality(docs, fit_quality(docs), "source", "source").collect()}
    assert found[0].score > found[501].score > found[500].score and found[100].predicted == 0
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0)), "source", "source").count() == 0
