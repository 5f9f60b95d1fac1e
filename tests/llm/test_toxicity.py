"""Toxicity scores of documents held out from the fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastery.llm.toxicity import fit_toxicity, score_toxicity


def test_held_out_labels(spark, sf001):
    docs = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    joined = docs.join(labels, "doc_id").where("quality = 1")  # some junk is labelled toxic without a toxic word
    model = fit_toxicity(joined.where(~held_out))
    found = score_toxicity(joined.where(held_out), model)
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_odd_rows(spark):
    rows = [(1, None, 1, None), (2, "", 1, 3), (3, "!!", 0, 3), (None, "plain words", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, Score int")
    found = score_toxicity(docs, fit_toxicity(docs)).collect()
    assert len(found) == 4 and all(r.predicted == 0 and 0 <= r.score < 0.7 for r in found)
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0))).count() == 0


@pytest.mark.parametrize("words, letters", [(300, 7), (3, 3)])
def test_rare_and_short_toxic_words(spark, words, letters):
    """All words are made up, the toxic ones too."""
    rng = np.random.default_rng(words)
    word = lambda n: "".join(rng.choice(list("abcdefghijklmnoprstuvw"), n))
    plain, toxic = [word(rng.integers(2, 10)) for _ in range(3000)], [word(letters) for _ in range(words)]
    rows = []
    for i in range(4000):
        text = list(rng.choice(plain, 60))
        for _ in range(3 * (i % 4 == 0)):
            text[rng.integers(0, 60)] = toxic[rng.integers(0, words)]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs.where("doc_id >= 2000"), fit_toxicity(docs.where("doc_id < 2000")))
    c = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert c.get((1, 1), 0) > 0.75 * 500 and c.get((0, 1), 0) < 0.05 * 1500
