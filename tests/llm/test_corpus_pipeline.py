"""The corpus pipeline from end to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline as cp


def test_stages_keep_clean_documents_and_drop_copies(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = [r.text for r in docs.where("lang = 'en'").limit(40).collect()]
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    own = [(i, t, "en", "a", len(t)) for i, t in enumerate(lines)]
    own += [(100, lines[0], "en", "b", 1), (101, None, "en", "b", 0), (102, "12 + 34", "en", "b", 7), (103, f"Reion thandly. {item} Ofthe ener.", "en", None, 9)]
    kept = spark.createDataFrame(own, docs.schema)
    sizes = {}
    for name, stage in cp.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        sizes[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(40)) | {100, 103} == set(sizes["language"])
    assert 100 not in sizes["near_duplicates"] and 0 in sizes["near_duplicates"]
    assert sizes["benchmark"][103].replace(" .", " ").split() == "Reion thandly. Ofthe ener.".split()
    mixed = cp.weighted_mix(spark, kept, sf001).collect()
    assert {"taken", "text"} <= set(mixed[0].asDict()) and all(r.taken > 0 for r in mixed)


def test_run(spark, sf0001):
    assert cp.run(spark, sf0001).count() > 0


def test_documents_without_an_id_or_with_a_used_one_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [r.text for r in docs.where("lang = 'en'").orderBy("doc_id").limit(5).collect()]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip([None, None, 7, 7, 8], texts)]
    table = spark.createDataFrame(rows + [rows[0], rows[2], (9, texts[4], "en", "a", 1)], docs.schema)
    kept = cp.one_of_near_duplicates(spark, table, sf001)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((r[0] or 0, r[1]) for r in rows)
    mixed = cp.weighted_mix(spark, spark.createDataFrame(kept.collect(), docs.schema), sf001)
    assert sorted(r.text for r in mixed.collect()) == sorted(texts)


def test_own_columns_come_back_unchanged(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").orderBy("doc_id").limit(30)
    names = ["score", "kept", "items", "removed", "key", "n_words"]
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in names})
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    for _, stage in cp.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        for r in found.collect():
            assert [r[c] for c in names] == [f"{c}{r.doc_id}" for c in names]
        assert stage(spark, docs.limit(0), sf001).count() == 0
    assert set(names) <= set(cp.weighted_mix(spark, docs, sf001).columns)


def test_one_copy_of_a_passage_of_short_words_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rng = np.random.default_rng(12)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 900, 200)) for _ in range(9)]
    passage = " ".join(f"{a}{b}{b if b < 'd' else ''}" for a in "abcdefgh" for b in "bcdefgh")[: 55 * 3 + 15]
    assert 50 < len(passage.split()) < 60
    rows = [(i, f"{t} {passage} {t[::-1]}" if i < 3 else t, "en", "a", 1) for i, t in enumerate(texts)] + [(99, None, "en", "a", 0)]
    found = {r.doc_id: r.text for r in cp.without_repeated_passages(spark, spark.createDataFrame(rows, docs.schema), sf001).collect()}
    middle = " ".join(passage.split()[1:-1])
    assert sum(middle in found[i] for i in range(3)) == 1
    assert all(found[i] == texts[i] for i in range(3, 9)) and found[99] == ""
