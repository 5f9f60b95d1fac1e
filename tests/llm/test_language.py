"""Language identification on documents held out from the fit."""

from __future__ import annotations

from pyspark.sql import functions as F

from mastery.llm.language import fit_languages, identify_language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.where(held_out), model)
    right, rejected, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int")), F.count("*")).first()
    assert right > 0.97 and rejected <= n * 0.01


def test_texts_without_letters_and_far_texts(spark, sf001):
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 34 !", "a"), (4, "é", "a"), (5, "x" * 3000, "a"), (None, "La ciónmente de los ciónado en las", None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, SCORE string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0 and found[1].rejected
    assert found[4].lang_pred in model.languages and found[None].lang_pred == "es"
    assert found[5].rejected and found[5].lang_pred in model.languages
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_language(nothing, fit_languages(nothing)).count() == 0


def test_untaught_language_is_rejected_in_short_and_long_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs.where("lang != 'fr'"))
    unknown = docs.where("lang = 'fr' AND length(text) > 1000")
    for texts in (unknown, unknown.withColumn("text", F.left("text", F.lit(600)))):
        assert identify_language(texts, model).agg(F.avg(F.col("rejected").cast("int"))).first()[0] > 0.8
