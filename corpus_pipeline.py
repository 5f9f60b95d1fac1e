"""Prepare a training corpus: from raw documents to a weighted mix of sources.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last adds how often each is taken. `run` writes every
stage's result as Parquet, so that a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastery.llm.common import Scratch
from mastery.llm.decontamination import find_benchmark_text
from mastery.llm.language import fit_languages, identify_language
from mastery.llm.mixing import mix_sources
from mastery.llm.near_duplicates import near_duplicates
from mastery.llm.repeated_text import remove_repeated_text


PASSAGE_BYTES = 160  # the least length at which passages are looked up
PASSAGE_WORDS = 50


def _apart(docs: DataFrame) -> DataFrame:
    """The same rows under names that no operator gives its results."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _own(found: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of `docs` again, with the new text, if any, and its length."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"own_{c}")).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those far from every known language."""
    found = identify_language(_apart(docs), fit_languages(docs), text="own_text", keep_text=True)
    return _own(found.where("NOT rejected"), docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids can be missing or used twice, so a hash of the text tells documents of
    one id apart; those without an id come last. Of equal rows one stays."""
    key = F.struct(
        F.col("own_doc_id").isNull().alias("unnamed"), F.coalesce("own_doc_id", F.lit(0)).alias("id"),
        F.coalesce(F.unhex(F.md5("own_text")), F.lit(b"")).alias("hash"))
    keyed = _apart(docs).withColumn("key", key)
    kept = near_duplicates(keyed.select("key", "own_text"), text="own_text", id_column="key").where("kept").select("key")
    first = Window.partitionBy("key").orderBy(*[c for c in keyed.columns if c not in ("key", "own_text")])
    once = keyed.join(kept, "key", "left_semi").withColumn("copy", F.row_number().over(first))
    return _own(once.where("copy = 1"), docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of passages of about PASSAGE_WORDS words or more that occur more than once,
    leave one copy. A document that only holds such copies stays, with an empty text."""
    found = remove_repeated_text(
        _apart(docs), text="own_text", id_column="own_doc_id", window=PASSAGE_BYTES, keep_first=True, least_words=PASSAGE_WORDS)
    return _own(found, docs, F.expr("make_valid_utf8(CAST(kept AS STRING))"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the words that occur in benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").withColumnRenamed("text", "own_text")
    found = find_benchmark_text(_apart(docs), benchmark, text="own_text", keep_text=True)
    left = F.expr("""
        CASE WHEN size(hit_words) = 0 THEN own_text ELSE CAST(aggregate(
            hit_words, struct(0 AS at, CAST('' AS BINARY) AS kept),
            (a, s) -> struct(s.end AS at, a.kept || substring(CAST(own_text AS BINARY), a.at + 1, s.start - a.at) AS kept),
            a -> a.kept || substring(CAST(own_text AS BINARY), a.at + 1)) AS STRING) END""")
    return _own(found, docs, left)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes words from, with their numbers."""
    drawn_by = F.coalesce("doc_id", F.xxhash64("text"))
    mixed = mix_sources(docs.withColumns({"_words": F.col("text"), "_id": drawn_by}), text="_words", id_column="_id")
    return mixed.where("taken > 0").drop("_id")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark_text),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of `folder`."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, folder), name)
    return docs
