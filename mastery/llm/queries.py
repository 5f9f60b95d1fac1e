"""Ready-made runs of the corpus operators over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.llm.common import draw_texts
from mastery.llm.decontamination import find_benchmark_text
from mastery.llm.fill_in_middle import fill_in_middle, restore_text
from mastery.llm.language import fit_languages, identify_language
from mastery.llm.mixing import mix_sources
from mastery.llm.near_duplicates import near_duplicates
from mastery.llm.neighbours import nearest_neighbours
from mastery.llm.quality import SAMPLE_PER_LABEL as QUALITY_SAMPLE
from mastery.llm.quality import fit_quality, score_quality
from mastery.llm.repeated_text import remove_repeated_text
from mastery.llm.simhash import simhash_groups
from mastery.llm.toxicity import SAMPLE_PER_LABEL as TOXICITY_SAMPLE
from mastery.llm.toxicity import fit_toxicity, score_toxicity


def held_out() -> Column:
    """A third of the documents, which no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what removing repeated 400-byte strings takes and leaves."""
    found = remove_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that occur in benchmark items and the items."""
    found = find_benchmark_text(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix weighted by source takes."""
    found = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def _labelled(spark: SparkSession, folder: str, label: str, limit: int) -> DataFrame:
    """At most `limit` texts of each value of a label, none of them held out. Labels
    meet hashes of the texts first, so that only the chosen texts are moved."""
    docs = _table(spark, folder, "documents").where(~held_out()).select("doc_id", "text", F.xxhash64("text").alias("_draw"))
    labels = _table(spark, folder, "labels").where(F.col(label).isNotNull()).select("doc_id", label)
    hashed = docs.where("text IS NOT NULL").select("doc_id", "_draw").join(labels, "doc_id")
    return docs.join(F.broadcast(draw_texts(hashed, label, limit)), "_draw").dropDuplicates(["_draw", label]).drop("_draw")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from labels not held out."""
    found = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), fit_toxicity(_labelled(spark, folder, "toxic", TOXICITY_SAMPLE)))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, given its source and the source's languages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    found = score_quality(docs, fit_quality(_labelled(spark, folder, "quality", QUALITY_SAMPLE)), "source", "lang")
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fill-in-the-middle text and the text restored from that."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = restore_text(fill_in_middle(docs))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of close ones."""
    found = simhash_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "fingerprint", "component_id")
