"""Health checks over the insight tables, the word dimension and the marks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.functions.text import has_text
from mastery.operators.dimension import bounded_broadcast
from mastery.operators.merge import null_safe_on, source_col
from mastery.operators.stats import VOCABULARY_COURSES, vocabulary_attempts

# Model version of lesson rows whose summary was written with their statistics.
SUMMARISED_VERSION = "phase1-v1+llm"


def _item(c: str | None) -> Column:
    return F.col(c).cast("string") if c else F.lit(None).cast("string")


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str], str | None]]) -> DataFrame:
    """Keys held by two or more rows of an insight table.

    ``tables`` maps a table name to (table, key columns, item column or None).
    GROUP BY compares NULL keys as equal, which is exactly the case a plain
    unique index lets through.
    """
    parts = []
    for name, (df, keys, item) in tables.items():
        g = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1))
        parts.append(g.select(F.lit(name).alias("source_table"), "user_id", "lesson_id",
                              _item(item).alias("item"), F.col("copies").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def drift(lanes: Mapping[str, tuple[DataFrame, DataFrame, Sequence[str], str]]) -> DataFrame:
    """Stored rows whose ``attempts_total`` differs from a full recompute.

    ``lanes`` maps a lane name to (stored table, recomputed stats with one row
    per key, key columns, item column). Only keys the recompute has appear;
    each repeated stored row appears once.
    """
    parts = []
    for lane, (stored, actual, keys, item) in lanes.items():
        a = actual.select(*[F.col(k).alias(source_col(k)) for k in keys],
                          F.col("attempts_total").alias("actual_total"))
        j = stored.join(a, null_safe_on(keys), "inner")
        parts.append(
            j.where(~F.col("attempts_total").eqNullSafe(F.col("actual_total")))
            .select(F.lit(lane).alias("lane"), "user_id", "lesson_id",
                    _item(item).alias("item"),
                    F.col("attempts_total").cast("long").alias("stored_total"),
                    F.col("actual_total").cast("long").alias("actual_total")))
    return reduce(DataFrame.unionByName, parts)


def stale_summaries(lessons: DataFrame) -> DataFrame:
    """Lesson rows holding a summary older than their statistics.

    A summarised row carries the summarised model version; when a later merge
    rewrites the statistics it resets the version but keeps the summary text.
    """
    stale = has_text(F.col("summary_text")) & ~F.coalesce(
        F.col("model_version") == F.lit(SUMMARISED_VERSION), F.lit(False))
    return lessons.where(stale).select(
        "user_id", "course_id", "lesson_id", "summary_text", "evaluated_at", "model_version")


def progress_marks(marks: DataFrame, data_marks: Mapping[str, DataFrame]) -> DataFrame:
    """Each lane job's stored mark next to the newest attempt its table holds.

    ``data_marks`` maps a job name to its insight table.
    """
    spark = marks.sparkSession
    parts = [t.agg(F.max("last_attempt_at").alias("data_mark"))
             .select(F.lit(job).alias("job_name"), "data_mark")
             for job, t in data_marks.items()]
    implied = reduce(DataFrame.unionByName, parts)
    jobs = spark.createDataFrame([(j,) for j in data_marks], "job_name string")
    stored = marks.groupBy("job_name").agg(F.max("last_processed_at").alias("checkpoint_at"))
    return (jobs.join(stored, "job_name", "left").join(implied, "job_name", "left")
            .select("job_name", "checkpoint_at", "data_mark"))


def ambiguous_headwords(words: DataFrame) -> DataFrame:
    """Lower-cased headwords held by two or more word ids (no trimming)."""
    return (words.where(F.col("headword").isNotNull())
            .groupBy(F.lower("headword").alias("headword"))
            .agg(F.array_sort(F.collect_list("word_id")).alias("word_ids"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def unmatched_headwords(attempts: DataFrame, words: DataFrame,
                        courses: tuple[int, ...] = VOCABULARY_COURSES) -> DataFrame:
    """Vocabulary headwords, as logged, that resolve to no word.

    An anti join against the lower-cased dimension (broadcast when small),
    then one aggregate per logged headword.
    """
    a = vocabulary_attempts(attempts, courses).where(F.col("headword").isNotNull())
    known = bounded_broadcast(words.where(F.col("headword").isNotNull())
                              .select(F.lower("headword").alias("_match")).distinct())
    misses = a.join(known, F.lower(a["headword"]) == F.col("_match"), "left_anti")
    return misses.groupBy("headword").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("user_id").alias("users"),
        F.max("ts").alias("last_seen"))
