"""Progress marks: one timestamp per job in the ``job_checkpoints`` table.

A mark is the newest attempt time a job has folded into its insight table; the
next incremental run reads only attempts strictly after it. Marks travel as
epoch microseconds so that no time zone conversion happens on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.sources.daily import DAY, utc_day

SYNONYM_JOB = "synonym_ai_phase1"
SPELLING_JOB = "spelling_ai_phase1"
MATH_JOB = "math_ai_phase1"
LANE_JOBS = (SYNONYM_JOB, SPELLING_JOB, MATH_JOB)


def read_mark(marks: DataFrame, job_name: str) -> int | None:
    """The job's mark in microseconds, or None when missing or NULL.

    The newest one counts if a job has several rows.
    """
    return (marks.where(F.col("job_name") == job_name)
            .agg(F.max(F.unix_micros("last_processed_at"))).first()[0])


def mark_literal(micros: int | None) -> Column:
    """A timestamp literal for a mark in microseconds (NULL for None)."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def after_mark(attempts: DataFrame, since: int | None) -> DataFrame:
    """Attempts strictly newer than the mark; all of them when there is no mark.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter. Of a
    log kept by day (:mod:`mastery.sources.daily`), only the folders of the mark's
    day and later ones are read.
    """
    if since is None:
        return attempts
    if DAY in attempts.columns:
        attempts = attempts.where(F.col(DAY) >= utc_day(mark_literal(since)))
    return attempts.where(F.col("ts") > mark_literal(since))


def with_marks(marks: DataFrame, new_marks: dict[str, int | None]) -> DataFrame:
    """``marks`` with each job in ``new_marks`` set to its new value.

    A None value keeps the old mark. Jobs missing from the table are added.
    Other jobs' rows are kept unchanged.
    """
    spark = marks.sparkSession
    updates = spark.createDataFrame(
        [(job, m) for job, m in new_marks.items()],
        "job_name string, new_micros long")
    joined = marks.join(updates, "job_name", "full_outer")
    new_ts = F.timestamp_micros(F.col("new_micros"))
    return joined.select(
        "job_name",
        F.coalesce(new_ts, F.col("last_processed_at")).alias("last_processed_at"))
