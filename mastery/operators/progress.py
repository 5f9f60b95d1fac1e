"""Each learner's results month by month, in every subject."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.operators.stats import vocabulary_attempts


def utc_month(ts: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int")), "month")


def progress_history(attempts: DataFrame, spelling_attempts: DataFrame,
                     math_attempts: DataFrame) -> DataFrame:
    """One row per (lane, learner, month) with attempts, and the totals up to then.

    Attempts without a time belong to no month and are left out; learners
    without an id count as one. The log is reduced to months before the running
    totals, so the window sees a few rows per learner, however active.
    """
    lanes = {"synonym": vocabulary_attempts(attempts), "spelling": spelling_attempts,
             "math": math_attempts}
    months = reduce(DataFrame.unionByName, [
        rows.where(F.col("ts").isNotNull())
        .groupBy("user_id", utc_month("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("is_correct").alias("_right"))
        .withColumn("lane", F.lit(lane))
        for lane, rows in lanes.items()])
    so_far = (Window.partitionBy("lane", "user_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = months.withColumns({"attempts_to_date": F.sum("attempts").over(so_far),
                                 "_right_to_date": F.sum("_right").over(so_far)})
    return totals.select(
        "lane", "user_id", "month", "attempts",
        (F.col("_right") / F.col("attempts")).alias("accuracy_rate"), "attempts_to_date",
        (F.col("_right_to_date") / F.col("attempts_to_date")).alias("accuracy_to_date"))
