"""Per-learner overview across the three subjects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.functions.measures import combined_state, row_state
from mastery.operators.stats import lesson_attempts


def learner_overview(attempts: DataFrame, spelling_attempts: DataFrame,
                     math_attempts: DataFrame) -> DataFrame:
    """One row per (lane, learner) with the learner's totals in that subject.

    Vocabulary counts the attempts of vocabulary lessons (any headword, as the
    lesson measures do); spelling and math count every attempt. ``lessons`` is
    the number of distinct lessons the learner attempted. Grouping by learner
    alone stays balanced for very active learners: the measures aggregate
    partially on the map side, and the distinct lesson count is first grouped
    by (learner, lesson), which spreads one learner over many partitions.
    """
    lanes = {
        "synonym": lesson_attempts(attempts),
        "spelling": spelling_attempts,
        "math": math_attempts,
    }
    parts = []
    for lane, rows in lanes.items():
        g = (rows.select("user_id", "lesson_id", *row_state())
             .groupBy("user_id")
             .agg(*combined_state(), F.count_distinct("lesson_id").alias("lessons")))
        parts.append(g.select(
            F.lit(lane).alias("lane"), "user_id",
            F.col("n_total").alias("attempts_total"),
            F.col("n_incorrect").alias("attempts_incorrect"),
            (F.col("n_correct") / F.col("n_total")).alias("accuracy_rate"),
            F.when(F.col("n_timed") > 0, F.col("sum_response_ms") / F.col("n_timed"))
            .alias("avg_response_ms"),
            "last_attempt_at",
            F.col("lessons").cast("long").alias("lessons")))
    return reduce(DataFrame.unionByName, parts)
