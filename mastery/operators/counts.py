"""How much a lane run covers: learners, lessons, attempts and groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.sources.daily import utc_day

# Sketches of 2**14 registers have a standard error of 0.8%, which keeps an
# estimate within 5% of the exact count with a wide margin.
SKETCH_BITS = 14
SKETCHED = ("users", "lessons", "groups")


def run_counts(lane_stats: Mapping[str, DataFrame], approx: bool = False) -> DataFrame:
    """One row per lane from its group statistics.

    ``lane_stats`` maps a lane name to its group statistics. Learners and
    lessons are distinct non-NULL ids among the counted attempts, which are
    exactly the ids among the groups; attempts add up the groups' totals. So
    the counts come from the (much smaller) aggregate instead of the raw log.
    With ``approx`` the two distinct counts are HyperLogLog estimates, which
    need no shuffle of distinct values; attempts and groups stay exact.
    """
    def distinct(c: str):
        return (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)), F.lit(0))
                if approx else F.count_distinct(c))

    parts = [
        stats.agg(distinct("user_id").alias("users"),
                  distinct("lesson_id").alias("lessons"),
                  F.coalesce(F.sum("attempts_total"), F.lit(0)).alias("attempts"),
                  F.count(F.lit(1)).alias("groups"))
        .select(F.lit(lane).alias("lane"),
                *[F.col(c).cast("long").alias(c)
                  for c in ("users", "lessons", "attempts", "groups")])
        for lane, stats in lane_stats.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per day (UTC) of attempt ``rows``, sketches of the learners, the lessons and the
    groups of ``keys`` they hold. Attempts without a time share the day NULL.

    Sketches of any days, or of the same day from several runs, can be merged: what
    occurs in both counts once. A NULL id is no learner or lesson, but makes a group.
    """
    group = F.xxhash64(*keys, *[F.col(k).isNull() for k in keys])
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(*[
        F.hll_sketch_agg(c, SKETCH_BITS).alias(name)
        for name, c in zip(SKETCHED, (F.col("user_id"), F.col("lesson_id"), group))])


def estimated(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Distinct learners, lessons and groups of each ``by`` (default: of all rows together)."""
    return sketches.groupBy(*by).agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).alias(c) for c in SKETCHED])
