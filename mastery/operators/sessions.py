"""Practice sessions: stretches of a learner's attempts without a long break."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BREAK_MINUTES = 30


def practice_sessions(attempts: Mapping[str, DataFrame], minutes: int = BREAK_MINUTES) -> DataFrame:
    """One row per session, from the attempts of each subject.

    A session ends where more than ``minutes`` pass until the learner's next attempt in
    any subject. Attempts without a learner or time are left out, repeated ones count
    each time, and an answer with no correctness flag isn't right.

    Attempts within one stretch of ``minutes`` by the clock can't be further apart, so each
    stretch of a learner is added up first, without sorting the attempts. What is left to
    put in order is one row a stretch, however many attempts a shared account makes. A
    session is then the difference of running totals between two breaks, which needs no
    table of all sessions in memory.
    """
    names, pause = sorted(attempts), minutes * 60_000_000
    micros = F.unix_micros("ts")
    rows = reduce(DataFrame.unionByName, [
        attempts[name].where("user_id IS NOT NULL AND ts IS NOT NULL").select(
            "user_id", "ts", (micros - F.pmod(micros, F.lit(pause))).alias("stretch"), "is_correct",
            F.lit(i).alias("subject"))
        for i, name in enumerate(names)])
    counts = {f"_n{i}": F.count_if(F.col("subject") == i) for i in range(len(names))}
    stretches = rows.groupBy("user_id", "stretch").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_if("is_correct").alias("right"), *[n.alias(c) for c, n in counts.items()])

    in_order = Window.partitionBy("user_id").orderBy("started_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.col("next").isNull() | (F.unix_micros("next") - F.unix_micros("ended_at") > pause)
    last = stretches.select(
        "user_id", "ended_at", F.lead("started_at").over(in_order).alias("next"),
        F.first("started_at").over(so_far).alias("first"), "started_at",
        *[F.sum(c).over(so_far).alias(c) for c in ("right", *counts)]).where(ends)
    sessions = last.select(
        "user_id", F.coalesce(F.lag("next").over(in_order), "first").alias("started_at"), "ended_at",
        *[(F.col(c) - F.lag(c, 1, 0).over(in_order)).alias(c) for c in ("right", *counts)])
    total = reduce(lambda a, b: a + b, [F.col(c) for c in counts])
    practised = [F.when(F.col(c) > 0, F.lit(name)) for c, name in zip(counts, names)]
    return sessions.select("user_id", "started_at", "ended_at", total.alias("attempts"),
                           (F.col("right") / total).alias("accuracy_rate"),
                           F.array_compact(F.array(*practised)).alias("subjects"))
