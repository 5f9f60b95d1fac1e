"""How hard each word and question is for a typical learner.

Plain accuracy mixes two things: an item that mostly weak learners meet looks
hard. Here every learner has an ability ``a`` and every item a difficulty ``d``,
and a right answer has the chance ``1 / (1 + exp(d - a))``. The values fitted are
those that minimise the negative log-likelihood of all answers plus half the sum
of all squares, which has exactly one solution.

The fit improves learners and items in turn. With the items held still each
learner is a problem of one number, so one aggregate over the answer counts moves
all of them. The step ``log(1 + |slope| / curvature)`` can't overshoot, because a
logistic curve's curvature changes by at most a factor of ``e`` per unit. Adding
one number to all abilities and difficulties of a lane changes no chance, so each
round also takes out their common mean, which would otherwise shrink slowly.

The error is at most the steepest slope left: slopes and values are tied by a
matrix whose inverse has rows that are positive and add up to one. The fit ends
when no slope exceeds :data:`TOLERANCE`, on data of any size. For learners that is
the slope a step leaves: by the same bound on the curvature, at most
``slope² / (|slope| + curvature)``.

Learners start from the log-odds of their answers, which saves the first rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.sources.store import SnapshotStore

# Largest error of a difficulty; the chance at ability 0 is off by at most this share.
TOLERANCE = 0.01

_LEARNER, _ITEM = "learner", "item"


def answer_counts(answers: dict[str, DataFrame]) -> DataFrame:
    """Answers and right answers per lane, learner and item.

    ``answers`` maps a lane to rows of ``user_id``, ``item`` and ``is_correct``;
    rows without a learner or an item are left out.
    """
    return reduce(DataFrame.unionByName, [
        rows.where("user_id IS NOT NULL AND item IS NOT NULL")
        .groupBy(F.lit(lane).alias("lane"), F.col("user_id").cast("string").alias(_LEARNER),
                 F.col("item").cast("string").alias(_ITEM))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_correct").alias("right"))
        for lane, rows in answers.items()])


def _stepped(pairs: DataFrame, values: dict[str, DataFrame], side: str) -> DataFrame:
    """Every learner or every item with its value, the slope there, and the next value."""
    met = pairs
    for s, table in values.items():
        met = met.join(table.select("lane", s, F.col("value").alias(f"{s}_value")), ["lane", s])
    chance = 1 / (1 + F.exp(F.col("item_value") - F.col("learner_value")))
    over = F.col("n") * chance - F.col("right")
    slope = F.col("value") + F.col("over")
    step = F.signum(slope) * F.log1p(F.abs(slope) / (1 + F.col("bend")))
    return (met.groupBy("lane", side)
            .agg(F.max(f"{side}_value").alias("value"),
                 F.sum(over if side == _LEARNER else -over).alias("over"),
                 F.sum(F.col("n") * chance * (1 - chance)).alias("bend"))
            .select("lane", side, "value", slope.alias("slope"),
                    (slope * slope / (F.abs(slope) + 1 + F.col("bend"))).alias("slope_left"),
                    (F.col("value") - step).alias("next")))


def _centred(values: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``values`` less the mean over learners and items of each lane."""
    both = reduce(DataFrame.unionByName, [t.select("lane", "value") for t in values.values()])
    centre = F.broadcast(both.groupBy("lane").agg(F.avg("value").alias("centre")))
    return {side: t.join(centre, "lane").select(
        "lane", side, (F.col("value") - F.col("centre")).alias("value"))
        for side, t in values.items()}


def item_difficulty(store: SnapshotStore, answers: dict[str, DataFrame],
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Per lane and item: answers, learners, and the chance of a learner of ability 0.

    Every step is written to ``store``, so a lost executor costs one step, and
    Spark knows the size of the values when it chooses how to join them. The answer
    counts are dealt to tasks by learner once and kept, so that rounds move only values.
    """
    pairs = store.write("answer_counts", answer_counts(answers))
    log_odds = F.log((F.sum("right") + 1) / (F.sum("n") - F.sum("right") + 1))
    values = {side: store.write(f"{side}_values", pairs.groupBy("lane", side).agg(start.alias("value")))
              for side, start in ((_LEARNER, log_odds), (_ITEM, F.lit(0.0)))}
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    kept = pairs.repartition(tasks, "lane", _LEARNER).sortWithinPartitions("lane", _LEARNER).persist()
    while True:
        slopes = []
        for side, slope in ((_LEARNER, "slope_left"), (_ITEM, "slope")):
            stepped = store.write(f"{side}_values", _stepped(kept, values, side))
            slopes.append(stepped.select(F.abs(slope).alias("slope")))
            values[side] = stepped.select("lane", side, F.col("next").alias("value"))
        steepest = slopes[0].union(slopes[1]).agg(F.max("slope")).first()[0]
        if steepest is None or steepest <= tolerance:
            break
        values = _centred(values)
    kept.unpersist()
    met = pairs.groupBy("lane", _ITEM).agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("learners"))
    return met.join(stepped.select("lane", _ITEM, "value"), ["lane", _ITEM]).select(
        "lane", _ITEM, "attempts", "learners",
        (1 / (1 + F.exp("value"))).alias("typical_accuracy"))
