"""How often learners still know an item after a break."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forgetting_curve(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Per lane and length of the break in full days, how many answers followed a right
    one to the same item, by how many learners, and the share that was right again.

    ``answers`` maps a lane to its attempts with their ``item``. Attempts of one learner
    on one item at the same time are one answer, right if all of them are; so a double
    submit changes nothing. Rows without a learner, item or time are left out.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(lane).alias("lane"), "user_id", F.col("item").cast("string").alias("item"), "ts",
                  F.coalesce("is_correct", F.lit(False)).alias("right"))
        for lane, df in answers.items()]).dropna(subset=["user_id", "item", "ts"])
    # An item's answers are spread by learner and time before they are put in order.
    single = rows.groupBy("lane", "user_id", "item", "ts").agg(F.bool_and("right").alias("right"))
    before = Window.partitionBy("lane", "user_id", "item").orderBy("ts")
    pairs = (single.withColumns({"was_right": F.lag("right").over(before), "previous": F.lag("ts").over(before)})
             .where("was_right")
             .withColumn("gap_days", F.expr("(unix_micros(ts) - unix_micros(previous)) div 86400000000")))
    return pairs.groupBy("lane", "gap_days").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("learners"),
        F.avg(F.col("right").cast("int")).alias("still_right"))
