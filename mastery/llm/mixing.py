"""Mix sources to target weights by Sainte-Laguë apportionment of word blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.common import Scratch

WEIGHTS = (5, 2, 1)
SHARD_WORDS = 2_000_000


def _source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Add to (source, source_size) a `target`: all words shared by weight,
    where no source gives more than `repeats` times its size. Sources fill up
    in the order of size against weight; the rest share what is left."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", (F.col("source_size") * repeats).cast("double"))
    by_fill = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything)
    full_before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    filled = limited.withColumn("level", (total - full_before) / left).withColumn("open", F.expr("limit > level * weight"))
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), F.col("weight") * level).otherwise(F.col("limit"))
    return filled.select("source", "source_size", target.alias("target"), "limit")


def apportion(parties: DataFrame, by: Sequence[str], votes: str, seats: str, order: str) -> DataFrame:
    """Add `won`: Sainte-Laguë shares of the `seats` of each group `by`.

    A party's quotients are votes / 1, 3, 5, ...; the highest ones win. Those
    that surely win are counted by division, so only about two quotients per
    party are ranked, however many seats there are. `order` settles ties and
    must be unique within the group.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    total, n = F.sum(votes).over(group), F.count("*").over(group)
    sure = lambda shift: F.when(total > 0, F.floor(F.col(votes) * F.greatest(F.lit(0.0), F.col(seats) + shift * n / 2) / total + 0.5)).otherwise(0)
    counted = parties.withColumn("_low", sure(-1)).withColumn("_high", sure(1))
    counted = counted.withColumn("_left", F.col(seats) - F.sum("_low").over(group))
    quotients = counted.withColumn("_k", F.explode(F.sequence("_low", "_high")))
    best = group.orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), order, "_k")
    wins = (F.row_number().over(best) <= F.col("_left")) & (F.col(votes) > 0)
    ranked = quotients.withColumn("_win", wins.cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_low") + F.sum("_win")).alias("won"))


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id",
    weights: Sequence[float] = WEIGHTS, repeats: int = 3, seed: int = 1, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Say how many words of each document a mix of the sources takes.

    The mix has as many words as the documents. Sources in code point order
    (null last) get the weights in turn; none gives more than `repeats` times
    its words, and the others share what it can't give. The words are dealt as
    equal blocks: first to sources, then to the shards of a source, both by
    Sainte-Laguë. A shard lays out its documents in an order drawn from `seed`
    and gives its blocks from the front, again from the start when it has given
    everything, so the last document it gives can be taken in part.

    Returns the input columns but the text, with size (words of the text, 0 for
    null), source_size, target (words wanted from the source) and taken.
    Input columns of these names are replaced. The same rows and seed give the
    same mix. Large sources have many shards, so none is sorted in one task.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.drop("source_size", "target", "taken").withColumn("size", size).drop(text)
    sized = scratch.table(sized, "sizes")
    sources = _source_targets(sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size")), weights, repeats)

    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1.0), F.coalesce(F.pow(F.lit(2.0), F.floor(F.log2(smallest / 64))), F.lit(1.0)))
    blocks = F.round(F.sum("source_size").over(everything) / F.col("block"))
    sources = sources.withColumn("block", block).withColumn("blocks", blocks)
    sources = sources.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    sources = apportion(sources, [], "target", "blocks", "place").withColumnRenamed("won", "quota")
    sources = sources.withColumn("shards", F.ceil(F.col("source_size") / shard_words) + 1)
    sources = scratch.table(sources.select("source", "source_size", "target", "block", "quota", "shards"), "sources")

    draw = F.xxhash64(F.lit(seed), id_column)
    placed = sized.join(sources.withColumnRenamed("source", "_source"), sized[source].eqNullSafe(F.col("_source")))
    placed = placed.withColumn("_draw", draw).withColumn("_shard", F.pmod(F.xxhash64("_draw"), "shards"))
    shards = placed.groupBy("_source", "_shard", "quota", "block").agg(F.sum("size").alias("words"))
    shards = apportion(shards, ["_source"], "words", "quota", "_shard")
    shards = shards.select(F.col("_source").alias("_s"), F.col("_shard").alias("_n"), "words",
                           F.least(F.col("won") * F.col("block"), F.col("words") * repeats).cast("long").alias("gives"))

    same = placed["_source"].eqNullSafe(F.col("_s")) & (placed["_shard"] == F.col("_n"))
    line = Window.partitionBy("_source", "_shard").orderBy("_draw", id_column, "size")
    laid = placed.join(shards, same).withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    again = F.expr("CASE WHEN words > 0 THEN gives div words ELSE 0 END")
    part = F.greatest(F.lit(0), F.least("_end", F.col("gives") - again * F.col("words")) - (F.col("_end") - F.col("size")))
    kept = [c for c in sized.columns if c != "size"]
    return laid.select(*[F.col(c) for c in kept], "size", "source_size", "target", (again * F.col("size") + part).alias("taken"))
