"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor. The word
# dimension holds a few thousand rows; a table past this bound is joined with a
# shuffle instead, so a growing dimension degrades to a slower plan, never to
# an executor running out of memory.
BROADCAST_MAX_ROWS = 1_000_000

# How many of the most frequent keys a shuffled join splits, and into how many parts.
SPLIT_KEYS = 64
SPLIT_PARTS = 64


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a pruned projection, so it
    stays cheap even when the table turns out to be large. A job that joins the
    same dimension several times checks once and passes the answer on.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, fits: bool | None = None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it passes (or passed) the size check."""
    if fits is None:
        fits = fits_broadcast(df, max_rows)
    return F.broadcast(df) if fits else df


def dimension_join(rows: DataFrame, dimension: DataFrame, key: str, fits: bool | None = None,
                   how: str = "inner") -> DataFrame:
    """``rows`` joined with ``dimension`` on the column ``key`` of both.

    A dimension that passes (or passed) the size check is broadcast. A larger one is
    joined with a shuffle, in which one key's rows would all meet in one task. So the
    SPLIT_KEYS most frequent keys are split: their rows are dealt to SPLIT_PARTS parts
    by the hash of their other columns, and the dimension's few rows for these keys are
    repeated for every part. Any other key holds less than 1/SPLIT_KEYS of the rows.
    """
    if fits is None:
        fits = fits_broadcast(dimension)
    if fits:
        return rows.join(F.broadcast(dimension), key, how)
    hashed = F.xxhash64(key)
    frequent = [r[0] for r in rows.groupBy(hashed.alias("hash")).count()
                .orderBy(F.desc("count"), "hash").limit(SPLIT_KEYS).collect()]
    split = hashed.isin(frequent)
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(SPLIT_PARTS))
    parts = F.when(split, F.sequence(F.lit(0), F.lit(SPLIT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("_part", F.when(split, part.cast("int")).otherwise(0))
            .join(dimension.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part"))
