"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.llm.common import Scratch


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """(u, v, low): every link with the smallest neighbour of u."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u")


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of `links` (u, v) with the smallest node it can reach.

    Alternates two star contractions until the links stop changing: every
    node's larger neighbours, then its smaller ones, are tied to the smallest
    neighbour. A round moves each link once; the number of rounds grows with
    the logarithm of the graph, not with its diameter. Returns (node, label),
    the smallest node of a component included.
    """
    current = scratch.table(links.where("u != v").selectExpr("greatest(u, v) AS u", "least(u, v) AS v").distinct(), f"{name}-0")
    step, before = 0, None
    while True:
        both = current.union(current.select("v", "u"))
        large = _neighbour_minimum(both).where("v > u").selectExpr("v AS u", "least(u, low) AS v")
        small = _neighbour_minimum(large.where("u != v").distinct())
        small = small.selectExpr("v AS u", "low AS v").union(small.selectExpr("u", "low AS v"))
        step += 1
        current = scratch.table(small.where("u != v").distinct(), f"{name}-{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.selectExpr("u AS node", "v AS label").union(current.selectExpr("v", "v").distinct())
