"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import Scratch, likely_rows, with_text_columns
from mastery.llm.components import components
from mastery.llm.shingles import min_max_signatures, shingle_sets
from mastery.llm.words import mix

PERMUTATIONS = 64
BAND_ROWS = 4
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 4_000


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum()], np.uint64).tobytes()


def _signatures(width: int):
    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        sets = shingle_sets(data, offsets, width)
        filled = [s for s in sets if len(s)]
        bands: list = [None] * len(sets)
        if filled:
            values = min_max_signatures(filled, PERMUTATIONS).reshape(len(filled), -1, BAND_ROWS)
            keys = np.zeros(values.shape[:2], np.uint64) + np.arange(values.shape[1], dtype=np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys + values[:, :, k])
            rows = iter(keys.view(np.int64))
            bands = [next(rows) if len(s) else None for s in sets]
        return [[len(s) for s in sets], [_fingerprint(s) if len(s) else None for s in sets], bands]

    return run


def _set_bytes(width: int):
    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        sets = shingle_sets(data, offsets, width)
        return [[_fingerprint(s) if len(s) else None for s in sets], [s.tobytes() for s in sets]]

    return run


class _Forest:
    """Disjoint groups; join() says whether two were apart."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def _spanning_links(block: pd.DataFrame, percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Links that join all documents of a block which similar pairs connect.
    Every document's exact overlap with all later ones is counted at once."""
    block = block.drop_duplicates("node")
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    nodes, side = block["node"].tolist(), block["side"].to_numpy()
    if len(sets) < 2:
        return
    size = np.array([len(s) for s in sets])
    at = np.append(0, np.cumsum(size))
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), np.int32)
    forest = _Forest(len(sets))
    two_sided = len(set(side.tolist())) > 1
    for i in range(len(sets) - 1):
        own = code[at[i] : at[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[code[at[i + 1] :]], at[i + 1 : -1] - at[i + 1])
        marked[own] = 0
        union = size[i] + size[i + 1 :] - shared
        similar = 100 * shared.astype(np.int64) >= percent * union
        if two_sided:
            similar &= side[i + 1 :] != side[i]
        for j in (np.flatnonzero(similar) + i + 1).tolist():
            if forest.join(i, j):
                yield nodes[i], nodes[j]


def near_duplicates(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard
    similarity of `percent` or more, directly or through others.

    Returns the input columns but the text, with n_shingles, component_id (the
    smallest id of the group) and kept (true for that document). Input columns
    of these names are replaced. Words are split at white space and
    lower-cased (A-Z). A text of fewer words has one shingle; a null or blank
    one has none and is a group of its own. Repeated rows get equal results;
    a row without an id keeps its group's id and is never the one kept.

    Equal sets are merged first. Candidates share one of 32 bands of four
    minima or maxima (a pair at 75% similarity is missed about five times in a
    million); bands only gather documents into candidate groups, and inside
    them every pair is compared on its full sets, in blocks of bounded size.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    long, binary = T.LongType(), T.BinaryType()
    added = T.StructType().add("n_shingles", long).add("_node", binary).add("_bands", T.ArrayType(long))
    base = docs.drop("component_id", "kept")
    signed = scratch.table(with_text_columns(base, text, _signatures(width), added, keep_text=False), "signatures")
    nodes = signed.where("_node IS NOT NULL").groupBy(F.col("_node").alias("node")).agg(
        F.min(id_column).alias("id"), F.first("n_shingles").alias("n"), F.first("_bands").alias("bands"))
    nodes = scratch.table(nodes, "nodes")

    short = F.xxhash64("node")  # may join strangers to a candidate group, which costs comparisons only
    banded = nodes.select(short.alias("u"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("u").alias("v"), F.max("u").alias("other")).where("v != other")
    near = banded.join(shared, "band").select("u", "v").where("u != v")
    groups = components(near, scratch, "candidates").withColumnRenamed("node", "short")

    members = nodes.select("node", "id", "n", short.alias("short")).join(groups, "short")
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    members = members.join(members.groupBy("label").agg(blocks.alias("blocks")), "label")
    members = scratch.table(members.select("node", "id", "label", "blocks", "n"), "members")
    bins = 1 + int(members.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    texts = likely_rows(texts, members, "id").join(members.drop("n"), "id")
    sets = with_text_columns(texts, "text", _set_bytes(width), T.StructType().add("_own", binary).add("shingles", binary), keep_text=False)
    side = F.pmod(F.xxhash64("node"), F.col("blocks"))
    sets = sets.where("_own = node").select("node", "label", "blocks", "shingles", side.alias("side"))
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.struct(F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    sets = sets.withColumn("pair", F.xxhash64("label", pair))
    bin_ = F.when(F.col("blocks") > 1, F.col("pair")).otherwise(F.pmod(F.xxhash64("label"), F.lit(bins)))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, block in rows.groupby("pair", sort=False) for x in _spanning_links(block, percent)]
        return pd.DataFrame(found, columns=["u", "v"])

    links = sets.withColumn("bin", bin_).drop("label", "blocks", "other").groupBy("bin").applyInPandas(match, "u binary, v binary")
    joined = components(links, scratch, "links")
    with_id = joined.join(nodes.select("node", "id"), "node")
    lowest = with_id.groupBy("label").agg(F.min("id").alias("component"))
    merged = with_id.join(lowest, "label").select("node", "component")
    final = nodes.select("node", "id").join(merged, "node", "left").select(
        F.col("node").alias("_node"), F.coalesce("component", "id").alias("component_id"))
    result = signed.drop("_bands").join(final, "_node", "left").drop("_node")
    result = result.withColumn("component_id", F.coalesce("component_id", id_column))
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))
