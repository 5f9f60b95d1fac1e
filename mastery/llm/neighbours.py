"""Nearest neighbours by inner product: a graph built by NN-descent, and greedy
search in it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.common import Scratch

NEIGHBOURS = 40
JOINED = 20
SEARCHED = 80
CUTS = 12
BLOCK = 2_000
ROWS = 500
SETTLED = 0.01
LONGEST = 256
_GRAPH = "u long, v array<long>, s array<double>"


def _encoded(x: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Codes of vectors, and their lengths. A code is the length, in double
    precision, and the direction, in half: no vector takes precision from others."""
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = x / largest
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    length = np.minimum(largest, np.finfo(float).max / norm) * norm
    return [a.tobytes() + b.tobytes() for a, b in zip(length, (x / norm).astype(np.float16))], length.ravel()


def _vectors(codes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths."""
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return np.ascontiguousarray(raw[:, 8:]).view(np.float16).astype(np.float32), np.ascontiguousarray(raw[:, :8]).view(float).ravel()


def _best(u: np.ndarray, v: np.ndarray, s: np.ndarray, k: int) -> pd.DataFrame:
    """The k most similar v of each u, most similar first."""
    order = np.lexsort((v, -s, u))
    u, v, s = u[order], v[order], s[order]
    pair = np.lexsort((v, u))
    again = np.zeros(len(u), bool)
    again[pair[1:]] = (u[pair[1:]] == u[pair[:-1]]) & (v[pair[1:]] == v[pair[:-1]])
    keep = ~again & (u != v)
    u, v, s = u[keep], v[keep], s[keep]
    first = np.flatnonzero(np.append(True, u[1:] != u[:-1])) if len(u) else np.zeros(0, int)
    ends = np.minimum(np.append(first[1:], len(u)), first + k)
    cut = lambda x: pd.Series([x[a:b] for a, b in zip(first, ends)], dtype=object)
    return pd.DataFrame({"u": u[first], "v": cut(v), "s": cut(s)})


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = rows["v"].map(len).to_numpy()
    return np.repeat(rows["u"].to_numpy(), size), np.concatenate(rows["v"].to_numpy()), np.concatenate(rows["s"].to_numpy())


def _compare_all(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k most similar others of every vector in a small group. A vector's own
    length doesn't change the order of its neighbours and is left out."""
    k, found, scores = min(k, len(ids) - 1), [], []
    for a in range(0, len(ids), ROWS):
        unlike = (vectors[a : a + ROWS] @ vectors.T) * -lengths
        unlike[np.arange(len(unlike)), np.arange(a, a + len(unlike))] = np.inf
        top = np.argpartition(unlike, k - 1, axis=1)[:, :k]
        found.append(ids[top.ravel()])
        scores.append(-np.take_along_axis(unlike, top, axis=1).ravel())
    return np.repeat(ids, k), np.concatenate(found), np.concatenate(scores)


def _compare_nearer(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, least: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The others in a small group that are nearer to a vector than its `least`.
    Two members that were both here a round ago have been compared already."""
    similar = (vectors @ vectors.T) * lengths
    u, v = np.nonzero((similar > least[:, None]) & (fresh[:, None] | fresh))
    return ids[u], ids[v], similar[u, v]


def _in_groups(compare: Callable, *given: str):
    """Compare within every group (`part`) of a bin of groups; `given` names the
    columns that `compare` needs besides ids and vectors."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "id", *given]).drop_duplicates(["part", "id"])
        part = rows["part"].to_numpy()
        columns = [rows["id"].to_numpy(), *_vectors(rows["code"]), *(rows[c].to_numpy() for c in given)]
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        found = [compare(*(c[a:b] for c in columns)) for a, b in zip(edges, edges[1:]) if b - a > 1]
        if not found:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        return _best(*(np.concatenate(x) for x in zip(*found)), NEIGHBOURS)

    return run


def _merged(found: DataFrame, bins: int, k: int = NEIGHBOURS) -> DataFrame:
    return found.groupBy(F.pmod(F.xxhash64("u"), F.lit(bins))).applyInPandas(lambda rows: _best(*_flat(rows), k), _GRAPH)


def _first_graph(nodes: DataFrame, n: int, dimensions: int, bins: int) -> DataFrame:
    """Neighbours within the cells of random cuts through space. A cell of over
    BLOCK vectors is split at random; the longest vectors, which can be near to
    everything by inner product, are compared with all."""
    planes = np.random.default_rng(17).standard_normal((CUTS, max(1, int(np.ceil(np.log2(max(2, n / BLOCK))))), dimensions)).astype(np.float32)
    longest = nodes.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "code").toPandas()
    if len(longest) == 0:
        return nodes.sparkSession.createDataFrame([], _GRAPH)
    long_ids, (long_vectors, long_lengths) = longest["id"].to_numpy(), _vectors(longest["code"])

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            vectors, _ = _vectors(rows["code"])
            for cut, normal in enumerate(planes):
                side = (vectors @ normal.T > 0) @ (1 << np.arange(len(normal)))
                yield rows.assign(cell=side * CUTS + cut)[["id", "code", "cell"]]

    def to_longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            similar = (_vectors(rows["code"])[0] @ long_vectors.T) * long_lengths
            yield _best(np.repeat(rows["id"].to_numpy(), len(long_ids)), np.tile(long_ids, len(rows)), similar.ravel(), NEIGHBOURS // 4)

    placed = nodes.select("id", "code").mapInPandas(cells, "id long, code binary, cell long")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts"))
    part = F.xxhash64("cell", F.pmod(F.xxhash64("id", "cell"), F.col("parts")))
    grouped = placed.join(sizes, "cell").select("id", "code", part.alias("part"))
    near = grouped.groupBy(F.pmod("part", F.lit(bins * CUTS))).applyInPandas(_in_groups(partial(_compare_all, k=NEIGHBOURS // 2)), _GRAPH)
    return _merged(near.union(nodes.select("id", "code").mapInPandas(to_longest, _GRAPH)), bins)


def _ties(lists: DataFrame, before: DataFrame | None, nearest: int) -> DataFrame:
    """Each u with its nearest v, and whether v is new since the lists `before`."""
    v = F.slice("v", 1, nearest)
    if before is None:
        return lists.select("u", F.explode(v).alias("v"), F.lit(True).alias("fresh"))
    both = lists.join(before.select("u", v.alias("old")), "u", "left").select("u", "old", F.explode(v).alias("v"))
    return both.select("u", "v", (~F.coalesce(F.array_contains("old", F.col("v")), F.lit(False))).alias("fresh"))


def _descend(graph: DataFrame, before: DataFrame | None, nodes: DataFrame, bins: int) -> DataFrame:
    """One round of NN-descent: the nodes that share a neighbour are compared with
    each other, if one of them is new there. A node that many others are near to
    has several groups."""
    ties = _ties(graph, before, JOINED)
    back = ties.select(F.col("v").alias("centre"), F.col("u").alias("id"), "fresh")
    groups = back.groupBy("centre").agg(F.ceil(F.count("*") / (2 * NEIGHBOURS)).alias("parts"))
    back = back.join(groups, "centre").select("centre", "id", "fresh", F.pmod(F.xxhash64("id"), "parts").alias("p"))
    ahead = ties.join(groups, ties["u"] == groups["centre"], "left").select(F.col("u").alias("centre"), F.col("v").alias("id"), "fresh", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("p"))
    members = ahead.union(back).select("id", "fresh", F.xxhash64("centre", F.col("p").cast("long")).alias("part"))
    least = F.when(F.size("v") == NEIGHBOURS, F.element_at("s", -1)).otherwise(float("-inf"))
    known = nodes.select("id", "code").join(graph.select(F.col("u").alias("id"), least.alias("least")), "id")
    found = members.join(known, "id").groupBy(F.pmod("part", F.lit(4 * bins))).applyInPandas(_in_groups(_compare_nearer, "least", "fresh"), _GRAPH)
    return _merged(found.union(graph), bins)


def _both_ways(graph: DataFrame) -> DataFrame:
    """Each node with its neighbours and the nearest of the nodes that have it as
    a neighbour. Searches that can go both ways miss less."""
    ties = graph.select("u", F.inline(F.arrays_zip("v", "s")))
    nearest = Window.partitionBy("v").orderBy(F.desc("s"), "u")
    back = ties.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS)
    return ties.select("u", "v").union(back.select("v", "u")).groupBy("u").agg(F.collect_set("v").alias("v"))


def _search(near: DataFrame, before: DataFrame | None, links: DataFrame, nodes: DataFrame, bins: int) -> DataFrame:
    """One greedy step of every query: look at the neighbours of its nearest, but
    for those it looked at a step ago."""
    steps = _ties(near, before, SEARCHED).where("fresh").select("u", F.col("v").alias("at"))
    seen = steps.join(links.select(F.col("u").alias("at"), F.col("v").alias("next")), "at")
    pairs = seen.select("u", F.explode("next").alias("id")).distinct().join(nodes.select("id", "code"), "id")
    own = near.join(nodes.select(F.col("id").alias("u"), "code"), "u").select("u", F.col("u").alias("id"), "code")

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(own=rows["u"] == rows["id"]).sort_values(["u", "own"], ascending=[True, False], kind="stable")
        u, (vectors, lengths) = rows["u"].to_numpy(), _vectors(rows["code"])
        first = np.maximum.accumulate(np.where(rows["own"], np.arange(len(u)), 0))
        return _best(u, rows["id"].to_numpy(), np.einsum("ij,ij->i", vectors, vectors[first]) * lengths, SEARCHED)

    scored = pairs.select("u", "id", "code").union(own).groupBy(F.pmod(F.xxhash64("u"), F.lit(4 * bins))).applyInPandas(score, _GRAPH)
    return _merged(scored.union(near), bins, SEARCHED)


def _settled(graph: DataFrame, improve: Callable[[DataFrame, DataFrame | None], DataFrame], scratch: Scratch, name: str) -> DataFrame:
    """Improve neighbour lists until less than SETTLED of their nearer halves is new."""
    nearer, before = F.slice("v", 1, NEIGHBOURS // 2), None
    for i in count(1):
        better = scratch.table(improve(graph, before), f"{name}-{i}")
        both = better.select("u", nearer.alias("new")).join(graph.select("u", nearer.alias("old")), "u", "left")
        fresh = F.size(F.array_except("new", F.coalesce("old", F.array().cast("array<long>"))))
        changed, total = both.agg(F.sum(fresh), F.sum(F.size("new"))).first()
        graph, before = better, graph
        if (changed or 0) <= SETTLED * (total or 0):
            return graph


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest rows found for each query id, by largest inner product.

    `queries` has the ids (`id_column`) of rows of `vectors` to search for.
    Returns query_id, rank (from 1), vec_id and score, computed in double
    precision on the original vectors; ties go to the smaller id, and a row is
    never its own neighbour. Null, zero and empty vectors, those with null or
    non-finite components, those of another length than most, and rows without
    an id take no part. Of rows that repeat an id the largest vector counts.

    Equal vectors share one node of the graph, so copies can't crowd out others.
    The graph joins every node with its NEIGHBOURS nearest known ones; it starts
    from random cuts and improves by comparing the neighbours (the JOINED nearest) of
    each node, new ones with all, until the lists hardly change. A search follows the
    graph both ways from the SEARCHED nearest nodes it has found. Rows travel as half-precision codes;
    only final candidates are scored exactly.
    """
    scratch = Scratch(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("x")).where(
        "id IS NOT NULL AND x IS NOT NULL AND forall(x, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf')) AND exists(x, c -> c != 0)")
    usable = scratch.table(usable.groupBy("id").agg(F.max("x").alias("x")), "vectors")
    common = usable.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = common.d if common else 1
    copies = usable.where(F.size("x") == dimensions)
    nodes = copies.groupBy("x").agg(F.min("id").alias("id"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes, lengths = _encoded(np.stack(rows["x"].to_numpy()))
            yield pd.DataFrame({"id": rows["id"], "code": codes, "length": lengths, "x": rows["x"]})

    nodes = scratch.table(nodes.mapInPandas(encode, "id long, code binary, length double, x array<double>"), "nodes")
    n = nodes.count()
    bins = 1 + n // 4_000
    graph = scratch.table(_first_graph(nodes, n, dimensions, bins), "graph-0")
    graph = _settled(graph, lambda g, before: _descend(g, before, nodes, bins), scratch, "graph")

    members = copies.select("x", F.col("id").alias("member")).join(nodes.select("x", F.col("id").alias("node")), "x").select("node", "member")
    members = scratch.table(members, "members")
    few = Window.partitionBy("node").orderBy("member")
    first = members.withColumn("place", F.row_number().over(few)).where(F.col("place") <= k + 1).select(F.col("node").alias("v"), "member")
    asked = queries.select(F.col(id_column).cast("long").alias("member")).distinct().join(members, "member")
    near = graph.join(asked.select(F.col("node").alias("u")).distinct(), "u", "left_semi")
    links = scratch.table(_both_ways(graph), "links")
    near = _settled(near, lambda found, before: _search(found, before, links, nodes, bins), scratch, "near")

    starts = asked.select(F.col("node").alias("u")).distinct()
    found = near.select("u", F.explode("v").alias("v")).union(starts.select("u", F.col("u").alias("v")))
    exact = found.join(nodes.select(F.col("id").alias("u"), F.col("x").alias("a")), "u").join(nodes.select(F.col("id").alias("v"), F.col("x").alias("b")), "v")
    product = F.aggregate(F.zip_with("a", "b", lambda a, b: a * b), F.lit(0.0), lambda t, p: t + p)
    best = Window.partitionBy("u").orderBy(F.desc("score"), "member")
    ranked = exact.select("u", "v", product.alias("score")).join(first, "v").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rows = asked.select(F.col("member").alias("query_id"), F.col("node").alias("u")).join(ranked, "u").where("query_id != member")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "member"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("member").alias("vec_id"), "score")
