"""Neighbours found in the graph, against a comparison with every row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mastery.llm import neighbours
from mastery.llm.neighbours import nearest_neighbours


def compare(found, ids, x, queries, k=20):
    """Recall, after checking order and scores."""
    at = {i: p for p, i in enumerate(ids)}
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for q in queries:
        score = x @ x[at[q]]
        best = [i for _, i in sorted((-s, i) for s, i in zip(score, ids) if i != q)][:k]
        rows = sorted(by_query.get(q, []), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(best) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
        assert all(abs(r.score - score[at[r.vec_id]]) < 1e-9 and r.vec_id != q for r in rows)
        hits += len({r.vec_id for r in rows} & set(best))
        total += len(best)
    return hits / total


def test_recall(spark, sf001):
    table = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/embeddings.parquet")
    rows = table.select("vec_id", "embedding").collect()
    ids, x = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    assert compare(found, ids, x, [i for i in ids if i % 20 == 0]) > 0.95


def test_lengths_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 8)) * rng.uniform(0.1, 9, (300, 1))
    x[50:120] = x[50]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(400, None), (401, []), (402, [0.0] * 8), (403, [float("nan")] * 8), (404, [None] + [1.0] * 7), (405, [1.0]), (None, [1.0] * 8), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0 OR vec_id > 399")).collect()
    assert compare(found, range(300), x, range(0, 300, 20)) > 0.95
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.where("vec_id < 2"), table.select("vec_id")).count() == 2


def test_recall_when_cells_are_small_against_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", neighbours.BLOCK // 20)
    x = np.random.default_rng(5).standard_normal((15_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    assert compare(found, range(15_000), x, range(0, 15_000, 100)) > 0.9


def test_one_huge_vector_leaves_the_others_apart(spark):
    x = np.random.default_rng(6).standard_normal((600, 8))
    x[9] = [2.0**100] + [0.0] * 7
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    assert compare(found, range(600), x, range(0, 600, 20)) > 0.95
