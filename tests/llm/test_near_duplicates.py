"""Near-duplicate groups, compared with all pairs of shingle sets."""

from __future__ import annotations

import re

import numpy as np
import pytest

from mastery.llm import near_duplicates as nd
from mastery.llm.common import likely_rows


def expected(rows):
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return {(rows[i][0], len(sets[i]), lowest[g]) for i, g in enumerate(group)}


def made_up_rows():
    rng = np.random.default_rng(3)
    prose = lambda n: [f"w{x}" for x in rng.integers(0, 4000, n)]
    rows = []
    for base in range(6):
        words = prose(rng.integers(30, 300))
        rows.append(" ".join(words))
        for _ in range(14):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, max(2, len(copy) // 25))):
                copy[at] = "changed"
            rows.append(" ".join(copy).upper())
    rows += [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "a b c d e", "a b c d e a b c d e a b c d e", "É é", "é É"]
    rows += [" ".join(prose(100)) for _ in range(20)]
    return [(1000 - i, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [4_000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, N_shingles int")
    found = nd.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "A b C"), (None, None), (4, "x y")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(docs).collect())
    assert found == [(0, 0, False), (0, 5, False), (4, 4, True), (5, 5, True), (5, 5, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_filter_keeps_every_member_and_few_others(spark):
    ids = spark.range(20_000)
    found = {r.id for r in likely_rows(ids, ids.where("id % 10 = 0"), "id").collect()}
    assert found >= set(range(0, 20_000, 10)) and len(found) < 2_100
