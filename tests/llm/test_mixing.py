"""Shares of sources: targets and seats worked out step by step in plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from mastery.llm.mixing import apportion, mix_sources


def targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    out, left, rest = {}, sum(sizes.values()), set(names)
    while rest:
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        full = [s for s in rest if share[s] >= 3 * sizes[s]]
        if not full:
            return out | share
        for s in full:
            out[s] = 3 * sizes[s]
            left -= out[s]
            rest.remove(s)
    return out


def test_targets_are_met(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(0, 400)), rng.choice(["b", "a", "é", "Z", "zz"], p=[0.7, 0.1, 0.1, 0.05, 0.05])) for i in range(600)]
    rows += [(700, "one two", "tiny"), (701, None, None), (702, "x y z\t\n", None), (703, "", "empty"), (704, None, "empty")]
    docs = spark.createDataFrame([(*r, "kept", 1.5) for r in rows], "doc_id long, text string, source string, note string, TAKEN double")
    found = mix_sources(docs, shard_words=5_000).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.note == "kept"
    want = targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 + 0.02 * want[s], s
    again = mix_sources(docs.repartition(7), shard_words=5_000).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    rng = np.random.default_rng(4)
    rows = [(g, p, float(rng.integers(0, 50) ** 2), int(seats)) for g, seats in enumerate([0, 1, 7, 100, 1000]) for p in range(9)]
    found = {(r.g, r.p): r.won for r in apportion(spark.createDataFrame(rows, "g int, p int, votes double, seats int"), ["g"], "votes", "seats", "p").collect()}
    for g in range(5):
        own = [r for r in rows if r[0] == g]
        won = {p: 0 for _, p, _, _ in own}
        for _ in range(own[0][3]):
            best = max(own, key=lambda r: (r[2] / (2 * won[r[1]] + 1), -r[1]))
            won[best[1]] += 1
        assert won == {p: found[g, p] for p in won}
