"""SimHash groups, compared with all pairs of fingerprints worked out one by one."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from mastery.llm import simhash as sh
from mastery.llm.common import Scratch
from mastery.llm.components import components


def fingerprint(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values):
    """Lowest index that each value can reach by steps of two bits or less."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "A  b\tc", "É é x y"]
    for _ in range(8):
        words = [f"w{x}" for x in rng.integers(0, 5000, 400)]
        for k in range(12):
            words[rng.integers(0, 400)] = "Changed"
            texts.append(" ".join(words))
    rows = [(500 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in sh.simhash_groups(docs).collect()}
    values = [fingerprint(t) for t in texts]
    label = groups(values)
    lowest = {g: min(i for (i, _), x in zip(rows, label) if x == g) for g in label}
    assert found == {i: (f"{v:016x}", lowest[g]) for (i, _), v, g in zip(rows, values, label)}
    assert len(set(label)) < len(set(values)) - 20


@pytest.mark.parametrize("compared", [4_096, 3])
def test_links_join_all_close_fingerprints(spark, monkeypatch, compared):
    monkeypatch.setattr(sh, "COMPARED", compared)
    rng = np.random.default_rng(9)
    values = {int(x) for x in rng.integers(-(1 << 63), 1 << 63, 60)} | {0, -1, 1 << 62, -(1 << 63)}
    for v in list(values):
        for _ in range(rng.integers(0, 9)):
            for b in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                v ^= (1 << b) - (1 << 64 if b == 63 else 0)
            values.add(v)
    values = sorted(values)
    scratch = Scratch(spark)
    links = sh._close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), scratch)
    assert all((r.u ^ r.v) % (1 << 64) == 0 or ((r.u ^ r.v) % (1 << 64)).bit_count() <= 4 for r in links.collect())
    reached = {r.node: r.label for r in components(links, scratch, "all").collect()}
    label = groups([v % (1 << 64) for v in values])
    assert [reached.get(v, v) for v in values] == [values[x] for x in label]


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x y z")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in sh.simhash_groups(docs).collect())
    assert found == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert sh.simhash_groups(docs.limit(0)).count() == 0
