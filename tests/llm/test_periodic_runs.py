"""Runs of repeated words, compared with a search of every stretch."""

from __future__ import annotations

import numpy as np

from mastery.llm import periodic_runs as pr
from mastery.llm.transforms import PRIME, correlate


def expected(words):
    """Every period is tried from every place; the smallest period of a stretch counts."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def collapsed(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = [["a"] * n for n in (1, 5, 6, 7, 64, 300)] + [list("ab" * 3), list("ab" * 4), list("abab" * 40 + "c" + "ab" * 30)]
    texts += [list("aaaaaabbbbbbccccccdddddd" * 5), list("aab" * 20 + "aac" * 20), [f"w{i}" for i in range(200)]]
    for _ in range(300):
        words = [f"w{x}" for x in rng.integers(0, rng.choice([2, 3, 50]), rng.integers(0, 120))]
        for _ in range(rng.integers(0, 3)):
            unit = [f"w{x}" for x in rng.integers(0, rng.choice([2, 4, 90]), rng.integers(1, 40))]
            n = int(len(unit) * rng.uniform(3.5, 7))
            at = rng.integers(0, len(words) + 1)
            words[at:at] = (unit * 8)[:n]
        texts.append(words)
    fib = ["a", "b"]
    while len(fib[-1]) < 900:
        fib.append(fib[-1] + fib[-2])
    return texts + [list(fib[-1]), list("ab" * 5000)]


def test_equals_search_of_every_stretch(spark):
    texts = made_up_texts()
    rng = np.random.default_rng(1)
    raw = ["".join(w + str(rng.choice([" ", "\n\t", "  "])) for w in words) for words in texts]
    rows = [(i, t) for i, t in enumerate(raw)] + [(-1, None), (-2, " \n"), (-3, "A a A a A a a a")]
    words = dict(enumerate(texts)) | {-1: [], -2: [], -3: "A a A a A a a a".split()}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, RUNS int")
    found = pr.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        runs = expected(words[r.doc_id])
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert (r.n_words, r.collapsed) == (len(words[r.doc_id]), collapsed(words[r.doc_id], runs))


def test_long_period(spark):
    rng = np.random.default_rng(2)
    unit = [f"w{x}" for x in rng.integers(0, 3000, 20_011)]
    docs = spark.createDataFrame([(1, " ".join(["start"] + unit * 4 + ["end"]))], "doc_id long, text string")
    r = pr.periodic_runs(docs).first()
    assert [tuple(x) for x in r.runs] == [(1, 80_044, 20_011)] and r.collapsed == " ".join(["start", *unit, "end"])


def test_correlation_is_exact():
    rng = np.random.default_rng(4)
    for size in (1, 2, 8, 64):
        x, y = (rng.integers(0, PRIME, (n, 3), np.uint64) for n in (size, 2 * size))
        plain = [[sum(int(a) * int(b) for a, b in zip(x[:, j], y[k : k + size, j])) % PRIME for j in range(3)] for k in range(size)]
        assert correlate(x, y).tolist() == plain


def test_empty_table(spark):
    assert pr.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
