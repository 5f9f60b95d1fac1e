"""Fill-in-the-middle texts, compared with a plain version, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from mastery.llm import fill_in_middle as fim
from mastery.llm.queries import middle_last


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    i, j = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def made_up_rows():
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "a", "é", "<P>", "x <M> y", "<", "<P", "S>a<", "\n\t", "𝔘𝔫𝔦 code", "ab" * 9000, "12 " * 5000 + "é" * 300]
    texts += ["".join(rng.choice(list("abcXY 1é<>PSM𝔘\n"), rng.integers(1, 60))) for _ in range(400)]
    return [(i - 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, "again"), (5, "again")]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_shifts_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    places, shifts = (np.concatenate(x) for x in zip(*fim._shifts(np.array([0, 3, 3, 9]), np.array([5, 1, 2, -4]), 20)))
    assert places.tolist() == list(range(20)) and shifts.tolist() == [5] * 3 + [2] * 6 + [-4] * 11


def test_equals_plain_version_and_restores(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, Form double")
    found = fim.restore_text(fim.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    for (doc_id, text), r in zip(rows, found):
        assert (r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == (doc_id, *expected(doc_id, text))
        assert r.restored == (text or "")


def test_whole_table_round_trip(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = middle_last(spark, sf001).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert {r.doc_id: r.restored_sha256 for r in found} == {i: sha(t) for i, t in texts.items()}
    for r in found:
        n, form, p, m, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, p, m, sha(output))


def test_empty_table(spark):
    assert fim.restore_text(fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
