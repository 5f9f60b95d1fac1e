"""Benchmark passages, compared with a search of every window by hand."""

from __future__ import annotations

import re

import numpy as np
import pytest

from mastery.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for i in range(max(1, len(w) - 9) if w else 0):
                part = w[i : i + 10]
                for j in range(len(own) - len(part) + 1):
                    if own[j : j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_chars", [16 << 20, 300])
def test_equals_search_of_every_window(spark, block_chars):
    rng = np.random.default_rng(11)
    prose = lambda n: " ".join(rng.choice(["the", "of", "Naïve", "x1", "and", "to", "be", "é", "word"], n))
    items = [(i, prose(rng.integers(9, 40))) for i in range(12)]
    items += [(20, "the of the"), (21, None), (22, "!!!"), (3, "unique phrase of a repeated item id"), (23, "zebra")]
    docs = [(i, prose(rng.integers(0, 300))) for i in range(25)]
    docs += [(100 + i, f"{prose(30)}, {t.upper()}; {prose(5)}") for i, t in items if t]
    docs += [(200, None), (201, ""), (202, "zebra"), (203, "Zebra-zebra\x00zebra"), (204, " ".join(t[:30] for _, t in items if t))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, Items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, len(r.hit_words), r["items"]) for r in find_benchmark_text(table, benchmark, block_chars=block_chars).collect()}
    assert found == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hit_words, r["items"]) for r in find_benchmark_text(docs, none).collect()] == [(2, [], [])]
    assert find_benchmark_text(docs.limit(0), none).count() == 0


def test_overlapping_items_of_different_blocks_count_words_once(spark):
    own = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(own))], "doc_id long, text string")
    items = [(1, " ".join(own[:10])), (2, " ".join(own[1:11])), (3, " ".join(own[11:21]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    apart, together = (find_benchmark_text(docs, benchmark, block_chars=n).first() for n in (1, 16 << 20))
    assert len(apart.hit_words) == 21 and apart == together
