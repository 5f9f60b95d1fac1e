"""Repeated passages, compared with a search that looks at every window."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastery.llm.repeated_text import remove_repeated_text


def expected(texts, window):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in raw for i in range(len(t) - window + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = True
        out.append((int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def made_up_texts():
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeéß"), rng.integers(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, longer = prose(90), prose(400)
    texts = [f"{prose(60)} {shared} {prose(rng.integers(0, 200))}" for _ in range(12)]
    texts += [longer, longer, longer[:900] + "x" + longer[901:], longer[137:], "ab" * 900, "a" * 399, "a" * 400, "a" * 401]
    return texts + [prose(500), prose(500), None, "", "short", texts[0], longer[300:760], longer[333:733]]


@pytest.mark.parametrize("shard_bytes", [2 << 20, 3000])
def test_equals_exhaustive_search(spark, shard_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, KEPT string")
    rows = {r.doc_id: r for r in remove_repeated_text(docs, shard_bytes=shard_bytes).collect()}
    for i, (n, kept) in enumerate(expected(texts, 400)):
        assert sum(s.end - s.start for s in rows[i].removed) == n, i
        assert bytes(rows[i].kept) == kept, i


def test_repeated_rows_are_copies_and_no_rows_give_none(spark):
    text = " ".join(str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:450])], "doc_id long, text string")
    assert [len(r.kept) for r in remove_repeated_text(docs).collect()] == [0, 0, 0]
    assert remove_repeated_text(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_bytes", [2 << 20, 3000])
def test_first_copy_stays(spark, shard_bytes):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    found = remove_repeated_text(docs, window=160, keep_first=True, shard_bytes=shard_bytes)
    kept = {r.doc_id: bytes(r.kept) for r in found.collect()}
    seen = set()
    for r in docs.orderBy(F.xxhash64("doc_id", F.coalesce("text", F.lit("")))).collect():  # the order in which texts keep strings
        text = (r.text or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 159):
            if text[i : i + 160] in seen:
                gone[i : i + 160] = True
            seen.add(text[i : i + 160])
        assert kept[r.doc_id] == bytes(np.frombuffer(text, np.uint8)[~gone])


def test_passages_of_many_short_words(spark):
    rng = np.random.default_rng(6)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(1, 5))) for _ in range(n))
    passage, line = prose(55), "x".join(prose(8).split()) + " " + "y" * 150
    texts = [f"{prose(30)} one{passage}. {prose(9)} {line}", f"{prose(20)} {line} {prose(40)} alone{passage}.end {prose(5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_text(docs, window=120, keep_first=True, least_words=50).collect()}
    middle = " ".join(passage.split()[1:-1])
    assert sorted(middle in kept[i] for i in kept) == [False, True]
    for i, text in enumerate(texts):
        assert line in kept[i] and set(kept[i].split()) <= set(text.split())  # no word is cut
