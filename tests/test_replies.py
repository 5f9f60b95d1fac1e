"""Stored replies: what a repeated run still asks the text model."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mastery.plans.replies import MODEL_REPLIES, OPEN_PROMPTS, answered
from tests.fixtures import seeded_store


def logging_model(folder: str):
    """A made-up model that leaves one file per client and request in `folder`."""
    def note(text: str) -> None:
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write(text)

    def factory():
        note("client")

        def model(system, user, **settings):
            note(user)
            if user == "prompt 3":
                raise RuntimeError("unavailable")
            return " \n" if user == "prompt 4" else f"reply to {user}"
        return model
    return factory


def noted(folder) -> Counter:
    return Counter(p.read_text() for p in folder.iterdir())


def test_a_rerun_after_a_stop_asks_only_open_prompts(spark, tmp_path, monkeypatch):
    store, model = seeded_store(spark, {}), logging_model(str(tmp_path))
    prompts = spark.createDataFrame(
        [(i, f"prompt {i % 20}") for i in range(60)], "user_id long, prompt string")
    commit = store.commit

    def stopping(table, df, version=None):
        if table == MODEL_REPLIES and len(store.versions(table)) == 2:
            raise KeyboardInterrupt
        return commit(table, df, version)

    monkeypatch.setattr(store, "commit", stopping)
    with pytest.raises(KeyboardInterrupt):
        answered(store, prompts, model, max_concurrent=2, wave=5)
    before = noted(tmp_path)
    assert 0 < len(before) - 1 < 20 and before["client"] <= 4
    monkeypatch.undo()

    replies = {r.user_id: r.reply for r in answered(store, prompts, model, wave=5).collect()}
    assert replies == {i: None if i % 20 in (3, 4) else f"reply to prompt {i % 20}" for i in range(60)}
    after = noted(tmp_path)
    assert all(after[f"prompt {i}"] == 1 for i in range(20) if i not in (3, 4))

    answered(store, prompts, model).collect()
    assert {p for p, n in (noted(tmp_path) - after).items() if p != "client"} == {"prompt 3", "prompt 4"}


def test_many_prompts_make_larger_waves_not_more(spark, tmp_path):
    store = seeded_store(spark, {})
    prompts = spark.createDataFrame([(i, f"prompt {i}") for i in range(5, 65)], "user_id long, prompt string")
    replies = answered(store, prompts, logging_model(str(tmp_path)), max_concurrent=1, wave=1).collect()
    assert all(r.reply == f"reply to prompt {r.user_id}" for r in replies) and len(replies) == 60
    assert len(store.versions(MODEL_REPLIES)) <= 32
    files = store.read_since(OPEN_PROMPTS, 0).groupBy(F.input_file_name()).agg(F.collect_list("part").alias("parts"))
    assert all(r.parts == sorted(r.parts) for r in files.collect())  # so a wave can skip the others' prompts


def test_without_a_model_no_lesson_has_a_reply(spark):
    prompts = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, prompt string")
    found = answered(seeded_store(spark, {}), prompts, None)
    assert sorted(map(tuple, found.collect())) == [(1, None), (2, None)]
