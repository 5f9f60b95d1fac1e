"""Publishing, erasing learners, crediting added words and nightly summaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from mastery.functions.text import json_ids
from mastery.operators.merge import replace_keys
from mastery.plans.added_words import credit_added_words
from mastery.plans.erase import erase_departed_learners
from mastery.plans.lanes import (
    LESSON_TABLE, SYNONYM, RunStamp, lane_groups, merge_groups, run_lane, run_nightly)
from mastery.plans.publish import KEYS, app_table, publish_run
from mastery.plans.refresh import refresh_cumulative
from tests.compare import spark_rows
from tests.fixtures import ATTEMPTS, WORDS, at, frame, rows_by, seeded_store

STAMP = RunStamp(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), job_run_id="run-1")
LOGS = {"attempts": ATTEMPTS, "words": WORDS, "spelling_attempts": [], "math_attempts": []}


def contents(df):
    return sorted(spark_rows(df), key=repr)


def test_replacing_keys_keeps_repeated_rows_and_null_keys(spark):
    schema = "k long, v string"
    old = spark.createDataFrame([(None, "old"), (None, "old"), (1, "old"), (2, "kept")], schema)
    new = spark.createDataFrame([(None, "new"), (1, "new"), (1, "new")], schema)
    want = contents(new.union(old.where("k = 2")))
    once = replace_keys(old, new, ["k"])
    assert contents(once) == want and contents(replace_keys(once, new, ["k"])) == want


def test_published_copies_equal_the_tables(spark):
    old = (1, 2, 10, 0.5, 1.0, at(1, 0), [7], "told", at(1, 0), "v", None)
    gone = (8, 2, 10, 0.5, 1.0, at(1, 0), None, None, at(1, 0), "v", None)
    seed = LOGS | {LESSON_TABLE: [old, old, gone]}
    store, app = seeded_store(spark, seed), seeded_store(spark, seed)
    reports = run_nightly(store, STAMP)
    first = {r.source_table: tuple(r)[1:] for r in publish_run(store, app, reports).collect()}
    assert first[LESSON_TABLE] == (2, 2, 1) and first[SYNONYM.insight_table] == (4, 0, 0)
    for _ in range(2):
        for table in KEYS:
            want = store.read(table)
            if table == LESSON_TABLE:
                want = want.withColumn("top_weak_word_ids", json_ids(F.col("top_weak_word_ids")))
            assert contents(app_table(app, table)) == contents(want)
        publish_run(store, app, reports)
    failed = [replace(r, status="FAILED") for r in reports]
    assert publish_run(store, app, failed).count() == 0


def test_erased_learners_stay_away(spark):
    marks = [(SYNONYM.job, at(23, 0))]
    store = seeded_store(spark, LOGS | {"job_checkpoints": marks})
    refresh_cumulative(store, SYNONYM, STAMP, lessons=True)
    before = contents(store.read(SYNONYM.insight_table).where("user_id = 1"))
    versions = store.versions("state_synonym_groups")
    store.write("attempts", frame(spark, "attempts", [r for r in ATTEMPTS if r[0] != 2]))
    report, left = erase_departed_learners(store)
    assert [tuple(r) for r in report.collect()] == [(SYNONYM.insight_table, 2, 1)] and left == []
    assert store.versions("state_synonym_groups") == versions
    again, _ = erase_departed_learners(store)
    assert again.count() == 0
    refresh_cumulative(store, SYNONYM, STAMP, lessons=True)
    assert contents(store.read(SYNONYM.insight_table)) == before


def test_learner_active_in_one_subject_keeps_all_rows(spark):
    store = seeded_store(spark, LOGS)
    run_lane(store, SYNONYM, STAMP)
    store.write("attempts", frame(spark, "attempts", []))
    store.write("math_attempts", frame(spark, "math_attempts", [(2, None, None, None, None, None)]))
    erase_departed_learners(store)
    assert {r.user_id for r in store.read(SYNONYM.insight_table).collect()} == {2}


def test_added_words_get_their_past_attempts(spark):
    store, whole = seeded_store(spark, LOGS), seeded_store(spark, LOGS)
    words = store.read("words")
    store.write("words", words.where("word_id NOT IN (2, 4)"))
    merge_groups(store, SYNONYM, lane_groups(store, SYNONYM), replace(STAMP, as_of=at(12, 0)))
    store.write("words", words)
    for _ in range(2):
        credit_added_words(store, STAMP, words.where("word_id IN (2, 4)"))
    run_lane(whole, SYNONYM, STAMP)
    assert (contents(store.read(SYNONYM.insight_table).drop("evaluated_at"))
            == contents(whole.read(SYNONYM.insight_table).drop("evaluated_at")))
    assert contents(store.read(LESSON_TABLE)) == contents(whole.read(LESSON_TABLE))
    times = rows_by(store.read(SYNONYM.insight_table), "word_id")
    assert times[(3,)]["evaluated_at"] < times[(2,)]["evaluated_at"]


def test_model_is_asked_only_about_changed_lessons(spark):
    def factory():
        # A made-up model: fails for lessons with one attempt.
        def model(system, user, **settings):
            if "Attempts: 1\n" in user:
                raise RuntimeError("unavailable")
            return " told \n"
        return model

    def no_model():
        raise RuntimeError("no key")

    store = seeded_store(spark, LOGS | {"attempts": [*ATTEMPTS, (3, 2, 12, "calm", True, 5, at(9, 0))]})

    def night(model):
        run_lane(store, SYNONYM, STAMP, model_factory=model)
        return (sorted(r.user_id for r in store.read("stage_lesson_replies").collect()),
                {k[0]: (r["summary_text"], r["model_version"])
                 for k, r in rows_by(store.read(LESSON_TABLE), "user_id").items()})

    plain = (None, "phase1-v1")
    assert night(no_model) == ([1, 3], {1: plain, 3: plain})
    told = {1: ("told", "phase1-v1+llm"), 3: plain}
    assert night(factory) == ([1, 3], told)
    assert night(factory) == ([3], told)
    store.write("attempts", store.read("attempts").union(
        frame(spark, "attempts", [(1, 2, 10, "calm", False, 5, at(11, 0))])))
    assert night(factory) == ([1, 3], told)
