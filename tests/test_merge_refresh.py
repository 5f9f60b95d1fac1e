"""Merges, lanes, refreshes and the streaming fold on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mastery.operators.merge import update_matched, upsert
from mastery.operators.stats import WORD_GROUP_KEYS, WORD_INSIGHT_KEYS, synonym_word_stats
from mastery.plans.lanes import LESSON_TABLE, SPELLING, SYNONYM, RunStamp, run_lane, run_nightly
from mastery.plans.refresh import fold, progress_table, refresh_cumulative
from mastery.plans.summaries import apply_replies
from mastery.sources.marks import SYNONYM_JOB, read_mark
from mastery.sources.schemas import TABLES
from tests.compare import spark_rows
from tests.fixtures import ATTEMPTS, WORDS, at, frame, rows_by, seeded_store

STAMP = RunStamp(as_of=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
                 model_version="phase1-v1", job_run_id="run-1")
EARLY = [r for r in ATTEMPTS if r[6] <= at(10, 1)]
LATE = [r for r in ATTEMPTS if r[6] > at(10, 1)]
MEASURES = ("attempts_total", "attempts_incorrect", "accuracy_rate", "avg_response_ms",
            "last_attempt_at", "last_incorrect_at", "weakness_score")


def _word_table(store):
    return rows_by(store.read(SYNONYM.insight_table), *WORD_INSIGHT_KEYS)


def _expected(spark, rows):
    stats = synonym_word_stats(frame(spark, "attempts", rows), frame(spark, "words", WORDS))
    return {(r["user_id"], r["lesson_id"], r["word_id"]): tuple(r[m] for m in MEASURES)
            for r in stats.collect()}


def _measures(table):
    return {k: tuple(v[m] for m in MEASURES) for k, v in table.items()}


def test_upsert_keeps_insert_only_and_preserved_columns(spark):
    target = spark.createDataFrame(
        [(1, 7, 10, 0.1, None, None, [9], "old summary", None, "phase0", None),
         (3, 2, None, 0.2, None, None, [], None, None, "phase0", None)],
        TABLES[LESSON_TABLE])
    source = spark.createDataFrame([(1, 2, 10, 0.9, 100.0, None, [1, 2]),
                                    (4, 2, 11, 0.5, None, None, [])],
                                   "user_id long, course_id long, lesson_id long, "
                                   "accuracy_rate double, avg_response_ms double, "
                                   "last_attempt_at timestamp, top_weak_word_ids array<long>")
    merged = rows_by(upsert(target, source, ("user_id", "lesson_id"),
                            stamp=STAMP.columns(True), insert_only=("course_id",),
                            preserve=("summary_text",)), "user_id", "lesson_id")
    assert merged[(1, 10)]["course_id"] == 7
    assert merged[(1, 10)]["summary_text"] == "old summary"
    assert merged[(1, 10)]["accuracy_rate"] == 0.9 and merged[(1, 10)]["top_weak_word_ids"] == [1, 2]
    assert merged[(1, 10)]["model_version"] == "phase1-v1"
    assert merged[(3, None)]["model_version"] == "phase0"
    assert merged[(4, 11)]["summary_text"] is None and merged[(4, 11)]["course_id"] == 2


def test_upsert_null_keys_twice_is_one_row_and_idempotent(spark):
    target = frame(spark, SYNONYM.insight_table, [])
    stats = synonym_word_stats(frame(spark, "attempts", ATTEMPTS), frame(spark, "words", WORDS))
    src = stats.drop("course_id").withColumn("course_id", F.lit(9).cast("long"))
    once = upsert(target, src, WORD_INSIGHT_KEYS, stamp=STAMP.columns(True),
                  insert_only=("course_id",))
    twice = upsert(once, src, WORD_INSIGHT_KEYS, stamp=STAMP.columns(True),
                   insert_only=("course_id",))
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)
    assert twice.where(F.col("lesson_id").isNull()).count() == 1


def test_update_matched_never_inserts(spark):
    lessons = spark.createDataFrame(
        [(1, 2, 10, 0.5, None, None, [], None, None, "phase1-v1", None)] * 2,
        TABLES[LESSON_TABLE])
    updates = spark.createDataFrame([(1, 10, "hello"), (2, 10, "absent")],
                                    "user_id long, lesson_id long, summary_text string")
    out = update_matched(lessons, updates, ("user_id", "lesson_id"),
                         {"summary_text": F.col("_src_summary_text")})
    assert [r["summary_text"] for r in out.collect()] == ["hello", "hello"]


def test_replace_refresh_overwrites_totals_with_the_delta(spark):
    store = seeded_store(spark, {"attempts": EARLY, "words": WORDS})
    run_lane(store, SYNONYM, STAMP, mode="replace", lessons=False)
    assert read_mark(store.read("job_checkpoints"), SYNONYM_JOB) == int(
        at(10, 1).timestamp() * 1_000_000)
    store.write("attempts", frame(spark, "attempts", ATTEMPTS))
    run_lane(store, SYNONYM, STAMP, mode="replace", lessons=False)
    happy = _word_table(store)[(1, 10, 1)]
    assert (happy["attempts_total"], happy["attempts_incorrect"]) == (1, 0)
    assert happy["avg_response_ms"] is None and happy["last_incorrect_at"] is None


def test_cumulative_refresh_equals_full_recompute(spark):
    marks = [(SYNONYM_JOB, dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc))]
    store = seeded_store(spark, {"attempts": EARLY, "words": WORDS, "job_checkpoints": marks})
    refresh_cumulative(store, SYNONYM, STAMP)        # covered history: nothing before 09:00
    refresh_cumulative(store, SYNONYM, STAMP)        # the early rows
    store.write("attempts", frame(spark, "attempts", ATTEMPTS))
    refresh_cumulative(store, SYNONYM, STAMP)        # the rest
    assert _measures(_word_table(store)) == _expected(spark, ATTEMPTS)


def test_stream_fold_counts_late_rows_and_replays_as_noop(spark):
    store = seeded_store(spark, {"attempts": [], "words": WORDS})
    fold(store, SYNONYM, STAMP, frame(spark, "attempts", LATE), lessons=True, version=1)
    counts = fold(store, SYNONYM, STAMP, frame(spark, "attempts", EARLY), lessons=True, version=2)
    assert counts["late"] == len(EARLY)
    fold(store, SYNONYM, STAMP, frame(spark, "attempts", EARLY), lessons=True, version=2)
    assert _measures(_word_table(store)) == _expected(spark, ATTEMPTS)
    assert store.versions(SYNONYM.insight_table) == [1, 2]
    progress = store.read(progress_table(SYNONYM)).orderBy("batch").collect()
    assert [(r["batch"], r["rows"], r["late"]) for r in progress] == [
        (1, len([r for r in LATE if r[1] in range(2, 10)]), 0), (2, len(EARLY), len(EARLY))]
    lessons = rows_by(store.read(LESSON_TABLE), "user_id", "lesson_id")
    assert lessons[(1, 10)]["top_weak_word_ids"] == [2, 3, 1]


def _tables(store, drop=()):
    return {t: sorted(spark_rows(store.read(t).drop(*drop)), key=repr)
            for t in (SYNONYM.insight_table, LESSON_TABLE, SPELLING.insight_table,
                      "job_checkpoints")}


def test_full_lane_rerun_gives_the_same_tables(spark):
    store = seeded_store(spark, {"attempts": ATTEMPTS, "words": WORDS,
                                 "spelling_attempts": [], "math_attempts": []})
    first = [r.row() for r in run_nightly(store, STAMP)]
    assert all(r["status"] == "SUCCESS" for r in first)
    tables = _tables(store, drop=("job_run_id",))
    again = RunStamp(as_of=STAMP.as_of, model_version=STAMP.model_version, job_run_id="run-2")
    second = [r.row() for r in run_nightly(store, again)]
    assert first == second
    assert _tables(store, drop=("job_run_id",)) == tables
    assert store.read("lane_runs").count() == 6


def test_rerun_with_the_same_run_id_resumes(spark):
    store = seeded_store(spark, {"attempts": ATTEMPTS, "words": WORDS,
                                 "spelling_attempts": [], "math_attempts": []})
    first = [r.row() for r in run_nightly(store, STAMP)]
    tables = _tables(store)
    second = [r.row() for r in run_nightly(store, STAMP)]
    assert [(r["lane"], r["written"]) for r in second] == [
        (r["lane"], r["written"]) for r in first]
    assert _tables(store) == tables and store.read("lane_runs").count() == 3


def test_empty_input_leaves_target_and_mark(spark):
    marks = [(SYNONYM_JOB, dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc))]
    store = seeded_store(spark, {"attempts": [], "words": WORDS, "job_checkpoints": marks})
    report = run_lane(store, SYNONYM, STAMP, mode="replace")
    assert report.written == 0 and store.read(SYNONYM.insight_table).count() == 0
    assert read_mark(store.read("job_checkpoints"), SYNONYM_JOB) == int(
        dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_blank_or_missing_replies_leave_rows_unchanged(spark):
    store = seeded_store(spark, {"attempts": ATTEMPTS, "words": WORDS})
    run_lane(store, SYNONYM, STAMP)
    before = rows_by(store.read(LESSON_TABLE), "user_id", "lesson_id")
    replies = spark.createDataFrame([(1, 10, " \n\t "), (7, 99, "no such lesson")],
                                    "user_id long, lesson_id long, reply string")
    after = rows_by(apply_replies(store, STAMP, replies), "user_id", "lesson_id")
    assert after == before


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_stats_do_not_depend_on_partitioning(spark, partitions):
    attempts = frame(spark, "attempts", ATTEMPTS * 3).repartition(partitions)
    stats = synonym_word_stats(attempts, frame(spark, "words", WORDS))
    base = synonym_word_stats(frame(spark, "attempts", ATTEMPTS * 3), frame(spark, "words", WORDS))
    assert sorted(spark_rows(stats), key=repr) == sorted(spark_rows(base), key=repr)
    assert set(stats.columns[:4]) == set(WORD_GROUP_KEYS)
