"""Hand-sized cases worked out by hand: measures, matching, ties, NULL keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mastery.functions.text import joined_ids, stripped, truncated, whole_percent
from mastery.operators.recent import most_recent
from mastery.operators.stats import (
    WORD_GROUP_KEYS, WORD_INSIGHT_KEYS, one_per_insight_key,
    spelling_word_stats, synonym_lesson_stats, synonym_word_stats)
from mastery.operators.weak_words import lesson_rollups
from tests.fixtures import ATTEMPTS, WORDS, at, frame, local, rows_by

APPROX = pytest.approx


@pytest.fixture(scope="module")
def tables(spark):
    return frame(spark, "attempts", ATTEMPTS), frame(spark, "words", WORDS)


def test_word_stats(tables):
    attempts, words = tables
    got = rows_by(synonym_word_stats(attempts, words), *WORD_GROUP_KEYS)
    assert set(got) == {(1, 2, 10, 1), (1, 2, 10, 2), (1, 2, 10, 3), (2, 9, None, 4)}
    happy = got[(1, 2, 10, 1)]
    assert (happy["attempts_total"], happy["attempts_incorrect"]) == (3, 1)
    assert happy["accuracy_rate"] == APPROX(1 / 3)
    assert happy["avg_response_ms"] == APPROX(2000.0)
    assert happy["last_attempt_at"] == local(at(10, 2))
    assert happy["last_incorrect_at"] == local(at(10, 1))
    assert happy["weakness_score"] == APPROX(0.7 / 3 + 0.3 * 2 / 3)
    for big in (got[(1, 2, 10, 2)], got[(1, 2, 10, 3)]):
        assert (big["attempts_total"], big["accuracy_rate"], big["weakness_score"]) == (
            1, 0.0, APPROX(0.3))
    calm = got[(2, 9, None, 4)]
    assert calm["avg_response_ms"] is None and calm["last_incorrect_at"] is None
    assert calm["weakness_score"] == APPROX(0.7)


def test_lesson_stats_and_weak_words(tables):
    attempts, words = tables
    lessons = rows_by(synonym_lesson_stats(attempts), "user_id", "course_id", "lesson_id")
    assert list(lessons) == [(1, 2, 10)]
    row = lessons[(1, 2, 10)]
    assert (row["attempts_total"], row["attempts_incorrect"]) == (6, 2)
    assert row["accuracy_rate"] == APPROX(0.5)
    assert row["avg_response_ms"] == APPROX(1220.0)
    rollups = rows_by(lesson_rollups(attempts, words, synonym_word_stats(attempts, words)),
                      "user_id", "course_id", "lesson_id")
    assert rollups[(1, 2, 10)]["top_weak_word_ids"] == [2, 3, 1]
    assert rollups[(1, 2, 10)]["top_weak_headwords"] == ["big", "BIG", "Happy"]


def test_strict_since_bound(tables):
    attempts, words = tables
    micros = int(at(10, 1).timestamp() * 1_000_000)
    got = rows_by(synonym_word_stats(attempts, words, since=micros), *WORD_GROUP_KEYS)
    happy = got[(1, 2, 10, 1)]
    assert (happy["attempts_total"], happy["attempts_incorrect"], happy["accuracy_rate"]) == (
        1, 0, 0.0)


def test_most_recent_ties_break_on_keys(tables):
    attempts, words = tables
    top = most_recent(synonym_word_stats(attempts, words), WORD_GROUP_KEYS, 2).collect()
    assert [r["word_id"] for r in top] == [4, 2]


def test_key_collision_keeps_newest_group(spark):
    rows = [(5, 2, 10, "calm", True, 10, at(9, 0)), (5, 3, 10, "calm", False, 20, at(9, 30)),
            (5, 3, 10, "calm", True, 30, at(9, 10))]
    stats = synonym_word_stats(frame(spark, "attempts", rows), frame(spark, "words", WORDS))
    got = one_per_insight_key(stats, WORD_INSIGHT_KEYS).collect()
    assert len(got) == 1 and got[0]["course_id"] == 3 and got[0]["attempts_total"] == 2


def test_key_collision_tie_takes_lowest_course(spark):
    rows = [(5, 4, 10, "calm", True, 10, at(9, 0)), (5, 3, 10, "calm", False, 20, at(9, 0))]
    stats = synonym_word_stats(frame(spark, "attempts", rows), frame(spark, "words", WORDS))
    assert one_per_insight_key(stats, WORD_INSIGHT_KEYS).collect()[0]["course_id"] == 3


def test_null_lesson_keys_are_one_group(spark):
    rows = [(None, 2, None, "calm", True, 10, at(9, 0)),
            (None, 3, None, "calm", False, 20, at(9, 5))]
    stats = synonym_word_stats(frame(spark, "attempts", rows), frame(spark, "words", WORDS))
    got = one_per_insight_key(stats, WORD_INSIGHT_KEYS).collect()
    assert len(got) == 1 and got[0]["course_id"] == 3


def test_spelling_groups_are_case_sensitive(spark):
    rows = [(1, 50001, w, True, 5, at(8, 0)) for w in ("Cat", "cat", None, "cat ")]
    got = spelling_word_stats(frame(spark, "spelling_attempts", rows)).collect()
    assert sorted((r["headword"] is None, r["headword"] or "") for r in got) == [
        (False, "Cat"), (False, "cat"), (False, "cat "), (True, "")]


def test_untrimmed_and_unicode_matching(spark):
    words = [(1, "straße"), (2, "calm"), (3, "Éclair")]
    rows = [(1, 2, 10, h, True, 1, at(8, 0)) for h in (" calm", "STRASSE", "ÉCLAIR", "CALM")]
    stats = synonym_word_stats(frame(spark, "attempts", rows), frame(spark, "words", words))
    assert sorted(r["word_id"] for r in stats.collect()) == [2, 3]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(0.125, 1234.9, [3, 1], "\n\t hi there \t\n"), (0.135, None, [], "   "),
         (1.0, -3.7, None, None)],
        "acc double, ms double, ids array<bigint>, reply string")
    got = df.select(whole_percent(F.col("acc")).alias("p"), truncated(F.col("ms")).alias("t"),
                    joined_ids(F.col("ids")).alias("j"),
                    stripped(F.col("reply")).alias("s")).collect()
    assert [tuple(r) for r in got] == [(12, 1234, "3, 1", "hi there"), (14, None, "", None),
                                       (100, -3, "", None)]
