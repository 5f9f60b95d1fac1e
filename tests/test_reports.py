"""Reports over small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

from mastery.operators import audits
from mastery.operators.overview import learner_overview
from mastery.operators.summaries import lesson_prompts
from tests.fixtures import ATTEMPTS, WORDS, at, frame, local


def contents(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_headwords_with_several_words_or_none(spark):
    words = frame(spark, "words", [*WORDS, (5, "calm "), (6, None), (7, None)])
    assert contents(audits.ambiguous_headwords(words)) == [("big", [2, 3], 2)]
    attempts = frame(spark, "attempts", [
        *ATTEMPTS, (3, 2, 10, "zzz", None, None, None), (3, 2, 10, " Big", True, 5, at(9, 0)),
        (3, 1, 10, "other course", True, 5, at(9, 0))])
    assert contents(audits.unmatched_headwords(attempts, words)) == [
        (" Big", 1, 1, local(at(9, 0))), ("zzz", 2, 2, local(at(10, 4)))]


def test_learner_overview_counts_each_subject(spark):
    spelling = [(1, 50001, "cat", True, 100, at(9, 0)), (1, None, "cat", False, None, None)]
    found = learner_overview(
        frame(spark, "attempts", ATTEMPTS), frame(spark, "spelling_attempts", spelling),
        frame(spark, "math_attempts", [(4, 70001, 800001, False, None, None)]))
    assert contents(found) == [
        ("math", 4, 1, 1, 0.0, None, None, 1),
        ("spelling", 1, 2, 1, 0.5, 100.0, local(at(9, 0)), 1),
        ("synonym", 1, 6, 2, 0.5, 1220.0, local(at(10, 5)), 1)]


def test_repeated_keys_and_drift_treat_null_as_equal(spark):
    keys = ("user_id", "lesson_id", "item")
    schema = "user_id long, lesson_id long, item string, attempts_total long"
    stored = spark.createDataFrame(
        [(1, None, "a", 5), (1, None, "a", 4), (1, 2, "a", None), (1, 2, None, 1), (9, 9, "a", 1)], schema)
    actual = spark.createDataFrame([(1, None, "a", 5), (1, 2, "a", 3), (1, 2, None, 1), (3, 3, "z", 1)], schema)
    assert contents(audits.duplicate_keys({"t": (stored, keys, "item")})) == [("t", 1, None, "a", 2)]
    assert contents(audits.drift({"t": (stored, actual, keys, "item")})) == [
        ("t", 1, 2, "a", None, 3), ("t", 1, None, "a", 4, 5)]


def test_summaries_older_than_their_statistics(spark):
    rows = [(1, "told", "phase1-v1"), (2, "told", "phase1-v1+llm"), (3, " \n", "phase1-v1"),
            (4, None, "phase1-v1"), (5, "told", None)]
    lessons = spark.createDataFrame(
        [(u, 2, 10, text, at(9, 0), version) for u, text, version in rows],
        "user_id long, course_id long, lesson_id long, summary_text string, evaluated_at timestamp, model_version string")
    assert [r[0] for r in contents(audits.stale_summaries(lessons))] == [1, 5]


def test_progress_marks_beside_the_newest_attempt(spark):
    marks = spark.createDataFrame([("a", at(9, 0)), ("old", at(8, 0))], "job_name string, last_processed_at timestamp")
    times = spark.createDataFrame([(at(10, 0),), (at(11, 0),), (None,)], "last_attempt_at timestamp")
    assert contents(audits.progress_marks(marks, {"a": times, "b": times.limit(0)})) == [
        ("a", local(at(9, 0)), local(at(11, 0))), ("b", None, None)]


def test_prompts_name_the_results_of_a_lesson(spark):
    rollups = spark.createDataFrame(
        [(1, 2, 10, 40, 0.625, 1234.9, [4, 2]), (2, 2, 10, 1, 0.0, None, [3])],
        "user_id long, course_id long, lesson_id long, attempts_total long, accuracy_rate double, "
        "avg_response_ms double, top_weak_word_ids array<long>")
    one, two = (r.prompt.split("\n")[1:] for r in lesson_prompts(rollups).orderBy("user_id").collect())
    assert [line.split(": ")[1] for line in one] == ["40", "62%", "1234 ms", "4, 2"]
    assert [line.split(": ")[1] for line in two] == ["1", "0%", "unknown", "3"]
