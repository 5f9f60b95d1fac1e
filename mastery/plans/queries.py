"""Named jobs and reports over one folder of tables.

Every function here takes a Spark session and the folder holding the tables
(one ``<table>.parquet`` each) and returns a DataFrame. Read-only reports are
lazy plans over the tables. Jobs that write (merges, lanes, refreshes) work in
a fresh :class:`~mastery.sources.store.SnapshotStore` under the session's
``spark.checkpoint.dir``, seeded with the folder's tables, and return the
snapshot they wrote, read back from storage.

Jobs run with :data:`REPORT_STAMP`: evaluation time 2026-01-01 00:00 UTC,
model version ``phase1-v1`` and run id ``run-1``, so their output is
reproducible. A scheduler passes its own :class:`~mastery.plans.lanes.RunStamp`
to the functions of :mod:`mastery.plans.lanes` and :mod:`mastery.plans.refresh`.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.operators import audits, counts, forgetting, overview, progress, sessions
from mastery.operators.stats import (
    LESSON_INSIGHT_KEYS, MATH_KEYS, SPELLING_KEYS, WORD_GROUP_KEYS, WORD_INSIGHT_KEYS,
    LESSON_GROUP_KEYS, one_per_insight_key)
from mastery.operators import stats as st
from mastery.operators.recent import most_recent
from mastery.operators.summaries import lesson_prompts as render_prompts
from mastery.operators.weak_words import (
    rollups_from_states, top_weak_words as weak_lists, weakest_words)
from mastery.plans import difficulty
from mastery.plans.lanes import (
    LaneReport,
    LESSON_TABLE, MARKS_TABLE, MATH, SPELLING, SYNONYM, RunStamp, lane_groups,
    merge_groups, merge_lessons, reports_frame, run_lane, run_nightly, small_words,
    vocabulary_headwords)
from mastery.plans.publish import app_table, publish_rows, publish_run
from mastery.plans.refresh import refresh_cumulative
from mastery.sources.daily import append_by_day
from mastery.sources.marks import MATH_JOB, SPELLING_JOB, SYNONYM_JOB, read_mark
from mastery.sources.store import SnapshotStore, session_store_root
from mastery.sources.tables import read_table, table_path

REPORT_STAMP = RunStamp(as_of=datetime(2026, 1, 1, tzinfo=timezone.utc),
                        model_version="phase1-v1", job_run_id="run-1")

INPUT_TABLES = ("attempts", "words", "spelling_attempts", "math_attempts")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def new_store(spark: SparkSession, base: str, name: str,
              seed_tables: tuple[str, ...] | None = None) -> SnapshotStore:
    """A fresh store seeded with the tables in ``base``."""
    return SnapshotStore(spark, session_store_root(spark, name), seed=base,
                         seed_tables=seed_tables)


def _since(spark: SparkSession, base: str, job: str) -> int | None:
    return read_mark(_t(spark, base, MARKS_TABLE), job)


# -- statistics ----------------------------------------------------------------

def spelling_word_stats(spark: SparkSession, base: str) -> DataFrame:
    """Spelling measures per learner, lesson and word as logged, all history."""
    return st.spelling_word_stats(_t(spark, base, "spelling_attempts"))


def math_question_stats(spark: SparkSession, base: str) -> DataFrame:
    """Math measures per learner, lesson and question, all history."""
    return st.math_question_stats(_t(spark, base, "math_attempts"))


def synonym_word_stats(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary measures per learner, course, lesson and canonical word."""
    return st.synonym_word_stats(_t(spark, base, "attempts"), _t(spark, base, "words"))


def synonym_lesson_stats(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary lesson measures per learner, course and lesson."""
    return st.synonym_lesson_stats(_t(spark, base, "attempts"))


def resolve_headwords(spark: SparkSession, base: str) -> DataFrame:
    """Every vocabulary attempt with the canonical word id it resolves to."""
    return st.resolve_headwords(_t(spark, base, "attempts"), _t(spark, base, "words"))


def synonym_word_stats_since(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary word measures over attempts newer than the lane's mark."""
    return st.synonym_word_stats(_t(spark, base, "attempts"), _t(spark, base, "words"),
                                 since=_since(spark, base, SYNONYM_JOB))


def spelling_word_stats_since(spark: SparkSession, base: str) -> DataFrame:
    """Spelling measures over attempts newer than the lane's mark."""
    return st.spelling_word_stats(_t(spark, base, "spelling_attempts"),
                                  since=_since(spark, base, SPELLING_JOB))


def math_question_stats_since(spark: SparkSession, base: str) -> DataFrame:
    """Math measures over attempts newer than the lane's mark."""
    return st.math_question_stats(_t(spark, base, "math_attempts"),
                                  since=_since(spark, base, MATH_JOB))


def synonym_word_stats_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary word measures, one group per insight key (learner, lesson, word)."""
    return one_per_insight_key(synonym_word_stats(spark, base), WORD_INSIGHT_KEYS)


def synonym_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Insight keys reached from two or more vocabulary courses."""
    return st.synonym_key_collisions(synonym_word_stats(spark, base))


def _rollups(spark: SparkSession, base: str) -> DataFrame:
    store = new_store(spark, base, "lesson_rollups")
    headwords, words, small = vocabulary_headwords(store), store.read("words"), small_words(store)
    groups = st.word_groups_from_headwords(headwords, words, small)
    return rollups_from_states(st.lesson_states_from_headwords(headwords),
                               weakest_words(groups, words, small_words=small))


def synonym_lesson_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Lesson measures with the weak-word lists, per learner, course and lesson."""
    return _rollups(spark, base)


def top_weak_words(spark: SparkSession, base: str) -> DataFrame:
    """The five weakest words of each learner's vocabulary lesson."""
    return weak_lists(_rollups(spark, base))


def recent_synonym_word_groups(spark: SparkSession, base: str) -> DataFrame:
    """The 500 most recently active vocabulary word groups."""
    return most_recent(synonym_word_stats(spark, base), WORD_GROUP_KEYS)


def recent_synonym_lesson_groups(spark: SparkSession, base: str) -> DataFrame:
    """The 500 most recently active vocabulary lesson groups."""
    return most_recent(synonym_lesson_stats(spark, base), LESSON_GROUP_KEYS)


def recent_spelling_word_groups(spark: SparkSession, base: str) -> DataFrame:
    """The 500 most recently active spelling word groups."""
    return most_recent(spelling_word_stats(spark, base), SPELLING_KEYS)


def recent_math_question_groups(spark: SparkSession, base: str) -> DataFrame:
    """The 500 most recently active math question groups."""
    return MATH.recent(math_question_stats(spark, base))


def ambiguous_headwords(spark: SparkSession, base: str) -> DataFrame:
    """Word-dimension headwords that match several word ids ignoring case."""
    return audits.ambiguous_headwords(_t(spark, base, "words"))


def unmatched_headwords(spark: SparkSession, base: str) -> DataFrame:
    """Answered vocabulary headwords that resolve to no word."""
    return audits.unmatched_headwords(_t(spark, base, "attempts"), _t(spark, base, "words"))


def _lane_stats(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"synonym": synonym_word_stats(spark, base),
            "spelling": spelling_word_stats(spark, base),
            "math": math_question_stats(spark, base)}


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Learners, lessons, attempts and groups a full run of each lane covers."""
    return counts.run_counts(_lane_stats(spark, base))


def run_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    """As run_counts, with approximate distinct learner and lesson counts."""
    return counts.run_counts(_lane_stats(spark, base), approx=True)


# -- audits of stored tables ---------------------------------------------------

def stale_lesson_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Lesson rows whose summary predates their statistics."""
    return audits.stale_summaries(_t(spark, base, LESSON_TABLE))


def insight_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys held by more than one row of an insight table."""
    return audits.duplicate_keys({
        SYNONYM.insight_table: (_t(spark, base, SYNONYM.insight_table), WORD_INSIGHT_KEYS,
                                "word_id"),
        LESSON_TABLE: (_t(spark, base, LESSON_TABLE), LESSON_INSIGHT_KEYS, None),
        SPELLING.insight_table: (_t(spark, base, SPELLING.insight_table), SPELLING_KEYS,
                                 "headword"),
        MATH.insight_table: (_t(spark, base, MATH.insight_table), MATH_KEYS, "question_id"),
    })


def insight_drift_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose attempt totals disagree with a full recompute."""
    return audits.drift({
        "synonym": (_t(spark, base, SYNONYM.insight_table),
                    synonym_word_stats_by_key(spark, base), WORD_INSIGHT_KEYS, "word_id"),
        "spelling": (_t(spark, base, SPELLING.insight_table),
                     spelling_word_stats(spark, base), SPELLING_KEYS, "headword"),
        "math": (_t(spark, base, MATH.insight_table),
                 math_question_stats(spark, base), MATH_KEYS, "question_id"),
    })


def progress_marks(spark: SparkSession, base: str) -> DataFrame:
    """Each lane's stored mark next to the newest attempt in its insight table."""
    return audits.progress_marks(_t(spark, base, MARKS_TABLE), {
        SYNONYM_JOB: _t(spark, base, SYNONYM.insight_table),
        SPELLING_JOB: _t(spark, base, SPELLING.insight_table),
        MATH_JOB: _t(spark, base, MATH.insight_table),
    })


# -- prompts and exports -------------------------------------------------------

def lesson_prompts(spark: SparkSession, base: str) -> DataFrame:
    """The summary prompt of every learner's vocabulary lesson."""
    return render_prompts(_rollups(spark, base))


def lesson_insights_json_export(spark: SparkSession, base: str) -> DataFrame:
    """The application's lesson table, weak-word lists as JSON text, after an upsert of all rows."""
    app = new_store(spark, base, "lesson_export")
    publish_rows(app, LESSON_TABLE, _t(spark, base, LESSON_TABLE))
    return app_table(app, LESSON_TABLE)


# -- merges --------------------------------------------------------------------

def upsert_synonym_word_insights(spark: SparkSession, base: str) -> DataFrame:
    """All-history vocabulary word measures merged into the word insight table."""
    store = new_store(spark, base, "upsert_synonym_words")
    merge_groups(store, SYNONYM, lane_groups(store, SYNONYM), REPORT_STAMP)
    return store.read(SYNONYM.insight_table)


def upsert_synonym_lesson_insights(spark: SparkSession, base: str) -> DataFrame:
    """Lesson measures and weak-word lists merged into the lesson insight table."""
    store = new_store(spark, base, "upsert_synonym_lessons")
    headwords = vocabulary_headwords(store)
    merge_lessons(store, REPORT_STAMP, lane_groups(store, SYNONYM, headwords=headwords),
                  headwords=headwords)
    return store.read(LESSON_TABLE)


def upsert_spelling_word_insights(spark: SparkSession, base: str) -> DataFrame:
    """All-history spelling measures merged into the spelling insight table."""
    store = new_store(spark, base, "upsert_spelling_words")
    merge_groups(store, SPELLING, lane_groups(store, SPELLING), REPORT_STAMP)
    return store.read(SPELLING.insight_table)


def upsert_math_question_insights(spark: SparkSession, base: str) -> DataFrame:
    """All-history math measures merged into the math insight table."""
    store = new_store(spark, base, "upsert_math_questions")
    merge_groups(store, MATH, lane_groups(store, MATH), REPORT_STAMP)
    return store.read(MATH.insight_table)


# -- lanes ---------------------------------------------------------------------

def synonym_lane(spark: SparkSession, base: str) -> DataFrame:
    """The vocabulary job over all history; returns the lesson insight table."""
    store = new_store(spark, base, "synonym_lane")
    run_lane(store, SYNONYM, REPORT_STAMP)
    return store.read(LESSON_TABLE)


def spelling_lane(spark: SparkSession, base: str) -> DataFrame:
    """The spelling job over all history; returns the spelling insight table."""
    store = new_store(spark, base, "spelling_lane")
    run_lane(store, SPELLING, REPORT_STAMP)
    return store.read(SPELLING.insight_table)


def math_lane(spark: SparkSession, base: str) -> DataFrame:
    """The math job over all history; returns the math insight table."""
    store = new_store(spark, base, "math_lane")
    run_lane(store, MATH, REPORT_STAMP)
    return store.read(MATH.insight_table)


def synonym_lane_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The vocabulary job in legacy mode; returns the word insight table."""
    store = new_store(spark, base, "synonym_lane_legacy")
    run_lane(store, SYNONYM, REPORT_STAMP, mode="legacy")
    return store.read(SYNONYM.insight_table)


def spelling_lane_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The spelling job in legacy mode; returns the spelling insight table."""
    store = new_store(spark, base, "spelling_lane_legacy")
    run_lane(store, SPELLING, REPORT_STAMP, mode="legacy")
    return store.read(SPELLING.insight_table)


def math_lane_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The math job in legacy mode; returns the math insight table."""
    store = new_store(spark, base, "math_lane_legacy")
    run_lane(store, MATH, REPORT_STAMP, mode="legacy")
    return store.read(MATH.insight_table)


def nightly_lanes(spark: SparkSession, base: str) -> DataFrame:
    """Run the three lanes in turn; one report row per lane."""
    store = new_store(spark, base, "nightly")
    return reports_frame(store, run_nightly(store, REPORT_STAMP))


def all_finished(reports: list[LaneReport]) -> None:
    """Raise if a lane failed."""
    failed = [(r.lane, r.error) for r in reports if r.status != "SUCCESS"]
    if failed:
        raise RuntimeError(f"lanes failed: {failed}")


def initial_backfill(spark: SparkSession, base: str) -> DataFrame:
    """First run with no prior insight rows or marks; returns the word table."""
    store = new_store(spark, base, "backfill", seed_tables=INPUT_TABLES)
    all_finished(run_nightly(store, REPORT_STAMP))
    return store.read(SYNONYM.insight_table)


def advance_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """The progress-mark table after a full run of all three lanes."""
    store = new_store(spark, base, "advance_checkpoints")
    all_finished(run_nightly(store, REPORT_STAMP))
    return store.read(MARKS_TABLE)


def publish_nightly_insights(spark: SparkSession, base: str) -> DataFrame:
    """Run the three lanes and publish the rows they changed; one report row per table."""
    store, app = new_store(spark, base, "publish_nightly"), new_store(spark, base, "app")
    reports = run_nightly(store, REPORT_STAMP)
    published = publish_run(store, app, reports)
    all_finished(reports)
    return published


# -- refreshes -----------------------------------------------------------------

def _replace(spark: SparkSession, base: str, lane) -> DataFrame:
    store = new_store(spark, base, f"refresh_replace_{lane.name}")
    run_lane(store, lane, REPORT_STAMP, mode="replace", lessons=False)
    return store.read(lane.insight_table)


def refresh_replace_synonym_words(spark: SparkSession, base: str) -> DataFrame:
    """Delta since the mark replaces the stored vocabulary word rows it touches."""
    return _replace(spark, base, SYNONYM)


def refresh_replace_spelling_words(spark: SparkSession, base: str) -> DataFrame:
    """Delta since the mark replaces the stored spelling rows it touches."""
    return _replace(spark, base, SPELLING)


def refresh_replace_math_questions(spark: SparkSession, base: str) -> DataFrame:
    """Delta since the mark replaces the stored math rows it touches."""
    return _replace(spark, base, MATH)


def _cumulative(spark: SparkSession, base: str, lane) -> DataFrame:
    store = new_store(spark, base, f"refresh_cumulative_{lane.name}")
    refresh_cumulative(store, lane, REPORT_STAMP)   # history the stored mark covers
    refresh_cumulative(store, lane, REPORT_STAMP)   # attempts after the mark
    return store.read(lane.insight_table)


def refresh_cumulative_synonym_words(spark: SparkSession, base: str) -> DataFrame:
    """Two incremental runs keeping lifetime vocabulary word totals."""
    return _cumulative(spark, base, SYNONYM)


def refresh_cumulative_spelling_words(spark: SparkSession, base: str) -> DataFrame:
    """Two incremental runs keeping lifetime spelling totals."""
    return _cumulative(spark, base, SPELLING)


def refresh_cumulative_math_questions(spark: SparkSession, base: str) -> DataFrame:
    """Two incremental runs keeping lifetime math totals."""
    return _cumulative(spark, base, MATH)


def refresh_daily_logs(spark: SparkSession, base: str) -> DataFrame:
    """File the three attempt logs by day, then refresh each lane twice: the history its
    mark covers, and the later days. One report row per lane for the second run, with
    that run's attempts and the learners, lessons and groups of both."""
    logs = session_store_root(spark, "daily_logs")
    store = new_store(spark, base, "refresh_daily_logs")
    reports = []
    for lane in (SYNONYM, SPELLING, MATH):
        path = table_path(logs, lane.attempts_table)
        append_by_day(_t(spark, base, lane.attempts_table), path)
        for _ in range(2):
            report = refresh_cumulative(store, lane, REPORT_STAMP, log=_t(spark, logs, lane.attempts_table))
        reports.append(report)
    return reports_frame(store, reports)


def monthly_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per lane and month, about how many learners practised, in how many lessons and
    groups; merged from daily sketches, so learners of several days count once."""
    words = _t(spark, base, "words")
    days = [counts.daily_sketches(lane.rows(_t(spark, base, lane.attempts_table), words), lane.group_keys)
            .withColumn("lane", F.lit(lane.name)) for lane in (SYNONYM, SPELLING, MATH)]
    return counts.estimated(reduce(DataFrame.unionByName, days), "lane",
                            F.trunc("day", "month").alias("month"))


def learner_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per learner and subject: attempts, accuracy, mean time, newest attempt, lessons."""
    return overview.learner_overview(_t(spark, base, "attempts"),
                                     _t(spark, base, "spelling_attempts"),
                                     _t(spark, base, "math_attempts"))


def progress_history(spark: SparkSession, base: str) -> DataFrame:
    """Per learner, subject and month: attempts and accuracy, in the month and to date."""
    return progress.progress_history(_t(spark, base, "attempts"),
                                     _t(spark, base, "spelling_attempts"),
                                     _t(spark, base, "math_attempts"))


def _answers(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Each lane's attempts, with the word or question they answer as ``item``."""
    return {
        "synonym": resolve_headwords(spark, base).withColumnRenamed("word_id", "item"),
        "spelling": _t(spark, base, "spelling_attempts").withColumnRenamed("word", "item"),
        "math": _t(spark, base, "math_attempts").withColumnRenamed("question_id", "item"),
    }


def item_difficulty(spark: SparkSession, base: str) -> DataFrame:
    """How likely a typical learner is to get each word and question right."""
    return difficulty.item_difficulty(new_store(spark, base, "item_difficulty"), _answers(spark, base))


def forgetting_curve(spark: SparkSession, base: str) -> DataFrame:
    """How often learners still know a word or question after a break of so many days."""
    return forgetting.forgetting_curve(_answers(spark, base))


def practice_sessions(spark: SparkSession, base: str) -> DataFrame:
    """When, how long and in which subjects each learner practises."""
    return sessions.practice_sessions({
        "synonym": st.vocabulary_attempts(_t(spark, base, "attempts")),
        "spelling": _t(spark, base, "spelling_attempts"),
        "math": _t(spark, base, "math_attempts"),
    })
