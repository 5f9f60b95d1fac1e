"""Physical plan checks: pushdown, pruning, one shuffle per statistic, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mastery.operators.stats import headword_states
from mastery.plans import queries as q
from tests.conftest import data_dir


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(text: str) -> int:
    """Shuffle exchanges in a formatted plan (broadcasts not counted)."""
    return len(re.findall(r"^\(\d+\) Exchange$", text, flags=re.M))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_word_stats_push_filters_and_broadcast_words(spark, base):
    text = formatted(q.synonym_word_stats_since(spark, base))
    assert "In(course_id, [2,3,4,5,6,7,8,9])" in text
    assert "IsNotNull(headword)" in text
    assert "GreaterThan(ts," in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert shuffles(text) == 1


@pytest.mark.parametrize("name", ["spelling_word_stats", "math_question_stats",
                                  "synonym_lesson_stats", "synonym_word_stats",
                                  "spelling_word_stats_since"])
def test_one_shuffle_per_statistic(spark, base, name):
    assert shuffles(formatted(getattr(q, name)(spark, base))) == 1


def test_lesson_scan_reads_only_needed_columns(spark, base):
    text = formatted(q.synonym_lesson_stats(spark, base))
    assert ("ReadSchema: struct<user_id:bigint,course_id:bigint,lesson_id:bigint,"
            "is_correct:boolean,response_ms:bigint,ts:timestamp>") in text


@pytest.mark.parametrize("name", ["synonym_lesson_rollups", "lesson_prompts",
                                  "synonym_word_stats_by_key", "insight_drift_audit",
                                  "run_counts", "unmatched_headwords"])
def test_no_python_evaluation(spark, base, name):
    text = formatted(getattr(q, name)(spark, base))
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_rollups_read_the_log_once_into_a_hash_aggregate(spark, base):
    # The log is reduced to headword states in one written step; words, ranking,
    # lessons and the short lists all start from those.
    states = formatted(headword_states(spark.read.parquet(f"{base}/attempts.parquet")))
    assert "HashAggregate" in states and "ObjectHashAggregate" not in states
    assert shuffles(states) == 1
    text = formatted(q.synonym_lesson_rollups(spark, base))
    assert "attempts.parquet" not in text and "stage_synonym_headwords" in text
    assert shuffles(text) <= 4
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_recent_groups_use_top_k(spark, base):
    assert "TakeOrderedAndProject" in formatted(q.recent_spelling_word_groups(spark, base))


def test_merge_reuses_the_one_per_key_partitioning(spark, base):
    from mastery.plans.lanes import SYNONYM
    from mastery.plans.queries import REPORT_STAMP, new_store
    from mastery.operators import stats as st
    store = new_store(spark, base, "plan_check")
    groups = st.synonym_word_stats(store.read("attempts"), store.read("words"))
    merged = SYNONYM.merge(store.read(SYNONYM.insight_table), SYNONYM.source(groups),
                           REPORT_STAMP)
    text = formatted(merged)
    assert "SortMergeJoin FullOuter" in text
    # the word aggregate, the one-per-key window and the stored table: three
    # shuffles; the window's output feeds the join without a fourth.
    assert shuffles(text) == 3
