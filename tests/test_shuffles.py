"""Merges of large tables: how often their rows are shuffled."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mastery.operators.merge import upsert
from mastery.operators.stats import headword_states, state_rows, word_groups_from_headwords
from mastery.plans.lanes import MATH, SPELLING, SYNONYM, RunStamp
from mastery.sources.schemas import TABLES
from mastery.streaming.insights import rollups_by_lesson

STAMP = RunStamp(as_of=datetime(2026, 1, 1))


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def stored(spark, tmp_path, name, df):
    df.write.parquet(f"{tmp_path}/{name}")
    return spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}")


def table(spark, tmp_path, name):
    return stored(spark, tmp_path, name, spark.createDataFrame([], TABLES[name]))


def test_vocabulary_states_are_shuffled_once_on_their_way_into_the_table(spark, tmp_path, no_broadcast):
    states = stored(spark, tmp_path, "states", headword_states(table(spark, tmp_path, "attempts")))
    groups = word_groups_from_headwords(states, table(spark, tmp_path, "words"), True, for_merge=True)
    merged = SYNONYM.merge(table(spark, tmp_path, SYNONYM.insight_table), SYNONYM.source(groups), STAMP)
    assert shuffles(merged) == 2  # the states and the table


@pytest.mark.parametrize("lane", [SPELLING, MATH], ids=lambda lane: lane.name)
def test_states_with_repeated_groups_are_shuffled_once(spark, tmp_path, no_broadcast, lane):
    rows = state_rows(lane.rows(table(spark, tmp_path, lane.attempts_table)), lane.group_keys)
    merged = lane.merge(table(spark, tmp_path, lane.insight_table), lane.stats_to_merge(rows), STAMP)
    assert shuffles(merged) == 2


def test_keys_cross_the_shuffle_of_a_merge_once(spark, tmp_path, no_broadcast):
    target = table(spark, tmp_path, SPELLING.insight_table)
    plan = upsert(target, target, SPELLING.insight_keys)._jdf.queryExecution().executedPlan().toString()
    assert "_src_user_id" not in plan


def test_totals_are_dealt_out_once_for_lesson_measures_and_once_for_weak_words(spark, tmp_path, no_broadcast):
    states = headword_states(table(spark, tmp_path, "attempts")).withColumn("batch", F.lit(1).cast("long"))
    rollups = rollups_by_lesson(stored(spark, tmp_path, "states", states), table(spark, tmp_path, "words"), True)
    assert shuffles(rollups) == 2
