"""The insight stream: stops, late and repeated files, and what a batch touches."""

from __future__ import annotations

import datetime as dt
import shutil
from dataclasses import replace

import pytest
from mastery.plans.lanes import (
    LESSON_TABLE, SPELLING, SYNONYM, RunStamp, lane_groups, merge_groups, merge_lessons)
from mastery.sources.store import SnapshotStore
from mastery.streaming.insights import start_insight_stream
from tests.compare import spark_rows
from tests.fixtures import ATTEMPTS, WORDS, at, frame, local, rows_by, seeded_store

STAMP = RunStamp(as_of=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), job_run_id="run-1")
SPELLED = [(1, 5, "cat", True, 100, at(9, 0)), (1, 5, "cat", False, None, at(9, 5)), (1, 5, "Cat", None, 50, None),
           (2, None, None, False, 70, at(8, 0)), (1, 5, "cat", True, 100, at(9, 0)), (2, 6, "dog", True, 10, at(7, 0))]
SOLVED = [(1, 7, 800, True, 100, at(9, 0)), (1, 7, 800, False, 300, at(9, 9)), (1, None, 801, True, None, at(9, 1)),
          (3, 7, None, False, 9, at(9, 2)), (3, 7, 800, True, 11, at(1, 0)), (1, 7, 800, True, 101, at(5, 0))]
ROWS = {"synonym": ATTEMPTS, "spelling": SPELLED, "math": SOLVED}
#: Insight rows from an earlier run; (1, 10, 1) is stored under another course.
STORED = [(1, 8, 10, 1, 9, 9, 0.0, None, at(1, 0), None, 0.3, at(1, 0), "phase0", None)]


class Stopped(Exception):
    pass


def new_store(spark):
    return seeded_store(spark, {"words": WORDS, SYNONYM.insight_table: STORED})


def deliver(store, lane, night, rows):
    frame(store.spark, lane.attempts_table, rows).coalesce(1).write.parquet(f"{store.root}/in-{lane.name}/{night}")


def stream(store, lane, stamp=STAMP):
    start_insight_stream(store.spark, lane, f"{store.root}/in-{lane.name}/*", store, f"{store.root}/checkpoint-{lane.name}",
                         stamp, max_files_per_trigger=1).awaitTermination()


def tables(store, lane):
    names = [lane.insight_table, *([LESSON_TABLE] if lane is SYNONYM else [])]
    return [sorted(spark_rows(store.read(t)), key=repr) for t in names]


def merged_at_once(spark, lane):
    """The tables after one merge of all attempts."""
    store = new_store(spark)
    store.write(lane.attempts_table, frame(spark, lane.attempts_table, ROWS[lane.name]))
    groups = lane_groups(store, lane)
    merge_groups(store, lane, groups, STAMP)
    if lane is SYNONYM:
        merge_lessons(store, STAMP, groups)
    return tables(store, lane)


@pytest.mark.parametrize("stop_at", [1, 3, 4])
def test_a_stream_that_stopped_counts_nothing_twice(spark, stop_at):
    store, save, n = new_store(spark), SnapshotStore._save, 0
    deliver(store, SYNONYM, 1, ATTEMPTS[:4])
    stream(store, SYNONYM)
    deliver(store, SYNONYM, 2, ATTEMPTS[4:])

    def counted(self, df, path):
        nonlocal n
        n += 1
        if n == stop_at:
            raise Stopped
        save(self, df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SnapshotStore, "_save", counted)
        try:
            stream(store, SYNONYM)
        except Exception as stopped:  # Spark wraps what a batch raises
            assert "Stopped" in str(stopped)
    stream(store, SYNONYM)
    assert tables(store, SYNONYM) == merged_at_once(spark, SYNONYM)


def test_a_batch_merges_only_what_it_touched(spark):
    store, later = new_store(spark), replace(STAMP, as_of=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    deliver(store, SYNONYM, 1, ATTEMPTS)
    stream(store, SYNONYM)
    deliver(store, SYNONYM, 2, [(1, 2, 10, "BIG", True, 1, at(11, 0))])
    stream(store, SYNONYM, later)
    new = local(later.as_of)
    touched = {k for k, r in rows_by(store.read(SYNONYM.insight_table), "user_id", "lesson_id", "word_id").items() if r["evaluated_at"] == new}
    assert touched == {(1, 10, 2), (1, 10, 3)}
    lessons = rows_by(store.read(LESSON_TABLE), "user_id", "lesson_id")
    assert {k for k, r in lessons.items() if r["evaluated_at"] == new} == {(1, 10)}
    assert lessons[1, 10]["top_weak_word_ids"] == [1, 2, 3]


def test_another_checkpoint_is_refused(spark):
    store = new_store(spark)
    deliver(store, SPELLING, 1, SPELLED[:1])
    stream(store, SPELLING)
    with pytest.raises(Exception, match="another checkpoint"):
        start_insight_stream(spark, SPELLING, f"{store.root}/in-spelling/*", store, f"{store.root}/other", STAMP).awaitTermination()
