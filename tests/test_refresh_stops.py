"""Cumulative refreshes that stop halfway or meet a wrong clock."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from mastery.plans.lanes import SPELLING, RunStamp
from mastery.plans.refresh import refresh_cumulative
from mastery.sources.store import SnapshotStore

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


class Stopped(Exception):
    pass


def add(store, *days):
    """Attempts at the given days after START, next to those already there."""
    rows = [(1, 5, "cat", True, 100, START + timedelta(days=d)) for d in days]
    old = store.read(SPELLING.attempts_table)
    store.write(SPELLING.attempts_table, old.union(store.spark.createDataFrame(rows, old.schema)))


def run(store, day, stop_at=None):
    """One refresh at a day; stop_at is the number of the write that fails."""
    write, n = SnapshotStore.write, 0

    def counted(self, *args, **kwargs):
        nonlocal n
        n += 1
        if n == stop_at:
            raise Stopped
        return write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SnapshotStore, "write", counted)
        try:
            refresh_cumulative(store, SPELLING, RunStamp(as_of=START + timedelta(days=day)))
        except Stopped:
            return False
    return True


def total(store):
    return sum(r.attempts_total for r in store.read(SPELLING.insight_table).collect())


def test_a_stop_at_any_write_is_repaired_by_the_next_run(spark, tmp_path):
    for stop_at in range(1, 9):
        store = SnapshotStore(spark, str(tmp_path / str(stop_at)))
        add(store, 1, 2)
        run(store, 3)
        run(store, 3)
        add(store, 4)
        finished = run(store, 5, stop_at)
        run(store, 5)
        assert total(store) == 3, stop_at
        if finished:
            break
    assert finished


def test_an_attempt_dated_a_year_ahead_hides_and_repeats_nothing(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    add(store, 1, 366)
    for day, want in ((2, 0), (2, 2), (4, 3), (6, 4), (400, 4)):
        run(store, day)
        assert total(store) == want
        if want in (2, 3) and day < 6:
            add(store, day + 1)
