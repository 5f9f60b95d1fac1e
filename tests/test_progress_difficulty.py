"""Monthly progress, and difficulties against a direct numeric solution."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from mastery.operators.progress import progress_history
from mastery.plans import queries as q
from mastery.plans.difficulty import item_difficulty
from mastery.sources.store import SnapshotStore
from tests.conftest import data_dir
from tests.fixtures import frame


def test_months_and_totals(spark):
    def on(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)

    rows = [(1, 2, None, "calm", True, 1, on(2024, 1, 31, 23, 59, 59)),
            (1, 2, 10, "no such word", None, 1, on(2024, 2, 1)),
            (1, 9, 10, None, True, 1, on(2024, 2, 29)),
            (None, 3, 10, "calm", False, 1, on(1969, 12, 31, 23)),
            (1, 1, 10, "calm", True, 1, on(2024, 2, 2)), (1, 2, 10, "calm", True, 1, None)]
    empty = frame(spark, "spelling_attempts", []), frame(spark, "math_attempts", [])
    got = progress_history(frame(spark, "attempts", rows), *empty).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([
        ("synonym", 1, dt.date(2024, 1, 1), 1, 1.0, 1, 1.0),
        ("synonym", 1, dt.date(2024, 2, 1), 2, 0.5, 3, 2 / 3),
        ("synonym", None, dt.date(1969, 12, 1), 1, 0.0, 1, 0.0)], key=repr)


def solved(answers):
    """typical accuracy by item: Newton's method on the whole system."""
    users, items = (sorted({a[i] for a in answers}) for i in (0, 1))
    u = np.array([users.index(a[0]) for a in answers])
    i = np.array([items.index(a[1]) for a in answers]) + len(users)
    right = np.array([a[2] is True for a in answers], float)
    x = np.zeros(len(users) + len(items))
    for _ in range(100):
        p = 1 / (1 + np.exp(x[i] - x[u]))
        slope, bend = x.copy(), np.eye(len(x))
        np.add.at(slope, u, p - right)
        np.add.at(slope, i, right - p)
        for a, b, sign in ((u, u, 1), (i, i, 1), (u, i, -1), (i, u, -1)):
            np.add.at(bend, (a, b), sign * p * (1 - p))
        x -= 0.5 * np.linalg.solve(bend, slope)
    return {k: 1 / (1 + np.exp(d)) for k, d in zip(items, x[len(users):])}


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="mastery-difficulty-"))


def test_one_sided_and_separate_groups(spark):
    # Made-up answers: always right, always wrong, a learner and an item that
    # only meet each other, and rows without a learner or an item.
    answers = ([(1, "a", True)] * 60 + [(1, "b", False)] * 9 + [(2, "b", True), (2, "a", None)]
               + [(3, "c", True)] * 20 + [(3, "c", False)] * 2)
    rows = spark.createDataFrame(answers + [(None, "a", True), (1, None, True)],
                                 "user_id long, item string, is_correct boolean")
    got = {r.item: r for r in item_difficulty(store(spark), {"math": rows}).collect()}
    want = solved(answers)
    assert {k: r.typical_accuracy for k, r in got.items()} == pytest.approx(want, rel=0.01)
    assert (got["a"].attempts, got["a"].learners, got["c"].learners) == (61, 2, 1)
    assert item_difficulty(store(spark), {"math": rows.limit(0)}).count() == 0


def test_a_very_active_learner_takes_few_rounds(spark):
    # Made-up answers: a shared account gives 3,000 to every item, other learners one.
    answers = [(u, f"item {i}", 3000 if u == 0 else 1, 2900 if u == 0 else int((u * 70 + i * 7) % 3 > 0))
               for u in range(200) for i in range(10)]
    rows = spark.createDataFrame(answers, "user_id long, item string, n int, right int").selectExpr(
        "user_id", "item", "right", "explode(sequence(1, n)) AS k").selectExpr("user_id", "item", "k <= right AS is_correct")
    rounds = store(spark)
    got = {r.item: r.typical_accuracy for r in item_difficulty(rounds, {"math": rows}).collect()}
    want = solved([(u, i, k < right) for u, i, n, right in answers for k in range(n)])
    assert got == pytest.approx(want, rel=0.01)
    assert len(rounds.versions("learner_values")) <= 8


@pytest.mark.parametrize("folder", ["odd"])
def test_matches_the_direct_solution(spark, folder):
    base = data_dir(folder)
    answers = [(r.user_id, str(r.question_id), r.is_correct)
               for r in spark.read.parquet(f"{base}/math_attempts.parquet").collect()
               if r.user_id is not None and r.question_id is not None]
    got = {r.item: r.typical_accuracy for r in q.item_difficulty(spark, base).where("lane = 'math'").collect()}
    assert got == pytest.approx(solved(answers), rel=0.01)
