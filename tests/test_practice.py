"""Practice sessions and forgetting curves, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from mastery.plans import queries as q
from tests.compare import duck, spark_rows

HALF_HOUR, DAY = 1800 * 10**6, 86_400 * 10**6

# Every attempt with its subject, item and time in microseconds.
ATTEMPTS = """
    SELECT 'synonym' AS lane, user_id, CAST(word_id AS VARCHAR) AS item, epoch_us(ts) AS at, is_correct
    FROM attempts a JOIN words w ON lower(a.headword) = lower(w.headword) WHERE course_id BETWEEN 2 AND 9
    UNION ALL SELECT 'spelling', user_id, word, epoch_us(ts), is_correct FROM spelling_attempts
    UNION ALL SELECT 'math', user_id, CAST(question_id AS VARCHAR), epoch_us(ts), is_correct FROM math_attempts
"""
PRACTICE = """
    SELECT user_id, epoch_us(ts) AS at, coalesce(is_correct, false), 'synonym' AS lane
    FROM attempts WHERE course_id BETWEEN 2 AND 9
    UNION ALL SELECT user_id, epoch_us(ts), coalesce(is_correct, false), 'spelling' FROM spelling_attempts
    UNION ALL SELECT user_id, epoch_us(ts), coalesce(is_correct, false), 'math' FROM math_attempts
"""


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


def test_sessions(spark, base):
    open_rows, expected = defaultdict(list), []
    rows = [r for r in duck(base).execute(PRACTICE).fetchall() if r[0] is not None and r[1] is not None]
    for user, at, right, lane in sorted(rows):
        session = open_rows[user]
        if session and at - session[-1][0] > HALF_HOUR:
            expected.append((user, session))
            session = open_rows[user] = []
        session.append((at, right, lane))
    expected += open_rows.items()
    assert {(r[0], r[1][1]): (r[2][1], r[3], r[4], r[5]) for r in spark_rows(q.practice_sessions(spark, base))} == {
        (user, s[0][0]): (s[-1][0], len(s), pytest.approx(sum(r for _, r, _ in s) / len(s)),
                          tuple(sorted({lane for _, _, lane in s})))
        for user, s in expected}


def test_a_session_needs_more_than_half_an_hour_to_end(spark):
    from mastery.operators.sessions import practice_sessions
    start = dt.datetime(2025, 12, 1, 23, 50, tzinfo=dt.timezone.utc)
    half, bit = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [start, start + half, start + half, start + half * 2 + bit, None]
    rows = spark.createDataFrame([(1, t, None) for t in times], "user_id long, ts timestamp, is_correct boolean")
    found = practice_sessions({"math": rows, "spelling": rows.limit(0)}).orderBy("started_at").collect()
    assert [(r.attempts, r.accuracy_rate, r.subjects) for r in found] == [(3, 0.0, ["math"]), (1, 0.0, ["math"])]


def test_forgetting_curve(spark, base):
    answers = defaultdict(lambda: True)
    for lane, user, item, at, right in duck(base).execute(ATTEMPTS).fetchall():
        if None not in (user, item, at):
            answers[lane, user, item, at] &= bool(right)
    pairs, last = defaultdict(list), None
    for key in sorted(answers):
        if last and last[:3] == key[:3] and answers[last]:
            pairs[key[0], (key[3] - last[3]) // DAY].append((key[1], answers[key]))
        last = key
    assert {r[:2]: r[2:] for r in spark_rows(q.forgetting_curve(spark, base))} == {
        key: (len(p), len({u for u, _ in p}), pytest.approx(sum(r for _, r in p) / len(p))) for key, p in pairs.items()}


def test_attempts_are_added_up_before_any_are_sorted(spark):
    from mastery.operators.sessions import practice_sessions
    rows = spark.createDataFrame([], "user_id long, ts timestamp, is_correct boolean")
    plan = practice_sessions({"math": rows})._jdf.queryExecution().analyzed().toString()
    assert plan.rindex("Window") < plan.rindex("Aggregate")  # the tree's leaves come last
