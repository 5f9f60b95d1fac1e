"""Attempt logs kept by day, and the coverage that refreshes report."""

from __future__ import annotations

import datetime as dt

import pytest

from mastery.operators.counts import daily_sketches, estimated
from mastery.operators.stats import spelling_word_stats
from mastery.plans import queries as q
from mastery.plans.lanes import SPELLING, SYNONYM, coverage, lane_groups
from mastery.plans.refresh import refresh_cumulative
from mastery.sources.daily import append_by_day
from mastery.sources.store import session_store_root
from mastery.sources.tables import read_table, table_path
from tests.compare import spark_rows
from tests.fixtures import UTC, frame
from tests.test_plans import formatted

MARK = dt.datetime(2025, 12, 10, 3, 15, tzinfo=UTC)
MICROS = int(MARK.timestamp()) * 1_000_000


@pytest.fixture(scope="module")
def logs(spark, sf0001):
    root = session_store_root(spark, "daily_logs")
    append_by_day(read_table(spark, sf0001, "spelling_attempts"), table_path(root, "spelling_attempts"))
    return root


def test_a_run_from_the_mark_reads_only_later_days(spark, sf0001, logs):
    log, plain = (read_table(spark, d, "spelling_attempts") for d in (logs, sf0001))
    late = spelling_word_stats(log, since=MICROS)
    filters = [line for line in formatted(late).splitlines() if "PartitionFilters" in line]
    assert filters and all("log_day" in f and "2025-12-10" in f for f in filters)
    assert sorted(spark_rows(late), key=str) == sorted(spark_rows(spelling_word_stats(plain, since=MICROS)), key=str)
    assert log.drop("log_day").exceptAll(plain).isEmpty() and log.count() == plain.count()


def test_days_are_those_of_utc(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), dt.datetime(1970, 1, 1, tzinfo=UTC),
             dt.datetime(2025, 12, 9, 23, 59, 59, 999999, UTC), dt.datetime(2025, 12, 10, tzinfo=UTC), None]
    root = session_store_root(spark, "utc_days")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        append_by_day(frame(spark, "spelling_attempts", [(i, 1, "cat", True, 5, t) for i, t in enumerate(times)]),
                      table_path(root, "spelling_attempts"))
        rows = read_table(spark, root, "spelling_attempts").select("user_id", "log_day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dict(map(tuple, rows)) == {i: t and t.date() for i, t in enumerate(times)}


@pytest.mark.parametrize("lane", [SYNONYM, SPELLING], ids=lambda lane: lane.name)
def test_refreshes_report_what_all_runs_covered(spark, sf001, lane):
    store = q.new_store(spark, sf001, "coverage")
    first = refresh_cumulative(store, lane, q.REPORT_STAMP)
    second = refresh_cumulative(store, lane, q.REPORT_STAMP)
    exact = coverage(lane_groups(store, lane))
    for name in ("users", "lessons", "groups"):
        assert getattr(first, name) < exact[name] * 1.05
        assert getattr(second, name) == pytest.approx(exact[name], rel=0.05)
    again = refresh_cumulative(store, lane, q.REPORT_STAMP)
    assert (again.users, again.lessons, again.groups) == (second.users, second.lessons, second.groups)


def test_sketches_count_what_days_share_once(spark):
    day = [dt.datetime(2025, 12, d, 12, tzinfo=UTC) for d in (1, 2)]
    rows = frame(spark, "spelling_attempts", [
        (1, 7, "cat", True, 5, day[0]), (1, 7, "cat", True, 5, day[1]), (2, None, "cat", True, 5, day[1]),
        (2, None, None, True, 5, day[1]), (3, 8, "dog", True, 5, None)])
    days = daily_sketches(SPELLING.rows(rows), SPELLING.group_keys)
    assert {tuple(r) for r in estimated(days, "day").collect()} == {
        (day[0].date(), 1, 1, 1), (day[1].date(), 2, 1, 3), (None, 1, 1, 1)}
    assert tuple(estimated(days).first()) == (3, 2, 4)
    assert tuple(estimated(days.limit(0)).first()) == (0, 0, 0)


def test_daily_logs_give_the_same_tables(spark, sf0001):
    report = {r["lane"]: r for r in q.refresh_daily_logs(spark, sf0001).collect()}
    exact = {r["lane"]: r for r in q.run_counts(spark, sf0001).collect()}
    assert set(report) == set(exact)
    for lane, r in report.items():
        assert r["users"] == pytest.approx(exact[lane]["users"], rel=0.05)
        assert r["groups"] == pytest.approx(exact[lane]["groups"], rel=0.05)


def test_monthly_coverage_is_near_the_exact_counts(spark, sf001):
    exact = {tuple(r)[:2]: r["n"] for r in spark.sql(f"""
        SELECT 'math' AS lane, CAST(date_trunc('month', ts) AS date) AS month, count(DISTINCT user_id) AS n
        FROM parquet.`{sf001}/math_attempts.parquet` GROUP BY ALL""").collect()}
    found = {(r["lane"], r["month"]): r["users"] for r in q.monthly_coverage(spark, sf001).collect()}
    assert {k for k in found if k[0] == "math"} == set(exact)
    assert all(found[k] == pytest.approx(n, rel=0.05) for k, n in exact.items())
