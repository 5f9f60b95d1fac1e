"""Properties over generated attempts: any split of the history into runs gives
the full recompute, and merging the same source twice changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mastery.operators.stats import SPELLING_KEYS, spelling_word_stats
from mastery.plans.lanes import SPELLING, RunStamp
from mastery.plans.refresh import fold
from tests.compare import spark_rows
from tests.fixtures import frame, seeded_store

STAMP = RunStamp(as_of=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up spelling attempts: few users, lessons and words so groups repeat,
# with NULLs in every column.
attempt = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([50001, 50002, None]),
    st.sampled_from(["cat", "Cat", "cat ", None]),
    st.sampled_from([True, False, None]),
    st.one_of(st.none(), st.integers(-5, 5000)),
    st.one_of(st.none(), st.integers(0, 500).map(lambda m: T0 + dt.timedelta(minutes=m))),
)


def _sorted(df):
    return sorted(spark_rows(df.select(*SPELLING_KEYS, "attempts_total", "attempts_incorrect",
                                       "accuracy_rate", "avg_response_ms", "last_attempt_at",
                                       "last_incorrect_at", "weakness_score")), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(attempt, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25),
                                                                        max_size=3))
def test_any_split_into_runs_equals_full_recompute(spark, rows, cuts):
    store = seeded_store(spark, {"spelling_attempts": []})
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    for v, (a, b) in enumerate(zip(bounds, bounds[1:]), start=1):
        fold(store, SPELLING, STAMP, frame(spark, "spelling_attempts", rows[a:b]), version=v)
    want = spelling_word_stats(frame(spark, "spelling_attempts", rows))
    assert _sorted(store.read(SPELLING.insight_table)) == _sorted(want)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(attempt, min_size=1, max_size=20))
def test_merging_twice_equals_merging_once(spark, rows):
    stats = spelling_word_stats(frame(spark, "spelling_attempts", rows))
    target = frame(spark, SPELLING.insight_table, [])
    once = SPELLING.merge(target, stats, STAMP)
    twice = SPELLING.merge(once, stats, STAMP)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)
    keys = [tuple(r[k] for k in SPELLING_KEYS) for r in twice.collect()]
    assert len(keys) == len(set(keys))
