"""Statistics and merged tables, added up again from the raw attempts in Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from mastery.plans import queries as q
from tests.conftest import data_dir


def by_group(rows, key):
    """Attempts, wrong answers and newest time per key, as the contract of the
    statistics has them: an answer without a flag is an attempt, not a wrong one."""
    groups = defaultdict(lambda: [0, 0, None])
    for r in rows:
        for k in key(r):
            g = groups[k]
            g[0] += 1
            g[1] += r.is_correct is False
            g[2] = max((t for t in (g[2], r.ts) if t is not None), default=None)
    return {k: tuple(g) for k, g in groups.items()}


def measured(df, *keys):
    return {tuple(r[k] for k in keys): (r.attempts_total, r.attempts_incorrect, r.last_attempt_at) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics(spark, folder):
    base = data_dir(folder)
    table = lambda name: spark.read.parquet(f"{base}/{name}.parquet").collect()
    vocabulary = [r for r in table("attempts") if r.course_id is not None and 2 <= r.course_id <= 9]
    ids = defaultdict(list)
    for w in table("words"):
        if w.headword is not None:
            ids[w.headword.lower()].append(w.word_id)
    words = by_group(vocabulary, lambda r: [(r.user_id, r.course_id, r.lesson_id, i) for i in ids.get((r.headword or "\0").lower(), [])])
    assert measured(q.synonym_word_stats(spark, base), "user_id", "course_id", "lesson_id", "word_id") == words
    lessons = by_group([r for r in vocabulary if r.lesson_id is not None], lambda r: [(r.user_id, r.course_id, r.lesson_id)])
    found = {(r.user_id, r.course_id, r.lesson_id): r.last_attempt_at for r in q.synonym_lesson_stats(spark, base).collect()}
    assert found == {k: g[2] for k, g in lessons.items()}
    spelling = by_group(table("spelling_attempts"), lambda r: [(r.user_id, r.lesson_id, r.word)])
    stats = q.spelling_word_stats(spark, base)
    assert measured(stats, *stats.columns[:3]) == spelling
    math = by_group(table("math_attempts"), lambda r: [(r.user_id, r.lesson_id, r.question_id)])
    stats = q.math_question_stats(spark, base)
    assert {(u, l, None if i is None else int(i)): v for (u, l, i), v in measured(stats, *stats.columns[:3]).items()} == math
