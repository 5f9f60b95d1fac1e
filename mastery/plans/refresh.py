"""Incremental refresh that keeps lifetime totals right across runs.

A replace-style delta run (``run_lane(mode="replace")``) overwrites stored
totals with the totals of the latest delta. This module keeps, instead, a
running *state* per group (exact counts, response-time sum and maxima, see
:mod:`mastery.functions.measures`) in the store. Each run adds the new
attempts' states to it, so the published measures always equal a full
recompute, while a run reads only the attempts after the mark. The
vocabulary lane keeps its state per lower-cased headword and resolves words
when publishing, so one state serves the word and the lesson tables.

Publication merges the whole state into the *base* table, the insight table
as it stood when the state was started. The published table is therefore a
pure function of base and state: a replayed run writes the same snapshot, a
group that changes winner between runs is published with its final winner,
and after the last run the table equals one merge of all-history groups into
the base. The state owns the table from then on; other writers should go
through it.

The first run (no state yet) folds in the history the stored mark already
covers: attempts at or before the mark, and attempts with no time. With no
mark there is no covered history, so it folds nothing and the next run reads
everything. Later runs read only attempts strictly after the mark.

Where attempts arrive late, use :mod:`mastery.streaming.deliveries` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.functions.measures import STATE_COLUMNS
from mastery.operators.counts import daily_sketches, estimated
from mastery.operators.merge import source_col, update_matched, upsert
from mastery.operators.stats import (
    HEADWORD_KEYS, LESSON_INSIGHT_KEYS, combine, lesson_states_from_headwords,
    one_per_insight_key, state_rows, vocabulary_attempts, word_groups_from_headwords)
from mastery.operators.weak_words import rollups_from_states, weakest_words
from mastery.plans.lanes import (
    LESSON_TABLE, MARKS_TABLE, Lane, LaneReport, RunStamp, advance_mark, small_words)
from mastery.sources.marks import after_mark, mark_literal, read_mark
from mastery.sources.store import SnapshotStore


def state_table(lane: Lane) -> str:
    return f"state_{lane.name}_groups"


def base_table(table: str) -> str:
    return f"base_{table}"


def progress_table(lane: Lane) -> str:
    return f"progress_{lane.name}"


def _read_state(store: SnapshotStore, table: str, rows: DataFrame, keys: tuple[str, ...],
                before: int | None) -> DataFrame:
    if store.latest_version(table, before) is None:
        return combine(state_rows(rows, keys), keys).limit(0)
    return store.read(table, before=before)


def _fold_state(store: SnapshotStore, table: str, rows: DataFrame, keys: tuple[str, ...],
                version: int | None) -> DataFrame:
    """Add ``rows`` to the state before ``version`` and commit it as ``version``."""
    old = _read_state(store, table, rows, keys, version)
    new = combine(old.select(*keys, *STATE_COLUMNS).unionByName(state_rows(rows, keys)), keys)
    return store.write(table, new, version)


def _base(store: SnapshotStore, table: str) -> DataFrame:
    """The insight table as it stood when the state began (written once)."""
    name = base_table(table)
    if store.latest_version(name) is None:
        store.write(name, store.read(table), version=1)
    return store.read(name)


def _with_new_summaries(store: SnapshotStore, lessons: DataFrame) -> DataFrame:
    """``lessons`` with the summaries the stored lesson table has gained since
    the state began."""
    columns = [*LESSON_INSIGHT_KEYS, "summary_text"]
    now = store.read(LESSON_TABLE).select(*columns).where("summary_text IS NOT NULL")
    gained = now.subtract(_base(store, LESSON_TABLE).select(*columns))
    gained = gained.groupBy(*LESSON_INSIGHT_KEYS).agg(F.max("summary_text").alias("summary_text"))
    return update_matched(lessons, gained, LESSON_INSIGHT_KEYS,
                          {"summary_text": F.col(source_col("summary_text"))})


PROGRESS_SCHEMA = "batch long, rows long, late long, newest long, state_newest long"


def _delta_counts(rows: DataFrame, prev_newest: int | None) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("ts") <= mark_literal(prev_newest)).alias("late"),
            F.max(F.unix_micros("ts")).alias("newest")]


def fold(store: SnapshotStore, lane: Lane, stamp: RunStamp, attempts: DataFrame, *,
         lessons: bool = False, version: int | None = None,
         ahead: DataFrame | None = None) -> dict:
    """Add the states of ``attempts`` (raw attempt rows, already bounded by the
    caller) to the lane's state and publish the insight table(s).

    Appends to the lane's progress table one row per fold: the batch, the
    attempts folded in, how many of them were late (not newer than the newest
    attempt the state already held), the newest attempt of the delta and of
    the whole state (epoch microseconds). A version whose
    progress row already committed was folded completely before and is not
    repeated.

    Attempts in ``ahead`` count in the published tables but not in the state;
    the caller passes them again next time. Summaries written onto the lesson
    table since the state began are carried over.
    """
    progress = progress_table(lane)
    if version is not None and version in store.versions(progress):
        done = store.read(progress, before=version + 1).where(F.col("batch") == version)
        return done.drop("batch").first().asDict()
    if lane.name == "synonym":
        # The vocabulary state is kept per lower-cased headword: word groups and
        # lesson measures are both added up from it when publishing, and a
        # change to the word dimension applies to all history at the next run.
        words, small = store.read("words"), small_words(store)
        keys = HEADWORD_KEYS

        def counted(raw: DataFrame) -> DataFrame:
            return vocabulary_attempts(raw).select(
                "user_id", "course_id", "lesson_id", F.lower("headword").alias("headword_key"),
                "is_correct", "response_ms", "ts")
    else:
        keys, counted = lane.group_keys, lane.rows
    rows = counted(attempts)
    prev = (store.read(progress, before=version).agg(F.max("state_newest")).first()[0]
            if store.latest_version(progress, version) is not None else None)
    counts = rows.agg(*_delta_counts(rows, prev)).first().asDict()
    state = _fold_state(store, state_table(lane), rows, keys, version)
    if ahead is not None:
        state = state.unionByName(state_rows(counted(ahead), keys))
    if lane.name == "synonym":
        word_stats = word_groups_from_headwords(state, words, small, for_merge=True)
    else:
        word_stats = lane.stats_to_merge(state)
    store.write(lane.insight_table,
                lane.merge(_base(store, lane.insight_table), lane.source(word_stats), stamp))
    if lessons and lane.name == "synonym":
        rollups = rollups_from_states(lesson_states_from_headwords(state),
                                      weakest_words(word_stats, words, small_words=small))
        source = one_per_insight_key(rollups, LESSON_INSIGHT_KEYS, for_merge=True)
        merged = upsert(_base(store, LESSON_TABLE), source, LESSON_INSIGHT_KEYS,
                        stamp=stamp.columns(True), insert_only=("course_id",),
                        preserve=("summary_text",))
        store.write(LESSON_TABLE, _with_new_summaries(store, merged))
    newest = [m for m in (prev, counts["newest"]) if m is not None]
    counts["state_newest"] = max(newest) if newest else None
    batch = version if version is not None else (store.latest_version(progress) or 0) + 1
    row = store.spark.createDataFrame(
        [(batch, counts["rows"], counts["late"], counts["newest"], counts["state_newest"])],
        PROGRESS_SCHEMA)
    history = (store.read(progress, before=version).unionByName(row)
               if store.latest_version(progress, version) is not None else row)
    store.write(progress, history, version)
    return counts


def covered_history(ts: Column, mark: int | None) -> Column:
    """Attempts a stored mark already covers: at or before it, or with no time."""
    if mark is None:
        return F.lit(False)
    return ts.isNull() | (ts <= mark_literal(mark))


def coverage_table(lane: Lane) -> str:
    return f"coverage_{lane.name}"


def record_coverage(store: SnapshotStore, lane: Lane, attempts: DataFrame) -> dict:
    """Add sketches of ``attempts`` to the lane's, and return how many learners, lessons
    and groups all runs covered together, within about 2%.

    Every run adds a small snapshot of its own. Attempts that a repeated run sketches
    again change nothing. Vocabulary attempts count if their word was known at the time.
    """
    words, small = (store.read("words"), small_words(store)) if lane.name == "synonym" else (None, None)
    rows = lane.rows(attempts, words, small_words=small)
    store.write(coverage_table(lane), daily_sketches(rows, lane.group_keys))
    return estimated(store.read_since(coverage_table(lane), 0)).first().asDict()


def refresh_cumulative(store: SnapshotStore, lane: Lane, stamp: RunStamp, *,
                       lessons: bool = False, log: DataFrame | None = None) -> LaneReport:
    """One incremental run: fold new attempts into the state, publish, advance the mark.

    ``log`` is the attempt log if it isn't a table of the store, such as one kept by day.

    What the state has counted decides where a run begins, not the mark, which
    moves last: a run that stopped anywhere is repaired by the next one. Attempts
    dated after the run's own time (a client's clock error) are published but
    stay out of the state, so they can't hide the attempts in between; every run
    reads them again. The report's attempts are those of this run; its learners,
    lessons and groups are estimates over all runs. Attempts that arrive late, dated at or before the newest
    counted one or without a time, are not counted; the stream counts them.
    """
    mark = read_mark(store.read(MARKS_TABLE), lane.job)
    attempts, ts = store.read(lane.attempts_table) if log is None else log, F.col("ts")
    since = mark
    if store.latest_version(state_table(lane)) is None:
        delta = attempts.where(covered_history(ts, mark))
    else:
        held = store.read(state_table(lane)).agg(
            F.max(F.unix_micros("last_attempt_at")).alias("newest"), F.count(F.lit(1)).alias("groups")).first()
        since = mark if held.newest is None else held.newest
        if since is not None:
            delta = after_mark(attempts, since)
        else:
            delta = attempts.where(ts.isNotNull()) if held.groups else attempts
    covered = record_coverage(store, lane, delta)
    ahead = F.coalesce(ts > stamp.as_of_col(), F.lit(False))
    counts = fold(store, lane, stamp, delta.where(~ahead), lessons=lessons, ahead=delta.where(ahead))
    marks = [m for m in (mark, since, counts["newest"]) if m is not None]
    advance_mark(store, lane.job, max(marks) if marks else None)
    return LaneReport(lane.name, "SUCCESS", attempts=counts["rows"],
                      mark=max(marks) if marks else None, **covered)
