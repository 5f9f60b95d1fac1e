"""The three subject jobs ("lanes") end to end, and the nightly run of all three.

A lane reads its attempt log, computes group statistics, merges them into its
insight table and advances its progress mark:

- vocabulary (``synonym``): word groups into ``synonym_ai_word_insights``,
  lesson rollups with weak-word lists into ``synonym_ai_lesson_insights``;
- ``spelling``: word groups into ``spelling_ai_word_insights``;
- ``math``: question groups into ``math_ai_question_insights``.

Three run modes share one code path:

- *full* (the default): all history, every group, the mark set to the newest
  attempt counted. Rerunning it gives the same tables, so a run stopped
  partway is repaired by running again;
- *replace* (``since`` = stored mark): only attempts after the mark, and their
  totals replace the stored ones (a cheap delta run whose totals cover only
  the delta);
- *legacy*: replace mode limited to the 500 most recent groups, with the mark
  set to the run time.

Group statistics are written once as a staging snapshot; the merge, the
coverage counts and the new mark all read that snapshot instead of
recomputing the aggregate. A full vocabulary run reads the attempt log once:
it stages states per (learner, course, lesson, lower-cased headword), from
which both the word groups and the lesson measures are added up. Each table
write is an atomic snapshot, and a mark moves only after its lane's tables are
written.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.operators.dimension import BROADCAST_MAX_ROWS
from mastery.functions.text import stripped
from mastery.operators.merge import (
    merge_key_names, source_col, stamp_columns, update_matched, upsert, with_merge_keys)
from mastery.operators.recent import LEGACY_GROUP_LIMIT, most_recent
from mastery.operators.stats import (
    LESSON_GROUP_KEYS, LESSON_INSIGHT_KEYS, MATH_KEYS, SPELLING_KEYS, WORD_GROUP_KEYS,
    WORD_INSIGHT_KEYS, combine, finish, group_state, headword_states, lesson_states_from_headwords,
    math_rows, one_per_insight_key, question_text, resolve_headwords, spelling_rows,
    synonym_word_stats, word_groups_from_headwords)
from mastery.operators.summaries import (
    SUMMARY_VERSION, ModelFactory, lesson_prompts, up_to_date)
from mastery.operators.weak_words import lesson_rollups, rollups_from_states, weakest_words
from mastery.plans.replies import answered
from mastery.sources.marks import (
    MATH_JOB, SPELLING_JOB, SYNONYM_JOB, mark_literal, read_mark, with_marks)
from mastery.sources.store import SnapshotStore

MARKS_TABLE = "job_checkpoints"
LESSON_TABLE = "synonym_ai_lesson_insights"
DEFAULT_MODEL_VERSION = "phase1-v1"


@dataclass(frozen=True)
class RunStamp:
    """What a run writes on every row it touches: time, model version, run id."""

    as_of: datetime
    model_version: str = DEFAULT_MODEL_VERSION
    job_run_id: str | None = None

    @property
    def as_of_micros(self) -> int:
        t = self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    def as_of_col(self) -> Column:
        return mark_literal(self.as_of_micros)

    def columns(self, with_run_id: bool) -> dict[str, Column]:
        return stamp_columns(self.as_of_col(), self.model_version, self.job_run_id,
                             with_run_id=with_run_id)


@dataclass(frozen=True)
class Lane:
    """How one subject maps onto attempts, groups, insight keys and its mark."""

    name: str
    job: str
    attempts_table: str
    insight_table: str
    group_keys: tuple[str, ...]
    insight_keys: tuple[str, ...]
    item: str
    with_run_id: bool
    insert_only: tuple[str, ...] = ()
    numeric_item: bool = False

    def rows(self, attempts: DataFrame, words: DataFrame | None = None,
             since: int | None = None, small_words: bool | None = None) -> DataFrame:
        """The attempt rows this lane counts, keyed by its group keys."""
        if self.name == "synonym":
            return resolve_headwords(attempts, words, since=since,
                                     small_words=small_words).select(
                *self.group_keys, "is_correct", "response_ms", "ts")
        if self.name == "spelling":
            return spelling_rows(attempts, since)
        return math_rows(attempts, since)

    def stats(self, state: DataFrame) -> DataFrame:
        """Published measures of group states, item as the table stores it."""
        out = finish(state, self.group_keys)
        return question_text(out) if self.numeric_item else out

    def stats_to_merge(self, state: DataFrame) -> DataFrame:
        """Measures of states that may hold several rows of a group, for lanes whose
        groups are their insight keys. The rows are dealt out as the merge needs them."""
        names = merge_key_names(self.insight_keys)
        rows = with_merge_keys(question_text(state) if self.numeric_item else state, self.insight_keys)
        keys = (*self.group_keys, *names)
        return finish(combine(rows.repartition(*names), keys), keys)

    def source(self, stats: DataFrame) -> DataFrame:
        """At most one group per insight key, ready to merge."""
        if self.group_keys == self.insight_keys:
            return stats
        return one_per_insight_key(stats, self.insight_keys, for_merge=True)

    def merge(self, target: DataFrame, source: DataFrame, stamp: RunStamp) -> DataFrame:
        return upsert(target, source, self.insight_keys,
                      stamp=stamp.columns(self.with_run_id), insert_only=self.insert_only)

    def recent(self, stats: DataFrame, n: int = LEGACY_GROUP_LIMIT) -> DataFrame:
        sort_as = {"question_id": F.col("question_id").cast("long")} if self.numeric_item else None
        return most_recent(stats, self.group_keys, n, sort_as=sort_as)


SYNONYM = Lane("synonym", SYNONYM_JOB, "attempts", "synonym_ai_word_insights",
               WORD_GROUP_KEYS, WORD_INSIGHT_KEYS, "word_id", with_run_id=True,
               insert_only=("course_id",))
SPELLING = Lane("spelling", SPELLING_JOB, "spelling_attempts", "spelling_ai_word_insights",
                SPELLING_KEYS, SPELLING_KEYS, "headword", with_run_id=False)
MATH = Lane("math", MATH_JOB, "math_attempts", "math_ai_question_insights",
            MATH_KEYS, MATH_KEYS, "question_id", with_run_id=False, numeric_item=True)
LANES = {lane.name: lane for lane in (SYNONYM, SPELLING, MATH)}


@dataclass
class LaneReport:
    """What one lane run covered; the counts come from its group statistics."""

    lane: str
    status: str = "SUCCESS"
    users: int | None = None
    lessons: int | None = None
    attempts: int | None = None
    groups: int | None = None
    written: int | None = None
    mark: int | None = None
    error: str | None = None

    def row(self) -> dict:
        return asdict(self)


def coverage(stats: DataFrame, insight_keys: tuple[str, ...] | None = None) -> dict:
    """Learners, lessons, attempts, groups and insight keys behind group statistics.

    One small aggregate over the groups, not over the raw attempts; the
    distinct counts are exact (see :mod:`mastery.operators.counts` for the
    approximate variant). ``keys`` counts distinct ``insight_keys``, NULL equal
    to NULL: the rows a full merge submits. Without ``insight_keys`` every
    group is its own key.
    """
    keys = (F.count_distinct(F.struct(*insight_keys)) if insight_keys
            else F.count(F.lit(1)))
    r = stats.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("lesson_id").alias("lessons"),
        F.coalesce(F.sum("attempts_total"), F.lit(0)).cast("long").alias("attempts"),
        F.count(F.lit(1)).alias("groups"),
        keys.alias("keys"),
        F.unix_micros(F.max("last_attempt_at")).alias("mark"),
    ).first()
    return r.asDict()


def small_words(store: SnapshotStore) -> bool:
    """Whether the word dimension passes the broadcast size check (checked once)."""
    return store.dimension_fits("words", BROADCAST_MAX_ROWS)


def vocabulary_headwords(store: SnapshotStore) -> DataFrame:
    """All-history vocabulary headword states, staged as a snapshot and read back."""
    return store.write("stage_synonym_headwords", headword_states(store.read("attempts")))


def lane_groups(store: SnapshotStore, lane: Lane, since: int | None = None,
                headwords: DataFrame | None = None) -> DataFrame:
    """Group statistics of a lane, staged as a snapshot and read back.

    For the vocabulary lane, ``headwords`` (all-history headword states) lets
    the word groups come from the staged states instead of the raw log.
    """
    if headwords is not None:
        groups = word_groups_from_headwords(headwords, store.read("words"), small_words(store))
        return store.write(f"stage_{lane.name}_groups", groups)
    attempts = store.read(lane.attempts_table)
    words, small = (store.read("words"), small_words(store)) if lane.name == "synonym" else (
        None, None)
    state = group_state(lane.rows(attempts, words, since, small), lane.group_keys)
    return store.write(f"stage_{lane.name}_groups", lane.stats(state))


def merge_groups(store: SnapshotStore, lane: Lane, groups: DataFrame, stamp: RunStamp,
                 limit: int | None = None) -> DataFrame:
    """Merge (optionally the ``limit`` most recent) groups; returns the source merged."""
    source = lane.source(groups if limit is None else lane.recent(groups, limit))
    store.write(lane.insight_table, lane.merge(store.read(lane.insight_table), source, stamp))
    return source


def merge_lessons(store: SnapshotStore, stamp: RunStamp, word_groups: DataFrame,
                  limit: int | None = None, headwords: DataFrame | None = None,
                  model_factory: ModelFactory | None = None) -> None:
    """Merge lesson rollups, with weak-word lists ranked over ``word_groups``.

    Lesson measures come from ``headwords`` (staged headword states) when
    given, else from the raw attempt log. With a ``model_factory``, lessons
    whose summary is up to date stay as they are and the others get a new one.
    """
    words, small = store.read("words"), small_words(store)
    if headwords is not None:
        rollups = rollups_from_states(lesson_states_from_headwords(headwords),
                                      weakest_words(word_groups, words, small_words=small))
    else:
        rollups = lesson_rollups(store.read("attempts"), words, word_groups, small_words=small)
    source = one_per_insight_key(
        rollups if limit is None else most_recent(rollups, LESSON_GROUP_KEYS, limit),
        LESSON_INSIGHT_KEYS, for_merge=True)
    if model_factory is not None:
        merge_summarised(store, stamp, source, model_factory)
        return
    merged = upsert(store.read(LESSON_TABLE), source, LESSON_INSIGHT_KEYS,
                    stamp=stamp.columns(True), insert_only=("course_id",),
                    preserve=("summary_text",))
    store.write(LESSON_TABLE, merged)


def merge_summarised(store: SnapshotStore, stamp: RunStamp, source: DataFrame,
                     model_factory: ModelFactory) -> None:
    """Merge lesson rollups, then ask the model about each lesson that changed.

    The merged table is written before any request and the replies before they
    are applied. A lesson whose request fails keeps the plain model version, so
    the next run asks again.
    """
    named = (*LESSON_GROUP_KEYS, "attempts_total")
    prompts = lesson_prompts(source, carry=tuple(c for c in source.columns if c not in named))
    target = store.read(LESSON_TABLE).withColumn("prompt", F.lit(None).cast("string"))
    merged = store.write("stage_lesson_prompts", upsert(
        target, prompts, LESSON_INSIGHT_KEYS, stamp=stamp.columns(True),
        insert_only=("course_id",), preserve=("summary_text",), unless=up_to_date()))
    store.write(LESSON_TABLE, merged.drop("prompt"))
    due = F.col("prompt").isNotNull()
    asked = merged.where(due).select(*LESSON_INSIGHT_KEYS, "prompt").distinct()
    replies = store.write("stage_lesson_replies", answered(store, asked, model_factory))
    summaries = replies.select(*LESSON_INSIGHT_KEYS, stripped(F.col("reply")).alias("summary_text"))
    store.write(LESSON_TABLE, update_matched(
        merged, summaries.where("summary_text IS NOT NULL"), LESSON_INSIGHT_KEYS, {
            "summary_text": F.when(due, F.col(source_col("summary_text"))).otherwise(F.col("summary_text")),
            "model_version": F.when(due, F.lit(SUMMARY_VERSION)).otherwise(F.col("model_version")),
        }).drop("prompt"))


def advance_mark(store: SnapshotStore, job: str, mark: int | None) -> None:
    """Write a new marks snapshot with ``job`` at ``mark`` (None keeps it)."""
    marks = store.read(MARKS_TABLE)
    store.write(MARKS_TABLE, with_marks(marks, {job: mark}))


def run_lane(store: SnapshotStore, lane: Lane, stamp: RunStamp, *,
             mode: str = "full", lessons: bool = True,
             model_factory: ModelFactory | None = None) -> LaneReport:
    """Run one lane in ``mode`` ``full``, ``replace`` or ``legacy``.

    ``lessons`` (vocabulary lane only) also refreshes the lesson table, and
    ``model_factory`` its summaries.
    """
    if mode not in ("full", "replace", "legacy"):
        raise ValueError(f"unknown mode {mode!r}")
    since = None if mode == "full" else read_mark(store.read(MARKS_TABLE), lane.job)
    limit = LEGACY_GROUP_LIMIT if mode == "legacy" else None
    # A full vocabulary run reads the attempt log once, into headword states.
    shared = lane.name == "synonym" and since is None
    headwords = vocabulary_headwords(store) if shared else None
    groups = lane_groups(store, lane, since, headwords)
    source = merge_groups(store, lane, groups, stamp, limit)
    if lane.name == "synonym" and lessons:
        history = groups if since is None else synonym_word_stats(
            store.read("attempts"), store.read("words"), small_words=small_words(store))
        merge_lessons(store, stamp, history, limit, headwords, model_factory)
    reduces = lane.group_keys != lane.insight_keys
    cov = coverage(groups, lane.insight_keys if reduces else None)
    written = cov["keys"] if limit is None else source.count()
    mark = stamp.as_of_micros if mode == "legacy" else cov["mark"]
    advance_mark(store, lane.job, mark)
    return LaneReport(lane.name, "SUCCESS", cov["users"], cov["lessons"], cov["attempts"],
                      cov["groups"], written, mark)


RUNS_TABLE = "lane_runs"
RUNS_SCHEMA = ("job_run_id string, lane string, mode string, status string, users long, "
               "lessons long, attempts long, groups long, written long, mark long, "
               "evaluated_at timestamp, error string")
REPORT_SCHEMA = ("lane string, status string, users long, lessons long, attempts long, "
                 "groups long, written long")


def record_run(store: SnapshotStore, stamp: RunStamp, mode: str, report: LaneReport) -> None:
    """Append one lane outcome to the run ledger (a new snapshot of it)."""
    row = store.spark.createDataFrame(
        [(stamp.job_run_id, report.lane, mode, report.status, report.users, report.lessons,
          report.attempts, report.groups, report.written, report.mark, None, report.error)],
        RUNS_SCHEMA).withColumn("evaluated_at", stamp.as_of_col())
    runs = (store.read(RUNS_TABLE).unionByName(row) if store.latest_version(RUNS_TABLE)
            else row)
    store.write(RUNS_TABLE, runs)


def finished_lanes(store: SnapshotStore, stamp: RunStamp, mode: str) -> dict[str, LaneReport]:
    """Lanes the ledger shows as finished for this run id and mode."""
    if stamp.job_run_id is None or store.latest_version(RUNS_TABLE) is None:
        return {}
    rows = (store.read(RUNS_TABLE)
            .where((F.col("job_run_id") == stamp.job_run_id) & (F.col("mode") == mode)
                   & (F.col("status") == "SUCCESS"))
            .collect())
    return {r["lane"]: LaneReport(r["lane"], r["status"], r["users"], r["lessons"],
                                  r["attempts"], r["groups"], r["written"], r["mark"])
            for r in rows}


def run_nightly(store: SnapshotStore, stamp: RunStamp, mode: str = "full") -> list[LaneReport]:
    """Run the vocabulary, spelling and math lanes in turn.

    Each lane is its own unit: a failing lane is reported and the others
    still run. Every outcome is recorded in the ``lane_runs`` ledger after the
    lane's tables and mark are written. Rerunning with the same run id resumes
    the run: lanes the ledger shows as finished are not run again.
    """
    done = finished_lanes(store, stamp, mode)
    reports = []
    for lane in (SYNONYM, SPELLING, MATH):
        if lane.name in done:
            reports.append(done[lane.name])
            continue
        try:
            report = run_lane(store, lane, stamp, mode=mode)
        except Exception as exc:  # reported per lane, the run goes on
            report = LaneReport(lane.name, "FAILED", error=str(exc))
        record_run(store, stamp, mode, report)
        reports.append(report)
    return reports


def reports_frame(store: SnapshotStore, reports: list[LaneReport]) -> DataFrame:
    rows = [(r.lane, r.status, r.users, r.lessons, r.attempts, r.groups, r.written)
            for r in reports]
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)
