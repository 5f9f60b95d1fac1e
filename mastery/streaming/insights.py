"""Keep insight tables current from a stream of attempt files.

Attempt files arriving in a folder are read with Structured Streaming under the
lane's declared schema and added up per group in Spark's state store (RocksDB, so
the groups needn't fit in memory). Totals are lifetime totals: late rows count
whatever their time, and there is no watermark. Each batch gets the new totals of
the groups it touched, and only those are merged into the insight tables.

The stream's checkpoint records which files were counted and holds the totals of
every batch, so a stream that stopped anywhere goes on without counting a file
twice; a repeated batch merges the same totals again. Run once a night
(`available_now`), the same stream is a refresh that counts every delivered file
exactly once, however old its attempts.

A store belongs to the stream, and so to the checkpoint, that first wrote to it;
another one is refused. Lesson summaries may be written between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mastery.functions.measures import combined_state, row_state
from mastery.operators.merge import upsert, with_membership
from mastery.operators.stats import (
    LESSON_INSIGHT_KEYS, headword_rows, lesson_states_from_headwords,
    one_per_insight_key, word_groups_from_headwords)
from mastery.operators.weak_words import rollups_from_states, weakest_words
from mastery.plans.changes import counted_before, counted_keys, newest_totals, record_changes
from mastery.plans.lanes import LESSON_TABLE, Lane, RunStamp, merge_groups, small_words
from mastery.sources.marks import mark_literal
from mastery.sources.schemas import TABLES
from mastery.sources.store import SnapshotStore

STREAM = T.StructType().add("stream", "string")
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the groups would look each one up once more whenever it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def attempt_stream(spark: SparkSession, lane: Lane, source_dir: str,
                   max_files_per_trigger: int | None = None, known_by_name: bool = False) -> DataFrame:
    """The lane's attempt files in ``source_dir`` as a stream, oldest file first.

    A file counts once for its path, or, ``known_by_name``, for its name in
    whatever folder it is delivered again. Files count however old they are.
    """
    reader = (spark.readStream.schema(TABLES[lane.attempts_table])
              .option("fileNameOnly", known_by_name).option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def lifetime_totals(attempts: DataFrame, lane: Lane, late_until: int | None = None) -> DataFrame:
    """Running totals per group of a stream of attempts; ``n_late`` counts those
    with a time up to ``late_until`` (epoch microseconds)."""
    rows = headword_rows(attempts) if lane.name == "synonym" else lane.rows(attempts)
    late = F.when(F.col("ts") <= mark_literal(late_until), 1).otherwise(0)
    keys = counted_keys(lane)
    return (rows.select(*keys, *row_state(), late.alias("n_late")).groupBy(*keys)
            .agg(*combined_state(), F.sum("n_late").alias("n_late")))


def _claim(store: SnapshotStore, lane: Lane, checkpoint_location: str) -> None:
    """Tie the store to the stream of this checkpoint. Another checkpoint counts
    its batches from 0 again, and its totals would replace those of the first."""
    name = f"stream_{lane.name}"
    own = store.spark.read.text(f"{checkpoint_location}/metadata").first()[0]
    if store.latest_version(name) is None:
        store.write(name, store.spark.createDataFrame([(own,)], "stream string"), version=1)
    elif store.read(name, schema=STREAM).first()[0] != own:
        raise ValueError(f"{store.root} belongs to a stream with another checkpoint than {checkpoint_location}")


def _settled(store: SnapshotStore, table: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``_settled``: whether the table had the key before the stream
    began. Rows that the stream inserted itself follow their group's course."""
    name = f"keys_before_{table}"
    if store.latest_version(name) is None:
        store.write(name, store.read(table).select(*keys), version=1)
    return with_membership(rows, store.read(name), keys, "_settled")


def rollups_by_lesson(groups: DataFrame, words: DataFrame, small: bool) -> DataFrame:
    """Lesson rollups of headword totals, with their largest ``batch``. Dealt out by lesson
    once, the totals are added up and ranked without further shuffles."""
    dealt = groups.where(F.col("lesson_id").isNotNull()).repartition("user_id", "lesson_id")
    weak = weakest_words(word_groups_from_headwords(dealt, words, small), words, small_words=small)
    return rollups_from_states(lesson_states_from_headwords(dealt, "batch"), weak, largest=("batch",))


def _merge_vocabulary(store: SnapshotStore, lane: Lane, stamp: RunStamp, changed: DataFrame,
                      batch: int, lessons: bool) -> None:
    """Merge the words and lessons of the changed groups. Two courses can share a
    lesson and a lesson ranks all its words, so the lesson's other groups are read too.
    A group changed if its newest totals are of this batch."""
    words, small = store.read("words"), small_words(store)
    groups = changed
    if counted_before(store, lane, batch):
        groups = store.write("stage_touched_lessons", newest_totals(
            store, lane, changed.select("user_id", "lesson_id").distinct()))
    word_stats = word_groups_from_headwords(groups, words, small, largest=("batch",), for_merge=True)

    def touched(stats: DataFrame, keys: tuple[str, ...], table: str) -> DataFrame:
        winners = one_per_insight_key(stats, keys, for_merge=True).where(F.col("batch") == batch)
        return _settled(store, table, winners.drop("batch"), keys)

    source = touched(word_stats, lane.insight_keys, lane.insight_table)
    store.write(lane.insight_table, upsert(
        store.read(lane.insight_table), source, lane.insight_keys, stamp=stamp.columns(True),
        insert_only=lane.insert_only, settled="_settled"))
    if lessons:
        source = touched(rollups_by_lesson(groups, words, small), LESSON_INSIGHT_KEYS, LESSON_TABLE)
        store.write(LESSON_TABLE, upsert(
            store.read(LESSON_TABLE), source, LESSON_INSIGHT_KEYS, stamp=stamp.columns(True),
            insert_only=("course_id",), preserve=("summary_text",), settled="_settled"))


def start_insight_stream(spark: SparkSession, lane: Lane, source_dir: str,
                         store: SnapshotStore, checkpoint_location: str, stamp: RunStamp,
                         *, lessons: bool = True, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None,
                         known_by_name: bool = False, late_until: int | None = None) -> StreamingQuery:
    """Start the stream that merges the totals each batch changes into ``store``.

    ``available_now`` processes what has arrived and stops (a restartable
    scheduled run); otherwise ``processing_time`` sets a trigger interval.
    ``lessons`` also keeps the vocabulary lesson table current. See
    :func:`attempt_stream` and :func:`lifetime_totals` for the last two.
    """
    def each_batch(totals: DataFrame, batch_id: int) -> None:
        _claim(store, lane, checkpoint_location)
        changed = record_changes(store, lane, totals, batch_id + 1)
        if lane.name == "synonym":
            _merge_vocabulary(store, lane, stamp, changed, batch_id + 1, lessons)
        else:
            merge_groups(store, lane, lane.stats(changed), stamp)

    attempts = attempt_stream(spark, lane, source_dir, max_files_per_trigger, known_by_name)
    writer = (lifetime_totals(attempts, lane, late_until)
              .writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_location)
              .queryName(f"{lane.name}_insights"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:  # a query keeps the settings it started with
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
