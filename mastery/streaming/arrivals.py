"""Watch how attempts arrive: how many come in each batch of files, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mastery.plans.lanes import Lane
from mastery.sources.marks import mark_literal
from mastery.sources.store import SnapshotStore
from mastery.streaming.insights import attempt_stream

SCHEMA = "batch long, rows long, late long, newest long, newest_so_far long"


def arrivals_table(lane: Lane) -> str:
    return f"arrivals_{lane.name}"


def start_arrival_stream(spark: SparkSession, lane: Lane, source_dir: str, store: SnapshotStore,
                         checkpoint_location: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count what has arrived since the last run and stop.

    Adds one row per batch to the lane's arrivals table: its attempts, how many of
    them are late (not newer than the newest one of earlier batches), and the newest
    times in and up to the batch (epoch microseconds). A repeated batch counts once.
    """
    def each_batch(attempts: DataFrame, batch_id: int) -> None:
        table, version = arrivals_table(lane), batch_id + 1
        known = store.latest_version(table, version) is not None
        before = store.read(table, before=version) if known else spark.createDataFrame([], SCHEMA)
        newest = before.agg(F.max("newest_so_far")).first()[0]
        rows, late, latest = lane.rows(attempts).agg(
            F.count("*"), F.count_if(F.col("ts") <= mark_literal(newest)), F.max(F.unix_micros("ts"))).first()
        so_far = max((x for x in (newest, latest) if x is not None), default=None)
        row = spark.createDataFrame([(version, rows, late, latest, so_far)], SCHEMA)
        store.write(table, before.unionByName(row), version)

    return (attempt_stream(spark, lane, source_dir, max_files_per_trigger).writeStream
            .foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True).queryName(f"{lane.name}_arrivals").start())
