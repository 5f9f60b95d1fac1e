"""Remove what the store still holds about learners whose attempts are gone.

The application deletes a learner's account and attempts, but merges never delete,
so insight tables, staged groups and running state keep the learner's rows. A
learner has departed when an insight table has their id and no attempt log does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.plans.changes import consolidate
from mastery.plans.lanes import LANES, LESSON_TABLE
from mastery.sources.store import SnapshotStore

REPORT_TABLE = "erased_learners"


def erase_departed_learners(store: SnapshotStore) -> tuple[DataFrame, list[str]]:
    """Rewrite every table of ``store`` without departed learners.

    Returns the rows removed per insight table and learner, and the folders of
    older snapshots that still hold them: the store removes those it wrote in this
    run, the caller those of earlier runs, once no job reads them. Rows without a
    learner stay. A stopped erasure is repaired by running it again. The checkpoint
    of a stream keeps its totals, which no later batch shows; start a new store and
    checkpoint from the remaining files to be rid of those.
    """
    for lane in LANES.values():
        consolidate(store, lane)
    logs = [lane.attempts_table for lane in LANES.values()]
    insights = [*(lane.insight_table for lane in LANES.values()), LESSON_TABLE]
    active = reduce(DataFrame.union, [store.read(t).select("user_id") for t in logs]).distinct()
    held = reduce(DataFrame.union, [
        store.read(t).where("user_id IS NOT NULL").groupBy(F.lit(t).alias("source_table"), "user_id")
        .agg(F.count(F.lit(1)).alias("rows_removed")) for t in insights])
    report = store.write(REPORT_TABLE, held.join(active, "user_id", "left_anti")
                         .select("source_table", "user_id", "rows_removed"))
    left = []
    for table in sorted({*insights, *store.tables()} - {*logs, REPORT_TABLE}):
        rows = store.read(table)
        if "user_id" in rows.columns:
            store.rewrite(table, rows.join(active, "user_id", "left_semi").unionByName(
                rows.where("user_id IS NULL")).select(*rows.columns))
            left += store.remove_older(table)
    return report, left
