"""Keep an application's copies of the insight tables up to date.

The copies live in a store of their own, in the application's form (id lists as
JSON text). Published rows take the place of all rows with the same key, so
publishing twice changes nothing, and each copy changes in one atomic write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.functions.text import json_ids
from mastery.operators.merge import replace_keys, with_membership
from mastery.operators.stats import LESSON_INSIGHT_KEYS
from mastery.plans.lanes import LANES, LESSON_TABLE, LaneReport
from mastery.sources.store import SnapshotStore

KEYS = {lane.insight_table: lane.insight_keys for lane in LANES.values()} | {
    LESSON_TABLE: LESSON_INSIGHT_KEYS}
REPORT_SCHEMA = "source_table string, rows_published long, rows_replaced long, rows_kept long"


def _app_form(rows: DataFrame) -> DataFrame:
    if "top_weak_word_ids" not in rows.columns:
        return rows
    return rows.withColumn("top_weak_word_ids", json_ids(F.col("top_weak_word_ids")))


def app_table(app: SnapshotStore, table: str) -> DataFrame:
    """The application's copy; before the first publication, the table ``app`` is seeded with."""
    name = f"app_{table}"
    return app.read(name) if app.latest_version(name) else _app_form(app.read(table))


def publish_rows(app: SnapshotStore, table: str, rows: DataFrame) -> tuple[str, int, int, int]:
    """Put ``rows`` in place of the copy's rows with the same keys.

    Returns the table, the rows published, and the copy's rows replaced and kept.
    """
    rows = app.write(f"published_{table}", _app_form(rows))
    before = app_table(app, table)
    after = app.write(f"app_{table}", replace_keys(before, rows, KEYS[table]))
    published = rows.count()
    kept = after.count() - published
    return table, published, before.count() - kept, kept


def publish_run(store: SnapshotStore, app: SnapshotStore, reports: list[LaneReport]) -> DataFrame:
    """Publish the rows that a full nightly run inserted or updated.

    These are the rows whose keys the run's staged groups hold. Tables of a lane
    that failed are left out.
    """
    done = []
    for lane in (LANES[r.lane] for r in reports if r.status == "SUCCESS"):
        touched = {lane.insight_table: store.read(f"stage_{lane.name}_groups")}
        if lane.name == "synonym":
            touched[LESSON_TABLE] = store.read("stage_synonym_headwords").where("lesson_id IS NOT NULL")
        for table, groups in touched.items():
            marked = with_membership(store.read(table), groups, KEYS[table], "_touched")
            done.append(publish_rows(app, table, marked.where("_touched").drop("_touched")))
    return store.spark.createDataFrame(done, REPORT_SCHEMA)
