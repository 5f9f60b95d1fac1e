"""Small hand-built tables for golden tests.

All rows are made up for the tests: a handful of vocabulary attempts with
NULLs, mixed case, an unknown word and a headword held by two word ids.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from mastery.sources.schemas import TABLES
from mastery.sources.store import SnapshotStore

UTC = dt.timezone.utc


def at(hh: int, mm: int) -> dt.datetime:
    """A time on 2024-01-01 UTC."""
    return dt.datetime(2024, 1, 1, hh, mm, tzinfo=UTC)


def local(t: dt.datetime) -> dt.datetime:
    """``t`` as the naive local time PySpark returns for timestamps."""
    return t.astimezone().replace(tzinfo=None)


WORDS = [(1, "Happy"), (2, "big"), (3, "BIG"), (4, "calm")]

ATTEMPTS = [
    (1, 2, 10, "happy", True, 1000, at(10, 0)),
    (1, 2, 10, "HAPPY", False, 3000, at(10, 1)),
    (1, 2, 10, "happy", None, None, at(10, 2)),
    (1, 2, 10, "big", False, 500, at(10, 3)),
    (1, 2, 10, "zzz", True, 700, at(10, 4)),
    (1, 2, 10, None, True, 900, at(10, 5)),
    (1, 1, 11, "happy", True, 100, at(10, 6)),
    (2, 9, None, "calm", True, None, at(10, 7)),
]


def frame(spark: SparkSession, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, TABLES[table])


def seeded_store(spark: SparkSession, tables: dict[str, list]) -> SnapshotStore:
    """A store in a fresh scratch folder whose seed holds ``tables``."""
    root = tempfile.mkdtemp(prefix="mastery-golden-")
    seed = os.path.join(root, "seed")
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(os.path.join(seed, f"{name}.parquet"))
    return SnapshotStore(spark, os.path.join(root, "store"), seed=seed)


def rows_by(df: DataFrame, *keys: str) -> dict:
    """Rows of ``df`` as dicts, keyed by the tuple of ``keys``."""
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
