"""Versioned table snapshots with atomic replacement.

Plain Parquet cannot be updated in place, and a job that overwrites the table
it is reading loses data if it dies halfway. Every write here therefore goes to
a new folder ``<root>/<table>/v<version>-<token>``; Spark's output committer
drops a ``_SUCCESS`` marker into it only when the whole job has committed. A
reader takes the newest committed version, so a table is replaced atomically
and a half-written folder is never seen. Nothing is overwritten, and only
:meth:`SnapshotStore.remove_older` deletes anything: a version that already committed is kept as it is, which makes a replayed write
(for example a streaming micro-batch run again after a failure) a no-op.

Tables that have no snapshot yet are read from an optional *seed* folder that
holds one ``<table>.parquet`` per table (the state before the first run;
``seed_tables`` limits which tables it provides), and otherwise come back
empty under their declared schema.

The root should be on storage every executor and the driver share (HDFS, S3,
a cluster file system). :func:`session_store_root` takes it from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mastery.sources.schemas import TABLES
from mastery.sources.tables import read_table, table_path

# Version, revision of the version (none: the first), token of the write.
_VERSION_DIR = re.compile(r"^v(\d{12})(?:r(\d{6}))?-[0-9a-f]{8}$")


def session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def session_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a store under the session's checkpoint folder."""
    base = session_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "or pass a store root explicitly")
    return f"{base.rstrip('/')}/mastery/{name}-{uuid.uuid4().hex[:12]}"


class SnapshotStore:
    """Named tables, each a sequence of immutable, atomically committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 seed_tables: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.seed_tables = seed_tables
        self._fits: dict[tuple[str, int], bool] = {}
        self._written: set[str] = set()

    # -- file system --------------------------------------------------------
    def _path(self, path: str):
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _folders(self, table: str) -> list[tuple[int, int, str]]:
        """(version, revision, folder) of every committed snapshot, oldest first."""
        folder = f"{self.root}/{table}"
        fs, p = self._path(folder)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            m = _VERSION_DIR.match(name)
            if m and status.isDirectory() and self._exists(f"{folder}/{name}/_SUCCESS"):
                found.append((int(m.group(1)), int(m.group(2) or 0), f"{folder}/{name}"))
        return sorted(found)

    def _committed(self, table: str) -> dict[int, str]:
        return {version: path for version, _, path in self._folders(table)}

    # -- public API ---------------------------------------------------------
    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        return sorted(self._committed(table))

    def latest_version(self, table: str, before: int | None = None) -> int | None:
        vs = [v for v in self.versions(table) if before is None or v < before]
        return vs[-1] if vs else None

    def tables(self) -> list[str]:
        """Names of the tables that have a committed snapshot."""
        fs, p = self._path(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in names if self._folders(n))

    def has_seed(self, table: str) -> bool:
        if self.seed is None or (self.seed_tables is not None
                                 and table not in self.seed_tables):
            return False
        return self._exists(table_path(self.seed, table))

    def read(self, table: str, before: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        """Newest committed snapshot (older than ``before`` if given).

        Falls back to the seed table, then to an empty table.
        """
        committed = self._committed(table)
        vs = sorted(v for v in committed if before is None or v < before)
        schema = schema or TABLES.get(table)
        if vs:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(committed[vs[-1]])
        if self.has_seed(table):
            return read_table(self.spark, self.seed, table, schema)
        if schema is None:
            raise KeyError(f"no snapshot, seed or schema for table {table!r}")
        return self.spark.createDataFrame([], schema)

    def commit(self, table: str, df: DataFrame, version: int | None = None) -> tuple[str, bool]:
        """Commit ``df`` as snapshot ``version`` of ``table``.

        ``version`` defaults to one past the newest. If that version already
        committed (a replayed write), the existing snapshot is kept. Returns
        the snapshot's folder and whether this call wrote it.
        """
        committed = self._committed(table)
        if version is None:
            version = (max(committed) + 1) if committed else 1
        if version in committed:
            return committed[version], False
        path = f"{self.root}/{table}/v{version:012d}-{uuid.uuid4().hex[:8]}"
        self._save(df, path)
        return path, True

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._written.add(path)

    def rewrite(self, table: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` in place of snapshot ``version`` (default: the newest),
        which needn't exist yet, and return it, read back.

        Streams number their snapshots by batch, so a correction between two
        batches must not take the next batch's number.
        """
        folders = self._folders(table)
        if version is None:
            version = folders[-1][0] if folders else 1
        revision = max((r for v, r, _ in folders if v == version), default=-1)
        part = f"r{revision + 1:06d}" if revision >= 0 else ""
        path = f"{self.root}/{table}/v{version:012d}{part}-{uuid.uuid4().hex[:8]}"
        self._save(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_since(self, table: str, version: int) -> DataFrame | None:
        """All snapshots after ``version`` together, for tables whose snapshots add
        to each other; None if there are none."""
        paths = [path for v, path in self._committed(table).items() if v > version]
        return self.spark.read.parquet(*paths) if paths else None

    def remove_older(self, table: str) -> list[str]:
        """Remove all snapshots but the newest that this object wrote.

        Returns the folders of older snapshots that something else wrote.
        """
        left = []
        for _, _, path in self._folders(table)[:-1]:
            if path in self._written:
                fs, p = self._path(path)
                fs.delete(p, True)
            else:
                left.append(path)
        return left

    def write(self, table: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` (see :meth:`commit`) and return the snapshot, read back.

        Reading the written files back cuts the lineage, so later steps start
        from storage rather than recomputing the plan.
        """
        path, _ = self.commit(table, df, version)
        return self.spark.read.schema(df.schema).parquet(path)

    def dimension_fits(self, table: str, max_rows: int) -> bool:
        """Whether ``table`` (as read now) has at most ``max_rows`` rows.

        Snapshots never change, so the answer is remembered per store for the
        snapshot it was computed on.
        """
        committed = self._committed(table)
        source = committed[max(committed)] if committed else table_path(self.seed or "", table)
        key = (source, max_rows)
        if key not in self._fits:
            self._fits[key] = self.read(table).limit(max_rows + 1).count() <= max_rows
        return self._fits[key]
