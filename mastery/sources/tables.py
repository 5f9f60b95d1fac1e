"""Readers for the attempt logs, the word dimension and the insight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mastery.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: one Parquet file or folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base`` under its declared schema.

    Only the declared columns are read, so Parquet column pruning and filter
    pushdown apply to every later projection and predicate.
    """
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str,
                    properties: dict[str, str], num_partitions: int | None = None,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    ) -> DataFrame:
    """Read table ``name`` from a database over JDBC, cast to its declared schema.

    For a large attempt log pass ``partition_column`` (a numeric column such
    as ``user_id``), its ``bounds`` and ``num_partitions`` so that the read is
    split into parallel range queries instead of one connection. The caller
    supplies the JDBC driver on the classpath.
    """
    schema = TABLES[name]
    if partition_column and bounds and num_partitions:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=bounds[0],
                             upperBound=bounds[1], numPartitions=num_partitions,
                             properties=properties)
    else:
        df = spark.read.jdbc(url, name, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict[str, str],
                     max_connections: int = 8) -> None:
    """Append ``df`` to database table ``name`` over JDBC.

    Spark's JDBC writer inserts rows; to upsert, write into a staging table and
    let the database merge it into the keyed table in one statement.
    ``max_connections`` caps the parallel writers so the database is not
    flooded by a large cluster.
    """
    df.coalesce(max_connections).write.jdbc(url, name, mode="append", properties=properties)

