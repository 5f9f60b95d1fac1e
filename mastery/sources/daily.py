"""Attempt logs kept in one folder per day, so that a run from a mark reads only later days.

The day is that of the attempt's time in UTC, whatever the session's time zone. A
late attempt goes to the folder of its own day; one without a time to a folder of
its own. Readers of a whole log needn't know: the day is one more column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "log_day"
_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The date of a timestamp in UTC."""
    micros = F.unix_micros(ts)
    midnight = micros - F.pmod(micros, F.lit(_MICROS))
    return F.date_from_unix_date((midnight / _MICROS).cast("int"))


def append_by_day(attempts: DataFrame, path: str) -> None:
    """Add attempts to the log at ``path``.

    Rows are gathered by day first, so that a day gets few files; Spark splits busy
    days over several tasks and joins quiet ones.
    """
    (attempts.withColumn(DAY, utc_day(F.col("ts"))).hint("rebalance", F.col(DAY))
     .write.partitionBy(DAY).mode("append").parquet(path))
