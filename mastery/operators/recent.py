"""The N most recently active groups, as one scheduled legacy run submits them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups a legacy run submits per lane.
LEGACY_GROUP_LIMIT = 500


def most_recent(stats: DataFrame, keys: Sequence[str], n: int = LEGACY_GROUP_LIMIT,
                sort_as: Mapping[str, Column] | None = None) -> DataFrame:
    """The ``n`` groups with the newest ``last_attempt_at``.

    A NULL ``last_attempt_at`` ranks before every time, as a database's
    descending order puts NULL first; ties break on the group keys ascending,
    NULL first, so the choice is deterministic. ``sort_as`` gives a key another
    sort expression (a numeric id held as text sorts as a number). Spark keeps
    the top ``n`` per partition and merges them, so no full sort happens.
    """
    sort_as = dict(sort_as or {})
    order = [F.col("last_attempt_at").desc_nulls_first()]
    order += [sort_as.get(k, F.col(k)).asc_nulls_first() for k in keys]
    return stats.orderBy(*order).limit(n)
