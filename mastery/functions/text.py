"""Scalar column helpers for prompts, replies and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind (Unicode classes), newlines and
# tabs included.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def whole_percent(ratio: Column) -> Column:
    """A ratio in [0, 1] as a whole percent, halves rounded to even (0.125 -> 12)."""
    return F.bround(ratio * F.lit(100.0), 0).cast("long")


def truncated(value: Column) -> Column:
    """A number truncated toward zero (1234.9 -> 1234); NULL stays NULL."""
    return value.cast("long")


def stripped(text: Column) -> Column:
    """Text without leading or trailing white space; empty text becomes NULL."""
    s = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(F.length(s) > 0, s)


def has_text(text: Column) -> Column:
    """True when ``text`` is neither NULL nor only white space."""
    return F.coalesce(F.regexp_like(text, F.lit(r"(?U)\S")), F.lit(False))


def json_ids(ids: Column) -> Column:
    """An id list as compact JSON array text ('[3,1]', '[]'); NULL stays NULL."""
    return F.when(ids.isNotNull(), F.to_json(ids))


def joined_ids(ids: Column, sep: str = ", ") -> Column:
    """Ids as decimal text joined by ``sep``; an empty or NULL list gives ''."""
    return F.coalesce(F.array_join(F.transform(ids, lambda x: x.cast("string")), sep),
                      F.lit(""))
