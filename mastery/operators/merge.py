"""Keyed upserts and matched-only updates of insight tables, as set operations.

A merge joins the current table with the new rows on the table's key, NULL
equal to NULL, and picks every output column from one side:

- a stored row whose key the source lacks stays unchanged;
- a stored row whose key the source has takes the source's measure columns
  (a NULL in the source replaces a stored value, there is no coalescing) and
  the run stamp; *insert-only* columns (``course_id``) and *preserved* columns
  (``summary_text``) keep their stored values;
- a source key the table lacks is inserted, with preserved columns NULL.

Nothing is deleted, and repeated stored keys stay repeated (each takes the
update). The source must hold at most one row per key. The result is a new
DataFrame; :class:`mastery.sources.store.SnapshotStore` commits it as the next
snapshot, so the table is replaced atomically. The join is a sort-merge full
outer join on the key columns, which scales with the table and the source
alike; no side is broadcast because both grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "_in_target"
_S = "_in_source"


def source_col(c: str) -> str:
    return f"_src_{c}"


def merge_key_names(keys: Sequence[str]) -> list[str]:
    """Names of the NULL-free key columns :func:`with_merge_keys` adds."""
    return [n for i in range(len(keys)) for n in (f"_key{i}", f"_key{i}_null")]


def with_merge_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` plus NULL-free columns on which NULL-safe key equality is plain equality.

    Each key ``k`` becomes ``coalesce(k, default)`` and ``k IS NULL``, which is
    how Spark itself plans ``a <=> b``. Materialising them lets a step before
    the merge (such as the window that keeps one row per key) partition by the
    very columns the merge joins on, so the join reuses that partitioning
    instead of shuffling the source again. Existing columns are kept.
    """
    names = merge_key_names(keys)
    if set(names) <= set(df.columns):
        return df
    types = dict(df.dtypes)
    cols = {}
    for i, k in enumerate(keys):
        default = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        cols[names[2 * i]] = F.coalesce(F.col(k), default)
        cols[names[2 * i + 1]] = F.col(k).isNull()
    return df.withColumns(cols)


def key_values(keys: Sequence[str]) -> dict[str, Column]:
    """Each key's value, NULL included, from its NULL-free columns."""
    names = merge_key_names(keys)
    return {k: F.when(~F.col(names[2 * i + 1]), F.col(names[2 * i])).alias(k) for i, k in enumerate(keys)}


def null_safe_on(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(source_col(k))) for k in keys])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           stamp: Mapping[str, Column] | None = None,
           insert_only: Sequence[str] = (),
           preserve: Sequence[str] = (),
           settled: str | None = None,
           unless: Column | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the whole new table.

    Columns of ``target`` not in ``keys``, ``stamp``, ``insert_only`` or
    ``preserve`` are replaced from ``source`` on a match. ``stamp`` maps
    columns (run time, version, run id) to the values matched and inserted rows
    get. Insert-only columns follow the source where its boolean column
    ``settled``, if named, is false. Stored rows for which ``unless`` holds stay as they are; it may compare
    stored columns with the source's, named by :func:`source_col`.
    """
    stamp = dict(stamp or {})
    cols = target.columns
    # The keys cross the shuffle in their NULL-free form only.
    t = with_merge_keys(target, keys).drop(*keys).withColumn(_T, F.lit(True))
    src = with_merge_keys(source, keys).drop(*keys)
    s = src.select(*[F.col(c).alias(source_col(c)) for c in src.columns],
                   F.lit(True).alias(_S))
    on = reduce(lambda a, b: a & b,
                [F.col(n) == F.col(source_col(n)) for n in merge_key_names(keys)])
    j = t.join(s, on, "full_outer")
    stored = F.col(_T).isNotNull()
    matched_or_new = F.col(_S).isNotNull()
    if unless is not None:
        matched_or_new &= ~(stored & F.coalesce(unless, F.lit(False)))
    keeps = stored if settled is None else stored & F.coalesce(source_col(settled), F.lit(True))
    names = merge_key_names(keys)
    out = []
    for c in cols:
        if c in keys:
            value, null = (F.coalesce(n, source_col(n)) for n in names[2 * keys.index(c):][:2])
            v = F.when(~null, value)
        elif c in stamp:
            v = F.when(matched_or_new, stamp[c]).otherwise(F.col(c))
        elif c in preserve:
            v = F.col(c)
        elif c in insert_only:
            v = F.when(keeps, F.col(c)).otherwise(F.col(source_col(c)))
        else:
            v = F.when(matched_or_new, F.col(source_col(c))).otherwise(F.col(c))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def with_membership(df: DataFrame, keys_of: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``df`` plus a boolean ``name``: whether ``keys_of`` has the row's key, NULL equal to NULL."""
    names = merge_key_names(keys)
    found = with_merge_keys(keys_of.select(*keys), keys).select(*names).distinct()
    values = key_values(keys)
    return (with_merge_keys(df, keys).drop(*keys).join(found.withColumn(name, F.lit(True)), names, "left")
            .select(*[values.get(c, F.col(c)) for c in df.columns], F.coalesce(name, F.lit(False)).alias(name)))


def replace_keys(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` in place of all rows of ``target`` with the same keys; the others stay.

    Unlike :func:`upsert`, ``rows`` may repeat a key: all its rows are kept.
    """
    others = with_membership(target, rows, keys, "_replaced").where("NOT _replaced")
    return others.select(*target.columns).unionByName(rows)


def update_matched(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   columns: Mapping[str, Column]) -> DataFrame:
    """Set ``columns`` on target rows whose key has an update; never insert.

    ``updates`` holds at most one row per key; its columns are available to
    the expressions in ``columns`` under their own names prefixed ``_src_``.
    """
    t = target.withColumn(_T, F.lit(True))
    u = updates.select(*[F.col(c).alias(source_col(c)) for c in updates.columns],
                       F.lit(True).alias(_S))
    j = t.join(u, null_safe_on(keys), "left")
    hit = F.col(_S).isNotNull()
    out = []
    for c in target.columns:
        v = F.when(hit, columns[c]).otherwise(F.col(c)) if c in columns else F.col(c)
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def stamp_columns(as_of: Column, model_version: str,
                  job_run_id: str | None = None, with_run_id: bool = True) -> dict[str, Column]:
    """The run stamp: evaluation time, model version and, if kept, the run id."""
    stamp = {"evaluated_at": as_of, "model_version": F.lit(model_version)}
    if with_run_id:
        stamp["job_run_id"] = F.lit(job_run_id).cast("string")
    return stamp
