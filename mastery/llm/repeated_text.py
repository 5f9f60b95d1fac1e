"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.anchors import runs
from mastery.llm.common import Scratch, with_text_columns
from mastery.llm.suffixes import common_prefixes, suffix_array

SHARD_BYTES = 2 << 20
_PLACED = np.dtype([("a", "<u8"), ("b", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("anchor", "<i8"), ("content", "<i8"), ("lo", "<i8")])
_INK = bytes(b for b in range(256) if not bytes([b]).isspace())
_RUN_FIELDS = [pa.field("anchor", pa.int64()), pa.field("content", pa.int64()), pa.field("start", pa.int32()), pa.field("windows", pa.int32())]
_RUN = T.ArrayType(T.StructType().add("anchor", "long").add("content", "long").add("start", "integer").add("windows", "integer"))


def _anchor_runs(window: int):
    """For each text the runs of its windows, one struct per anchor."""

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        parts = list(runs(data, offsets, window)) or [[np.zeros(0, np.int64)] * 5]
        text, *columns = (np.concatenate(c) for c in zip(*parts))
        fields = [pa.array(c, f.type) for c, f in zip(columns, _RUN_FIELDS)]
        ends = np.searchsorted(text, np.arange(len(offsets)))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=_RUN_FIELDS))]

    return run


def repeated_windows(pieces: list[bytes], twice: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of the pieces occur more than once among them, by a suffix
    array of all pieces and the common prefixes of neighbours in it. `twice`
    marks pieces that stand for several equal ones.

    Returns (piece, offset, repeated, leader) per window; `leader` is true for
    the first window of each set of equal ones.
    """
    size = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff" + bytes(window + 16), np.uint8)
    starts = np.append(0, np.cumsum(size[:-1] + 1))
    counts = size - window + 1
    n = int(starts[-1] + size[-1]) + 1
    ahead = np.ndarray((n,), ">u8", data, 0, (1,)).astype(np.uint64)
    order = suffix_array(ahead, 8)
    positions, shared = common_prefixes(data, order, starts, counts, window)
    piece = np.repeat(np.arange(len(pieces)), counts)
    like_previous = np.zeros(n + 1, bool)
    like_previous[positions] = shared >= window
    own = np.zeros(n, bool)
    own[positions] = True
    ranked = order[own[order]]
    same = like_previous[ranked]
    group = np.cumsum(~same)
    weight = np.bincount(group, 1 + twice[np.searchsorted(starts, ranked, "right") - 1])
    repeated, leader = np.zeros(n, bool), np.zeros(n, bool)
    repeated[ranked] = weight[group] > 1
    if len(ranked):
        leader[np.minimum.reduceat(ranked, np.flatnonzero(~same))] = True
    return piece, positions - starts[piece], repeated[positions], leader[positions]


def _intervals(rows: pd.DataFrame, piece: np.ndarray, offset: np.ndarray) -> pd.DataFrame:
    """Runs of consecutive offsets within a piece as (anchor, content, lo, hi)."""
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(piece)) - 1 if len(piece) else first
    keys = rows.iloc[piece[first]]
    return pd.DataFrame({"anchor": keys["anchor"].to_numpy(), "content": keys["content"].to_numpy(), "lo": offset[first], "hi": offset[last] + 1})


def _search_shard(window: int, shards: int, keep_first: bool):
    """Repeats within a shard. Where an anchor is spread over several shards,
    the first window of each set of equal ones goes on to the merge: as a hash with
    its place, sorted, in one array for each part of the merge."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_k1", "_k2", "start"]).drop_duplicates(["anchor", "content"], ignore_index=True)
        pieces = rows["bytes"].tolist()
        piece, offset, repeated, leader = repeated_windows(pieces, rows["twice"].to_numpy(), window)
        gone = repeated & ~leader if keep_first else repeated
        out = _intervals(rows, piece[gone], offset[gone]).assign(part=0, windows=None)
        spread = leader & rows["spread"].to_numpy()[piece]
        if not spread.any():
            return out
        piece, offset = piece[spread], offset[spread]
        hashes = b"".join(xxhash.xxh3_128_digest(pieces[p][o : o + window]) for p, o in zip(piece.tolist(), offset.tolist()))
        found = np.empty(len(piece), _PLACED)
        found["a"], found["b"] = np.frombuffer(hashes, "<u8").reshape(-1, 2).T
        owner = rows[["_k1", "start", "anchor", "content"]].to_numpy()[piece]
        found["doc"], found["at"], found["anchor"], found["content"] = owner.T
        found["at"] += offset
        found["lo"] = offset
        part = (found["a"] % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((found["b"], found["a"], part))
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        packed = [(int(part[order[i]]), found[order[i:j]].tobytes()) for i, j in zip(edges, edges[1:])]
        return pd.concat([out, pd.DataFrame(packed, columns=["part", "windows"]).assign(anchor=0, content=0, lo=0, hi=0)], ignore_index=True)

    return run


def _merge_shards(rows: pd.DataFrame, keep_first: bool) -> pd.DataFrame:
    """Windows that several shards hold, by binary search of each shard's sorted
    hashes in the merged ones; without the first of equal ones if that is kept."""
    arrays = [np.frombuffer(w, _PLACED) for w in rows["windows"]]
    key = [("a", "<u8"), ("b", "<u8")]
    bare = [np.rec.fromarrays([x["a"], x["b"]], dtype=key) for x in arrays]
    merged = np.sort(np.concatenate(bare), order=("a", "b"))
    shared = [x[np.searchsorted(merged, k, "right") - np.searchsorted(merged, k, "left") > 1] for x, k in zip(arrays, bare)]
    found = np.concatenate(shared)
    if keep_first:
        found = np.sort(found, order=("a", "b", "doc", "at"))
        found = found[1:][(found["a"][1:] == found["a"][:-1]) & (found["b"][1:] == found["b"][:-1])]
    found = np.sort(found, order=("anchor", "content", "lo"))
    new = np.append(True, (found["anchor"][1:] != found["anchor"][:-1]) | (found["content"][1:] != found["content"][:-1]))[: len(found)]
    owners = pd.DataFrame({"anchor": found["anchor"][new], "content": found["content"][new]})
    return _intervals(owners, np.cumsum(new) - 1, found["lo"])


def _covered(spans: list, window: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that windows starting in [lo, hi) cover."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], hi + window - 1))
        else:
            out.append((lo, hi + window - 1))
    return out


def _whole_words(text: bytes, a: int, b: int) -> tuple[int, int]:
    """The range without a word that it holds only a part of."""
    if a and not text[a - 1 : a].isspace():
        a += len(text[a:b]) - len(text[a:b].lstrip(_INK))
    if b < len(text) and not text[b : b + 1].isspace():
        b = a + len(text[a:b].rstrip(_INK))
    return a, b


def remove_repeated_text(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", window: int = 400,
    keep_first: bool = False, least_words: int = 0, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find every byte that lies in a `window`-byte string which also starts
    elsewhere in the corpus, in the same document or another.

    Returns the input columns but the text, with `removed`, an array of
    (start, end) byte ranges, and `kept`, the remaining UTF-8 bytes. Input
    columns of these names are replaced. Null and short texts lose nothing,
    repeated rows count as copies of each other, and strings never cross
    documents.

    With `keep_first`, one of the places where a string starts keeps it: all
    strings that two documents share stay in the same one of them. With
    `least_words`, only ranges of that many words or more are removed, and words
    that are partly in a range stay whole.

    All windows of a text are cut into runs that share a content-defined
    anchor. Runs under an anchor seen once can't repeat, and where all runs of
    an anchor are equal, all of them do. The others go to shards by anchor:
    each builds a suffix array and compares neighbours. An anchor with more
    text than `shard_bytes` is spread over several shards, whose distinct
    windows are merged by binary search.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.drop("removed", "kept").withColumn(text, F.coalesce(F.col(text).cast("binary"), F.lit(b"")))
    keyed = docs.withColumns({"_k1": F.xxhash64(id_column, text), "_k2": F.xxhash64(text, id_column)})
    per_text = with_text_columns(keyed.select("_k1", "_k2", text), text, _anchor_runs(window), T.StructType().add("runs", _RUN), keep_text=False)
    found = scratch.table(per_text.select("_k1", "_k2", F.inline("runs")), "runs")

    place = F.struct("_k1", "_k2", "start")
    first = [F.min(place).alias("first")] if keep_first else []
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), *first)
    anchors = anchors.where("n > 1").select("anchor", F.expr("low != high").alias("mixed"), *["first"][: len(first)])
    repeated = scratch.table(found.join(anchors, "anchor"), "repeated")
    whole = repeated.where("NOT mixed")
    if keep_first:
        whole = whole.where(place != F.col("first"))

    mixed = repeated.where("mixed").drop("first")
    distinct = mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("_k1", "_k2", "start", "windows")).alias("at"))
    distinct = scratch.table(distinct.select("anchor", "content", F.expr("n > 1").alias("twice"), "at.*"), "distinct")
    size = F.sum(F.col("windows") + F.lit(window))
    spread = distinct.groupBy("anchor").agg(F.ceil(size / shard_bytes).alias("parts"))
    shards = 1 + int(distinct.agg(size).first()[0] or 0) // shard_bytes
    salted = F.pmod(F.xxhash64("anchor", F.when(F.col("parts") > 1, F.pmod("content", "parts")).otherwise(0)), F.lit(shards))
    placed = distinct.join(spread, "anchor").select("*", salted.alias("shard"), F.expr("parts > 1").alias("spread"))
    cut = F.expr(f"substring({text}, start + 1, windows + {window - 1})").alias("bytes")
    pieces = keyed.select("_k1", "_k2", text).join(placed, ["_k1", "_k2"]).select("shard", "anchor", "content", "twice", "spread", "_k1", "_k2", "start", cut)
    ranges = "anchor long, content long, lo int, hi int"
    searched = pieces.groupBy("shard").applyInPandas(_search_shard(window, shards, keep_first), f"{ranges}, part long, windows binary")
    searched = scratch.table(searched, "searched")
    merged = searched.where("windows IS NOT NULL").groupBy("part").applyInPandas(lambda rows: _merge_shards(rows, keep_first), ranges)
    hits = searched.where("windows IS NULL").select("anchor", "content", "lo", "hi").union(merged)
    if keep_first:  # later copies of a run go as a whole, the first one where another run has the same
        copies = mixed.join(distinct.select("anchor", "content", F.struct("_k1", "_k2", "start").alias("first")), ["anchor", "content"])
        whole = whole.select(*mixed.columns).union(copies.where(place != F.col("first")).select(*mixed.columns))
        mixed = copies.where(place == F.col("first"))
    partly = mixed.join(hits, ["anchor", "content"]).selectExpr("_k1", "_k2", "start + lo AS lo", "start + hi AS hi")

    whole = whole.selectExpr("_k1", "_k2", "start AS lo", "start + windows AS hi")
    spans = whole.union(partly).groupBy("_k1", "_k2").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    return _without_spans(keyed.join(spans, ["_k1", "_k2"], "left").drop("_k1", "_k2"), text, window, least_words)


def _without_spans(docs: DataFrame, text: str, window: int, least_words: int) -> DataFrame:
    ranges = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))
    schema = T.StructType([f for f in docs.schema if f.name not in ("spans", text)]).add("removed", ranges).add("kept", "binary")

    def run(batches):
        for rows in batches:
            removed, kept = [], []
            for whole, spans in zip(rows[text], rows["spans"]):
                cut = _covered([(s["lo"], s["hi"]) for s in spans], window) if spans is not None else []
                if least_words:
                    cut = [_whole_words(whole, a, b) for a, b in cut]
                    cut = [(a, b) for a, b in cut if len(whole[a:b].split()) >= least_words]
                edges = [0, *(x for span in cut for x in span), len(whole)]
                removed.append([{"start": a, "end": b} for a, b in cut])
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield rows.drop(columns=["spans", text]).assign(removed=removed, kept=kept)

    return docs.mapInPandas(run, schema)

