"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import Scratch, likely_rows, with_text_columns
from mastery.llm.components import components
from mastery.llm.words import SPACED, Words

BITS = 64
SEED = 42
BLOCK = 1 << 16
COMPARED = 4_096  # fingerprints of one key that are compared with each other


def _shingles(width: int, flat: Words) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of every shingle; a shorter text is one shingle."""
    starts, ends = flat.starts.tolist(), flat.ends.tolist()
    for i, (a, b) in enumerate(zip(flat.first[:-1].tolist(), flat.first[1:].tolist())):
        if b > a:
            for k in range(a, max(a + 1, b - width + 1)):
                yield i, starts[k], ends[min(k + width, b) - 1]


def _fingerprints(width: int):
    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        joined, at = Words(data, offsets, SPACED).joined()
        raw = memoryview(joined.tobytes())
        flat = Words(joined, at, SPACED, lower=False)
        texts = len(offsets) - 1
        ones, total = np.zeros((texts, BITS), np.int64), np.zeros(texts, np.int64)
        shingles = _shingles(width, flat)
        while True:
            part = [(i, xxhash.xxh64_intdigest(raw[a:b], SEED)) for _, (i, a, b) in zip(range(BLOCK), shingles)]
            if not part:
                break
            text, value = np.array([i for i, _ in part]), np.array([h for _, h in part], np.uint64)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            bits = np.unpackbits(value.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones[text[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
            total[text[first]] += np.diff(first, append=len(text))
        set_ = 2 * ones > total[:, None]
        return [np.packbits(set_, axis=1, bitorder="little").view("<u8").ravel().view(np.int64)]

    return run


def _variants(prints: DataFrame) -> DataFrame:
    """(key, fingerprint): each half of a fingerprint with one of its 32 bits left
    out. The key holds the half's other bits, the place left out and which half it is."""
    bit = prints.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))))
    half = "shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L"
    key = f"(({half}) & ~shiftleft(1L, bit % 32)) | shiftleft(CAST(bit AS BIGINT), 32)"
    return bit.select(F.expr(key).alias("key"), "fingerprint")


def _near(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all members of a key which close pairs connect."""
    apart = np.arange(len(values))
    while len(apart):
        group, apart = [apart[0]], apart[1:]
        while group and len(apart):
            i = group.pop()
            close = np.bitwise_count((values[apart] ^ values[i]).view(np.uint64)) <= distance
            for j in apart[close].tolist():
                yield int(values[i]), int(values[j])
                group.append(j)
            apart = apart[~close]


def _links(members: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for row in batch["members"] for x in _near(row, 2)], columns=["u", "v"], dtype="int64")

    return members.select("members").mapInPandas(run, "u long, v long")


def _close_links(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (u, v) that join all fingerprints connected by steps of one or two bits.

    Of two such fingerprints, one half differs by at most one bit, so both have a
    variant in common. Variants that two fingerprints share are compared at once,
    those of up to COMPARED fingerprints in one list. Fingerprints of more common
    variants are instead grouped by all but any two bits: what is alike there is close.
    """
    variants = _variants(prints)
    shared = variants.groupBy("key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("u"), F.max("fingerprint").alias("v"))
    shared = scratch.table(shared.where("n > 1"), "shared")
    pairs = shared.where("n = 2 AND bit_count(u ^ v) <= 2").select("u", "v")
    common = shared.where("n > 2").select("key", "n")
    several = likely_rows(variants, common, "key").join(common, "key")
    listed = several.where(F.col("n") <= COMPARED).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    crowded = several.where(F.col("n") > COMPARED).select("fingerprint").distinct()
    two = crowded.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(BITS - 2))))
    two = two.withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.lit(BITS - 1))))
    rest = F.expr("fingerprint & ~(shiftleft(1L, a) | shiftleft(1L, b))")
    alike = two.groupBy("a", "b", rest.alias("rest")).agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    alike = alike.select(F.array_min("all").alias("u"), F.explode("all").alias("v"))
    return pairs.union(_links(listed)).union(alike)


def simhash_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id", width: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by two bits or less,
    directly or through others.

    Returns the input columns but the text, with fingerprint (16 hexadecimal digits)
    and component_id (the smallest id of the group; null if none of it has one). Input
    columns of these names are replaced. Words are split at white space and lower-cased
    (A-Z). A bit of the fingerprint is set if the XXH64 of more than half of the
    `width`-word shingles, repeats included, have it set. A shorter text is one
    shingle; null and blank texts have the fingerprint zero, which is linked like any
    other. Repeated rows get equal results. Equal fingerprints are merged first, so
    copies cost nothing, however many.
    """
    scratch = Scratch(docs.sparkSession)
    signed = with_text_columns(docs.drop("component_id"), text, _fingerprints(width), T.StructType().add("fingerprint", "long"), keep_text=False)
    signed = scratch.table(signed, "fingerprints")
    prints = scratch.table(signed.groupBy("fingerprint").agg(F.min(id_column).alias("id")), "distinct")
    labels = components(_close_links(prints.select("fingerprint"), scratch), scratch, "links")
    joined = labels.join(prints, labels["node"] == prints["fingerprint"])
    lowest = joined.groupBy("label").agg(F.min("id").alias("lowest"))
    final = prints.join(joined.join(lowest, "label").select("fingerprint", "lowest"), "fingerprint", "left")
    final = final.select("fingerprint", F.coalesce("lowest", "id").alias("component_id"))
    return signed.join(final, "fingerprint").withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
