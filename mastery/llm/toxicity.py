"""Toxicity by compression distance: is text cheaper to compress after toxic
or after ordinary text?"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import with_text_columns
from mastery.llm.words import ALPHANUMERIC, Words, text_bytes

SAMPLE_PER_LABEL = 2000
WINDOW_WORDS = 8
LEVEL = 5
COMMON_WORDS = 300
LEAST_BEGINNING = 4
MOST_BEGINNING = 12
LEAST_TEXTS = 4
CONTRAST = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class ToxicityModel:
    """The words of the toxic and of the ordinary dictionary, and the excess
    length at which a document scores 0.7."""

    toxic: list[str] = field(default_factory=list)
    ordinary: list[str] = field(default_factory=list)
    threshold: float = math.inf


def _compressor(words: list[str]):
    """Compress to the least size after the dictionary's words."""
    codes, _ = Words(*text_bytes(pa.array(words, pa.string())), ALPHANUMERIC).beginnings()
    content = codes.tobytes()
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, source_size=256, dict_size=len(content))
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


def _excess(model: ToxicityModel):
    """Per text, how much shorter its three most toxic windows get with the
    toxic dictionary than with the ordinary one.

    Words are spelled in codes of their beginnings, four bytes a letter: a match
    then always starts with a word and saves far more than it costs."""
    compressors: list = []

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        if not compressors:  # built in the task; they can't be sent
            compressors.extend(_compressor(words) for words in (model.toxic, model.ordinary))
        toxic, ordinary = compressors
        words = Words(data, offsets, ALPHANUMERIC)
        codes, first = words.beginnings()
        spelled = memoryview(codes).cast("B")
        out = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            edges = (4 * first[np.append(np.arange(a, b, WINDOW_WORDS), b)]).tolist()
            windows = [spelled[i:j] for i, j in zip(edges, edges[1:])]
            saved = sorted((len(ordinary(w)) - len(toxic(w)) for w in windows), reverse=True)
            out.append(float(sum(s for s in saved[:3] if s > 4)))
        return [out]

    return run


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train both dictionaries on at most `per_label` texts of each label, drawn
    by a hash of the text; rows without a text or label teach nothing.

    Both hold the common words of ordinary text. The toxic one adds beginnings of
    words, short words as a whole, that LEAST_TEXTS toxic texts or more have and
    CONTRAST times as large a share of them as of ordinary ones; the other adds as
    many further ordinary words.
    Of near copies only one counts here.
    The threshold is the one that best tells the taught texts apart.
    """
    turn = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    rows = rows.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_label)
    split = F.split(F.translate("text", _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    worded = rows.select("label", F.array_distinct(split).alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))  # near copies share the smallest and the largest word hash
    worded = worded.withColumns({"low": F.array_min(hashes), "high": F.array_max(hashes)}).dropDuplicates(["label", "low", "high"])
    total = {r.label: r["count"] for r in worded.groupBy("label").count().collect()}
    if len(total) < 2:
        return ToxicityModel()
    counts = lambda df, c: df.groupBy(c).agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    common = counts(worded.select("label", F.explode("words").alias("word")).where("word != ''"), "word")
    common = [r.word for r in common.orderBy(F.desc("ordinary"), "word").limit(COMMON_WORDS + 200).collect()]
    cuts = F.transform(F.sequence(F.lit(LEAST_BEGINNING), F.lit(MOST_BEGINNING)), lambda n: F.transform("words", lambda w: F.when((F.length(w) >= n) | ((n == LEAST_BEGINNING) & (w != "")), F.left(w, n))))
    begun = worded.select("label", F.explode(F.array_distinct(F.flatten(cuts))).alias("begin")).where("begin IS NOT NULL")
    share = F.col("toxic") / total[1]
    typical = counts(begun, "begin").where((F.col("toxic") >= LEAST_TEXTS) & (share >= CONTRAST * (F.col("ordinary") + 0.5) / total[0]))
    df = {r.begin: r.toxic for r in typical.collect()}
    whole = [p for p in df if not any(q != p and q.startswith(p) and df[q] >= 0.9 * df[p] for q in df)]
    stems = sorted(p for p in whole if not any(q != p and p.startswith(q) for q in whole))
    base, more = common[:COMMON_WORDS][::-1], common[COMMON_WORDS:]
    model = ToxicityModel(stems + base, more[: len(stems)] + base)

    taught = with_text_columns(rows.drop("turn"), "text", _excess(model), T.StructType().add("excess", "double"), keep_text=False)
    found = taught.groupBy("excess").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("excess")).collect()
    best, hits, called = 0.0, 0, 0
    for row, lower in zip(found, [*(r.excess for r in found[1:]), 0.0]):
        hits, called = hits + row.toxic, called + row.n
        f1 = 2 * hits / (called + total[1])
        if f1 > best and row.excess > 0:
            best, model.threshold = f1, (row.excess + lower) / 2
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append score (0 to 1; 0.7 at the model's threshold) and predicted (1 from
    there on) for every whole text, and leave the text out. Null and empty
    texts score lowest. Input columns of these names are replaced."""
    found = with_text_columns(docs.drop("score", "predicted"), text, _excess(model), T.StructType().add("_excess", "double"), keep_text=False)
    score = 1 / (1 + F.exp((F.lit(model.threshold) - F.col("_excess")) / 4 - math.log(7 / 3)))
    over = F.col("_excess") >= model.threshold
    return found.withColumns({"score": F.when(over, F.greatest(F.lit(0.7), score)).otherwise(F.least(F.lit(0.6999), score)), "predicted": over.cast("int")}).drop("_excess")
