"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import draw_texts, with_text_columns
from mastery.llm.words import LOWER

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
LENGTHS = (50, 100, 200, 500, 1000)
NEAR = 0.75
UNKNOWN = "und"

#: Letters, lower-cased, and characters beyond ASCII; everything else is a gap.
_LETTERS = np.where(np.isin(LOWER, [*range(97, 123), *range(128, 256)]), LOWER, 32)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint32(2654435761)) >> np.uint32(21)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, counts of the byte pairs and triples of its words in FEATURES
    slots; marks, digits and the gaps between words say nothing of a language."""
    low = _LETTERS[data].astype(np.uint32)
    pairs = low[:-1] * np.uint32(257) + low[1:]
    triples = pairs[:-1] * np.uint32(263) + low[2:]
    gaps = _slot(np.array([32 * 258 + (1 << 26), 32 * 258 * 263 + 32], np.uint32))
    pairs, triples = _slot(pairs + np.uint32(1 << 26)), _slot(triples)
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 1:
            out[i] = np.bincount(pairs[a : b - 1], minlength=FEATURES) + np.bincount(triples[a : b - 2], minlength=FEATURES)
    out[:, gaps] = 0
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Unit centroids of TF-IDF vectors, their languages, and the least cosines
    at which texts still count as near one: from each of LENGTHS on, and beyond the last."""

    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    weights: np.ndarray
    least: tuple[float, ...] = (0.0,) * (len(LENGTHS) + 1)

    def nearest(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = _unit(np.sqrt(gram_counts(data, offsets)) * self.weights)
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.owner[best], np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(10):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, clusters: int = CENTROIDS) -> LanguageModel:
    """Learn from at most `per_language` texts of each language, drawn by a hash
    of the text; rows without a text or a language teach nothing, repeated ones once.

    A text is rejected later if its cosine is below NEAR of what nearly all
    taught texts reach when cut to the nearest of LENGTHS that isn't longer than
    it; beyond the last of LENGTHS, whole texts set the bar."""
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("_draw"))
    rows = rows.join(F.broadcast(draw_texts(rows, "language", per_language)), ["language", "_draw"])

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        starts = [data[a : min(b, a + LENGTHS[-1])].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return [[v.tobytes() for v in gram_counts(data, offsets)], starts]

    counted = with_text_columns(rows, "text", run, T.StructType().add("_whole", "binary").add("_start", "binary"), keep_text=False)
    counted = counted.dropDuplicates(["language", "_draw"])
    taught = sorted(counted.collect(), key=lambda r: (r["language"], r["_draw"]))
    languages = sorted({r["language"] for r in taught})
    if not taught:
        return LanguageModel([UNKNOWN], np.zeros((1, FEATURES), np.float32), np.zeros(1, int), np.ones(FEATURES, np.float32))
    counts = np.stack([np.frombuffer(r["_whole"], np.float32) for r in taught])
    weights = np.log((1 + len(taught)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors = _unit(np.sqrt(counts) * weights)
    own = np.array([languages.index(r["language"]) for r in taught])
    parts = [_cluster(vectors[own == i], clusters) for i in range(len(languages))]
    centroids = np.concatenate(parts).astype(np.float32)
    reached = lambda v: float(np.quantile((v @ centroids.T).max(axis=1), 0.01)) * NEAR
    least: list[float] = []
    for n in LENGTHS:
        cut = [r["_start"][:n] for r in taught if len(r["_start"]) >= n]
        if cut:
            grams = gram_counts(np.frombuffer(b"".join(cut), np.uint8), np.arange(len(cut) + 1) * n)
        least.append(reached(_unit(np.sqrt(grams) * weights)) if cut else max(least, default=0.0))
    least.append(reached(vectors))
    return LanguageModel(languages, centroids, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), weights, tuple(least))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Append lang_pred, score (the cosine with the nearest centroid, 0 to 1)
    and rejected (too far from every centroid, or no letters at all).

    A null text or one without a letter gets `und` and score 0; every other
    text gets the language of its nearest centroid, rejected or not. Input
    columns of these names are replaced.
    """
    languages = np.array(model.languages, object)

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        own, score = model.nearest(data, offsets)
        bar = np.array(model.least)[np.searchsorted([*LENGTHS[1:], LENGTHS[-1] + 1], np.diff(offsets), "right")]
        return [languages[own], score.astype(float), score < bar]

    lettered = docs.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    added = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    found = with_text_columns(lettered, text, run, added, keep_text)
    blank = ~F.col("_letters")
    return found.withColumns({
        "lang_pred": F.when(blank, UNKNOWN).otherwise(F.col("lang_pred")),
        "score": F.when(blank, 0.0).otherwise(F.col("score")),
        "rejected": blank | F.col("rejected"),
    }).drop("_letters")
