"""Text quality: a document classifier combined with what its site is like."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.llm.common import draw_texts, with_text_columns
from mastery.llm.words import SPACED, Words

SAMPLE_PER_LABEL = 3000
STRENGTH = 20.0
_FEATURES = T.StructType().add("_features", T.ArrayType(T.DoubleType()))

#: Byte classes whose shares describe a text: capitals, digits, ASCII marks, spaces.
_CLASSES = [list(range(65, 91)), list(range(48, 58)), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], [9, 10, 13, 32]]


def _describe(data: np.ndarray, offsets: np.ndarray) -> list:
    """Per text: the shares of the byte classes, of words that repeat the word
    before, of words that hold a mark only, and the mean word length."""
    size = np.maximum(np.diff(offsets), 1)
    columns = []
    for bytes_ in _CLASSES:
        seen = np.zeros(256, np.int64)
        seen[bytes_] = 1
        total = np.append(0, np.cumsum(seen[data]))
        columns.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    words = Words(data, offsets, SPACED)
    hashes, first = words.hashes(), words.first
    count = np.maximum(np.diff(first), 1)
    per_word = lambda x: np.diff(np.append(0, np.cumsum(x))[first]) / count
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    length = words.ends - words.starts
    columns += [per_word(again), per_word(length == 1), np.log1p(per_word(length))]
    return [list(np.column_stack(columns))]


@dataclass
class QualityModel:
    """Logistic regression on standardised features and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(_design(features, self.centre, self.scale) @ self.weights, -12, 12)


def _design(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - centre) / scale, -5, 5)
    return np.column_stack([np.ones(len(x)), x, x * x])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit the document classifier on at most `per_label` texts of each label (1
    good, 0 poor), drawn by a hash of the text; both labels weigh the same. A
    repeated text teaches once."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
    rows = rows.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("_draw"))
    rows = rows.join(F.broadcast(draw_texts(rows, "label", per_label)), ["label", "_draw"])
    described = with_text_columns(rows, "text", _describe, _FEATURES, keep_text=False).dropDuplicates(["label", "_draw"])
    taught = sorted(described.collect(), key=lambda r: (r["label"], r["_draw"]))
    y = np.array([r["label"] for r in taught], float)
    n = len(_CLASSES) + 3
    if len(set(y)) < 2:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(2 * n + 1))
    features = np.array([r["_features"] for r in taught])
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(2 * n + 1))
    x = _design(features, model.centre, model.scale)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-model.log_odds(features)))
        slope = x.T @ (weight * (y - p)) - model.weights
        model.weights = model.weights + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1]), slope)
    return model


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def score_quality(docs: DataFrame, model: QualityModel, site: str, section: str, text: str = "text", strength: float = STRENGTH) -> DataFrame:
    """Append score, the probability that a document is good, and predicted (1
    from 0.5 on), and leave the text out.

    Evidence comes on three levels. Over all documents the classifier's mean is
    the prior of a site; a site's documents move it towards their own mean, as if
    the prior were `strength` documents; the result is in turn the prior of the
    site's sections. What a document's section says beyond the overall mean is
    added to its own log odds; the document itself is left out of that. A
    section of few documents so says hardly more than its site, and a small site
    hardly more than the corpus. Rows without a site or section form their own;
    null and empty texts are scored like any other. Input columns of the new
    names are replaced.
    """
    def evidence(data: np.ndarray, offsets: np.ndarray) -> list:
        return [model.log_odds(np.array(_describe(data, offsets)[0]))]

    own = with_text_columns(docs.drop("score", "predicted"), text, evidence, T.StructType().add("_odds", "double"), keep_text=False)
    own = own.withColumn("_p", 1 / (1 + F.exp(-F.col("_odds"))))
    sections = own.groupBy(F.col(site).alias("_site"), F.col(section).alias("_section")).agg(F.sum("_p").alias("_good"), F.count("*").alias("_n"))
    by_site, everywhere = Window.partitionBy("_site"), Window.partitionBy(F.lit(0))
    overall = F.sum("_good").over(everywhere) / F.sum("_n").over(everywhere)
    sections = sections.withColumn("_all", overall).withColumns({"_site_good": F.sum("_good").over(by_site), "_site_n": F.sum("_n").over(by_site)})
    joined = own.join(sections, own[site].eqNullSafe(F.col("_site")) & own[section].eqNullSafe(F.col("_section")))
    site_mean = (F.col("_site_good") - F.col("_p") + strength * F.col("_all")) / (F.col("_site_n") - 1 + strength)
    section_mean = (F.col("_good") - F.col("_p") + strength * site_mean) / (F.col("_n") - 1 + strength)
    score = 1 / (1 + F.exp(-(F.col("_odds") + _log_odds(section_mean) - _log_odds(F.col("_all")))))
    kept = [c for c in own.columns if c not in ("_odds", "_p")]
    return joined.select(*[own[c] for c in kept], score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
