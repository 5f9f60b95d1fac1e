"""Replies of the text model, kept so that no prompt is paid for twice.

Prompts are known by a hash of all that the model is told. A reply is stored
under it as soon as its wave of requests ends: a run that stops halfway asks
only what is still open when it is repeated, and lessons with the same prompt
share a reply. Failed requests and blank replies are not stored, so the next run
asks again.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.functions.text import has_text
from mastery.operators.summaries import (
    SUMMARY_VERSION, SYSTEM_MESSAGE, ModelFactory, request_replies)
from mastery.sources.store import SnapshotStore

MODEL_REPLIES = "model_replies"
OPEN_PROMPTS = "stage_open_prompts"
PARALLEL_REQUESTS = 16
WAVE = 10_000
# Most waves of a run: every wave has fixed costs, so many prompts make waves larger, not more.
MOST_WAVES = 32


def stored_replies(store: SnapshotStore) -> DataFrame | None:
    """One ``reply`` for each ``prompt_hash`` that has one; None before the first."""
    replies = store.read_since(MODEL_REPLIES, 0)
    if replies is None:
        return None
    return replies.groupBy("prompt_hash").agg(F.min("reply").alias("reply"))


def answered(store: SnapshotStore, prompts: DataFrame, model_factory: ModelFactory | None, *,
             max_concurrent: int | None = None, wave: int = WAVE) -> DataFrame:
    """``prompts`` with the model's raw ``reply`` in place of ``prompt``.

    Only prompts without a stored reply are sent, each once, at most
    ``max_concurrent`` (default PARALLEL_REQUESTS) at a time and about ``wave``
    between two commits, or 1/MOST_WAVES of them if that is more. ``reply`` is NULL where the model gave none. A task that
    Spark repeats within a wave does ask again.
    """
    told = F.sha2(F.concat_ws("\n", F.lit(SUMMARY_VERSION), F.lit(SYSTEM_MESSAGE), "prompt"), 256)
    hashed = prompts.withColumn("prompt_hash", told)
    distinct = hashed.groupBy("prompt_hash").agg(F.first("prompt").alias("prompt"))
    stored = stored_replies(store)
    if stored is not None:
        distinct = distinct.join(stored, "prompt_hash", "left_anti")
    # Sorted by part, so that a wave reads little more than its own prompts.
    part = F.pmod(F.xxhash64("prompt_hash"), F.lit(MOST_WAVES)).alias("part")
    unanswered = store.write(OPEN_PROMPTS, distinct.select("*", part).sortWithinPartitions("part"))
    waves = min(ceil(unanswered.count() / wave), MOST_WAVES) if model_factory is not None else 0
    for i in range(waves):
        first, end = (MOST_WAVES * n // waves for n in (i, i + 1))
        now = unanswered.where((F.col("part") >= first) & (F.col("part") < end))
        replies = request_replies(now, model_factory, carry=(), keys=("prompt_hash",),
                                  max_concurrent=max_concurrent or PARALLEL_REQUESTS)
        store.commit(MODEL_REPLIES, replies.where(has_text(F.col("reply"))))
    stored = stored_replies(store)
    if stored is None:
        return hashed.drop("prompt", "prompt_hash").withColumn("reply", F.lit(None).cast("string"))
    return hashed.drop("prompt").join(stored, "prompt_hash", "left").drop("prompt_hash")
