"""Short parent-facing lesson summaries from a caller-supplied text model.

Prompts are rendered with built-in string functions. The model is the one
piece of per-row Python: requests run inside ``mapInPandas``, one model client
per task, and the number of partitions caps how many requests run at once.
Summaries are best effort: a missing model, a failed request or an empty reply
gives no summary and the lesson row is left as it was. Model replies are not
deterministic and a retried task asks again, so a job writes the replies once
(:class:`mastery.sources.store.SnapshotStore`) before applying them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastery.functions.text import has_text, joined_ids, stripped, truncated, whole_percent
from mastery.operators.merge import source_col, update_matched
from mastery.operators.stats import (
    LESSON_GROUP_KEYS, LESSON_INSIGHT_KEYS, one_per_insight_key)

# Model version stamped on lesson rows that received a summary.
SUMMARY_VERSION = "phase1-v1+llm"
# Request settings: low randomness and a short reply.
TEMPERATURE = 0.2
MAX_TOKENS = 120

SYSTEM_MESSAGE = (
    "You describe a child's results in a vocabulary lesson to a parent. "
    "Stay neutral and factual.")

# Prompt sent for each lesson; the four slots are the attempt count, the
# accuracy in whole percent, the mean answer time and the words to practise.
PROMPT_TEMPLATE = (
    "Summarise this vocabulary lesson for a parent in one or two calm, factual "
    "sentences. Do not give advice and do not predict future results.\n"
    "Attempts: %d\n"
    "Accuracy: %d%%\n"
    "Average answer time: %s\n"
    "Words needing practice: %s")


class TextModel(Protocol):
    """A text model: one system and one user message in, reply text out."""

    def __call__(self, system: str, user: str, *, temperature: float,
                 max_tokens: int) -> str | None: ...


ModelFactory = Callable[[], TextModel]


def lesson_prompts(rollups: DataFrame, template: str = PROMPT_TEMPLATE,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One prompt per lesson rollup (user_id, course_id, lesson_id).

    Accuracy is shown as a whole percent with halves rounded to even, the mean
    answer time truncated to whole milliseconds (``unknown`` when no attempt
    was timed), and the weak words as their ids. Columns in ``carry`` pass
    through.
    """
    avg_ms = truncated(F.col("avg_response_ms"))
    avg_text = F.coalesce(F.concat(avg_ms.cast("string"), F.lit(" ms")), F.lit("unknown"))
    focus = joined_ids(F.col("top_weak_word_ids"))
    pct = whole_percent(F.col("accuracy_rate"))
    return rollups.select(
        *LESSON_GROUP_KEYS,
        F.col("attempts_total"),
        pct.alias("accuracy_pct"),
        avg_ms.alias("avg_ms"),
        focus.alias("focus_words"),
        F.format_string(template, F.col("attempts_total"), pct, avg_text, focus).alias("prompt"),
        *carry,
    )


def _ask(model: TextModel | None, prompt: str) -> str | None:
    if model is None:
        return None
    try:
        return model(SYSTEM_MESSAGE, prompt, temperature=TEMPERATURE, max_tokens=MAX_TOKENS)
    except Exception:
        # Best effort: a failed request means no summary for this lesson.
        return None


def request_replies(prompts: DataFrame, model_factory: ModelFactory | None, *,
                    max_concurrent: int | None = None,
                    carry: tuple[str, ...] = ("last_attempt_at",),
                    keys: tuple[str, ...] = LESSON_GROUP_KEYS) -> DataFrame:
    """Send each prompt once; one row per prompt with the raw ``reply``.

    ``model_factory`` is called once per task on the executors, so it must be
    importable there. ``max_concurrent`` repartitions the prompts to cap the
    number of requests in flight. Columns in ``keys`` and ``carry`` pass through.
    """
    keep = [*keys, *carry, "prompt"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}"
                        for f in prompts.select(*keep).schema.fields if f.name != "prompt"]
                       + ["reply string"])
    source = prompts.select(*keep)
    if max_concurrent:
        source = source.repartition(max_concurrent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            model = model_factory() if model_factory is not None else None
        except Exception as error:  # no model, no summaries: the lessons stay as they are
            print(f"no text model: {error!r}", file=sys.stderr)
            model = None
        for pdf in batches:
            replies = [_ask(model, p) for p in pdf["prompt"]]
            yield pdf.drop(columns=["prompt"]).assign(reply=pd.Series(replies, dtype=object))

    return source.mapInPandas(run, schema)


def summaries_from_replies(replies: DataFrame) -> DataFrame:
    """Stripped, non-empty replies, one per lesson insight key (user, lesson).

    Two courses can share a lesson; the reply of the group the lesson table
    shows wins (newest ``last_attempt_at``, then lowest ``course_id``).
    """
    s = (replies.select(*LESSON_GROUP_KEYS, "last_attempt_at",
                        stripped(F.col("reply")).alias("summary_text"))
         .where(F.col("summary_text").isNotNull()))
    return one_per_insight_key(s, LESSON_INSIGHT_KEYS).select(
        *LESSON_INSIGHT_KEYS, "summary_text")


def up_to_date() -> Column:
    """Whether a stored lesson row's summary tells what a merge would write there."""
    shown = ("accuracy_rate", "avg_response_ms", "last_attempt_at", "top_weak_word_ids")
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(source_col(c))) for c in shown],
                  has_text(F.col("summary_text")) & (F.col("model_version") == SUMMARY_VERSION))


def apply_summaries(lessons: DataFrame, summaries: DataFrame, as_of: Column,
                    version: str = SUMMARY_VERSION) -> DataFrame:
    """Set summary, version and evaluation time on matching lesson rows only.

    ``summaries`` holds (user_id, lesson_id, summary_text), one row per key.
    Lessons the table lacks are not inserted; repeated keys are all updated.
    """
    return update_matched(lessons, summaries, LESSON_INSIGHT_KEYS, {
        "summary_text": F.col(source_col("summary_text")),
        "model_version": F.lit(version),
        "evaluated_at": as_of,
    })
