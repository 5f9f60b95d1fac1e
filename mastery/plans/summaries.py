"""The lesson-summary job: prompt each lesson, store the replies, apply them.

Runs after the lesson table is merged. Every lesson rollup's prompt that has no
stored reply is sent once to the caller's text model; the raw replies are committed as a snapshot
before anything reads them, so a retried task can never make the applied text
differ from the stored replies. Applying sets ``summary_text``, the
summarised model version and the evaluation time on existing lesson rows
only; lessons the table lacks are never inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery.functions.text import stripped
from mastery.operators.stats import (
    LESSON_GROUP_KEYS, LESSON_INSIGHT_KEYS, lesson_states_from_headwords, word_groups_from_headwords)
from mastery.operators.summaries import (
    ModelFactory, apply_summaries, lesson_prompts, summaries_from_replies)
from mastery.operators.weak_words import rollups_from_states, weakest_words
from mastery.plans.lanes import LESSON_TABLE, RunStamp, small_words, vocabulary_headwords
from mastery.plans.replies import answered
from mastery.sources.store import SnapshotStore

REPLIES_TABLE = "lesson_summary_replies"


def apply_replies(store: SnapshotStore, stamp: RunStamp, replies: DataFrame) -> DataFrame:
    """Commit ``replies``, then set the non-empty ones on the lesson table.

    ``replies`` holds ``user_id``, ``lesson_id`` and the raw ``reply``. With
    ``course_id`` and ``last_attempt_at`` present, a lesson shared by two
    courses takes the reply of the group the lesson table shows; without them
    the replies must already be one per (user_id, lesson_id).
    """
    stored = store.write(REPLIES_TABLE, replies)
    if {"course_id", "last_attempt_at"} <= set(stored.columns):
        summaries = summaries_from_replies(stored)
    else:
        summaries = (stored.select(*LESSON_INSIGHT_KEYS,
                                   stripped(F.col("reply")).alias("summary_text"))
                     .where(F.col("summary_text").isNotNull()))
    lessons = store.read(LESSON_TABLE)
    return store.write(LESSON_TABLE, apply_summaries(lessons, summaries, stamp.as_of_col()))


def summarise_lessons(store: SnapshotStore, stamp: RunStamp,
                      model_factory: ModelFactory | None, *,
                      max_concurrent: int | None = None) -> DataFrame:
    """Ask the model for a summary of every lesson and apply the replies.

    With no model the lesson table is left as it was.
    """
    headwords = vocabulary_headwords(store)
    words, small = store.read("words"), small_words(store)
    word_stats = word_groups_from_headwords(headwords, words, small)
    rollups = rollups_from_states(lesson_states_from_headwords(headwords),
                                  weakest_words(word_stats, words, small_words=small))
    prompts = lesson_prompts(rollups, carry=("last_attempt_at",))
    asked = prompts.select(*LESSON_GROUP_KEYS, "last_attempt_at", "prompt")
    replies = answered(store, asked, model_factory, max_concurrent=max_concurrent)
    return apply_replies(store, stamp, replies)
