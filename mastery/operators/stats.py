"""Per-learner mastery statistics for the three subjects.

Every subject ("lane") turns a log of answer attempts into one row per group of
(learner, lesson, item) with the measures of :mod:`mastery.functions.measures`:

- vocabulary words: attempts of the vocabulary courses, each resolved to the
  canonical ``word_id`` of the word dimension, grouped by
  (user_id, course_id, lesson_id, word_id);
- vocabulary lessons: the same attempts grouped by (user_id, course_id,
  lesson_id), whatever the headword;
- spelling words: grouped by (user_id, lesson_id, word as logged), exposed as
  ``headword``;
- math questions: grouped by (user_id, lesson_id, question_id), exposed as the
  id's decimal text.

NULL keys form their own groups and repeated rows count each time. An optional
``since`` mark (epoch microseconds) keeps only attempts strictly newer than it.
Each statistic is one hash aggregate: partial aggregation on the map side, one
shuffle on the full group key. Because the group key always includes the item,
a single very active learner spreads over many groups and many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.functions.measures import (
    STATE_COLUMNS, combined_state, measures_from_state, row_state)
from mastery.operators.dimension import dimension_join
from mastery.operators.merge import merge_key_names, with_merge_keys
from mastery.sources.marks import after_mark

# Course ids of the vocabulary (synonym) app; other courses belong to other apps.
VOCABULARY_COURSES = (2, 3, 4, 5, 6, 7, 8, 9)

WORD_GROUP_KEYS = ("user_id", "course_id", "lesson_id", "word_id")
WORD_INSIGHT_KEYS = ("user_id", "lesson_id", "word_id")
LESSON_GROUP_KEYS = ("user_id", "course_id", "lesson_id")
LESSON_INSIGHT_KEYS = ("user_id", "lesson_id")
SPELLING_KEYS = ("user_id", "lesson_id", "headword")
MATH_KEYS = ("user_id", "lesson_id", "question_id")

ATTEMPT_VALUES = ("is_correct", "response_ms", "ts")


def vocabulary_attempts(attempts: DataFrame,
                        courses: tuple[int, ...] = VOCABULARY_COURSES) -> DataFrame:
    """Attempts of the vocabulary courses (pushed to the scan as an IN filter)."""
    return attempts.where(F.col("course_id").isin(list(courses)))


def resolve_headwords(attempts: DataFrame, words: DataFrame, *,
                      courses: tuple[int, ...] = VOCABULARY_COURSES,
                      since: int | None = None,
                      small_words: bool | None = None) -> DataFrame:
    """Attach the canonical ``word_id`` to each vocabulary attempt.

    An attempt matches every word whose headword equals its own after both are
    lower-cased (no trimming or other normalisation). Unknown headwords drop
    out; a headword held by two word ids yields one row per id. The word
    dimension is broadcast when its size check passes, so the large attempt
    log is not shuffled for the join; a larger one meets it in a shuffle that
    splits frequent headwords. ``small_words`` passes on the result
    of an earlier size check of ``words``.
    """
    a = (after_mark(vocabulary_attempts(attempts, courses), since)
         .where(F.col("headword").isNotNull())
         .select("user_id", "course_id", "lesson_id", "headword", *ATTEMPT_VALUES,
                 F.lower("headword").alias("_match")))
    w = (words.where(F.col("headword").isNotNull())
         .select("word_id", F.lower("headword").alias("_match")))
    return dimension_join(a, w, "_match", small_words).select("user_id", "course_id", "lesson_id", "headword", "word_id",
        *ATTEMPT_VALUES)


def state_rows(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each attempt row as a one-attempt state row, keyed by ``keys``."""
    return rows.select(*keys, *row_state())


def group_state(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One state row per group of ``keys`` (NULL keys form groups)."""
    return combine(state_rows(rows, keys), keys)


def combine(states: DataFrame, keys: tuple[str, ...], largest: tuple[str, ...] = ()) -> DataFrame:
    """Add up the state rows of each group of ``keys``; of the columns ``largest``, keep
    the largest value."""
    return states.groupBy(*keys).agg(*combined_state(), *[F.max(c).alias(c) for c in largest])


def finish(state: DataFrame, keys: tuple[str, ...], *, with_score: bool = True,
           extra: tuple[Column, ...] = ()) -> DataFrame:
    """Published measures of each state row, keyed by ``keys``."""
    return state.select(*keys, *measures_from_state(with_score), *extra)


def lesson_attempts(attempts: DataFrame, *,
                    courses: tuple[int, ...] = VOCABULARY_COURSES,
                    since: int | None = None) -> DataFrame:
    """Vocabulary attempts that belong to a lesson; the headword plays no part."""
    return after_mark(vocabulary_attempts(attempts, courses), since).where(
        F.col("lesson_id").isNotNull())


def spelling_rows(spelling_attempts: DataFrame, since: int | None = None) -> DataFrame:
    """Spelling attempts with the logged word exposed as ``headword``."""
    return after_mark(spelling_attempts, since).select(
        "user_id", "lesson_id", F.col("word").alias("headword"), *ATTEMPT_VALUES)


def math_rows(math_attempts: DataFrame, since: int | None = None) -> DataFrame:
    """Math attempts; the question id stays numeric until output."""
    return after_mark(math_attempts, since).select(
        "user_id", "lesson_id", "question_id", *ATTEMPT_VALUES)


def question_text(df: DataFrame) -> DataFrame:
    """Math question ids as decimal text, the insight table's key type."""
    return df.withColumn("question_id", F.col("question_id").cast("string"))


def synonym_word_stats(attempts: DataFrame, words: DataFrame, *,
                       since: int | None = None,
                       courses: tuple[int, ...] = VOCABULARY_COURSES,
                       small_words: bool | None = None) -> DataFrame:
    """Word measures per (user_id, course_id, lesson_id, word_id)."""
    rows = resolve_headwords(attempts, words, courses=courses, since=since,
                             small_words=small_words)
    return finish(group_state(rows, WORD_GROUP_KEYS), WORD_GROUP_KEYS)


def synonym_lesson_stats(attempts: DataFrame, *,
                         courses: tuple[int, ...] = VOCABULARY_COURSES) -> DataFrame:
    """Lesson measures per (user_id, course_id, lesson_id), without a score."""
    rows = lesson_attempts(attempts, courses=courses)
    return finish(group_state(rows, LESSON_GROUP_KEYS), LESSON_GROUP_KEYS,
                  with_score=False)


def spelling_word_stats(spelling_attempts: DataFrame, *,
                        since: int | None = None) -> DataFrame:
    """Spelling measures per (user_id, lesson_id, headword), case-sensitive."""
    rows = spelling_rows(spelling_attempts, since)
    return finish(group_state(rows, SPELLING_KEYS), SPELLING_KEYS)


def math_question_stats(math_attempts: DataFrame, *,
                        since: int | None = None) -> DataFrame:
    """Math measures per (user_id, lesson_id, question_id as text)."""
    rows = math_rows(math_attempts, since)
    return question_text(finish(group_state(rows, MATH_KEYS), MATH_KEYS))


HEADWORD_KEYS = ("user_id", "course_id", "lesson_id", "headword_key")


def headword_rows(attempts: DataFrame,
                  courses: tuple[int, ...] = VOCABULARY_COURSES) -> DataFrame:
    """Vocabulary attempts with their headword lower-cased as ``headword_key``."""
    return vocabulary_attempts(attempts, courses).select(
        "user_id", "course_id", "lesson_id", F.lower("headword").alias("headword_key"),
        *ATTEMPT_VALUES)


def headword_states(attempts: DataFrame, *,
                    courses: tuple[int, ...] = VOCABULARY_COURSES) -> DataFrame:
    """Vocabulary attempts reduced once to states per (user, course, lesson,
    lower-cased headword).

    Both vocabulary outputs derive from this one aggregate, so the largest log
    is scanned and shuffled once per run: word groups join these (far fewer)
    rows to the word dimension and add them up per word id
    (:func:`word_groups_from_headwords`), and lesson groups add them up across
    headwords (:func:`lesson_states_from_headwords`). States are sums and
    maxima, so both are exactly what aggregating the raw attempts would give.
    """
    return combine(state_rows(headword_rows(attempts, courses), HEADWORD_KEYS), HEADWORD_KEYS)


def word_groups_from_headwords(states: DataFrame, words: DataFrame, small_words: bool | None = None,
                               largest: tuple[str, ...] = (), for_merge: bool = False) -> DataFrame:
    """Word measures per (user_id, course_id, lesson_id, word_id) from headword states,
    with the largest value of each column named in ``largest``.

    With ``for_merge`` the states are dealt out by the NULL-free columns of their insight
    key, which stay in the result: choosing one group per key and merging it needs no
    further shuffle.
    """
    w = (words.where(F.col("headword").isNotNull())
         .select("word_id", F.lower("headword").alias("headword_key")))
    joined = dimension_join(states, w, "headword_key", small_words)
    keys = WORD_GROUP_KEYS
    if for_merge:
        names = merge_key_names(WORD_INSIGHT_KEYS)
        joined, keys = with_merge_keys(joined, WORD_INSIGHT_KEYS).repartition(*names), (*keys, *names)
    return finish(combine(joined, keys, largest), keys, extra=tuple(F.col(c) for c in largest))


def lesson_states_from_headwords(states: DataFrame, *carry: str) -> DataFrame:
    """Lesson state rows (several per lesson) from headword states, with the columns ``carry``."""
    return states.where(F.col("lesson_id").isNotNull()).select(*LESSON_GROUP_KEYS,
                                                                 *STATE_COLUMNS, *carry)


def one_per_insight_key(stats: DataFrame, insight_keys: tuple[str, ...],
                        for_merge: bool = False) -> DataFrame:
    """Keep one group per insight key when a key is reached from two courses.

    The vocabulary insight tables are keyed without ``course_id``, yet a lesson
    can be shared by two courses. The group with the newest
    ``last_attempt_at`` wins (NULL counts as oldest), then the lowest
    ``course_id``. NULL keys compare equal, as window partitions treat them.
    Spark limits the window to its first row per key before and after the
    shuffle, so only winners cross the network. The window is partitioned by
    the NULL-free key columns a merge joins on; with ``for_merge`` they stay
    in the result, so the merge that follows does not shuffle the winners
    again.
    """
    keyed = with_merge_keys(stats, insight_keys)
    w = Window.partitionBy(*merge_key_names(insight_keys)).orderBy(
        F.col("last_attempt_at").desc_nulls_last(), F.col("course_id").asc_nulls_last())
    out = (keyed.withColumn("_rank", F.row_number().over(w))
           .where(F.col("_rank") == 1).drop("_rank"))
    return out if for_merge else out.drop(*merge_key_names(insight_keys))


def synonym_key_collisions(word_stats: DataFrame) -> DataFrame:
    """Insight keys (user_id, lesson_id, word_id) reached from two or more courses."""
    g = word_stats.groupBy(*WORD_INSIGHT_KEYS).agg(
        F.count_distinct("course_id").alias("_n_courses"),
        F.max(F.col("course_id").isNull().cast("int")).alias("_null_course"),
        F.array_sort(F.collect_set("course_id")).alias("_courses"),
        F.sum("attempts_total").alias("attempts"))
    courses = F.when(F.col("_null_course") == 1,
                     F.concat(F.array(F.lit(None).cast("long")), F.col("_courses"))
                     ).otherwise(F.col("_courses"))
    return (g.where(F.col("_n_courses") + F.col("_null_course") >= 2)
            .select(*WORD_INSIGHT_KEYS, courses.alias("courses"),
                    F.col("attempts").cast("long").alias("attempts")))
