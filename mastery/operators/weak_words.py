"""A learner's weakest words per vocabulary lesson, and the lesson rollups.

A word is *weak* in a lesson when its word group (user, course, lesson, word)
has at least one incorrect attempt. Weak words are ranked by accuracy
ascending, then incorrect count descending, then ``word_id`` ascending; the
first ``k`` (five by default) form the lesson's list, as ids and as the word
dimension's headwords in the same order.

The lesson rollup puts the lesson measures and both lists in one row per
(user_id, course_id, lesson_id). Lesson measures count every vocabulary
attempt of the lesson (any headword), while the lists come from the
word-resolved groups, so the two need different inputs. Rather than joining
two aggregates on keys that may be NULL (which would need a NULL-safe join and
two more shuffles), the lesson attempts and the ranked weak words are unioned
and grouped once: attempt rows feed the measures, weak-word rows feed the
list, and Spark aggregates partially before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mastery.functions.measures import STATE_COLUMNS, combined_state
from mastery.operators.dimension import dimension_join
from mastery.operators.stats import LESSON_GROUP_KEYS, combine, finish, lesson_attempts, state_rows

# Length of a lesson's weak-word list.
WEAK_WORDS_PER_LESSON = 5

_WEAK = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("word_id", T.LongType()),
    T.StructField("headword", T.StringType()),
])


def weakest_words(word_stats: DataFrame, words: DataFrame,
                  k: int = WEAK_WORDS_PER_LESSON, small_words: bool | None = None) -> DataFrame:
    """The ``k`` weakest words of each lesson, one row per (lesson group, rank).

    ``word_stats`` holds word measures per (user_id, course_id, lesson_id,
    word_id). The rank filter lets Spark keep only ``k`` rows per lesson on
    each side of the shuffle, and a lesson holds at most one group per word of
    the (bounded) word dimension.
    """
    w = Window.partitionBy(*LESSON_GROUP_KEYS).orderBy(
        F.col("accuracy_rate").asc(), F.col("attempts_incorrect").desc(),
        F.col("word_id").asc())
    ranked = (word_stats
              .where((F.col("attempts_incorrect") > 0) & F.col("lesson_id").isNotNull())
              .select(*LESSON_GROUP_KEYS, "word_id", "accuracy_rate", "attempts_incorrect")
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    names = words.select("word_id", F.col("headword").alias("word_headword"))
    return (dimension_join(ranked, names, "word_id", small_words, "left")
            .select(*LESSON_GROUP_KEYS, "rank", "word_id", "word_headword"))


def _weak_rows(weak: DataFrame, largest: tuple[str, ...]) -> DataFrame:
    return weak.select(
        *LESSON_GROUP_KEYS,
        *[F.lit(None).alias(c) for c in (*STATE_COLUMNS, *largest)],
        F.struct(F.col("rank").cast("int").alias("rank"), F.col("word_id"),
                 F.col("word_headword").alias("headword")).alias("_weak"))


def rollups_from_states(lesson_states: DataFrame, weak: DataFrame, largest: tuple[str, ...] = ()) -> DataFrame:
    """Lesson rollups from lesson state rows and ranked weak words.

    ``lesson_states`` may hold one-attempt states or stored totals; several
    rows of one lesson are added up. They are added up before the lists join
    them: an aggregate that also collects lists can't keep the attempts in a
    plain hash table. Of the states' columns ``largest``, a rollup has the largest value.
    """
    states = combine(lesson_states, LESSON_GROUP_KEYS, largest).withColumn("_weak", F.lit(None).cast(_WEAK))
    grouped = (states.unionByName(_weak_rows(weak, largest))
               .groupBy(*LESSON_GROUP_KEYS)
               .agg(*combined_state(),
                    F.array_sort(F.collect_list("_weak")).alias("_weak_list"),
                    *[F.max(c).alias(c) for c in largest])
               .where(F.col("n_total") > 0))
    ids = F.transform("_weak_list", lambda x: x["word_id"]).alias("top_weak_word_ids")
    heads = F.transform("_weak_list", lambda x: x["headword"]).alias("top_weak_headwords")
    return finish(grouped, LESSON_GROUP_KEYS, with_score=False,
                  extra=(ids, heads, *[F.col(c) for c in largest]))


def lesson_rollups(attempts: DataFrame, words: DataFrame, word_stats: DataFrame,
                   k: int = WEAK_WORDS_PER_LESSON, small_words: bool | None = None) -> DataFrame:
    """Lesson measures with the weak-word lists, over all history.

    ``word_stats`` are the vocabulary word measures the lists rank.
    """
    lessons = state_rows(lesson_attempts(attempts), LESSON_GROUP_KEYS)
    return rollups_from_states(lessons, weakest_words(word_stats, words, k, small_words))


def top_weak_words(rollups: DataFrame) -> DataFrame:
    """Only the lists of each lesson rollup."""
    return rollups.select(*LESSON_GROUP_KEYS, "top_weak_word_ids", "top_weak_headwords")
