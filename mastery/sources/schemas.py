"""Declared schemas of every table the jobs read or write.

Attempt logs are only ever read; the four insight tables are keyed, latest-value
tables that the jobs merge into; ``job_checkpoints`` holds one progress mark per
job. Reading under a declared schema (instead of inferring one) keeps a job's
plan stable when a file is missing a column or a writer changes a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATTEMPTS = _struct(
    ("user_id", _L), ("course_id", _L), ("lesson_id", _L), ("headword", _S),
    ("is_correct", _B), ("response_ms", _L), ("ts", _TS),
)

WORDS = _struct(("word_id", _L), ("headword", _S))

SPELLING_ATTEMPTS = _struct(
    ("user_id", _L), ("lesson_id", _L), ("word", _S),
    ("is_correct", _B), ("response_ms", _L), ("ts", _TS),
)

MATH_ATTEMPTS = _struct(
    ("user_id", _L), ("lesson_id", _L), ("question_id", _L),
    ("is_correct", _B), ("response_ms", _L), ("ts", _TS),
)

# The seven mastery measures every lane computes.
MEASURES = (
    ("attempts_total", _L), ("attempts_incorrect", _L), ("accuracy_rate", _D),
    ("avg_response_ms", _D), ("last_attempt_at", _TS), ("last_incorrect_at", _TS),
    ("weakness_score", _D),
)
STAMP = (("evaluated_at", _TS), ("model_version", _S))

SYNONYM_WORD_INSIGHTS = _struct(
    ("user_id", _L), ("course_id", _L), ("lesson_id", _L), ("word_id", _L),
    *MEASURES, *STAMP, ("job_run_id", _S),
)

SYNONYM_LESSON_INSIGHTS = _struct(
    ("user_id", _L), ("course_id", _L), ("lesson_id", _L),
    ("accuracy_rate", _D), ("avg_response_ms", _D), ("last_attempt_at", _TS),
    ("top_weak_word_ids", T.ArrayType(_L)), ("summary_text", _S),
    *STAMP, ("job_run_id", _S),
)

SPELLING_WORD_INSIGHTS = _struct(
    ("user_id", _L), ("lesson_id", _L), ("headword", _S), *MEASURES, *STAMP,
)

MATH_QUESTION_INSIGHTS = _struct(
    ("user_id", _L), ("lesson_id", _L), ("question_id", _S), *MEASURES, *STAMP,
)

JOB_CHECKPOINTS = _struct(("job_name", _S), ("last_processed_at", _TS))

TABLES: dict[str, T.StructType] = {
    "attempts": ATTEMPTS,
    "words": WORDS,
    "spelling_attempts": SPELLING_ATTEMPTS,
    "math_attempts": MATH_ATTEMPTS,
    "synonym_ai_word_insights": SYNONYM_WORD_INSIGHTS,
    "synonym_ai_lesson_insights": SYNONYM_LESSON_INSIGHTS,
    "spelling_ai_word_insights": SPELLING_WORD_INSIGHTS,
    "math_ai_question_insights": MATH_QUESTION_INSIGHTS,
    "job_checkpoints": JOB_CHECKPOINTS,
}
