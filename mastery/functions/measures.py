"""The mastery measures every lane computes, as built-in column expressions.

Each group of attempts is first reduced to a small *state*: exact counts, the
exact sum of response times and two maxima. The published measures are derived
from that state. Because every state column is a sum or a max, states combine
associatively: partial aggregation before the shuffle, cumulative refreshes and
streaming batches all add states together and reach exactly the values a full
recompute gives (no floating point sum depends on row order).

Measure definitions:

- ``attempts_total``: rows in the group (repeated rows count each time);
- ``attempts_incorrect``: rows whose ``is_correct`` is FALSE (NULL is not);
- ``accuracy_rate``: rows whose ``is_correct`` is TRUE over all rows, so a
  NULL answer lowers accuracy without counting as incorrect;
- ``avg_response_ms``: mean of non-NULL response times, NULL if there is none;
- ``last_attempt_at`` / ``last_incorrect_at``: newest attempt / newest FALSE one;
- ``weakness_score``: ``0.7 * accuracy_rate + 0.3 * (1 - accuracy_rate)``.
  Despite its name the score rises with accuracy, from 0.3 to 0.7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the score: accuracy weight and its complement's weight.
SCORE_WEIGHTS = (0.7, 0.3)

STATE_COLUMNS = (
    "n_total", "n_incorrect", "n_correct", "n_timed", "sum_response_ms",
    "last_attempt_at", "last_incorrect_at",
)

MEASURE_COLUMNS = (
    "attempts_total", "attempts_incorrect", "accuracy_rate", "avg_response_ms",
    "last_attempt_at", "last_incorrect_at", "weakness_score",
)


def row_state(ok: str = "is_correct", ms: str = "response_ms", ts: str = "ts") -> list[Column]:
    """Project one attempt row onto the state columns (a state of one attempt).

    Grouping these rows with :func:`combined_state` gives a group's state;
    other state rows (stored totals, rows of another kind) can be unioned in
    before the same aggregate.
    """
    ok_c, ms_c, ts_c = F.col(ok), F.col(ms), F.col(ts)
    return [
        F.lit(1).alias("n_total"),
        F.when(~ok_c, 1).otherwise(0).alias("n_incorrect"),
        F.when(ok_c, 1).otherwise(0).alias("n_correct"),
        F.when(ms_c.isNotNull(), 1).otherwise(0).alias("n_timed"),
        ms_c.alias("sum_response_ms"),
        ts_c.alias("last_attempt_at"),
        F.when(~ok_c, ts_c).alias("last_incorrect_at"),
    ]


def combined_state() -> list[Column]:
    """Aggregate expressions adding the state rows of one group together.

    Every column is a sum or a max, so Spark aggregates partially before the
    shuffle and only one state row per group and partition crosses it.
    """
    return [
        F.sum("n_total").cast("long").alias("n_total"),
        F.sum("n_incorrect").cast("long").alias("n_incorrect"),
        F.sum("n_correct").cast("long").alias("n_correct"),
        F.sum("n_timed").cast("long").alias("n_timed"),
        F.sum("sum_response_ms").cast("long").alias("sum_response_ms"),
        F.max("last_attempt_at").alias("last_attempt_at"),
        F.max("last_incorrect_at").alias("last_incorrect_at"),
    ]


def accuracy_from_state() -> Column:
    return F.when(F.col("n_total") > 0,
                  F.col("n_correct").cast("double") / F.col("n_total").cast("double"))


def weakness_score(accuracy: Column) -> Column:
    w_acc, w_rest = SCORE_WEIGHTS
    return F.lit(w_acc) * accuracy + F.lit(w_rest) * (F.lit(1.0) - accuracy)


def measures_from_state(with_score: bool = True) -> list[Column]:
    """The published measures, derived from the state columns."""
    acc = accuracy_from_state()
    cols = [
        F.col("n_total").cast("long").alias("attempts_total"),
        F.col("n_incorrect").cast("long").alias("attempts_incorrect"),
        acc.alias("accuracy_rate"),
        F.when(F.col("n_timed") > 0,
               F.col("sum_response_ms").cast("double") / F.col("n_timed").cast("double"))
        .alias("avg_response_ms"),
        F.col("last_attempt_at"),
        F.col("last_incorrect_at"),
    ]
    if with_score:
        cols.append(weakness_score(acc).alias("weakness_score"))
    return cols
