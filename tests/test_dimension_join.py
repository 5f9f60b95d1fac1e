"""Joins with dimensions that are too large to broadcast, on frequent keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mastery.operators.dimension import dimension_join
from mastery.operators.stats import resolve_headwords, word_groups_from_headwords, headword_states
from tests.compare import spark_rows


@pytest.fixture
def shuffled(spark):
    """No broadcasts, and every shuffle partition kept as it is."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_no_task_gets_a_frequent_key_whole(spark, shuffled):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, "often").otherwise(F.concat(F.lit("w"), F.col("id") % 3000)).alias("key"), "id")
    words = spark.range(3000).select(F.concat(F.lit("w"), "id").alias("key"), F.col("id").alias("word")).union(
        spark.createDataFrame([("often", -1), ("often", -2)], "key string, word long"))
    joined = dimension_join(rows, words, "key", fits=False)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 * 2 + 10_000  # the frequent key has two words
    assert max(sizes) < sum(sizes) / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_join(spark, how):
    rows = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5), ("unknown", 6)], "key string, n long")
    words = spark.createDataFrame([("a", 10), ("a", 11), ("b", 12), (None, 13), ("c", 14)], "key string, word long")
    split = dimension_join(rows, words, "key", fits=False, how=how)
    assert split.columns == ["key", "n", "word"]
    assert sorted(spark_rows(split), key=str) == sorted(spark_rows(rows.join(words, "key", how)), key=str)
    assert dimension_join(rows.limit(0), words, "key", fits=False, how=how).count() == 0


def test_word_statistics_do_not_depend_on_the_join(spark, odd):
    attempts, words = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("attempts", "words"))
    for small, large in (
            [resolve_headwords(attempts, words, small_words=fits) for fits in (True, False)],
            [word_groups_from_headwords(headword_states(attempts), words, fits) for fits in (True, False)]):
        assert small.columns == large.columns and small.count() > 0
        assert small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
