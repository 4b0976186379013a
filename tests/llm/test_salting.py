"""Tests for skewed joins where one key holds a third of the rows, without relying on AQE."""

import pytest

from tidegate.llm import salting
from tidegate.llm.exact_dedup import mark_exact_duplicates
from tidegate.llm.salting import salted_lookup


@pytest.fixture
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def max_partition_size(df):
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_is_spread_across_partitions_and_joined_correctly(
    spark, plain_shuffles, hot
):
    df = spark.range(90_000).selectExpr(
        "id AS key", f"IF(id % 3 = 0, {hot}, id) AS kind"
    )
    grouped = (
        df.selectExpr("int(kind) AS kind")
        .where("kind IS DISTINCT FROM 1")
        .groupBy("kind")
    )
    joined_df = salted_lookup(df, grouped.count(), ["kind"])
    actual = joined_df.groupBy(joined_df["count"].alias("size")).count().collect()
    assert dict(actual) == {30_000: 30_000, 1: 59_999, None: 1}
    assert max_partition_size(joined_df) < 9_000


def test_keys_beyond_hot_key_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 2)
    df = spark.range(10_000).selectExpr("id AS key", "id % 4 AS kind")
    lookup_df = spark.range(4).selectExpr("id", "-id AS negated")
    joined_df = salted_lookup(df, lookup_df, {"id": "kind"})
    assert joined_df.orderBy("key").collect() == [
        (i, i % 4, -(i % 4)) for i in range(10_000)
    ]


def test_large_duplicate_group_is_spread_across_partitions(spark, plain_shuffles):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    duplicates_df = mark_exact_duplicates(docs).where(
        "keep_id = 0 AND group_size = 30000"
    )
    assert duplicates_df.count() == 30_000
    assert max_partition_size(duplicates_df) < 7_000
