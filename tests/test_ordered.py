"""Tests for running and trailing aggregates, checked by brute force on small random datasets."""

import random
import statistics

import pytest

from tests.support.rows import assert_rows_equal, index_by, create_df, get_executed_plan
from tidegate.operators.aggregates import Max, Min, Moments, Sum
from tidegate.operators.ordered import MIN_SLICE_ROWS_SETTING, OrderedRows, Sample
from tidegate.operators.temporal import as_of, trailing, add_trailing_distinct_counts

WIDTH = 10
PROBE_DDL = "id bigint, key string, ts bigint"
EVENT_DDL = f"{PROBE_DDL}, x double"


def random_rows(seed, count):
    """Return (rows, rows with duplicates), with a hot key, nulls, and tied and negative times."""
    choice = random.Random(seed).choice
    keys = ["hot"] * 5 + ["", "cold", None]
    timestamps = [*range(-25, 25), None]
    rows = [
        dict(
            id=n,
            key=choice(keys),
            ts=choice(timestamps),
            x=choice([None, -2.5, 0.1, 3.0, 7.25]),
        )
        for n in range(count)
    ]
    return rows, rows + rows[::7]


PROBES, DELIVERED_PROBES = random_rows(1, 150)
EVENTS, DELIVERED_EVENTS = random_rows(2, 300)


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, configure):
    if request.param == "sliced keys":
        configure({MIN_SLICE_ROWS_SETTING: "3", "spark.sql.shuffle.partitions": "100"})


@pytest.fixture(params=["own sample", "shared sample"])
def sample(request, spark, slicing):
    if request.param == "shared sample":
        return Sample.of(create_df(spark, PROBE_DDL, PROBES + EVENTS))
    return None


def events_in_window(probe, start_offset, end_offset):
    if probe["key"] is None or probe["ts"] is None:
        return []
    key_events = [
        event
        for event in EVENTS
        if event["key"] == probe["key"] and event["ts"] is not None
    ]
    return [
        event
        for event in key_events
        if start_offset <= event["ts"] - probe["ts"] <= end_offset
    ]


def values(events):
    return [event["x"] for event in events if event["x"] is not None]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_aggregates_over_cumulative_preceding_and_following_frames(
    spark, slicing, keys
):
    scanned = OrderedRows.of(
        create_df(spark, EVENT_DDL, EVENTS), keys, ["ts", "id"]
    ).scan(
        through={"total": Sum("x")}, before={"low": Min("x")}, after={"next": Min("ts")}
    )
    sorted_events = sorted(
        EVENTS, key=lambda row: (row["ts"] is not None, row["ts"], row["id"])
    )
    expected = []
    for row in sorted_events:
        group = [
            other for other in sorted_events if not keys or other["key"] == row["key"]
        ]
        index = group.index(row)
        following_ts = [
            other["ts"] for other in group[index + 1 :] if other["ts"] is not None
        ]
        total = sum(values(group[: index + 1]))
        low = min(values(group[:index]), default=None)
        expected.append(
            dict(row, total=total, low=low, next=min(following_ts, default=None))
        )
    assert_rows_equal(scanned.rows, expected)


def test_as_of_includes_events_with_equal_timestamp(spark, sample):
    result = as_of(
        create_df(spark, PROBE_DDL, DELIVERED_PROBES),
        create_df(spark, EVENT_DDL, DELIVERED_EVENTS),
        "key",
        {"total": Sum("x")},
        sample=sample,
    )
    expected = [
        dict(id=p["id"], total=sum(values(events_in_window(p, -1000, 0))))
        for p in PROBES
    ]
    assert_rows_equal(result.select("id", "total"), expected)


def test_trailing_window_includes_start_and_excludes_end(spark, sample):
    result = trailing(
        create_df(spark, PROBE_DDL, DELIVERED_PROBES),
        create_df(spark, EVENT_DDL, DELIVERED_EVENTS),
        "key",
        WIDTH,
        {"n": Sum("1"), "top": Max("x"), "moments": Moments("x")},
        sample,
    )
    expected = [
        dict(
            id=probe["id"],
            n=len(events := events_in_window(probe, -WIDTH, -1)),
            top=max(values(events), default=None),
            variance=statistics.pvariance(values(events)) if values(events) else None,
        )
        for probe in PROBES
    ]
    variance_expr = "try_divide(moments.m2, moments.n) AS variance"
    assert_rows_equal(result.selectExpr("id", "n", "top", variance_expr), expected)


def test_trailing_distinct_counts(spark, slicing):
    members = create_df(spark, EVENT_DDL, DELIVERED_EVENTS).selectExpr(
        "nullif(id % 20, 0) AS id", "key", "ts", "x"
    )
    count_conditions = {"everyone": "true", "positive": "x > 0"}
    result = add_trailing_distinct_counts(
        create_df(spark, PROBE_DDL, DELIVERED_PROBES),
        members,
        "key",
        WIDTH,
        count_conditions,
    )

    def count_distinct(events):
        return len({event["id"] % 20 for event in events} - {0})

    expected = [
        dict(
            id=probe["id"],
            everyone=count_distinct(events_in_window(probe, -WIDTH, -1)),
            positive=count_distinct(
                e for e in events_in_window(probe, -WIDTH, -1) if (e["x"] or 0) > 0
            ),
        )
        for probe in PROBES
    ]
    assert_rows_equal(result.select("id", *count_conditions), expected)


def test_large_value_outside_window_causes_no_precision_loss(spark):
    amounts = [(1, 1e30), (8, 1e9 + 0.25), (12, 1e9 + 0.75)]
    events = create_df(spark, EVENT_DDL, [(ts, "k", ts, x) for ts, x in amounts])
    probes = create_df(spark, PROBE_DDL, [(0, "k", 13)])
    result = index_by(
        "id", trailing(probes, events, "key", WIDTH, {"past": Moments("x")})
    )
    assert (result[0]["past"]["total"], result[0]["past"]["m2"]) == (2e9 + 1, 0.125)


def test_hot_key_is_split_across_partitions_even_with_equal_timestamps(
    spark, configure
):
    configure(
        {
            MIN_SLICE_ROWS_SETTING: "100",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", "0 AS ts"
    )
    scanned = (
        OrderedRows.of(df, ["key"], ["ts", "id"]).scan(through={"n": Sum("1")}).rows
    )
    tasks = scanned.selectExpr("n", "spark_partition_id() AS task").toPandas()
    assert tasks.n.max() == 10_000
    assert tasks.task.value_counts().max() < 3_000


def test_trailing_window_splits_hot_key_using_shared_sample(spark, configure):
    configure(
        {
            MIN_SLICE_ROWS_SETTING: "100",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", "id % 2 AS ts"
    )
    result = trailing(df, df, "key", WIDTH, {"n": Sum("1")}, Sample.of(df))
    tasks = result.selectExpr("n", "spark_partition_id() AS task").toPandas()
    assert tasks.n.max() == 5_000
    assert tasks.task.value_counts().max() < 3_000


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, configure):
    configure({MIN_SLICE_ROWS_SETTING: "100"})
    df = spark.range(3_000).selectExpr("IF(id % 3 = 0, -1, id) AS id", "0 AS key")
    scanned = (
        OrderedRows.of(df, ["key"], ["id"])
        .distinct()
        .scan(through={"n": Sum("1")})
        .rows
    )
    assert "REPARTITION" not in get_executed_plan(scanned)
    assert sorted(row.n for row in scanned.collect()) == list(range(1, 2_002))
