"""Larger inputs increase the task count rather than the task size, without changing results."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from tests.support.datasets import DataSet
from tests.support.rows import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
)
from tidegate.clock import DAY_MS
from tidegate.features.history import (
    baseline_at,
    get_first_uses,
    historical_features,
    session_at,
    velocity_at,
)
from tidegate.operators.aggregates import Sum
from tidegate.operators.ordered import MIN_SLICE_ROWS_SETTING, OrderedRows, Sample
from tidegate.operators.sizing import TASK_ROWS_SETTING
from tidegate.operators.temporal import trailing, add_trailing_distinct_counts
from tidegate.plans import decisions, features
from tidegate.schemas import LOGINS, WITHDRAWALS
from tidegate.sinks.folders import materialize
from tidegate.sources.tables import Tables

ROWS_PER_TASK = 400
N_ROWS = 3_000
N_USERS = 300


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            TASK_ROWS_SETTING: str(ROWS_PER_TASK),
            MIN_SLICE_ROWS_SETTING: "50",
            "spark.sql.shuffle.partitions": "2",
        }
    )


@pytest.fixture
def activity(inputs):
    """Synthetic activity data with duplicates, skewed so that one user has a third of the rows."""
    randrange = random.Random(3).randrange

    def make_row(row_id):
        ts = randrange(5 * DAY_MS)
        address = f"wallet-{randrange(200)}"
        return {
            "id": row_id,
            "user_code": randrange(N_USERS) if row_id % 3 else 0,
            "ts": ts,
            "create_at": ts,
            "address": address,
            "source_address": address,
            "ip": f"ip-{randrange(100)}",
            "device_id": f"device-{randrange(100)}",
            "lat": randrange(60),
            "lon": randrange(60),
            "symbol": "BTC",
            "withdraw_currency": "BTC",
            "withdraw_amount": str(randrange(12_000)),
            "exchange_rate": str(randrange(90, 110)),
            "price": randrange(90, 110),
            "notional": randrange(1_000),
        }

    tables = {
        "accounts": [dict(user_code=user, create_at=0) for user in range(N_USERS)]
    }
    for name in ("withdrawals", "logins", "deposits", "trades"):
        rows = [make_row(row_id) for row_id in range(N_ROWS)]
        tables[name] = rows + rows[::50]
    return DataSet(Path(inputs(**tables)))


def collect_and_assert_no_skew(df):
    """Collect the rows, asserting that every partition is under twice the target size."""
    rows = collect_rows(df.selectExpr("*", "spark_partition_id() AS task"))
    assert max(Counter(row.pop("task") for row in rows).values()) < 2 * ROWS_PER_TASK
    return rows


def test_chained_scans_share_one_shuffle_without_skew(spark):
    ordered = OrderedRows.of(
        spark.range(N_ROWS).selectExpr("id", "id DIV 3 AS k"), ["k"], ["id"]
    )
    result_df = (
        ordered.scan(through={"n": Sum("1")}).scan(through={"sum": Sum("n")}).rows
    )
    assert get_executed_plan(result_df).count("Exchange") == 1
    assert [row["sum"] for row in collect_and_assert_no_skew(result_df)].count(
        6
    ) == N_ROWS // 3


def test_distinct_removes_heavy_duplicates_without_skew(spark):
    df = create_df(
        spark, "id bigint, key int", [(n if n % 3 else -1, 0) for n in range(N_ROWS)]
    )
    result_df = (
        OrderedRows.of(df, ["key"], ["id"])
        .distinct()
        .scan(through={"n": Sum("1")})
        .rows
    )
    ids = [-1, *(row_id for row_id in range(N_ROWS) if row_id % 3)]
    expected = [dict(id=row_id, key=0, n=n) for n, row_id in enumerate(ids, start=1)]
    assert_rows_equal(collect_and_assert_no_skew(result_df), expected)


def test_asof_device_profile_avoids_skew(spark, activity):
    result_df = features.asof_device_profile(spark, activity.path)
    assert_rows_equal(
        collect_and_assert_no_skew(result_df), activity.stated("asof_device_profile")
    )


def test_get_first_uses_avoids_skew(spark):
    unique_key_rows = [(n, f"device-{n}", n, n) for n in range(1, N_ROWS)]
    hot_key_rows = [(0, "device-0", n // 2, N_ROWS + n) for n in range(N_ROWS)]
    null_rows = [
        (None, "device-0", -1, -1),
        (0, None, -1, -2),
        (0, "device-0", None, -3),
    ]
    ddl = "user_code bigint, device_id string, ts bigint, id bigint"
    logins_df = create_df(
        spark, ddl, unique_key_rows + hot_key_rows[::-1] + hot_key_rows[:5] + null_rows
    )
    actual = collect_and_assert_no_skew(get_first_uses(logins_df, "device_id"))
    assert_rows_equal(actual, create_df(spark, ddl, unique_key_rows + hot_key_rows[:1]))


def test_feature_backfill_joins_avoid_skew(spark, activity):
    result_df = historical_features(Tables(spark, activity.path))
    assert_rows_equal(
        collect_and_assert_no_skew(result_df), activity.stated("feature_backfill")
    )


def test_rule_backtest_scales_partition_count(spark, activity):
    plan = get_executed_plan(decisions.historical_rule_backtest(spark, activity.path))
    for key in ("id", "user_code", "address", "symbol", "last_ip", "last_device_id"):
        task_counts = re.findall(
            rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert task_counts and min(map(int, task_counts)) >= N_ROWS / ROWS_PER_TASK, key


def test_trailing_distinct_count_scales_partition_count(spark, configure):
    configure({MIN_SLICE_ROWS_SETTING: str(10 * N_ROWS)})
    events = [(n % 100, n % 3, n * n % 47) for n in range(N_ROWS)]
    df = create_df(spark, "key int, id bigint, ts bigint", events)
    result_df = add_trailing_distinct_counts(df, df, "key", 4, {"n": "true"})

    task_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", get_executed_plan(result_df)
    )
    assert task_counts and min(map(int, task_counts)) >= N_ROWS / ROWS_PER_TASK

    def count_distinct_ids(key, ts):
        return len(
            {member_id for k, member_id, t in events if k == key and ts - 4 <= t < ts}
        )

    assert_rows_equal(
        result_df,
        [
            dict(key=k, id=m, ts=t, n=count_distinct_ids(k, t))
            for k, m, t in set(events)
        ],
    )


def test_trailing_distinct_count_counts_hot_id_once(spark):
    ddl = "key int, id bigint, ts bigint"
    hot_id_events = [(0, 1, ts) for ts in range(N_ROWS) if ts % 100 < 90]
    events = (
        hot_id_events
        + hot_id_events[:1] * ROWS_PER_TASK
        + [(0, 2, ts) for ts in range(0, N_ROWS, 7)]
    )
    probes = [(0, ts, ts) for ts in range(N_ROWS + 10)]
    result_df = add_trailing_distinct_counts(
        create_df(spark, ddl, probes),
        create_df(spark, ddl, events),
        "key",
        5,
        {"n": "true"},
    )
    expected = [
        dict(key=0, id=ts, ts=ts, n=len({m for _, m, t in events if ts - 5 <= t < ts}))
        for _, _, ts in probes
    ]
    assert_rows_equal(collect_and_assert_no_skew(result_df), expected)


def test_asof_last_activity_avoids_skew(spark, activity):
    result_df = features.asof_last_activity(spark, activity.path)
    assert_rows_equal(
        collect_and_assert_no_skew(result_df), activity.stated("asof_last_activity")
    )


def test_backfill_reuses_one_sample_for_all_partition_keys(
    spark, activity, monkeypatch
):
    original_sample_of, sampled_dfs = Sample.of, []

    def spy_sample_of(df):
        sampled_dfs.append(df)
        return original_sample_of(df)

    monkeypatch.setattr(Sample, "of", spy_sample_of)
    plan = get_executed_plan(historical_features(Tables(spark, activity.path)))
    assert len(sampled_dfs) == 1
    for key in ("user_code", "address", "symbol", "last_ip", "last_device_id"):
        assert re.search(rf"hashpartitioning\({key}#[^)]*_slice#", plan), key


def test_historical_features_avoid_redundant_file_scans(spark, activity, configure):
    configure({MIN_SLICE_ROWS_SETTING: str(100 * N_ROWS)})
    tables = Tables(spark, activity.path)
    assert get_executed_plan(baseline_at(tables.withdrawals)).count("FileScan") == 1
    assert (
        get_executed_plan(velocity_at(tables.withdrawals, tables.trades)).count(
            "FileScan"
        )
        == 2
    )
    assert (
        get_executed_plan(session_at(tables.withdrawals, tables.logins)).count(
            "FileScan"
        )
        == 3
    )


def test_trailing_own_events_match_separate_events_on_edge_cases(spark):
    ddl = "key int, id bigint, ts bigint, x int"
    duplicate_rows = [
        (1, 1, 0, 5),
        (1, 1, 0, 5),
        (1, 1, 0, 7),
        (1, 1, 1, 7),
        (1, 2, 2, 3),
    ]
    null_rows = [
        (None, 3, 1, 1),
        (None, 4, 2, 1),
        (1, 5, None, 1),
        (1, None, 2, 1),
        (1, 6, 3, None),
    ]
    aggregates = {"n": Sum("1"), "n_odd": Sum("parity")}
    for rows in (
        [],
        [*duplicate_rows, *null_rows, (1, 7, 2**63 - 2, 1), (1, 8, 2**63 - 1, 1)],
    ):
        df = create_df(spark, ddl, rows)
        events_df = df.selectExpr("key", "id", "ts", "x % 2 AS parity")
        result_df = trailing(
            df, None, "key", 3, aggregates, own_events={"parity": "x % 2"}
        )
        assert_rows_equal(
            result_df, trailing(df, events_df, "key", 3, aggregates), allow_empty=True
        )


def test_device_and_ip_with_same_value_are_tracked_separately(spark):
    identifier_pairs = [("a", "b"), ("b", "a"), ("a", None), (None, ""), ("", "b")]
    logins_df = create_df(
        spark, LOGINS, [(n, 7, n, *pair) for n, pair in enumerate(identifier_pairs)] * 2
    )
    withdrawals_df = create_df(
        spark, WITHDRAWALS, [(n, None, 7, n) for n in range(len(identifier_pairs))]
    )
    result_df = (
        session_at(withdrawals_df, logins_df)
        .orderBy("id")
        .select("is_new_ip", "is_new_device")
    )
    expected = [
        (True, True),
        (True, True),
        (False, False),
        (False, True),
        (True, False),
    ]
    assert result_df.collect() == expected


@pytest.mark.parametrize("n_rows", [0, 10, N_ROWS])
def test_materialized_sample_matches_lazy_sample_size(spark, n_rows):
    df = spark.range(N_ROWS).selectExpr("nullif(id % 3, 0) AS key").limit(n_rows)
    materialized = Sample.of(df, materialize)
    lazy = Sample.of(df)
    assert (materialized.n_rows, materialized.per_slice, materialized.rate) == (
        n_rows,
        lazy.per_slice,
        lazy.rate,
    )
    if lazy.rows is None:
        assert materialized.rows is None
    else:
        assert "Range" not in get_executed_plan(materialized.rows)
        assert materialized.rows.count() == pytest.approx(n_rows * lazy.rate, rel=0.1)


def test_materialized_sample_of_large_table_is_downsampled(spark, monkeypatch):
    monkeypatch.setattr("tidegate.operators.ordered.MAX_CUTS", 10)
    materialized = Sample.of(spark.range(10 * N_ROWS), materialize)
    assert materialized.rows.count() == pytest.approx(
        10 * materialized.per_slice, rel=0.25
    )
