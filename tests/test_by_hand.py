"""Tests for window boundaries, ties, duplicates and nulls, with hand-computed results on synthetic rows."""

import json
import math
from datetime import timedelta

import pytest

from tidegate.clock import DAY_MS, HOUR_MS, epoch_ms
from tidegate.plans import (
    DEFAULT_AS_OF,
    decisions,
    dimensions,
    enrichment,
    features,
    ingest,
    investigations,
    monitoring,
    streams,
)

T = epoch_ms(DEFAULT_AS_OF)
START = T - DAY_MS
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def results(spark, inputs):
    """Return a factory that takes input tables and builds a query runner returning sorted rows."""

    def make_runner(**tables):
        path = inputs(**tables)

        def run(query):
            result_df = query(spark, path)
            return list(map(tuple, result_df.orderBy(result_df.columns).collect()))

        return run

    return make_runner


def make_cdc_messages(*changes):
    return [
        (offset, DEFAULT_AS_OF, json.dumps({"type": op, "data": rows}))
        for offset, (op, *rows) in enumerate(changes)
    ]


def test_withdrawal_dimensions(results):
    run = results(
        withdrawals=[
            (1, None, 1, START, "9000", "a"),
            (1, None, 1, START, "9000", "a"),
            (2, None, 1, T - 1, "1e4", "a"),
            (3, None, 1, T, "9500", "b"),
            (4, None, 2, START - 1, " 9500 ", "a"),
            (5, None, 2, T - 90 * DAY_MS, "9500", "a"),
            (6, None, 2, T - 90 * DAY_MS - 1, "1", "a"),
            (7, None, 3, T - 1, "-4", ""),
            (8, None, 4, T - 1, "n/a", "a"),
            (9, None, None, T - 1, "9500", "c"),
        ]
    )
    assert run(dimensions.structuring_24h) == [(1, 1)]
    assert run(dimensions.fan_in_24h) == [("", 1), ("a", 2)]
    expected_stddev = pytest.approx(math.sqrt(500_000))
    assert run(dimensions.withdrawal_stats_90d) == [
        (1, 9500, expected_stddev),
        (2, 9500, 0),
        (3, -4, None),
    ]


def test_trade_and_deposit_dimensions(results):
    run = results(
        trades=[
            *[(1, 1, START, "BTC", 10.0, 5.0)] * 2,
            (2, 1, T - 1, None, 1.0, -2.0),
            (3, None, T - 1, "BTC", 0.0, 9.0),
            (4, 2, T - 1, "btc", 7.0, None),
            (5, 2, T, "BTC", 99.0, 99.0),
            (6, 2, T + 1, "BTC", 99.0, 99.0),
        ],
        deposits=[
            (1, 1, START, "a"),
            (2, 1, T - 1, "a"),
            (3, 3, T, "a"),
            (4, 4, None, "a"),
        ],
    )
    assert run(dimensions.trade_volume_24h) == [(1, 3), (2, 0)]
    assert run(dimensions.market_prices) == [("BTC", 5), ("btc", 7)]
    assert run(dimensions.fan_out_24h) == [("a", 1)]
    user_1_row = (1, T - 1, T - 1, None)
    user_3_row = (3, T, None, None)
    assert run(dimensions.last_activity) == [user_1_row, (2, None, T, None), user_3_row]
    assert run(streams.last_activity_stream) == [
        user_1_row,
        (2, None, T + 1, None),
        user_3_row,
    ]


def test_login_and_account_dimensions(results):
    run = results(
        logins=[
            (1, 1, START, "x", "old", 1, True, True, 0.0, 0.0),
            *[(2, 1, START, "x", "new", 2, False, None, 0.0, 90.0)] * 2,
            (3, 2, T - 1, "x", "new", 3, None, None, 10.0, 10.0),
            (4, 2, T, "", None, None, None, None, 999.0, 0.0),
            (5, 2, T + 1, "y", "later", 5, None, None, 0.0, 0.0),
        ],
        accounts=[
            (1, START - 7 * DAY_MS, [("BTC", 5.0), ("BTC", -1.0), ("ETH", None)]),
            (2, T - 7 * DAY_MS, [("BTC", None)]),
            (3, None, []),
        ],
        withdrawals=[(1, None, 1, T), (2, None, 1, T + 1)],
    )
    assert [total for *_, total in run(dimensions.user_profile)] == [4, None, None]
    assert run(dimensions.device_profile) == [
        (1, "x", "new", 2, False, None, True, False),
        (2, "", None, None, None, None, False, True),
    ]
    assert run(dimensions.ip_density_24h) == [("x", 2)]
    assert run(dimensions.ip_newness_24h) == [("x", 0.5)]
    assert run(dimensions.device_density_24h) == [("new", 2), ("old", 1)]
    quarter_circumference_km = pytest.approx(6371 * math.pi / 2)
    assert run(dimensions.impossible_travel) == [
        (1, True, quarter_circumference_km, T),
        (2, False, None, None),
    ]


def test_edited_and_late_withdrawals(results):
    run = results(
        withdraw_cdc=make_cdc_messages(
            (
                "INSERT",
                dict(id=1, create_at=50_000, withdraw_amount="5"),
                dict(id=2, create_at=0),
            ),
            ("INSERT", dict(id=3, create_at=40_000), dict(id=4, create_at=39_999)),
            (
                "UPDATE",
                dict(id=1, withdraw_amount="5.00", address="a"),
                dict(id=2, chain="BTC"),
            ),
            ("UPDATE", dict(id=2)),
        )
    )
    changed_fields = ["address", "withdraw_amount"]
    assert run(ingest.edited_withdrawals) == [
        (1, None, 0, 2, changed_fields, "5", "5.00", None, "a")
    ]
    assert run(ingest.late_withdrawals) == [(1, 1, 4, 39_999, 40_000, 1)]


def test_input_quality(results):
    logins = [
        (1, 1, 9),
        (1, 1, 9),
        (2, 1, 10),
        (3, 2, T + 1),
        (4, 1, T),
        (5, None, None),
    ]
    report = results(logins=logins, accounts=[(1, 10)])(ingest.input_quality_report)
    assert report.pop(1) == ("logins", 6, 1, 1, 1, 1, 1, 1)
    assert report == [
        (name, *[0] * 7) for name in ("deposits", "trades", "withdrawals")
    ]


def test_control_list_entry_is_inactive_at_expiry_time(results):
    def make_entry(value, entity_type, list_name, expires_at=None, status="ACTIVE"):
        return (value, entity_type, list_name, None, None, None, expires_at, status)

    run = results(
        control_lists=[
            make_entry("1", "USER_CODE", "WHITE"),
            make_entry("1", "USER_CODE", "BLACK", DEFAULT_AS_OF),
            make_entry("1", "USER_CODE", "GREY", DEFAULT_AS_OF + ONE_MICROSECOND),
            make_entry("a", "DESTINATION_ADDRESS", "BLACK", status="active"),
            make_entry("A", "DESTINATION_ADDRESS", "WHITE"),
            make_entry("A", "DESTINATION_ADDRESS", "BLACK"),
            make_entry("x", "IP_ADDRESS", "BLACK"),
            make_entry("y", "IP_ADDRESS", "GREY"),
        ],
        withdrawals=[(1, None, 1, 5, "", "a"), (1, None, 1, 5, "", "a"), (2,)],
        logins=[(1, 1, T, "y"), (2, 1, T, "x"), (3, 1, T + 1, "y")],
    )
    expected_flags = (True, False, False, False, True, True, False, False)
    assert run(features.control_list_flags) == [(1, *expected_flags), (2, *[False] * 8)]
    assert run(features.control_list_conflicts) == [
        ("DESTINATION_ADDRESS", "A", True, False, 0, None),
        ("USER_CODE", "1", False, True, 1, 5),
    ]


def test_sanctions_lookback_and_enrichment_coverage(results):
    one_day_ago = DEFAULT_AS_OF - timedelta(days=1)
    run = results(
        address_checks=[
            ("a", "BTC", "SANCTIONS", "CHECKED", True, None, None, one_day_ago),
            (
                "a",
                "BTC",
                "AGE",
                "CHECKED",
                None,
                None,
                None,
                one_day_ago - ONE_MICROSECOND,
            ),
            ("A", "ETH", "SANCTIONS", "ERROR", True),
            ("b", "BTC", "SANCTIONS", "PENDING", False),
        ],
        withdrawals=[
            (1, None, 1, 5, "", "a", None, None, "BTC"),
            (2, None, None, 6, "", " A ", "btc", None, ""),
            (3, None, 1, 7, "", "b", None, None, "btc"),
            (4, None, 1, 8, "", ""),
        ],
        deposits=[(1, 2, None, "A")] * 2,
    )
    assert run(enrichment.sanctions_lookback) == [
        ("IN", 1, 2, "A", None, None),
        ("OUT", 1, 1, "a", 5, False),
        ("OUT", 2, None, " A ", 6, True),
    ]
    expected_coverage = [
        ("BTC", "AGE", 3, 2, 0, 1, 0),
        ("BTC", "SANCTIONS", 3, 1, 1, 0, 1),
    ]
    assert run(enrichment.enrichment_coverage) == expected_coverage


def test_new_payee_outlier_must_exceed_twice_the_previous_maximum(results):
    payments = [
        ("1", "a"),
        ("2", "a"),
        ("9", "b"),
        ("0", "d"),
        ("18", "c"),
        ("37", "d"),
        ("99", "a"),
    ]
    rows = [
        (n, None, 1, 5, amount, address, "BTC")
        for n, (amount, address) in enumerate(payments)
    ]
    run = results(withdrawals=rows * 2)
    assert run(investigations.scam_payee_outliers) == [(5, 1, "d", "BTC", 37, 4, 18)]


def test_reports_on_stored_features(results):
    cutoff = DEFAULT_AS_OF - timedelta(days=7)
    rows = [
        ("1", "a", -1, 1),
        ("2", "b", -1, None),
        ("2", "10", 0, 1),
        ("2", "9", 0, 1),
    ]
    run = results(
        stored_features=[
            dict(
                user_code=user,
                txn_id=txn,
                update_time=cutoff + n * ONE_MICROSECOND,
                withdrawal_ratio=ratio,
            )
            for user, txn, n, ratio in rows
        ],
        accounts=[(1, None, None, True), (2, None, None, False)],
    )
    assert [row[:2] for row in run(decisions.latest_features)] == [
        ("1", "a"),
        ("2", "9"),
    ]
    psi = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0002)
    assert run(monitoring.feature_drift)[-1] == (
        "withdrawal_ratio",
        2,
        2,
        pytest.approx(psi),
    )
    assert run(decisions.rule_threshold_sweep)[-2:] == [
        ("withdrawal_ratio", 0, 4, 1, 0.25, 1),
        ("withdrawal_ratio", 1, 3, 1, pytest.approx(1 / 3), 1),
    ]


def test_rapid_cycling_window_includes_both_boundaries(results):
    deposits = [
        (1, -1, 8.0),
        (2, 0, 1.0),
        (3, 300_000, None),
        (4, 300_000, 2.0),
        (5, 300_001, 8.0),
    ]
    run = results(
        deposits=[
            (deposit_id, 1, ts, None, amount) for deposit_id, ts, amount in deposits
        ]
        * 2,
        withdrawals=[(1, None, 1, 300_000), (2, None, 2, 300_000)],
    )
    assert run(streams.rapid_cycling_stream) == [(1, 1, 3, 3, 4, 0)]


def test_fan_in_window_includes_start_and_excludes_end(results):
    payments = [
        (1, START),
        (2, START + 7 * HOUR_MS),
        (3, T - 1),
        (3, T - 1),
        (2, T),
        (None, START),
    ]
    rows = [
        (withdrawal_id, None, user, ts, "", "a")
        for withdrawal_id, (user, ts) in enumerate(payments)
    ]
    ((window_start, *values),) = results(withdrawals=rows * 2)(
        streams.fan_in_window_stream
    )
    assert (window_start.timestamp() * 1000, *values) == (START, "a", 3, 4)
