"""Tests for feature column rollout and backfilling late address checks, using synthetic rows."""

import json
from datetime import timedelta

from tests.support.rows import index_by, collect_rows
from tidegate.clock import HOUR_MS, epoch_ms
from tidegate.decisions.review import review_cases
from tidegate.decisions.rules import INVALID_RULES
from tidegate.jobs.decisions import get_active_rules, run_decisions
from tidegate.jobs.maintenance import run_check_repair, run_column_rollout
from tidegate.jobs.stores import feature_table
from tidegate.plans import DEFAULT_AS_OF, streams
from tidegate.schemas import FEATURES
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.tables import Tables

T = epoch_ms(DEFAULT_AS_OF)


def test_added_column_is_available_to_rules_snapshots_and_review_cases(
    spark, inputs, tmp_path
):
    update_times = {
        "on time": DEFAULT_AS_OF,
        "later": DEFAULT_AS_OF + timedelta(microseconds=1),
    }
    withdrawal_times = [
        (1, T - HOUR_MS - 1),
        (2, T - HOUR_MS),
        (3, T),
        (3, T),
        (4, T),
        (5, None),
    ]
    path = inputs(
        stored_features=[
            dict(user_code="7", txn_id=k, update_time=t)
            for k, t in update_times.items()
        ]
        + [dict(user_code="07", txn_id="padded", update_time=DEFAULT_AS_OF)],
        withdrawals=[
            (withdrawal_id, None, 7, ts) for withdrawal_id, ts in withdrawal_times
        ],
        risk_rules=[
            (1, "busy", "withdrawals_last_hour >= 2", "HOLD", "", 1, "ACTIVE"),
            (2, "typo", "withdrawals_last_day > 0", "REJECT", "", 2, "DRAFT"),
            (3, "rest", "user_code == '7'", "PASS", "", 3, "DRAFT"),
        ],
        trigger_events=[(1, DEFAULT_AS_OF, '{"user_code": 7, "txn_id": "later"}')],
    )
    assert sorted(run_column_rollout(spark, path, tmp_path).collect()) == [
        ("07", "padded", 0, None, None, None),
        ("7", "later", 2, 1, "HOLD", 3),
        ("7", "on time", 1, 3, "PASS", 3),
    ]
    invalid_rules = SnapshotTable(
        spark, tmp_path / "broken_rules", INVALID_RULES
    ).read()
    assert list(index_by("rule_id", invalid_rules)) == [2]

    features = feature_table(spark, tmp_path / "features")
    assert features.read().columns == [*FEATURES.names, "withdrawals_last_hour"]
    outputs = run_decisions(
        spark, path, tmp_path / "out", features_location=features.location
    )
    (entry,) = collect_rows(outputs.journal.read())
    assert entry["hit"]["rule_id"] == 1
    assert json.loads(entry["features_snapshot"])["withdrawals_last_hour"] == 2
    (case,) = collect_rows(
        review_cases(
            features.read(), get_active_rules(Tables(spark, path), features.read())
        )
    )
    assert json.loads(case["case_json"])["features"]["withdrawals_last_hour"] == 2


def test_check_repair_updates_only_unresolved_checks_and_is_idempotent(
    spark, inputs, tmp_path
):
    def make_feature_row(txn_id, **columns):
        return dict(user_code="7", txn_id=txn_id, destination_address="a") | columns

    path = inputs(
        stored_features=[
            make_feature_row("both open", chain="eth", sanctions_status="PENDING"),
            make_feature_row(
                "age open", withdraw_currency="ETH", sanctions_status="CHECKED"
            ),
            make_feature_row(
                "settled", chain="ETH", sanctions_status="CHECKED", age_status="CHECKED"
            ),
            make_feature_row("check failed", chain="BTC"),
            make_feature_row("no address", chain="ETH", destination_address=None),
        ],
        address_checks=[
            ("a", "ETH", "SANCTIONS", "CHECKED", True),
            ("a", "ETH", "AGE", "CHECKED", None, 2.9),
            ("a", "BTC", "SANCTIONS", "ERROR", True),
        ],
        risk_rules=[(1, "hit", "is_sanctioned", "REJECT", "", 1, "ACTIVE")],
    )
    assert sorted(
        run_check_repair(spark, path, tmp_path / "out").drop("user_code").collect()
    ) == [
        ("age open", "CHECKED", None, "CHECKED", 2, "PASS", "PASS", None, False),
        ("both open", "CHECKED", True, "CHECKED", 2, "PASS", "REJECT", 1, True),
    ]
    rerun = run_check_repair(
        spark, path, tmp_path / "out", features_location=tmp_path / "out"
    )
    assert rerun.isEmpty()
    assert feature_table(spark, tmp_path / "out").read().count() == 5


def test_cdc_deletes_remove_stored_rows_and_check_lookup_ignores_chain_case(
    spark, inputs
):
    changes = [
        ("DELETE", 1),
        ("DELETE", 2),
        ("UPDATE", 2),
        ("INSERT", 3),
        ("DELETE", 3),
    ]
    row = dict(user_code=7, address="a", chain="eth")
    path = inputs(
        accounts=[(7,)],
        stored_features=[("7", "1"), ("7", "4")],
        address_checks=[("a", "ETH", "SANCTIONS", "CHECKED", True)],
        withdraw_cdc=[
            (
                offset,
                DEFAULT_AS_OF,
                json.dumps({"type": op, "data": [row | {"id": withdrawal_id}]}),
            )
            for offset, (op, withdrawal_id) in enumerate(changes)
        ],
    )
    features = streams.feature_stream_with_deletes(spark, path)
    actual = features.select("txn_id", "chain", "is_sanctioned").collect()
    assert sorted(actual) == [("2", "eth", True), ("4", None, None)]
