"""Tests for the risk service's three pipelines running concurrently. Inline data is synthetic."""

import json
from datetime import timedelta
from operator import itemgetter

from tests.support import decision_model, enrichment_model, intake_model
from tests.support.arrivals import StreamSimulator, dying_after
from tests.support.rows import (
    to_arrow_table,
    assert_rows_equal,
    pick,
    get_executed_plan,
)
from tidegate.clock import epoch_ms
from tidegate.decisions.routing import RESULTS
from tidegate.operators.ordered import Sample
from tidegate.plans import DEFAULT_AS_OF, streams
from tidegate.plans.statements import render_sql
from tidegate.schemas import ADDRESS_CHECKS, INPUTS
from tidegate.streaming.runner import StreamOptions
from tidegate.streaming.service import start_risk_service

USED_FEATURE_COLUMNS = (
    "feature_match",
    "update_time",
    "rapid_cycling",
    "sanctions_status",
)
STREAMED_TABLES = ("trigger_events", "withdraw_cdc", "deposits")


def at(seconds):
    return DEFAULT_AS_OF + timedelta(seconds=seconds)


def make_cdc_message(offset, seconds, **columns):
    message = {
        "type": "UPDATE",
        "data": [dict(user_code=7, address="a", chain="BTC") | columns],
    }
    return (offset, at(seconds), json.dumps(message))


def score_all_changes(data):
    """Return each CDC insert and update with its features, keyed by sequence number.

    The sequence number replaces the transaction ID so that every change is scored separately.
    """
    changes_sql = f"""SELECT * REPLACE (row_number() OVER (ORDER BY msg_offset, row_pos) AS code),
        coalesce(code, id)::VARCHAR AS own_txn FROM ({render_sql("cdc_decode")})
        WHERE op <> 'DELETE' AND coalesce(code, id) IS NOT NULL"""
    changes_by_code = {str(row["code"]): row for row in data.query(changes_sql)}
    scored = data.query(
        f"WITH changes AS ({changes_sql}) FROM ({render_sql('_scored_changes')})"
    )
    return {int(row["txn_id"]): (changes_by_code[row["txn_id"]], row) for row in scored}


def expected_decisions(data, refreshed):
    events = data.rows("trigger_events")
    versions = data.rows("stored_features")
    arrival_times = {event["event_id"]: event["received_at"] for event in events}
    wallet_key = itemgetter("address", "chain")
    check_requests = intake_model.rows(events)
    refreshed_changes = score_all_changes(refreshed)
    deposits = data.rows("deposits")
    for seq, (change, row) in sorted(score_all_changes(data).items()):
        now = change["received_at"]
        if any(
            wallet_key(r) == wallet_key(change) and arrival_times[r["event_id"]] < now
            for r in check_requests
        ):
            row = refreshed_changes[seq][1]
        deposit_times = [
            d["ts"]
            for d in deposits
            if d["user_code"] == change["user_code"] and d["ts"]
        ]
        last_deposit_ts = max(
            (ts for ts in deposit_times if ts <= epoch_ms(now)), default=None
        )
        is_cycling = (
            bool(last_deposit_ts and change["create_at"])
            and 0 <= change["create_at"] - last_deposit_ts <= 3e5
        )
        row |= dict(txn_id=change["own_txn"], update_time=now, rapid_cycling=is_cycling)
        versions.append(row)
    reference_model = decision_model.DecisionModel(
        [], data.rows("risk_rules"), data.rows("service_replies")
    )
    for request in intake_model.expected_requests(events):
        deadline = request["received_at"] + timedelta(
            seconds=5 if request["txn_id"] else 0
        )
        user_versions = [
            row for row in versions if row["user_code"] == request["user_code"]
        ]
        latest_by_txn = {
            row["txn_id"]: row
            for row in user_versions
            if row["update_time"] <= deadline
        }
        reference_model.features_of[request["user_code"]] = list(latest_by_txn.values())
        yield pick(
            reference_model.decide(request), *RESULTS.names, *USED_FEATURE_COLUMNS
        )


def test_decisions_are_unaffected_by_batch_boundaries_and_crash_recovery(
    spark, tiny, tmp_path
):
    refreshed = StreamSimulator(tiny, tmp_path / "refreshed")
    tables = map(tiny.rows, ("trigger_events", "address_checks", "service_replies"))
    checks = enrichment_model.refreshed(*tables)
    refreshed.put("address_checks", to_arrow_table(ADDRESS_CHECKS, checks))
    simulator = StreamSimulator(tiny, tmp_path / "in", STREAMED_TABLES)
    simulator.deliver()
    simulator.deliver()

    def run_service():
        locations = simulator.path, tmp_path / "out", tmp_path / "checkpoints"
        options = StreamOptions(files_per_batch=1)
        service = start_risk_service(spark, *locations, DEFAULT_AS_OF, options)
        service.await_termination()
        return service.outputs

    with dying_after(2, tmp_path / "out" / "feature_versions"):
        run_service()
    decisions = (
        run_service().journal.read().select(*RESULTS.names, *USED_FEATURE_COLUMNS)
    )
    assert_rows_equal(decisions, expected_decisions(tiny, refreshed))


def test_request_uses_features_received_by_its_deadline(spark, inputs):
    requests = [(4.999, 1), (5, 1), (25, 1), (20, None), (19, None), (45, 1)]
    screening = {"value": {"data": [{"address": "a", "chain": "BTC"}]}}
    path = inputs(
        accounts=[(7,)],
        deposits=[(1, 7, epoch_ms(at(20)))],
        withdraw_cdc=[
            make_cdc_message(2, 10, id=1, create_at=epoch_ms(at(30))),
            make_cdc_message(3, 20, id=2, create_at=epoch_ms(at(30))),
            make_cdc_message(1, 30, id=1),
            make_cdc_message(4, 50, id=1),
        ],
        trigger_events=[(9, at(10), json.dumps([screening]))]
        + [
            (n, at(s), json.dumps({"user_code": 7, "id": txn}))
            for n, (s, txn) in enumerate(requests)
        ],
    )
    seconds_expr = f"unix_seconds(update_time) - {epoch_ms(DEFAULT_AS_OF) // 1000}"
    decisions = streams.withdrawal_risk_service(spark, path).orderBy("event_id")
    assert decisions.selectExpr(
        "txn_id",
        USED_FEATURE_COLUMNS[0],
        seconds_expr,
        *USED_FEATURE_COLUMNS[2:],
        "alert_status",
    ).collect() == [
        ("1", "NO_DATA", None, None, None, "QUEUED"),
        ("1", "EXACT", 10, False, "PENDING", None),
        ("1", "EXACT", 10, False, "PENDING", None),
        ("2", "FALLBACK", 20, True, "ERROR", None),
        ("1", "FALLBACK", 10, False, "PENDING", None),
        ("1", "EXACT", 50, False, "ERROR", None),
    ]


def test_slow_feature_batch_does_not_cause_fallback(spark, tiny, tmp_path):
    simulator = StreamSimulator(tiny, tmp_path / "in", STREAMED_TABLES)
    simulator.put("accounts", to_arrow_table(INPUTS["accounts"], [(7,)]))
    locations = simulator.path, tmp_path / "out", tmp_path / "checkpoints"
    service = start_risk_service(
        spark, *locations, options=StreamOptions("200 milliseconds")
    )
    try:
        simulator.put(
            "withdraw_cdc",
            to_arrow_table(INPUTS["withdraw_cdc"], [make_cdc_message(1, 0, id=1)]),
        )
        event = (1, at(0), '{"user_code": 7, "id": 1}')
        simulator.put(
            "trigger_events", to_arrow_table(INPUTS["trigger_events"], [event])
        )
        # Wait twice: the first call may return after a file listing that began before the write.
        service.streams[-1].processAllAvailable()
        service.streams[-1].processAllAvailable()
        assert all(stream.isActive for stream in service.streams)
    finally:
        service.stop()
    assert service.outputs.journal.read().first().feature_match == "EXACT"


def test_batch_samples_in_single_pass_and_filters_out_old_deposits(
    spark, inputs, monkeypatch
):
    original_sample_of, calls = Sample.of, []

    def spy_sample_of(table, keep=None):
        sample = original_sample_of(table, keep)
        calls.append((sample.n_rows, keep is not None, get_executed_plan(table)))
        return sample

    monkeypatch.setattr(Sample, "of", spy_sample_of)
    monkeypatch.setattr("tidegate.jobs.batches.MAX_LISTED_KEYS", 0)
    created_ms = epoch_ms(at(0))
    cutoff_ms = epoch_ms(at(-300))
    path = inputs(
        accounts=[(7,), (8,)],
        deposits=[
            (1, 7, cutoff_ms),
            (1, 7, cutoff_ms),
            (2, 8, cutoff_ms - 1),
            (3, 7, 0),
            (4, 8),
            (5, None, 0),
        ],
        withdraw_cdc=[
            make_cdc_message(1, 1, id=1, create_at=created_ms),
            make_cdc_message(2, 1, id=2, create_at=created_ms, user_code=8),
            make_cdc_message(3, 1, id=3),
        ],
        trigger_events=[
            (txn, at(1), json.dumps({"user_code": user, "id": txn}))
            for txn, user in enumerate((7, 8, 7), start=1)
        ],
    )
    decisions = (
        streams.withdrawal_risk_service(spark, path).orderBy("event_id").collect()
    )
    assert [row.rapid_cycling for row in decisions] == [True, False, False]
    row_counts, single_pass_flags, plans = zip(*calls)
    assert row_counts[0] == 3 + 2
    assert single_pass_flags == (True, True, True)
    assert "LeftSemi" not in plans[-1]
