"""Tests for streams with out-of-order data, crashes and restarts, and lookup table updates.

The withdrawals, logins, messages and corrupt files in this module are synthetic test data.
"""

import json
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import decision_model, enrichment_model, intake_model
from tests.support.arrivals import StreamSimulator, dying_after
from tests.support.rows import (
    to_arrow_table,
    assert_rows_equal,
    index_by,
    create_df,
    pick,
    collect_rows,
)
from tidegate import schemas
from tidegate.clock import DAY_MS, HOUR_MS
from tidegate.decisions.routing import RESULTS
from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.jobs.decisions import DecisionOutputs
from tidegate.jobs.features import run_lookup_refresh
from tidegate.jobs.stores import (
    LAST_ACTIVITY_SCHEMA,
    open_activity_table,
    check_table,
    feature_table,
)
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.tables import KeyedTable
from tidegate.sources.streams import (
    read_file_stream,
    parse_kafka_records,
    with_event_time,
)
from tidegate.streaming import detectors, registers, scoring
from tidegate.streaming.runner import StreamOptions

# Reference SQL name -> (start function of the stream that must match it, output schema, inputs).
STATEFUL_STREAMS = {
    "last_activity_stream": (
        registers.start_last_activity_stream,
        LAST_ACTIVITY_SCHEMA,
        ["deposits", "trades", "logins"],
    ),
    "known_devices_stream": (
        registers.start_known_devices_stream,
        registers.KNOWN_DEVICES,
        ["logins"],
    ),
    "fan_in_window_stream": (
        registers.start_fan_in_stream,
        registers.FAN_IN_WINDOWS,
        ["withdrawals"],
    ),
    "hourly_outflow_stream": (
        registers.start_hourly_outflow_stream,
        registers.HOURLY_OUTFLOW,
        ["withdraw_cdc"],
    ),
    "rapid_cycling_stream": (
        detectors.start_rapid_cycling_stream,
        detectors.RAPID_CYCLES,
        ["withdrawals", "deposits"],
    ),
    "impossible_travel_stream": (
        detectors.start_impossible_travel_stream,
        detectors.IMPOSSIBLE_TRAVEL,
        ["logins"],
    ),
    "structuring_episode_stream": (
        detectors.start_structuring_stream,
        detectors.STRUCTURING_EPISODES,
        ["withdrawals"],
    ),
}
WRITES_PER_BATCH = {
    "fan_in_window_stream": 2,
    "hourly_outflow_stream": 3,
    "rapid_cycling_stream": 2,
    "impossible_travel_stream": 3,
    "structuring_episode_stream": 2,
}


class StreamHarness:
    """Run a single stream with isolated inputs, output table and checkpoint."""

    def __init__(self, spark, base_dir, start, source, streamed_tables):
        self.inputs = StreamSimulator(source, base_dir / "in", streamed_tables)
        self.location = base_dir / "out"
        self.start = partial(
            start, spark, self.inputs.path, self.location, base_dir / "checkpoint"
        )

    def catch_up(self, **options):
        self.start(**options).awaitTermination()

    def through_a_crash(self, n_writes=1):
        """Process the first batch normally; crash the second after each write, then replay it."""
        self.inputs.deliver()
        self.catch_up()
        self.inputs.deliver()
        for write_index in range(n_writes):
            with dying_after(write_index + 1, self.location):
                self.catch_up()
        self.catch_up()

    def send(self, table_name, file_name, rows):
        self.inputs.put(
            table_name, to_arrow_table(schemas.INPUTS[table_name], rows), file_name
        )


@pytest.fixture
def stream(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def make_cdc_message(offset, op, **row):
    return (offset, DEFAULT_AS_OF, json.dumps({"type": op, "data": [row]}))


def build_decision_model(dataset):
    inputs = map(dataset.rows, ("stored_features", "risk_rules", "service_replies"))
    return decision_model.DecisionModel(*inputs)


def test_await_features_stream_recovers_from_crash(spark, data, stream):
    harness = stream(
        detectors.start_await_features_stream,
        data,
        ["trigger_events", "stored_features"],
    )
    harness.through_a_crash(n_writes=2)
    expected = map(
        build_decision_model(data).awaited,
        intake_model.expected_requests(data.rows("trigger_events")),
    )
    assert_rows_equal(
        KeyedTable(spark, harness.location, detectors.FEATURE_MATCHES).read(), expected
    )


def test_feature_stream_recovers_from_crash(spark, tiny, stream):
    harness = stream(
        partial(scoring.start_feature_stream, as_of=DEFAULT_AS_OF),
        tiny,
        ["withdraw_cdc"],
    )
    harness.through_a_crash()
    assert_rows_equal(
        feature_table(spark, harness.location).read(), tiny.stated("feature_stream")
    )


def test_enrichment_stream_recovers_from_crash(spark, tiny, stream):
    start = partial(scoring.start_enrichment_stream, as_of=DEFAULT_AS_OF)
    harness = stream(start, tiny, ["trigger_events"])
    harness.through_a_crash()
    inputs = map(tiny.rows, ("trigger_events", "address_checks", "service_replies"))
    assert_rows_equal(
        check_table(spark, harness.location).read(), enrichment_model.refreshed(*inputs)
    )


def test_decision_stream_recovers_from_crash_and_deduplicates_events(
    spark, tiny, stream
):
    harness = stream(scoring.start_decision_stream, tiny, ["trigger_events"])
    harness.inputs.deliver()
    with dying_after(4, harness.location):
        harness.catch_up()
    harness.inputs.deliver()
    harness.inputs.put(
        "trigger_events", tiny.table("trigger_events"), "everything-again"
    )
    harness.catch_up()

    events = tiny.rows("trigger_events")
    expected = list(
        map(build_decision_model(tiny).decide, intake_model.expected_requests(events))
    )
    blocked = [row for row in expected if row["decision"] in ("HOLD", "REJECT")]
    outputs = DecisionOutputs(spark, harness.location)
    assert_rows_equal(
        outputs.results.read(), [pick(row, *RESULTS.names) for row in expected]
    )
    assert outputs.audit_log.read().count() == sum(
        len(row["stages"]) for row in expected
    )
    assert outputs.alerts.read().count() == len(blocked)
    assert outputs.rejects.read().count() == len(events) - len(expected)


def test_rule_updates_apply_and_failed_reload_keeps_last_valid_rules(
    spark, tiny, stream
):
    harness = stream(scoring.start_decision_stream, tiny, ["trigger_events"])
    request = json.dumps(pick(tiny.rows("stored_features")[0], "user_code", "txn_id"))
    non_matching_rules = [
        (n, "", f"ip_density == -{n}", "HOLD", "", 0, "ACTIVE") for n in range(1, 5000)
    ]
    query = harness.start(options=StreamOptions(interval="100 milliseconds"))

    def process_request(event_id):
        harness.send(
            "trigger_events", f"event-{event_id}", [(event_id, DEFAULT_AS_OF, request)]
        )
        # The first call may return based on a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        for event_id, action in enumerate(["PASS", "REJECT"]):
            harness.send(
                "risk_rules",
                "whole",
                [*non_matching_rules, (0, "all", "True", action, "", 1, "ACTIVE")],
            )
            process_request(event_id)
        (harness.inputs.folder / "risk_rules.parquet" / "whole.parquet").write_text(
            "half written"
        )
        process_request(2)
    finally:
        query.stop()
    results = index_by(
        "event_id", DecisionOutputs(spark, harness.location).results.read()
    )
    assert [results[n]["decision"] for n in range(3)] == ["PASS", "REJECT", "REJECT"]

    harness.send("trigger_events", "event-3", [(3, DEFAULT_AS_OF, request)])
    with pytest.raises(Exception, match="(?i)parquet"):
        harness.catch_up()


def test_recent_request_waits_for_its_feature_row(
    spark, tiny, stream, tmp_path, monkeypatch
):
    features = feature_table(spark, tmp_path / "features")
    features.seed(create_df(spark, schemas.FEATURES, [("7", "earlier")]))

    def upsert_during_sleep(seconds):
        assert seconds == pytest.approx(3)
        features.upsert(
            create_df(
                spark, schemas.FEATURES.plus(**SEQUENCE_COLUMNS), [("7", "asked")]
            )
        )

    now = DEFAULT_AS_OF + timedelta(seconds=2)
    fake_clock = SimpleNamespace(time=now.timestamp, sleep=upsert_during_sleep)
    monkeypatch.setattr(scoring, "time", fake_clock)
    harness = stream(scoring.start_decision_stream, tiny, ["trigger_events"])
    harness.send(
        "trigger_events",
        "a",
        [(1, DEFAULT_AS_OF, '{"user_code": 7, "txn_id": "asked"}')],
    )
    harness.catch_up(features_location=features.location)
    assert (
        DecisionOutputs(spark, harness.location).journal.read().first().feature_match
        == "EXACT"
    )


def test_control_list_update_applies_only_to_later_rows(spark, tiny, stream):
    harness = stream(
        scoring.start_feature_stream, tiny, ["withdraw_cdc", "stored_features"]
    )
    harness.send("accounts", "newcomer", [(7,)])
    harness.send(
        "withdraw_cdc",
        "first",
        [make_cdc_message(n, "INSERT", id=n, user_code=7) for n in (1, 2)],
    )
    harness.catch_up()
    entry = dict(
        entity_value="7", entity_type="USER_CODE", list_name="BLACK", status="ACTIVE"
    )
    harness.send("control_lists", "denial", [entry])
    later_messages = [
        make_cdc_message(3, "INSERT", id=3, user_code=7),
        make_cdc_message(4, "DELETE", id=2, user_code=7),
    ]
    harness.send("withdraw_cdc", "second", later_messages)
    harness.catch_up(apply_deletes=True)
    rows = collect_rows(feature_table(spark, harness.location).read())
    assert {row["txn_id"]: row["user_blacklisted"] for row in rows} == {
        "1": False,
        "3": True,
    }


def test_late_withdrawal_merges_two_episodes(spark, tiny, stream):
    harness = stream(detectors.start_structuring_stream, tiny, ["withdrawals"])
    table = KeyedTable(spark, harness.location, detectors.STRUCTURING_EPISODES)

    def ingest_and_get_episode_sizes(file_name, timestamps):
        harness.send(
            "withdrawals", file_name, [(ts, None, 7, ts, "9500") for ts in timestamps]
        )
        harness.catch_up()
        return [row["n_withdrawals"] for row in collect_rows(table.read())]

    assert ingest_and_get_episode_sizes(
        "early", [-2, -1, 0, *(2 * DAY_MS + n for n in range(3))]
    ) == [3, 3]
    assert ingest_and_get_episode_sizes("late", [DAY_MS, 0]) == [7]


def test_late_login_replaces_next_login_in_impossible_travel_finding(
    spark, tiny, stream
):
    harness = stream(detectors.start_impossible_travel_stream, tiny, ["logins"])
    table = KeyedTable(spark, harness.location, detectors.IMPOSSIBLE_TRAVEL)

    def ingest_and_get_findings(file_name, longitudes):
        logins = [
            dict(id=n, user_code=7, ts=n, lat=0.0, lon=lon)
            for n, lon in longitudes.items()
        ]
        harness.send("logins", file_name, logins)
        harness.catch_up()
        return [(row["previous_id"], row["id"]) for row in collect_rows(table.read())]

    assert ingest_and_get_findings("early", {1: 0.0, 3: 180.0, 4: 180.0}) == [(1, 3)]
    assert ingest_and_get_findings("late", {2: 180.0}) == [(1, 2)]


def test_feature_match_is_upgraded_within_timeout_and_never_downgraded(
    spark, tiny, stream
):
    harness = stream(
        detectors.start_await_features_stream,
        tiny,
        ["trigger_events", "stored_features"],
    )
    table = KeyedTable(spark, harness.location, detectors.FEATURE_MATCHES)
    requests = [
        json.dumps(dict(user_code="7", txn_id=txn))
        for txn in ("old", "in time", "too late")
    ]
    harness.send(
        "trigger_events",
        "all",
        [(n, DEFAULT_AS_OF, payload) for n, payload in enumerate(requests)],
    )

    def ingest_and_get_matches(file_name, offset_seconds):
        update_times = {
            txn: DEFAULT_AS_OF + timedelta(seconds=n)
            for txn, n in offset_seconds.items()
        }
        rows = [
            dict(user_code="7", txn_id=txn, update_time=ts)
            for txn, ts in update_times.items()
        ]
        harness.send("stored_features", file_name, rows)
        harness.catch_up()
        return [(row.txn_id, row.wait_ms) for row in sorted(table.read().collect())]

    initial_matches = ingest_and_get_matches("a", {"old": -60, "recent": -30})
    assert initial_matches == [("old", 0), ("recent", None), ("recent", None)]
    updated_matches = ingest_and_get_matches("b", {"in time": 5, "too late": 5.000001})
    assert updated_matches == [("old", 0), ("in time", 5000), ("in time", None)]


def test_empty_hourly_window_is_deleted_despite_crash_and_out_of_range_timestamp(
    spark, tiny, stream
):
    harness = stream(registers.start_hourly_outflow_stream, tiny, ["withdraw_cdc"])
    amount_fields = dict(withdraw_currency="BTC", withdraw_amount="2")
    harness.send(
        "withdraw_cdc",
        "a",
        [make_cdc_message(1, "INSERT", id=1, create_at=0, **amount_fields)],
    )
    harness.catch_up()
    update = make_cdc_message(2, "UPDATE", id=1, create_at=HOUR_MS, **amount_fields)
    harness.send(
        "withdraw_cdc",
        "b",
        [
            update,
            make_cdc_message(3, "INSERT", id=2, create_at=2**63 - 1, **amount_fields),
        ],
    )
    with dying_after(1, harness.location):
        harness.catch_up()
    harness.catch_up()
    (row,) = collect_rows(
        KeyedTable(spark, harness.location, registers.HOURLY_OUTFLOW).read()
    )
    assert (row["hour_start"].hour, row["n_withdrawals"], row["total_amount"]) == (
        1,
        1,
        2.0,
    )


def test_arbitrarily_late_rows_are_counted(spark, tiny, stream):
    harness = stream(registers.start_known_devices_stream, tiny, ["logins"])
    for file_name, days in {"a": [1000], "b": [1000, 1001], "c": [1, 1000]}.items():
        harness.send(
            "logins", file_name, [(day, 7, day * DAY_MS, "ip") for day in days]
        )
        harness.catch_up()
    (row,) = collect_rows(
        KeyedTable(spark, harness.location, registers.KNOWN_DEVICES).read()
    )
    assert (row["first_ms"], row["n_logins"]) == (DAY_MS, 3)


def test_deposit_after_lookup_refresh_sets_rapid_cycling_flag(
    spark, tiny, stream, tmp_path
):
    lookups_path = tmp_path / "lookups"
    activity_table = open_activity_table(spark, tmp_path / "activity")
    start = partial(scoring.start_feature_stream, lookups_location=lookups_path)
    harness = stream(start, tiny, ["withdraw_cdc", "stored_features"])
    harness.send("accounts", "newcomers", [(7,), (8,)])
    run_lookup_refresh(spark, harness.inputs.path, lookups_path, DEFAULT_AS_OF)
    harness.send("deposits", "since", [(-1, 7, 1000)])
    harness.send(
        "withdraw_cdc",
        "first",
        [make_cdc_message(1, "INSERT", id=1, user_code=7, create_at=2000)],
    )
    harness.catch_up()
    activity_table.upsert(create_df(spark, LAST_ACTIVITY_SCHEMA, [(8, 1000)]))
    harness.send(
        "withdraw_cdc",
        "second",
        [make_cdc_message(2, "INSERT", id=2, user_code=8, create_at=2000)],
    )
    cdc_df = read_file_stream(
        spark, f"{harness.inputs.path}/withdraw_cdc.parquet", schemas.WITHDRAW_CDC
    )
    messages_df = with_event_time(cdc_df, "msg_offset")
    harness.catch_up(activity_location=activity_table.location, messages=messages_df)
    rows = collect_rows(feature_table(spark, harness.location).read())
    assert [row["rapid_cycling"] for row in rows] == [True, True]


def test_small_batch_features_match_reference_sql(spark, tiny, stream):
    start = partial(scoring.start_feature_stream, as_of=DEFAULT_AS_OF)
    harness = stream(start, tiny, ["withdraw_cdc"])
    harness.inputs.put("withdraw_cdc", tiny.table("withdraw_cdc").slice(0, 40))
    harness.catch_up()
    assert_rows_equal(
        feature_table(spark, harness.location).read(),
        harness.inputs.stated("feature_stream"),
    )


def test_kafka_offsets_stay_unique_and_ordered_within_a_partition(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = [(0, 5, None, b"a"), (1, 5, None, b"\xff"), (0, 6, None, b"c")]
    messages = index_by(
        "msg_offset", parse_kafka_records(create_df(spark, schema, records))
    )
    payloads = [messages[offset]["payload"] for offset in sorted(messages)]
    assert payloads == ["a", "\N{REPLACEMENT CHARACTER}", "c"]
