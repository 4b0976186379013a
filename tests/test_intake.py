"""Tests for decoding CDC messages, trigger batches and API requests.

All payloads in this module, including the malformed ones, are synthetic.
"""

import base64
import json

import pytest

from tests.support import intake_model
from tests.support.rows import (
    assert_rows_equal,
    index_by,
    create_df,
    pick,
    get_executed_plan,
    collect_rows,
)
from tidegate.ingest import changes, requests, triggers
from tidegate.jobs import ingest as jobs
from tidegate.plans import DEFAULT_AS_OF, ingest
from tidegate.schemas import TRIGGER_EVENTS, WITHDRAW_CDC
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.tables import Tables

LONG_INTEGER = 10**40 + 1
SPOOFED_END_MARKER = ',"end of document"] junk'


def create_payloads_df(spark, schema, payloads):
    serialized = [
        item if isinstance(item, str | None) else json.dumps(item) for item in payloads
    ]
    return create_df(
        spark, schema, [(n, DEFAULT_AS_OF, text) for n, text in enumerate(serialized)]
    )


def encode_base64(text):
    return base64.b64encode(text if isinstance(text, bytes) else text.encode()).decode()


def insert(*rows):
    return {"type": "INSERT", "data": list(rows)}


def assert_parsing_is_shared(events_df):
    combined_df = requests.parse_requests_and_addresses(events_df)
    intake_df = requests.request_intake(events_df)
    assert_rows_equal(
        combined_df.where("is_request")[intake_df.columns], collect_rows(intake_df)
    )
    destinations_df = triggers.extract_trigger_rows(events_df)[
        "event_id", "address", "chain"
    ]
    assert_rows_equal(
        combined_df.where("is_withdrawal")[destinations_df.columns],
        collect_rows(destinations_df),
    )
    # Expect one JSON parse each for the event payload, the API request body and the record's message.
    assert get_executed_plan(combined_df).count("parseJson") == 3


@pytest.fixture(scope="module")
def events(data):
    return data.rows("trigger_events")


def test_trigger_records(spark, data, events):
    assert_rows_equal(
        ingest.trigger_records(spark, data.path), intake_model.records(events)
    )


def test_trigger_rows(spark, data, events):
    assert_rows_equal(ingest.trigger_rows(spark, data.path), intake_model.rows(events))


def test_batch_outcomes(spark, data, events):
    expected = map(intake_model.batch_outcome, events)
    assert_rows_equal(ingest.enrichment_batch_outcomes(spark, data.path), expected)


def test_api_requests(spark, data, events):
    expected = [
        row for row in map(intake_model.intake, events) if row.pop("channel") == "API"
    ]
    assert_rows_equal(ingest.api_requests(spark, data.path), expected)


def test_intake_splits_requests_from_dead_letters(spark, data, events, tmp_path):
    outcomes_df = jobs.run_request_intake(spark, data.path, tmp_path)
    assert_rows_equal(outcomes_df, map(intake_model.intake, events))
    parsed_events = [event | intake_model.intake(event) for event in events]
    dead_letters_df = SnapshotTable(
        spark, tmp_path / "dead_letters", requests.REJECTS
    ).read()
    assert_rows_equal(
        dead_letters_df, [event for event in parsed_events if event["outcome"] != "OK"]
    )


def test_requests_and_addresses_share_json_parsing(spark, data):
    assert_parsing_is_shared(Tables(spark, data.path).trigger_events)


def test_request_intake_edge_cases(spark):
    parse_failed = ("Request Parsing Failed", None, None)
    missing_user = ("Missing user_code", None, None)
    message = json.dumps(
        insert({"userCode": 7, "code": 0, "transaction_id": "", "id": "0"})
    )
    cases = [
        ([{"value": json.loads(message)}], ("OK", "7", "0")),
        ([{"value": message}], ("OK", "7", "0")),
        ([{"value": encode_base64(message)}, "junk"], ("OK", "7", "0")),
        ([{"value": message + " trailing"}], ("SKIPPED_INVALID_VALUE", None, None)),
        ([{"value": None}], ("SKIPPED_INVALID_VALUE", None, None)),
        ([{"value": "{ }"}], ("SKIPPED_INVALID_VALUE", None, None)),
        ([{"value": "[1]"}], ("SKIPPED_INVALID_VALUE", None, None)),
        (
            [{"value": {"type": "insert", "data": [{}]}}],
            ("SKIPPED_NON_INSERT", None, None),
        ),
        ([{"value": {"type": "0", "data": [{}]}}], ("SKIPPED_NON_INSERT", None, None)),
        (
            [{"value": {"type": 0, "data": {"user_code": 7}}}],
            ("SKIPPED_EMPTY_DATA", None, None),
        ),
        ([{"value": {"other": 1}}], ("SKIPPED_EMPTY_DATA", None, None)),
        (
            [{"value": insert({"user_code": 0, "id": 1})}],
            ("SKIPPED_NO_USER_CODE", None, None),
        ),
        ([{"value": insert({"USER_CODE": 7})}], ("SKIPPED_NO_USER_CODE", None, None)),
        ([{"value": insert(None, {"user_code": 7})}], parse_failed),
        ([{"key": 1}], parse_failed),
        ("null", parse_failed),
        ("", missing_user),
        ('{"user_code": 7} {"user_code": 8}', missing_user),
        ({"userCode": 7}, missing_user),
        (
            {"user_code": "false", "txn_id": False, "txnId": [], "id": 5},
            ("OK", "false", "5"),
        ),
        ({"user_code": 10**30}, ("OK", str(10**30), None)),
        (
            {"a": '"', "user_code": LONG_INTEGER, "id": -LONG_INTEGER},
            ("OK", str(LONG_INTEGER), str(-LONG_INTEGER)),
        ),
        (
            {"user_code": f" {LONG_INTEGER},", "x": 1e300},
            ("OK", f" {LONG_INTEGER},", None),
        ),
        (
            {"body": json.dumps({"user_code": LONG_INTEGER})},
            ("OK", str(LONG_INTEGER), None),
        ),
        (
            [{"value": encode_base64(json.dumps(insert({"userCode": LONG_INTEGER})))}],
            ("OK", str(LONG_INTEGER), None),
        ),
        (f'{{"user_code": 7, {LONG_INTEGER}: 1}}', missing_user),
        ('{"user_code": 7}' + SPOOFED_END_MARKER, missing_user),
        ({"body": '{"user_code": 7}' + SPOOFED_END_MARKER}, missing_user),
        (
            [{"value": message + SPOOFED_END_MARKER}],
            ("SKIPPED_INVALID_VALUE", None, None),
        ),
        ({"user_code": 7, "body": None}, missing_user),
        ({"body": {}}, missing_user),
        ({"body": {"user_code": 7}}, parse_failed),
        ({"body": "0"}, parse_failed),
        ({"body": "e30", "isBase64Encoded": True}, parse_failed),
        ({"body": "e3\n0=", "isBase64Encoded": True}, missing_user),
        ({"body": "A", "isBase64Encoded": "no"}, parse_failed),
        (
            {"body": encode_base64(b"user_code=7\xff"), "isBase64Encoded": 1},
            ("OK", "7", None),
        ),
        ({"body": "user_code=&user%5Fcode=a+%C3%A9&id=1=%&id=2"}, ("OK", "a é", "1=%")),
    ]
    events_df = create_payloads_df(spark, TRIGGER_EVENTS, [case for case, _ in cases])
    results_by_id = index_by("event_id", requests.request_intake(events_df))
    for event_id, (payload, expected) in enumerate(cases):
        actual = pick(results_by_id[event_id], "outcome", "user_code", "txn_id")
        assert tuple(actual.values()) == expected, payload
    assert_parsing_is_shared(events_df)


def test_non_object_record_aborts_rest_of_batch(spark):
    valid_record = {"value": insert({"address": "a", "network": "trx"})}
    batch_df = create_payloads_df(
        spark, TRIGGER_EVENTS, [[valid_record, {}, None, valid_record]]
    )
    records = index_by("record_pos", triggers.parse_trigger_records(batch_df))
    outcomes = [records[position]["outcome"] for position in range(4)]
    assert outcomes == ["OK", "SKIPPED_INVALID_VALUE", "ABANDONED", "ABANDONED"]
    assert [
        row["chain"] for row in collect_rows(triggers.extract_trigger_rows(batch_df))
    ] == ["TRX"]


def test_batch_parsing_preserves_long_integers_and_rejects_spoofed_end_marker(spark):
    payload = json.dumps(
        [{"value": insert({"remark": "x" * 100_000, "user_code": LONG_INTEGER})}]
    )
    batches_df = create_payloads_df(
        spark, TRIGGER_EVENTS, [payload, payload + SPOOFED_END_MARKER]
    )
    assert [
        row["user_code"]
        for row in collect_rows(triggers.extract_trigger_rows(batches_df))
    ] == [str(LONG_INTEGER)]
    assert (
        index_by("event_id", triggers.summarise_batch_outcomes(batches_df))[1][
            "outcome"
        ]
        == "INVALID_EVENT"
    )


def test_ids_are_parsed_without_precision_loss(spark):
    cases = [
        (2**63 - 1, 2**63 - 1),
        (str(2**53 + 1), 2**53 + 1),
        ("+007", 7),
        ("-3", -3),
        *(
            (invalid_id, None)
            for invalid_id in (
                2**63,
                1.0,
                "1.0",
                " 1",
                "1\n",
                "1e3",
                "",
                True,
                [1],
                "٣",
            )
        ),
    ]
    message = insert(*({"id": raw_id} for raw_id, _ in cases))
    decoded = index_by(
        "row_pos",
        changes.decode_changes(create_payloads_df(spark, WITHDRAW_CDC, [message])),
    )
    assert [decoded[n]["id"] for n in range(len(cases))] == [
        expected_id for _, expected_id in cases
    ]


def test_only_well_formed_messages_produce_rows(spark):
    valid = insert("no object", {"id": 1})
    malformed = [
        None,
        "",
        [valid],
        json.dumps(valid) + "]",
        valid | {"type": "insert"},
        valid | {"data": {}},
    ]
    malformed.append(json.dumps(valid) + SPOOFED_END_MARKER)
    messages_df = create_payloads_df(spark, WITHDRAW_CDC, [valid, *malformed])
    decoded_df = changes.decode_changes(messages_df)
    assert [
        (row["msg_offset"], row["row_pos"]) for row in collect_rows(decoded_df)
    ] == [(0, 1)]
    assert changes.unreadable_messages(messages_df, decoded_df).count() == len(
        malformed
    )


def test_every_message_is_decoded_or_quarantined(spark, tiny, tmp_path):
    decoded_df = jobs.run_change_decode(spark, tiny.path, tmp_path)
    decoded_offsets = {row["msg_offset"] for row in collect_rows(decoded_df)}
    unreadable_df = SnapshotTable(
        spark, tmp_path / "unreadable_messages", WITHDRAW_CDC
    ).read()
    expected = [
        row
        for row in tiny.rows("withdraw_cdc")
        if row["msg_offset"] not in decoded_offsets
    ]
    assert_rows_equal(unreadable_df, expected)


def test_archive_merge_is_idempotent(spark, tiny, tmp_path):
    jobs.run_archive_merge(spark, tiny.path, tmp_path)
    rerun_df = jobs.run_archive_merge(spark, tiny.path, tmp_path)
    assert_rows_equal(rerun_df, tiny.stated("withdrawal_archive_merge"))
