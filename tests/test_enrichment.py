"""Tests for sanctions screening, wallet age and the refresh policy.

All addresses and service replies in this module are synthetic.
"""

import json
from datetime import timedelta

import pytest

from tests.support import enrichment_model as model
from tests.support import intake_model
from tests.support.rows import assert_rows_equal, index_by, create_df, pick
from tidegate.enrichment.refresh import (
    RefreshOptions,
    get_due_checks,
    build_refreshed_checks,
)
from tidegate.enrichment.replies import sanctions_screening, wallet_age
from tidegate.jobs.enrichment import run_enrichment
from tidegate.plans import DEFAULT_AS_OF, enrichment, streams
from tidegate.schemas import ADDRESS_CHECKS, SERVICE_REPLIES

WALLETS_SCHEMA = "destination_address string, chain string"
SPOOFED_END_MARKER_JSON = '{},"end of document"] junk'
ONE_DAY_AGO = DEFAULT_AS_OF - timedelta(days=1)


@pytest.fixture(scope="module")
def replies(data):
    return data.rows("service_replies")


@pytest.fixture(scope="module")
def refreshed(data, replies):
    return model.refreshed(
        data.rows("trigger_events"), data.rows("address_checks"), replies
    )


def make_reply(reply_id, service, body, **overrides):
    row = dict.fromkeys(SERVICE_REPLIES.names) | dict(
        reply_id=reply_id,
        service=service,
        chain="tron",
        address=f"a.{reply_id}",
        http_status=200,
    )
    return (
        row | {"body": body if isinstance(body, str) else json.dumps(body)} | overrides
    )


def screening_rows(replies):
    return [
        dict(row, address=address)
        for address, row in model.expected_screenings(replies).items()
    ]


def age_rows(replies):
    wallet_ages = model.expected_wallet_ages(replies).items()
    return [
        dict(row, explorer_chain=chain, address=address)
        for (chain, address), row in wallet_ages
    ]


def test_sanctions_screening(spark, data, replies):
    assert_rows_equal(
        enrichment.sanctions_screening(spark, data.path), screening_rows(replies)
    )


def test_wallet_age(spark, data, replies):
    assert_rows_equal(enrichment.wallet_age(spark, data.path), age_rows(replies))


def test_address_refresh_due(spark, data):
    expected = model.expected_due_checks(
        data.rows("trigger_events"), data.rows("address_checks")
    )
    assert_rows_equal(enrichment.address_refresh_due(spark, data.path), expected)


def test_job_is_idempotent_and_counts_processed_rows(spark, data, refreshed, tmp_path):
    for _ in range(2):
        result = run_enrichment(spark, data.path, tmp_path, DEFAULT_AS_OF)
        assert_rows_equal(result.checks, refreshed)
        assert result.rows_processed == len(
            intake_model.rows(data.rows("trigger_events"))
        )


def test_stream_matches_batch_job(spark, data, refreshed):
    assert_rows_equal(streams.enrichment_stream(spark, data.path), refreshed)


def test_keep_on_error_preserves_stored_values(spark, data, refreshed):
    stored_checks = {model.check_key(row): row for row in data.rows("address_checks")}

    def apply_keep_on_error(row):
        column = (
            "is_sanctioned"
            if row["check_kind"] == "SANCTIONS"
            else "destination_age_hours"
        )
        stored_value = stored_checks.get(model.check_key(row), {}).get(column)
        return (
            row | {column: stored_value}
            if row["status"] == "ERROR" and stored_value is not None
            else row
        )

    expected = list(map(apply_keep_on_error, refreshed))
    assert expected != refreshed
    assert_rows_equal(enrichment.enrichment_keep_on_error(spark, data.path), expected)


def test_sanctions_changes(spark, data, replies):
    screenings = model.expected_screenings(replies)
    withdrawals = data.rows("withdrawals")
    expected = []
    for stored_check in data.rows("address_checks"):
        address = stored_check["destination_address"]
        screening = (
            screenings.get(address)
            if stored_check["check_kind"] == "SANCTIONS"
            else None
        )
        if screening and screening["is_sanctioned"] != bool(
            stored_check["is_sanctioned"]
        ):
            address_withdrawals = [
                row for row in withdrawals if row["address"] == address
            ]
            removal_kind = "LOST_TO_ERROR" if screening["last_error"] else "CLEARED"
            expected.append(
                dict(
                    pick(stored_check, "destination_address", "chain"),
                    change_kind=(
                        "NEW_HIT" if screening["is_sanctioned"] else removal_kind
                    ),
                    last_error=screening["last_error"],
                    n_withdrawals=len({row["id"] for row in address_withdrawals}),
                    n_users=len(
                        {row["user_code"] for row in address_withdrawals} - {None}
                    ),
                )
            )
    assert_rows_equal(enrichment.sanctions_changes(spark, data.path), expected)


def test_screening_reply_edge_cases(spark):
    values = (None, {}, "x", [], [None], "", " ", "[]", "0", {"a": None}, 0, 1.5, True)
    bodies = [
        {},
        [],
        "",
        "{} {}",
        SPOOFED_END_MARKER_JSON,
        *({"identifications": value} for value in values),
    ]
    rows = [
        make_reply(reply_id, "SCREENING", body) for reply_id, body in enumerate(bodies)
    ]
    hit = {"identifications": [{}]}
    rows += [
        make_reply(status, "SCREENING", hit, http_status=status)
        for status in (199, 204, 300)
    ]
    rows += [
        make_reply(50, "SCREENING", hit, error=""),
        make_reply(51, "SCREENING", hit, http_status=None),
    ]
    rows += [make_reply(52, "SCREENING", hit, error="API_KEY_MISSING")]
    assert_rows_equal(
        sanctions_screening(create_df(spark, SERVICE_REPLIES, rows)),
        screening_rows(rows),
    )


def test_first_seen_timestamp_edge_cases(spark):
    timestamps = [
        "2024-01-30T00:00:00Z",
        "2024-01-30 08:00:00+08:00",
        "2024-01-30T08:00+0530",
        "2024-01-30T08-03",
        "20240130T080000Z",
        "2024-02-01T00:00:00,1234567Z",
        "2024-01-30",
        "2024-01-30T08:00",
        "2023-02-29T00:00:00Z",
        "2023-13-01",
        "2024-01-30T25:00:00Z",
        "2024-01-30T00:00:00 UTC",
        "2024",
        "08:00:00Z",
        20240130,
        {"nested": 1},
    ]
    wallets = [
        {"address": {}, "address_data": {"first_seen": timestamp}}
        for timestamp in timestamps
    ]
    wallets += [
        None,
        [],
        0,
        [1],
        "text",
        {"address": "text"},
        {"address": 0, "address_data": 1},
    ]
    rows = [
        make_reply(n, "EXPLORER", {"data": {f"a.{n}": wallet}})
        for n, wallet in enumerate(wallets)
    ]
    rows += [make_reply(50, "EXPLORER", {}), make_reply(51, "EXPLORER", {"data": None})]
    rows += [make_reply(52, "EXPLORER", SPOOFED_END_MARKER_JSON)]
    assert_rows_equal(
        wallet_age(create_df(spark, SERVICE_REPLIES, rows), DEFAULT_AS_OF),
        age_rows(rows),
    )


def test_check_ttl_is_exactly_one_day(spark):
    check_times = {
        "fresh": ONE_DAY_AGO,
        "stale": ONE_DAY_AGO - timedelta(microseconds=1),
    }
    stored_checks = [
        (address, "TRX", "AGE", "CHECKED", None, 1.0, None, checked_at)
        for address, checked_at in check_times.items()
    ]
    wallets_df = create_df(
        spark, WALLETS_SCHEMA, [(address, "TRX") for address in check_times]
    )
    due_df = get_due_checks(
        wallets_df, create_df(spark, ADDRESS_CHECKS, stored_checks), DEFAULT_AS_OF
    )
    assert list(
        index_by("destination_address", due_df.where("check_kind = 'AGE'"))
    ) == ["stale"]


@pytest.mark.parametrize(
    ("options", "error", "flag", "hours"),
    [
        (RefreshOptions(), "HTTPError_500", False, None),
        (RefreshOptions(keep_on_error=True), "HTTPError_500", True, 5.0),
        (RefreshOptions(False, False), "API_KEY_MISSING", False, None),
    ],
)
def test_failed_refresh_respects_options(spark, options, error, flag, hours):
    stored_checks = [
        ("a", "TRX", "SANCTIONS", "CHECKED", True),
        ("a", "TRX", "AGE", "CHECKED", None, 5.0, ONE_DAY_AGO),
    ]
    failures = [
        make_reply(reply_id, service, {}, address="a", http_status=500)
        for reply_id, service in enumerate(("SCREENING", "EXPLORER"))
    ]
    wallets_df = create_df(spark, WALLETS_SCHEMA, [("a", "TRX")])
    due_df = get_due_checks(
        wallets_df, create_df(spark, ADDRESS_CHECKS, stored_checks), DEFAULT_AS_OF
    )
    refreshed_df = build_refreshed_checks(
        due_df, create_df(spark, SERVICE_REPLIES, failures), DEFAULT_AS_OF, options
    )
    rows = index_by("check_kind", refreshed_df)
    assert {(row["status"], row["last_error"]) for row in rows.values()} == {
        ("ERROR", error)
    }
    assert rows["SANCTIONS"]["is_sanctioned"] is flag
    assert rows["AGE"]["destination_age_hours"] == hours
    assert rows["AGE"]["first_seen_at"] == ONE_DAY_AGO
