"""Calls to outside services, answered by functions in place of the network.

The URLs, the token and all replies here are made up for the tests.
"""

import json
import urllib.error
import urllib.parse
from collections import Counter
from io import BytesIO
from types import SimpleNamespace

import pytest

from tests.support import enrichment_model
from tests.support.arrivals import dying_after
from tests.support.rows import index_by, create_df, collect_rows
from tidegate.decisions.records import ALERTS
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs import services
from tidegate.jobs.decisions import DELIVERY_LOG_SCHEMA, DecisionOutputs
from tidegate.jobs.enrichment import run_enrichment
from tidegate.jobs.stores import check_table, reply_log
from tidegate.plans import DEFAULT_AS_OF, decisions, enrichment
from tidegate.schemas import ADDRESS_CHECKS, TRIGGER_EVENTS
from tidegate.sinks.tables import AppendTable
from tidegate.sources.http import Endpoint
from tidegate.sources.streams import read_file_stream
from tidegate.sources.tables import Tables
from tidegate.streaming import scoring

TOKEN = "made-up-token"


def test_requests_follow_the_settings_and_failures_hide_the_token(
    spark, configure, monkeypatch
):
    settings = dict(
        url="https://x.invalid/{address}?key={token}", token=TOKEN, tokenHeader="Key"
    )
    configure(
        {f"spark.tidegate.screening.{name}": value for name, value in settings.items()}
    )
    endpoint = Endpoint.from_settings(spark, "screening")
    failures = [
        urllib.error.HTTPError("", 429, "", {}, BytesIO(b"slow down")),
        urllib.error.URLError(TimeoutError(TOKEN)),
    ]

    def refuse(request, timeout):
        assert request.full_url == f"https://x.invalid/..%2Fa%20%3F?key={TOKEN}"
        assert (request.get_method(), request.get_header("Key"), timeout) == (
            "GET",
            TOKEN,
            5,
        )
        raise failures.pop(0)

    monkeypatch.setattr("urllib.request.urlopen", refuse)
    throttled, silent = (endpoint.call({"address": "../a ?"}, 5) for _ in range(2))
    assert (throttled["http_status"], throttled["body"]) == (429, "slow down")
    assert silent["error"] == "TimeoutError"
    assert TOKEN not in repr(endpoint)


def test_looked_up_replies_feed_the_refresh(spark, tiny, tmp_path):
    def answer(request, _timeout):
        wallet = {"address": {"first_seen": "2024-01-30T00:00:00Z"}}
        address = urllib.parse.unquote(request.full_url.rpartition("/")[2])
        return (
            200,
            json.dumps({"identifications": [1], "data": {address: wallet}}).encode(),
        )

    tables = Tables(spark, tiny.path)
    replies = services.look_up_addresses(
        extract_trigger_rows(tables.trigger_events),
        tables.address_checks,
        DEFAULT_AS_OF,
        Endpoint("https://screening.invalid/{address}", tasks=2, transport=answer),
        Endpoint(
            "https://explorer.invalid/{chain}/{address}", tasks=2, transport=answer
        ),
        reply_log(spark, tmp_path / "log"),
    )
    asked = [
        (r["service"], r["chain"], r["address"])
        for r in index_by("reply_id", replies).values()
    ]
    assert len(asked) == len(set(asked))

    run = run_enrichment(
        spark,
        tiny.path,
        tmp_path / "checks",
        DEFAULT_AS_OF,
        replies_location=tmp_path / "log",
    )
    checks = {enrichment_model.check_key(row): row for row in collect_rows(run.checks)}
    for work in enrichment_model.expected_due_checks(
        tiny.rows("trigger_events"), tiny.rows("address_checks")
    ):
        row = checks[enrichment_model.check_key(work)]
        assert row["is_sanctioned"] is (
            True if work["check_kind"] == "SANCTIONS" else None
        )
        assert row["destination_age_hours"] == (
            24.0 if work["explorer_chain"] else None
        )


def test_reviews_are_retried_until_settled_and_then_not_asked_again(
    spark, tmp_path, monkeypatch
):
    pauses = []
    monkeypatch.setattr(services, "time", SimpleNamespace(sleep=pauses.append))

    def answer(request, timeout):
        prompt = json.loads(request.data)["contents"][0]["parts"][0]["text"]
        assert (prompt.startswith("Assess this."), timeout) == (True, 30)
        case = prompt.rpartition("\n")[2]
        asked_before = (tmp_path / case).exists()
        (tmp_path / case).touch()
        if case == "down" or (case == "flaky" and not asked_before):
            raise TimeoutError
        part = {"text": '{"final_decision": "PASS"}'}
        return (
            200,
            json.dumps({"candidates": [{"content": {"parts": [part]}}]}).encode(),
        )

    layout = "user_code string, txn_id string, case_json string"
    cases = create_df(
        spark, layout, [("1", name, name) for name in ("fine", "flaky", "down")]
    )
    model = Endpoint("https://model.invalid", tasks=2, transport=answer)
    log = reply_log(spark, tmp_path / "log")
    for calls_while_down in (3, 6):
        verdicts = collect_rows(
            services.request_reviews(cases, "Assess this.", model, log)
        )
        threats = {row["txn_id"]: row["primary_threat"] for row in verdicts}
        assert threats == {"fine": "NONE", "flaky": "NONE", "down": "AI_NET_ERR"}
        calls = Counter(
            row["txn_id"] for row in index_by("reply_id", log.read()).values()
        )
        assert calls == {"fine": 1, "flaky": 2, "down": calls_while_down}
    assert pauses == [1, 1, 1, 1]


@pytest.mark.parametrize("work", ["lookups", "reviews", "alerts"])
def test_a_stopped_run_does_not_repeat_the_chunks_it_stored(spark, tmp_path, work):
    def answer(request, _timeout):
        with (tmp_path / "calls").open("a") as calls:
            print(request.full_url, file=calls)
        return 200, b"{}"

    endpoint = Endpoint("https://any.invalid/", tasks=1, chunk=3, transport=answer)
    replies = reply_log(spark, tmp_path / "log")
    numbers = spark.range(8).selectExpr("id", "string(id) AS name")

    def run():
        if work == "lookups":
            rows = numbers.selectExpr("name AS address", "'UNKNOWN' AS chain")
            checks = ADDRESS_CHECKS.empty(spark)
            services.look_up_addresses(
                rows, checks, DEFAULT_AS_OF, endpoint, None, replies
            )
        elif work == "reviews":
            cases = numbers.selectExpr(
                "'1' AS user_code", "name AS txn_id", "name AS case_json"
            )
            services.request_reviews(cases, "", endpoint, replies)
        else:
            alerts = create_df(spark, ALERTS, zip(range(8)))
            log = AppendTable(spark, tmp_path / "log", DELIVERY_LOG_SCHEMA)
            services.deliver_alerts(alerts, endpoint, log)

    with dying_after(2, tmp_path / "log"):
        run()
    assert len((tmp_path / "calls").read_text().splitlines()) == 6
    run()
    assert len((tmp_path / "calls").read_text().splitlines()) == 8


def test_streams_call_the_services_themselves(spark, tiny, tmp_path, monkeypatch):
    def answer(_request, _timeout):
        content = {"parts": [{"text": '{"final_decision": "REJECT"}'}]}
        body = {"identifications": [1], "candidates": [{"content": content}]}
        return 200, json.dumps(body).encode()

    endpoint = Endpoint("https://any.invalid", tasks=2, transport=answer)
    configured = {"screening": endpoint, "review": endpoint, "webhook": endpoint}
    settings = SimpleNamespace(from_settings=lambda _spark, name: configured.get(name))
    monkeypatch.setattr(scoring, "Endpoint", settings)

    def run(start):
        table, checkpoint, log = (
            tmp_path / start.__name__ / name for name in ("out", "cp", "log")
        )
        events = read_file_stream(
            spark, f"{tiny.path}/trigger_events.parquet", TRIGGER_EVENTS
        )
        query = start(
            spark, tiny.path, table, checkpoint, replies_location=log, events=events
        )
        query.awaitTermination()
        return table

    checks = check_table(spark, run(scoring.start_enrichment_stream)).read()
    checks = checks.where("last_checked_at > now() - INTERVAL 1 HOUR")
    outcomes = (
        checks.select("check_kind", "is_sanctioned", "last_error").distinct().collect()
    )
    assert sorted(outcomes) == [
        ("AGE", None, "API_KEY_MISSING"),
        ("SANCTIONS", True, None),
    ]
    outputs = DecisionOutputs(spark, run(scoring.start_decision_stream))
    delivered = index_by("event_id", outputs.deliveries.read().where("delivered"))
    assert delivered.keys() == index_by("event_id", outputs.alerts.read()).keys()
    results = collect_rows(outputs.results.read())
    assert {
        row["decision"] for row in results if row["source"] == "AI_AGENT_REVIEW"
    } == {"REJECT"}


def test_only_undelivered_alerts_are_posted_again(spark, tmp_path):
    def answer(request, timeout):
        message = json.loads(request.data)
        assert (message["text"].startswith("Risk Decision: HOLD"), timeout) == (True, 2)
        return (500 if message["alert"]["event_id"] == 2 else 200), b""

    alerts = create_df(
        spark, ALERTS, [(number, "Risk Decision: HOLD") for number in (1, 2)]
    )
    webhook = Endpoint("https://chat.invalid", tasks=2, transport=answer)
    log = AppendTable(spark, tmp_path, DELIVERY_LOG_SCHEMA)
    for expected in ({1: True, 2: False}, {2: False}):
        attempts = collect_rows(services.deliver_alerts(alerts, webhook, log))
        assert {row["event_id"]: row["delivered"] for row in attempts} == expected


def test_unconfigured_services_are_reported_and_not_called(spark, tiny):
    for query in (enrichment.live_address_lookup, decisions.alert_delivery):
        assert {row["error"] for row in collect_rows(query(spark, tiny.path))} == {
            "API_KEY_MISSING"
        }
    verdicts = collect_rows(decisions.live_case_review(spark, tiny.path))
    assert {(row["final_decision"], row["is_fallback"]) for row in verdicts} == {
        ("HOLD", True)
    }
