"""Jobs that call external services: address lookups, case reviews and alert delivery.

These jobs only log each service's replies, and scoring reads those logs. A service failure
therefore never fails a job or rolls back a decision, and every decision can be replayed.
"""

import time
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions import review
from tidegate.enrichment.refresh import get_due_checks, requested_addresses
from tidegate.enrichment.replies import sanctions_screening, wallet_age
from tidegate.functions.literals import timestamp_literal, record
from tidegate.functions.payloads import serialize_json
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs.decisions import DecisionOutputs, get_active_rules
from tidegate.jobs.stores import open_inputs, read_features, reply_log
from tidegate.operators.frames import with_columns, union_by_name
from tidegate.schemas import SERVICE_REPLIES
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import AppendTable
from tidegate.sources.http import Endpoint, call_service
from tidegate.sources.tables import Tables, read_table

# Request timeouts, in seconds.
LOOKUP_TIMEOUT = 5
REVIEW_TIMEOUT = 30
ALERT_TIMEOUT = 2

# Successful lookup replies are reused for this long, so an interrupted run can resume.
REPLY_CACHE_TTL = timedelta(hours=1)


def _call_in_chunks(
    requests: DataFrame, endpoint: Endpoint | None, timeout: float
) -> Iterator[DataFrame]:
    """Yield service replies one chunk at a time. Callers must write each chunk before the next."""
    if endpoint is None:
        yield call_service(requests, None, timeout)
        return
    with ScratchDir(requests.sparkSession) as scratch:
        for chunk in scratch.keep_in_chunks(requests, endpoint.chunk):
            yield call_service(chunk, endpoint, timeout)


def _get_max_reply_id(log: AppendTable) -> int:
    """Return the highest ``reply_id`` in the log, or 0 if it is empty.

    IDs increase with each write, so the newest non-empty folder contains the maximum.
    """
    for folder in log.current_folders():
        (max_id,) = (
            read_table(log.spark, folder, log.schema)
            .selectExpr("max(reply_id)")
            .first()
        )
        if max_id is not None:
            return max_id
    return 0


def _append_replies(replies: DataFrame, log: AppendTable) -> None:
    """Append replies to a log with the ``service_replies`` schema, assigning increasing IDs."""
    reply_id = f"{_get_max_reply_id(log) + 1} + monotonically_increasing_id()"
    log.append(
        with_columns(
            union_by_name(SERVICE_REPLIES.empty(log.spark), replies), reply_id=reply_id
        )
    )


def look_up_addresses(
    trigger_rows: DataFrame,
    checks: DataFrame,
    as_of: datetime,
    screening: Endpoint | None,
    explorer: Endpoint | None,
    log: AppendTable,
) -> DataFrame:
    """Call the screening and explorer services for addresses due a check; return recent replies.

    Each address is screened once, even if it appears on multiple chains. Both URLs may contain an
    ``{address}`` placeholder, and the explorer URL may also contain ``{chain}``.
    """
    is_recent = (
        f"replied_at >= {timestamp_literal(datetime.now(UTC) - REPLY_CACHE_TTL)}"
    )
    recent_replies = log.read().where(is_recent)
    cached_screenings = sanctions_screening(recent_replies)
    cached_ages = wallet_age(recent_replies, as_of).withColumnRenamed(
        "explorer_chain", "chain"
    )
    with ScratchDir(log.spark) as scratch:
        due_checks = get_due_checks(requested_addresses(trigger_rows), checks, as_of)
        wallet_columns = ["explorer_chain AS chain", "destination_address AS address"]
        due_checks = scratch.keep(due_checks.selectExpr("check_kind", *wallet_columns))
        screening_requests = (
            due_checks.where("check_kind = 'SANCTIONS'")
            .selectExpr("address")
            .distinct()
        )
        age_requests = due_checks.where("chain IS NOT NULL").selectExpr(
            "chain", "address"
        )
        for service, endpoint, requests, cached in (
            ("SCREENING", screening, screening_requests, cached_screenings),
            ("EXPLORER", explorer, age_requests, cached_ages),
        ):
            requests = requests.join(
                cached.where("last_error IS NULL"), requests.columns, "left_anti"
            )
            for replies in _call_in_chunks(requests, endpoint, LOOKUP_TIMEOUT):
                _append_replies(
                    with_columns(replies, service=f"'{service}'", attempt="1"), log
                )
    return log.read().where(f"{is_recent} AND service <> 'REVIEWER'")


def request_reviews(
    cases: DataFrame, prompt: str, model: Endpoint | None, log: AppendTable
) -> DataFrame:
    """Send each case to the model up to three times, log the replies, and return all verdicts.

    Retries are one second apart. Cases that already have a terminal reply in the log are skipped,
    so an interrupted run can resume.
    """
    if model is None:
        return review.case_verdicts(cases, None)
    text_part = record(text=review.prompted_case(prompt))
    payload = record(contents=f"array({record(parts=f'array({text_part})')})")
    with ScratchDir(log.spark) as scratch:
        pending = cases.selectExpr(*review.CASE_KEY, "case_json").dropna()
        for attempt in range(1, review.MAX_ATTEMPTS + 1):
            logged_replies = review.filter_replies_for_cases(log.read(), pending)
            terminal_replies = review.parse_replies(logged_replies).where(
                review.IS_TERMINAL_REPLY
            )
            pending, metrics = scratch.keep_measured(
                pending.join(terminal_replies, review.CASE_KEY, "left_anti"),
                n="count(*)",
            )
            if not metrics["n"]:
                break
            if attempt > 1:
                time.sleep(review.RETRY_DELAY_SECONDS)
            requests = pending.selectExpr(
                *review.CASE_KEY, f"to_json({payload}) AS request_body"
            )
            for replies in _call_in_chunks(requests, model, REVIEW_TIMEOUT):
                _append_replies(
                    with_columns(replies, service="'REVIEWER'", attempt=str(attempt)),
                    log,
                )
    return review.case_verdicts(cases, log.read())


def post_alerts(alerts: DataFrame, webhook: Endpoint | None, log: AppendTable) -> None:
    """Post each alert once and record the outcome in a log with ``DELIVERY_LOG_SCHEMA``.

    The payload includes ``event_id`` so that receivers can deduplicate posts from retried tasks.
    """
    summary = """format_string('%s%nUser %s, transaction %s: %s %s%nThreat %s, score %s, by %s%n%s',
        title, user_code, txn_id, amount, token, primary_threat, risk_score, source, reason)"""
    payload = serialize_json(record(text=summary, alert="struct(*)"))
    requests = alerts.selectExpr("event_id", "title", f"{payload} AS request_body")
    for attempts in _call_in_chunks(requests, webhook, ALERT_TIMEOUT):
        log.append(
            with_columns(
                attempts, delivered="(http_status BETWEEN 200 AND 299) IS TRUE"
            )
        )


def deliver_alerts(
    alerts: DataFrame, webhook: Endpoint | None, log: AppendTable
) -> DataFrame:
    """Post the alerts not yet logged as delivered, and return this run's attempts."""
    prior_attempts = log.read()
    post_alerts(
        alerts.join(prior_attempts.where("delivered"), "event_id", "left_anti"),
        webhook,
        log,
    )
    return (
        log.read()
        .join(prior_attempts, ["event_id", "replied_at"], "left_anti")
        .select(prior_attempts.columns)
    )


def run_address_lookup(
    spark: SparkSession,
    input_location: str,
    replies_location: str,
    as_of: datetime,
    *,
    checks_location: str | None = None,
) -> DataFrame:
    """Call the configured ``screening`` and ``explorer`` services for each address due a check."""
    tables = open_inputs(spark, input_location, checks=checks_location)
    return look_up_addresses(
        extract_trigger_rows(tables.trigger_events),
        tables.address_checks,
        as_of,
        Endpoint.from_settings(spark, "screening"),
        Endpoint.from_settings(spark, "explorer"),
        reply_log(spark, replies_location),
    )


def run_case_review(
    spark: SparkSession,
    input_location: str,
    replies_location: str,
    prompt: str,
    *,
    features_location: str | None = None,
) -> DataFrame:
    """Call the configured ``review`` service for each held transaction without a verdict."""
    tables = Tables(spark, input_location)
    features = read_features(tables, features_location)
    cases = review.review_cases(features, get_active_rules(tables, features))
    model = Endpoint.from_settings(spark, "review")
    return request_reviews(cases, prompt, model, reply_log(spark, replies_location))


def run_alert_delivery(spark: SparkSession, decisions_location: str) -> DataFrame:
    """Post the outbox's undelivered alerts to the configured ``webhook``."""
    outputs = DecisionOutputs(spark, decisions_location)
    webhook = Endpoint.from_settings(spark, "webhook")
    return deliver_alerts(outputs.alerts.require(), webhook, outputs.deliveries)
