"""Queries for decisions and for reports on the underlying rules and reviews."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions import (
    outcome_reports,
    resolution,
    review,
    routing,
    rule_reports,
    rules,
)
from tidegate.decisions.reconciliation import reconcile_transactions
from tidegate.features.history import historical_features
from tidegate.ingest.changes import decode_changes
from tidegate.ingest.requests import accepted_requests, request_intake
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs import services
from tidegate.jobs.decisions import get_active_rules, run_case_export, run_decisions
from tidegate.jobs.end_to_end import run_end_to_end
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


def _rescore_features(tables: Tables) -> DataFrame:
    return routing.rescore(
        tables.stored_features, get_active_rules(tables), tables.service_replies
    )


def withdrawal_risk_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh address checks, compute features and return a decision for every request."""
    outputs = run_end_to_end(spark, data_dir, ScratchDir(spark).location, as_of)
    columns = [*routing.RESULTS.names, "feature_match", "sanctions_status"]
    return outputs.journal.read().selectExpr(*columns)


def decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PASS, HOLD or REJECT for each trigger event that contains a request."""
    return run_decisions(spark, data_dir, ScratchDir(spark).location).results.read()


def decision_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per stage of each decision, with its input features."""
    return run_decisions(spark, data_dir, ScratchDir(spark).location).audit_log.read()


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each request with a final decision of HOLD or REJECT."""
    return run_decisions(spark, data_dir, ScratchDir(spark).location).alerts.read()


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each alert to ``spark.tidegate.webhook.url``. If unset, alerts remain undelivered."""
    output_dir = ScratchDir(spark).location
    run_decisions(spark, data_dir, output_dir)
    return services.run_alert_delivery(spark, output_dir)


def decide_every_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision for every withdrawal row in each trigger batch, not just the first."""
    tables = Tables(spark, data_dir)
    requests = extract_trigger_rows(tables.trigger_events).where(
        "user_code IS NOT NULL"
    )
    position_columns = ["event_id", "record_pos", "row_pos"]
    decisions = routing.decide(
        requests.selectExpr(*position_columns, "user_code", "txn_id"),
        tables.stored_features,
        get_active_rules(tables),
        tables.service_replies,
    )
    return decisions.selectExpr(
        *position_columns, "requested_txn_id", *routing.RESULT_COLUMNS
    )


def decision_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each new withdrawal has its own features and decision, and the reason if not."""
    tables = Tables(spark, data_dir)
    changes = decode_changes(tables.withdraw_cdc)
    return reconcile_transactions(
        changes, tables.trigger_events, tables.accounts, tables.stored_features
    )


def feature_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature row used to score each request."""
    tables = Tables(spark, data_dir)
    requests = accepted_requests(request_intake(tables.trigger_events))
    return resolution.resolve_features(requests, tables.stored_features).selectExpr(
        "event_id",
        "user_code",
        "requested_txn_id",
        "feature_match",
        "txn_id",
        "update_time",
        "withdrawal_amount",
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest feature row, the fallback when a request has no exact match."""
    return resolution.latest_features(Tables(spark, data_dir).stored_features)


def first_matching_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first active rule that matches each stored transaction."""
    tables = Tables(spark, data_dir)
    return rules.first_matching_rule(tables.stored_features, get_active_rules(tables))


def rescore_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every stored transaction using the current rules and recorded review verdicts."""
    return _rescore_features(Tables(spark, data_dir)).selectExpr(
        "user_code",
        "txn_id",
        "hit.rule_id AS rule_id",
        "decision",
        "primary_threat",
        "risk_score",
        "confidence",
        "source",
    )


def review_cases(
    spark: SparkSession, data_dir: str, prompt: str = review.PROMPT
) -> DataFrame:
    """Return the review case for each transaction put on hold by a rule."""
    return run_case_export(spark, data_dir, ScratchDir(spark).location, prompt).drop(
        "prompted_case"
    )


def review_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict, if any, from each raw review response."""
    parsed = review.parse_replies(Tables(spark, data_dir).service_replies)
    return parsed.selectExpr("reply_id", "outcome", "verdict.*")


def review_verdicts(
    spark: SparkSession, data_dir: str, configured: bool = True
) -> DataFrame:
    """Return the final verdict for each reviewed case, falling back to HOLD."""
    return review.review_verdicts(Tables(spark, data_dir).service_replies, configured)


def live_case_review(
    spark: SparkSession, data_dir: str, prompt: str = review.PROMPT
) -> DataFrame:
    """Send each held case to ``spark.tidegate.review.url``. If unset, cases remain on hold."""
    return services.run_case_review(spark, data_dir, ScratchDir(spark).location, prompt)


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's evaluation order and whether it is invalid or fails on some rows."""
    tables = Tables(spark, data_dir)
    all_rules = rules.RuleSet.load(tables.risk_rules)
    return rule_reports.rule_validation(tables.stored_features, all_rules)


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each active rule matches, is the first match and detects confirmed fraud."""
    tables = Tables(spark, data_dir)
    rule_set = get_active_rules(tables)
    return rule_reports.rule_hit_report(
        tables.stored_features, rule_set, tables.accounts
    )


def historical_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the active and draft rules on the full archive using point-in-time features."""
    tables = Tables(spark, data_dir)
    rule_set = rules.RuleSet.load(tables.risk_rules, statuses=("ACTIVE", "DRAFT"))
    return rule_reports.rule_hit_report(
        historical_features(tables), rule_set, tables.accounts
    )


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how routing would change if the draft rules were activated."""
    tables = Tables(spark, data_dir)
    rule_set = rules.RuleSet.load(tables.risk_rules, statuses=("ACTIVE", "DRAFT"))
    return rule_reports.rule_change_backtest(tables.stored_features, rule_set)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every possible threshold for four features."""
    tables = Tables(spark, data_dir)
    return rule_reports.rule_threshold_sweep(tables.stored_features, tables.accounts)


def reviewer_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review outcomes for the transactions held by each rule."""
    tables = Tables(spark, data_dir)
    rule_set = get_active_rules(tables)
    return outcome_reports.override_report(
        tables.stored_features, rule_set, tables.service_replies
    )


def daily_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decisions by business day, source and outcome, with totals."""
    return outcome_reports.daily_summary(_rescore_features(Tables(spark, data_dir)))


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with transactions still on hold, ranked by review priority."""
    return outcome_reports.review_queue(_rescore_features(Tables(spark, data_dir)))
