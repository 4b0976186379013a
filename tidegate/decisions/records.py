"""Decision output records: journal entries and the audit rows and alerts derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.decisions.routing import (
    SOURCE_NO_DATA,
    SOURCE_RULE,
    HAS_FEATURES,
    RESULTS,
    RULE_DECISION,
)
from tidegate.decisions.rules import HIT_TYPE
from tidegate.functions.literals import struct_of
from tidegate.functions.payloads import serialize_json
from tidegate.operators.frames import with_columns, aggregate_by
from tidegate.schemas import FEATURES, Schema

# String constants used in the audit log and alerts.
NO_DATA_NARRATIVE = "Risk data not found in rt.risk_features."
MISSING_TXN_ID = "None"
ALERT_TITLE = "Risk Decision: "
NO_REASON = "No details provided"

_SHOULD_ALERT = "decision IN ('HOLD', 'REJECT')"

JOURNAL = RESULTS.plus(
    requested_txn_id="string",
    feature_match="string",
    update_time="timestamp",
    rapid_cycling="boolean",
    sanctions_status="string",
    confidence="double",
    decision_valid="boolean",
    hit=HIT_TYPE,
    features_snapshot="string",
)

AUDIT_LOG = Schema.of(
    "event_id",
    "stage",
    event_id="bigint",
    stage="int",
    user_code="string",
    txn_id="string",
    decision="string",
    primary_threat="string",
    confidence="double",
    narrative="string",
    features_snapshot="string",
    decision_source="string",
    llm_reasoning="string",
)

ALERTS = Schema.of(
    "event_id",
    event_id="bigint",
    title="string",
    user_code="string",
    txn_id="string",
    token="string",
    amount="double",
    primary_threat="string",
    risk_score="int",
    source="string",
    reason="string",
)


def with_feature_snapshot(
    resolved_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add a JSON snapshot of all features. Those outside ``FEATURES`` are kept only in the JSON."""
    snapshot_expr = (
        f"IF({HAS_FEATURES}, {serialize_json(struct_of(feature_names))}, '{{}}')"
    )
    extra_cols = (name for name in feature_names if name not in FEATURES.columns)
    return with_columns(resolved_df, features_snapshot=snapshot_expr).drop(*extra_cols)


def audit_rows(journal: DataFrame) -> DataFrame:
    """Return one row per stage: any rule hit, then the final decision unless a rule made it."""
    final_expr = "struct(decision, primary_threat, risk_score, confidence, reasons[0] AS reason, source)"
    stages_expr = f"""array_compact(array(
        CASE WHEN hit IS NOT NULL THEN {RULE_DECISION} END,
        CASE WHEN source <> '{SOURCE_RULE}' THEN {final_expr} END))"""
    narrative_expr = (
        f"IF(ruling.source = '{SOURCE_NO_DATA}', '{NO_DATA_NARRATIVE}', ruling.reason)"
    )
    return journal.selectExpr(
        "*", f"posexplode({stages_expr}) AS (position, ruling)"
    ).selectExpr(
        "event_id",
        "position + 1 AS stage",
        "user_code",
        f"coalesce(txn_id, '{MISSING_TXN_ID}') AS txn_id",
        "ruling.decision AS decision",
        "ruling.primary_threat AS primary_threat",
        "ruling.confidence AS confidence",
        f"{narrative_expr} AS narrative",
        "features_snapshot",
        "ruling.source AS decision_source",
        f"{narrative_expr} AS llm_reasoning",
    )


def alerts(results: DataFrame) -> DataFrame:
    """Return an alert for each result whose final decision is HOLD or REJECT."""
    return results.where(_SHOULD_ALERT).selectExpr(
        "event_id",
        f"concat('{ALERT_TITLE}', decision) AS title",
        "user_code",
        "txn_id",
        "withdraw_currency AS token",
        "withdrawal_amount AS amount",
        "primary_threat",
        "risk_score",
        "source",
        f"coalesce(get(reasons, 0), '{NO_REASON}') AS reason",
    )


def with_alert_status(results: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add ``alert_status``: DELIVERED, FAILED or QUEUED, or null if the result has no alert."""
    delivery_status_df = aggregate_by(
        deliveries_df, ["event_id"], delivered="any(delivered)"
    )
    status_expr = "CASE delivered WHEN true THEN 'DELIVERED' WHEN false THEN 'FAILED' ELSE 'QUEUED' END"
    joined_df = results.join(delivery_status_df, "event_id", "left")
    return with_columns(
        joined_df, alert_status=f"IF({_SHOULD_ALERT}, {status_expr}, NULL)"
    ).drop("delivered")
