"""Decision routing: apply the rules, then use the review verdict for rows with a HOLD action."""

from pyspark.sql import DataFrame

from tidegate.decisions import review
from tidegate.decisions.resolution import resolve_features
from tidegate.decisions.rules import ACTIONS, RuleSet, with_first_hit
from tidegate.functions.literals import record, text, string_list_literal
from tidegate.operators.frames import with_columns
from tidegate.schemas import Schema
from tidegate.sinks.folders import materialize

# Decision sources and fixed reasons. Downstream systems match on these exact strings.
SOURCE_NO_DATA = "NO_DATA"
SOURCE_RULE = "RULE_ENGINE_RULES"
SOURCE_REVIEW = "AI_AGENT_REVIEW"
SOURCE_DEFAULT = "RULE_ENGINE_DEFAULT_PASS"
NO_DATA_REASON = "Risk Data Not Found"
DEFAULT_REASON = (
    "No whitelist/blacklist/greylist or dynamic rule triggered. Default PASS."
)

HAS_FEATURES = "feature_match <> 'NO_DATA'"

RESULT_COLUMNS = {
    "user_code": "string",
    "txn_id": "string",
    "decision": "string",
    "reasons": "array<string>",
    "risk_score": "int",
    "primary_threat": "string",
    "source": "string",
    "withdrawal_amount": "double",
    "withdraw_currency": "string",
}
RESULTS = Schema.of("event_id", event_id="bigint", **RESULT_COLUMNS)


def _decision_struct(
    source: str,
    decision: str,
    threat: str,
    score: str,
    reason: str,
    confidence: str | None = None,
) -> str:
    """Return SQL for one stage's decision struct. Confidence defaults to ``score / 100``."""
    return record(
        decision=decision,
        primary_threat=threat,
        risk_score=score,
        confidence=confidence or f"{score} / 100D",
        reason=reason,
        source=text(source),
    )


RULE_DECISION = _decision_struct(
    SOURCE_RULE, "hit.action", "'RULE_HIT'", "100", "hit.narrative"
)
_NO_DATA_DECISION = _decision_struct(
    SOURCE_NO_DATA, "'HOLD'", "'UNKNOWN'", "0", text(NO_DATA_REASON)
)
_DEFAULT_DECISION = _decision_struct(
    SOURCE_DEFAULT, "'PASS'", "'NONE'", "0", text(DEFAULT_REASON)
)
_REVIEW_DECISION = _decision_struct(
    SOURCE_REVIEW,
    "verdict.final_decision",
    "verdict.primary_threat",
    "verdict.risk_score",
    "verdict.narrative",
    "verdict.confidence",
)


def route_decisions(
    df: DataFrame, replies: DataFrame | None, has_features: str = HAS_FEATURES
) -> DataFrame:
    """Derive each row's final decision from its rule ``hit``. Held rows are read twice."""
    if replies is not None:
        replies = review.filter_replies_for_cases(replies, df.where(review.IS_HELD))
    df = review.with_verdicts(df, replies)
    decision_expr = f"""CASE
        WHEN NOT ({has_features}) THEN {_NO_DATA_DECISION}
        WHEN hit.action IN ('PASS', 'REJECT') THEN {RULE_DECISION}
        WHEN hit.action = 'HOLD' THEN {_REVIEW_DECISION}
        ELSE {_DEFAULT_DECISION} END"""
    return with_columns(
        df.selectExpr(
            "* EXCEPT (verdict, is_fallback)", f"inline(array({decision_expr}))"
        ),
        reasons="array(reason)",
        decision_valid=f"(decision IN {string_list_literal(ACTIONS)}) IS TRUE",
    )


def rescore(
    features: DataFrame, rules: RuleSet, replies: DataFrame | None
) -> DataFrame:
    """Compute the decision for every feature row.

    Adds the rule's ``hit`` and the final ``decision``, ``primary_threat``, ``risk_score``,
    ``confidence``, ``reason``, ``reasons`` and ``source``. ``replies`` holds the recorded reviews,
    or is None if no review service is configured. Verdicts are passed through unchanged, so
    ``decision_valid`` flags whether the decision is one of the three known actions.
    """
    return route_decisions(
        with_first_hit(features, rules), replies, has_features="true"
    )


def decide(
    requests: DataFrame, features: DataFrame, rules: RuleSet, replies: DataFrame | None
) -> DataFrame:
    """Like ``rescore``, for ``(user_code, txn_id)`` requests. Users without features get HOLD."""
    evaluated_df = with_first_hit(
        resolve_features(requests, features), rules, applies=HAS_FEATURES
    )
    return route_decisions(
        evaluated_df if replies is None else materialize(evaluated_df), replies
    )
