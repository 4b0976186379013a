"""Operational reports on transaction decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegate.decisions.review import (
    CASE_KEY,
    get_held_rows,
    filter_replies_for_cases,
    resolve_case_verdicts,
)
from tidegate.decisions.rules import RuleSet
from tidegate.functions.literals import text
from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import aggregate_by
from tidegate.operators.ordered import OrderedRows
from tidegate.sinks.folders import materialize

BUSINESS_TIMEZONE = "Asia/Shanghai"

# Expected ``rule_alignment`` for each final decision on a held case.
ALIGNMENTS = {
    "PASS": "OVERRIDES_TO_PASS",
    "HOLD": "AGREES_WITH_RULE",
    "REJECT": "OVERRIDES_TO_REJECT",
}


def override_report(
    features_df: DataFrame, rules: RuleSet, replies_df: DataFrame
) -> DataFrame:
    """Count review outcomes per HOLD rule: released, confirmed, rejected, failed or misaligned."""
    held_df = get_held_rows(features_df, rules)
    when_clauses = " ".join(
        f"WHEN '{decision}' THEN '{alignment}'"
        for decision, alignment in ALIGNMENTS.items()
    )
    cases_df = held_df.join(
        resolve_case_verdicts(filter_replies_for_cases(replies_df, held_df)),
        CASE_KEY,
        "left",
    ).selectExpr(
        "hit.rule_id AS rule_id",
        "verdict IS NOT NULL AS answered",
        "verdict.final_decision AS decision",
        "verdict.rule_alignment AS alignment",
        f"CASE verdict.final_decision {when_clauses} END AS due_alignment",
    )
    return aggregate_by(
        cases_df,
        ["rule_id"],
        n_cases="count(*)",
        n_fallback="count_if(NOT answered)",
        **{
            f"n_{name.lower()}": f"count_if(decision = '{name}')" for name in ALIGNMENTS
        },
        n_other="count_if(answered AND due_alignment IS NULL)",
        n_misaligned="count_if(due_alignment IS NOT NULL AND NOT alignment <=> due_alignment)",
        override_rate="try_divide(count_if(decision IN ('PASS', 'REJECT')), count_if(answered))",
    )


def daily_summary(
    decisions_df: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Aggregate decisions by business day, source and outcome, with totals labelled ALL."""
    # Convert via a UTC TIMESTAMP_NTZ so the result does not depend on the session time zone.
    utc_expr = "timestampadd(MICROSECOND, unix_micros(update_time), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    group_cols = ["business_day", "source", "outcome"]
    labelled_df = decisions_df.selectExpr(
        f"CAST(to_date(convert_timezone('UTC', {text(timezone)}, {utc_expr})) AS string) AS business_day",
        "source",
        "IF(decision_valid, decision, 'OTHER') AS outcome",
        "user_code",
        "decision IN ('HOLD', 'REJECT') AS is_alert",
    )
    totals_df = labelled_df.groupingSets(
        [group_cols, group_cols[:1], []], *group_cols
    ).agg(
        expr("count(*) AS n_txns"),
        expr("count(DISTINCT user_code) AS n_users"),
        expr("count_if(is_alert) AS n_alerts"),
    )
    return totals_df.fillna("ALL", group_cols).selectExpr(
        "*", "n_alerts / n_txns AS alert_rate"
    )


def review_queue(decisions_df: DataFrame) -> DataFrame:
    """Rank users with held transactions by highest risk score, then by longest wait."""
    users_df = aggregate_by(
        decisions_df.where("decision = 'HOLD'"),
        ["user_code"],
        n_held="count(*)",
        top_score="max(risk_score)",
        oldest_update="min(update_time)",
        top="min(struct(negative(bigint(risk_score)) AS place, txn_id, primary_threat))",
    )
    sort_keys = ["top.place", "unix_micros(oldest_update)", "user_code"]
    queue = OrderedRows.of(materialize(users_df), [], sort_keys)
    return queue.scan(through={"queue_position": Sum("1")}).rows.selectExpr(
        "user_code",
        "queue_position",
        "n_held",
        "top_score",
        "oldest_update",
        "top.txn_id AS top_txn_id",
        "top.primary_threat AS top_threat",
    )
