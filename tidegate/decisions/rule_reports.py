"""Reports for rule authors: validation, hit counts, change backtests and threshold sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.decisions.rules import ACTIONS, RuleSet, with_first_hit, with_rule_ids
from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import (
    create_literal_df,
    unpivot_features,
    union_by_name,
    aggregate_by,
)
from tidegate.operators.keyed import lookup_join
from tidegate.operators.ordered import OrderedRows
from tidegate.sinks.folders import materialize

SWEPT_FEATURES = (
    "withdrawal_ratio",
    "withdrawal_deviation",
    "session_risk_score",
    "structuring_velocity",
)


def with_fraud_labels(
    features: DataFrame, accounts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the account's ``confirmed_fraud`` label. An inner join keeps only labelled rows."""
    labels_df = accounts.where("confirmed_fraud IS NOT NULL").selectExpr(
        "CAST(user_code AS string) AS user_code", "confirmed_fraud"
    )
    return lookup_join(features, labels_df, ["user_code"], how)


def rule_validation(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Report each rule's evaluation order, validity and number of rows that evaluate to null."""
    eval_order = {
        rule.rule_id: position
        for position, rule in enumerate(rules.with_status("ACTIVE"), start=1)
    }
    rule_metadata_df = create_literal_df(
        features.sparkSession,
        "rule_id bigint, eval_order int, is_broken boolean, action_known boolean",
        [
            (
                rule.rule_id,
                eval_order.get(rule.rule_id),
                bool(rule.problem),
                rule.action in ACTIONS,
            )
            for rule in rules
        ],
    )
    failures_df = with_rule_ids(features, rules, "NULL").selectExpr(
        "explode(rule_ids) AS rule_id"
    )
    failure_counts_df = aggregate_by(failures_df, ["rule_id"], failed_rows="count(*)")
    return rule_metadata_df.join(failure_counts_df, "rule_id", "left").fillna(
        {"failed_rows": 0}
    )


def rule_hit_report(
    features: DataFrame, rules: RuleSet, accounts: DataFrame
) -> DataFrame:
    """Count each rule's total, first and exclusive matches, and first matches by fraud label."""
    matched_df = with_rule_ids(features, rules, "TRUE").where("size(rule_ids) > 0")
    hits_df = with_fraud_labels(matched_df, accounts).selectExpr(
        "confirmed_fraud",
        "size(rule_ids) AS n_rules",
        "posexplode(rule_ids) AS (place, rule_id)",
    )
    all_rules_df = create_literal_df(
        features.sparkSession, "rule_id bigint", [(rule.rule_id,) for rule in rules]
    )
    return aggregate_by(
        union_by_name(hits_df, all_rules_df),
        ["rule_id"],
        n_matches="count(place)",
        n_first="count_if(place = 0)",
        n_only="count_if(n_rules = 1)",
        n_first_fraud="count_if(place = 0 AND confirmed_fraud)",
        n_first_clean="count_if(place = 0 AND NOT confirmed_fraud)",
    )


def route_expr(hit_col: str) -> str:
    """Return SQL for a rule hit's route before review: HOLD, REJECT or, by default, PASS."""
    return f"IF({hit_col}.action IN ('HOLD', 'REJECT'), {hit_col}.action, 'PASS')"


def rule_change_backtest(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Compare transaction routes under the ACTIVE rules with those under ACTIVE plus DRAFT."""
    hits_df = with_first_hit(features, rules.with_status("ACTIVE"), "current")
    hits_df = with_first_hit(hits_df, rules.with_status("ACTIVE", "DRAFT"), "proposed")
    route_exprs = [
        f"{route_expr(hit_col)} AS {hit_col}_route"
        for hit_col in ("current", "proposed")
    ]
    return aggregate_by(
        hits_df,
        route_exprs,
        n_txns="count(*)",
        n_users="count(DISTINCT user_code)",
        # Active rules keep their relative order, so a different first match is always a draft.
        n_by_draft="count_if(NOT proposed.rule_id <=> current.rule_id)",
    )


def rule_threshold_sweep(
    features: DataFrame,
    accounts: DataFrame,
    feature_names: Sequence[str] = SWEPT_FEATURES,
) -> DataFrame:
    """Compute precision and recall of ``feature >= threshold`` at each distinct feature value."""
    labelled_df = with_fraud_labels(features, accounts, "inner")
    value_counts_df = aggregate_by(
        unpivot_features(labelled_df, feature_names, "confirmed_fraud"),
        ["feature", "coalesce(value, 0D) AS threshold"],
        n_here="count(*)",
        fraud_here="count_if(confirmed_fraud)",
    )
    running_totals = OrderedRows.of(
        materialize(value_counts_df), ["feature"], ["negative(threshold)"]
    ).scan(
        through={"n_flagged": Sum("n_here"), "n_fraud": Sum("fraud_here")},
        after={"n_missed": Sum("fraud_here")},
    )
    return running_totals.rows.selectExpr(
        "feature",
        "threshold",
        "n_flagged",
        "n_fraud",
        "n_fraud / n_flagged AS fraud_precision",
        "try_divide(n_fraud, n_fraud + n_missed) AS fraud_recall",
    )
