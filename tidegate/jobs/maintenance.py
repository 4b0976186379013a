"""Jobs that rewrite a feature table and report the impact on rule outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions.rule_reports import route_expr
from tidegate.decisions.rules import INVALID_RULES, RuleSet, with_first_hit
from tidegate.features.maintenance import (
    backfill_address_checks,
    with_withdrawals_last_hour,
)
from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.jobs.decisions import get_active_rules
from tidegate.jobs.stores import feature_table, open_inputs, read_features
from tidegate.operators.frames import with_columns, union_by_name
from tidegate.schemas import FEATURES
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.tables import Tables


def _overwrite_features(df: DataFrame, location: str) -> DataFrame:
    table = feature_table(df.sparkSession, location, FEATURES.widened(df))
    df = union_by_name(df, table.schema.empty(df.sparkSession))
    table.replace(with_columns(df, **dict.fromkeys(SEQUENCE_COLUMNS, "NULL")))
    return table.read()


def run_column_rollout(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    *,
    features_location: str | None = None,
) -> DataFrame:
    """Write ``features`` with ``withdrawals_last_hour`` added, and the remaining ``broken_rules``.

    Returns each row's first matching active or draft rule, before and after adding the column.
    """
    tables = Tables(spark, input_location)
    statuses = ("ACTIVE", "DRAFT")
    original = read_features(tables, features_location)
    extended = with_withdrawals_last_hour(original, tables.withdrawals)
    extended = _overwrite_features(extended, f"{output_location}/features")
    rules_before, rules_after = (
        RuleSet.load(tables.risk_rules, dict(df.dtypes), statuses)
        for df in (original, extended)
    )
    report = SnapshotTable(spark, f"{output_location}/broken_rules", INVALID_RULES)
    report.replace(rules_after.broken_report(spark))
    return with_first_hit(
        with_first_hit(extended, rules_before, "_before"), rules_after, "_after"
    ).selectExpr(
        *FEATURES.key,
        "withdrawals_last_hour",
        "_after.rule_id AS rule_id",
        "_after.action AS action",
        "_before.rule_id AS previous_rule_id",
    )


def run_check_repair(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    *,
    features_location: str | None = None,
    checks_location: str | None = None,
) -> DataFrame:
    """Backfill the feature table with address check results that arrived after scoring.

    Returns the repaired rows with their rule-based route before and after the backfill.
    """
    tables = open_inputs(spark, input_location, checks=checks_location)
    features = read_features(tables, features_location)
    rules = get_active_rules(tables, features)
    backfilled = backfill_address_checks(features, tables.address_checks)
    _overwrite_features(backfilled.drop("is_repaired"), table_location)
    evaluated = backfill_address_checks(
        with_first_hit(features, rules, "_old"), tables.address_checks
    )
    return with_first_hit(evaluated.where("is_repaired"), rules, "_new").selectExpr(
        *FEATURES.key,
        "sanctions_status",
        "is_sanctioned",
        "age_status",
        "destination_age_hours",
        f"{route_expr('_old')} AS old_route",
        f"{route_expr('_new')} AS new_route",
        "_new.rule_id AS new_rule_id",
        f"{route_expr('_old')} = 'PASS' AND {route_expr('_new')} <> 'PASS' AS newly_stopped",
    )
