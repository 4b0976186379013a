"""Detect feature drift from the baseline distribution that the rules were tuned on."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tidegate.functions.literals import timestamp_literal
from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import (
    with_columns,
    create_literal_df,
    unpivot_features,
    union_by_name,
    aggregate_by,
)
from tidegate.operators.ordered import OrderedRows
from tidegate.sinks.folders import materialize

MONITORED_FEATURES = (
    "withdrawal_ratio",
    "withdrawal_deviation",
    "session_risk_score",
    "account_maturity",
    "ip_density",
    "destination_age_hours",
)
RECENT_PERIOD = timedelta(days=7)
N_BINS = 10
# Keeps the logarithm finite when a bin is empty in one of the periods.
MIN_SHARE = 0.0001


def feature_drift(
    features: DataFrame,
    as_of: datetime,
    feature_cols: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature.

    The last seven days are compared with a baseline of all earlier data. Bins are the exact
    baseline deciles, plus one bin for nulls.
    """
    is_recent = (
        f"update_time >= {timestamp_literal(as_of - RECENT_PERIOD)} AS is_recent"
    )
    value_counts = aggregate_by(
        unpivot_features(features, feature_cols, is_recent),
        ["feature", "value"],
        baseline="count_if(NOT is_recent)",
        recent="count_if(is_recent)",
    )
    # The count of smaller baseline values determines a value's decile, so no bin edges are needed.
    non_null_count = Sum("IF(value IS NULL, 0, baseline)")
    ranked = OrderedRows.of(materialize(value_counts), ["feature"], ["value"]).scan(
        before={"below": non_null_count}, after={"above": non_null_count}
    )
    decile = f"least({N_BINS} * below DIV greatest(below + baseline + above, 1), {N_BINS - 1})"
    bin_counts = aggregate_by(
        ranked.rows,
        ["feature", f"CASE WHEN value IS NOT NULL THEN {decile} END"],
        baseline="sum(baseline)",
        recent="sum(recent)",
    )
    share_exprs = {
        f"{period}_share": f"""greatest(
            try_divide({period}, sum({period}) OVER (PARTITION BY feature)), {MIN_SHARE}D)"""
        for period in ("baseline", "recent")
    }
    feature_names_df = create_literal_df(
        features.sparkSession, "feature string", list(zip(feature_cols))
    )
    return aggregate_by(
        union_by_name(with_columns(bin_counts, **share_exprs), feature_names_df),
        ["feature"],
        n_baseline="coalesce(sum(baseline), 0)",
        n_recent="coalesce(sum(recent), 0)",
        psi="""CASE WHEN sum(baseline) > 0 AND sum(recent) > 0
            THEN sum((recent_share - baseline_share) * ln(recent_share / baseline_share)) END""",
    )
