"""Account-level fraud scoring and segmentation models, trained on raw activity data."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.clock import DAY_MS, epoch_ms
from tidegate.features.definitions import AMOUNT, IS_STRUCTURED, RATE
from tidegate.features.dimensions import TOTAL_BALANCE_EXPR
from tidegate.functions.literals import literal
from tidegate.models.classifier import split_name
from tidegate.operators.frames import to_select_exprs, with_columns, aggregate_by
from tidegate.schemas import Schema
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


class _ActivityMetric(NamedTuple):
    """A per-user metric over an activity table. ``{}`` in ``aggregate`` is a placeholder for ``value``."""

    table: str
    aggregate: str
    value: str = "true"


ACTIVITY_COUNTS = {
    "n_withdrawals": _ActivityMetric("withdrawals", "count({})"),
    "n_deposits": _ActivityMetric("deposits", "count({})"),
    "n_trades": _ActivityMetric("trades", "count({})"),
    "n_logins": _ActivityMetric("logins", "count({})"),
    "n_addresses": _ActivityMetric("withdrawals", "count(DISTINCT {})", "address"),
    "n_devices": _ActivityMetric("logins", "count(DISTINCT {})", "device_id"),
}
_BEHAVIOUR_METRICS = {
    "mean_withdrawal": _ActivityMetric("withdrawals", "avg({})", "amount * rate"),
    "n_structured": _ActivityMetric("withdrawals", "count_if({})", IS_STRUCTURED),
    "structured_share": _ActivityMetric("withdrawals", "avg(int({}))", IS_STRUCTURED),
    "mean_deposit": _ActivityMetric("deposits", "avg({})", "amount"),
    "n_sources": _ActivityMetric("deposits", "count(DISTINCT {})", "source_address"),
    "mean_trade": _ActivityMetric("trades", "avg({})", "notional"),
    "mean_session_risk": _ActivityMetric("logins", "avg({})", "session_risk_score"),
    "rooted_share": _ActivityMetric("logins", "avg(int({}))", "is_root"),
    "emulator_share": _ActivityMetric("logins", "avg(int({}))", "is_emulator"),
}
FRAUD_FEATURES = ("age_days", "total_balance", *ACTIVITY_COUNTS, *_BEHAVIOUR_METRICS)

# Hold out one in five labelled accounts for model evaluation.
_IS_TEST = "user_code % 5 = 0"

N_SEGMENTS = 6
SEGMENT_MEANS_SCHEMA = Schema.of(
    "segment",
    segment="int",
    n_accounts="bigint",
    centre="array<double>",
    **{f"mean_{name}": "double" for name in ACTIVITY_COUNTS},
)


@dataclass(frozen=True)
class Segmentation:
    """Accounts with their assigned ``segment``, and per-segment means (``SEGMENT_MEANS_SCHEMA``)."""

    accounts: DataFrame
    means: DataFrame


def _add_activity_metrics(
    accounts: DataFrame, tables: Tables, metrics: dict[str, _ActivityMetric]
) -> DataFrame:
    tables = tables.replacing(
        withdrawals=with_columns(tables.withdrawals, amount=AMOUNT, rate=RATE)
    )
    for table in dict.fromkeys(metric.table for metric in metrics.values()):
        table_metrics = {
            name: metric for name, metric in metrics.items() if metric.table == table
        }
        value_exprs = to_select_exprs(
            {name: metric.value for name, metric in table_metrics.items()}
        )
        events = (
            getattr(tables, table)
            .selectExpr("id", "user_code", *value_exprs)
            .distinct()
        )
        aggregates = {
            name: metric.aggregate.format(name)
            for name, metric in table_metrics.items()
        }
        accounts = accounts.join(
            aggregate_by(events, ["user_code"], **aggregates), "user_code", "left"
        )
    return accounts.fillna(0, list(ACTIVITY_COUNTS))


def build_fraud_dataset(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each account's ``FRAUD_FEATURES``, dataset split and investigation outcome (``label``)."""
    accounts = tables.accounts.selectExpr(
        "user_code",
        "confirmed_fraud AS label",
        f"({epoch_ms(as_of)}D - create_at) / {DAY_MS} AS age_days",
        f"{TOTAL_BALANCE_EXPR} AS total_balance",
    )
    features = _add_activity_metrics(
        accounts, tables, ACTIVITY_COUNTS | _BEHAVIOUR_METRICS
    )
    return with_columns(features, split_name=split_name("label", _IS_TEST))


def segment_accounts(tables: Tables, n_segments: int = N_SEGMENTS) -> Segmentation:
    """Cluster accounts with k-means on their log-transformed, standardised activity counts."""
    activity_counts = _add_activity_metrics(
        tables.accounts.selectExpr("user_code"), tables, ACTIVITY_COUNTS
    )
    stat_exprs = {"n_accounts": "count(*)"}
    for name in ACTIVITY_COUNTS:
        stat_exprs[f"mean_{name}"] = f"avg(log1p({name}))"
        has_variance = f"min({name}) < max({name})"
        stat_exprs[f"spread_{name}"] = (
            f"IF({has_variance}, stddev_pop(log1p({name})), 0)"
        )
    accounts, stats = ScratchDir(tables.spark).keep_measured(
        activity_counts, **stat_exprs
    )

    def z_score_sql(name: str) -> str:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"spread_{name}"]
        return (
            f"(log1p({name}) - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        )

    feature_exprs = [z_score_sql(name) for name in ACTIVITY_COUNTS]
    if stats["n_accounts"]:
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        features = accounts.withColumn("features", vector)
        estimator = KMeans(
            k=n_segments, seed=0, tol=0.01, maxIter=50, predictionCol="segment"
        )
        accounts = estimator.fit(features).transform(features).drop("features")
    else:
        accounts = with_columns(accounts, segment="0")
    means = aggregate_by(
        accounts,
        ["segment"],
        n_accounts="count(*)",
        centre=f"array({', '.join(f'avg({expr})' for expr in feature_exprs)})",
        **{f"mean_{name}": f"avg({name})" for name in ACTIVITY_COUNTS},
    )
    return Segmentation(accounts, means)
