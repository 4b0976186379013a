"""Queries that fit a model and return its scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs.decisions import get_active_rules
from tidegate.jobs.models import run_fraud_model, run_segmentation, run_verdict_model
from tidegate.models.anomalies import compute_anomaly_scores
from tidegate.models.rule_mining import suggest_rules
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


def reviewer_surrogate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a HOLD or REJECT review verdict for each stored transaction."""
    output_dir = ScratchDir(spark).location
    return run_verdict_model(
        spark, data_dir, f"{output_dir}/scores", f"{output_dir}/model"
    )


def account_fraud_model(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the fraud probability of each account."""
    output_dir = ScratchDir(spark).location
    return run_fraud_model(
        spark, data_dir, f"{output_dir}/scores", f"{output_dir}/model", as_of
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity counts and segment."""
    return run_segmentation(spark, data_dir, ScratchDir(spark).location)


def withdrawal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each stored transaction's features."""
    return compute_anomaly_scores(Tables(spark, data_dir).stored_features)


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten short rules for detecting confirmed fraud that the active rules miss."""
    tables = Tables(spark, data_dir)
    return suggest_rules(
        tables.stored_features, get_active_rules(tables), tables.accounts
    )
