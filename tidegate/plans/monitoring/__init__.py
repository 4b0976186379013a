"""Queries that monitor features, traffic and external services."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.monitoring import drift, traffic
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sources.tables import Tables


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure drift in each monitored feature over the last week."""
    return drift.feature_drift(Tables(spark, data_dir).stored_features, as_of)


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failures and latency for the external services."""
    return traffic.compute_service_health(Tables(spark, data_dir).service_replies)


def approx_ip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per IP over a 24-hour window that slides hourly."""
    return traffic.estimate_hourly_ip_density(Tables(spark, data_dir).logins)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate withdrawal amount quantiles per currency."""
    return traffic.estimate_amount_quantiles(Tables(spark, data_dir).withdrawals)


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that receive more than 0.1% of all withdrawals."""
    return traffic.find_heavy_hitter_destinations(Tables(spark, data_dir).withdrawals)
