"""Queries that run a stream over all available input and return its final output table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions.records import with_alert_status
from tidegate.decisions.routing import RESULTS
from tidegate.jobs.decisions import DecisionOutputs
from tidegate.jobs.stores import open_activity_table, check_table, feature_table
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import KeyedTable
from tidegate.streaming import detectors, registers, scoring, service


def _run_stream_to_completion(
    start_stream: Callable, spark: SparkSession, data_dir: str, *args: object
) -> str:
    """Run a stream in a scratch directory until it terminates and return its output location."""
    scratch_dir = ScratchDir(spark).location
    start_stream(
        spark, data_dir, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", *args
    ).awaitTermination()
    return f"{scratch_dir}/table"


def feature_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score the withdrawal CDC stream and return the feature table."""
    location = _run_stream_to_completion(
        scoring.start_feature_stream, spark, data_dir, as_of
    )
    return feature_table(spark, location).read()


def feature_stream_with_deletes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Like ``feature_stream``, but apply deletes and look up checks by normalized chain."""
    start_stream = partial(
        scoring.start_feature_stream, apply_deletes=True, normalize_chain=True
    )
    return feature_table(
        spark, _run_stream_to_completion(start_stream, spark, data_dir, as_of)
    ).read()


def withdrawal_risk_service(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the three jobs concurrently and return decisions with their features and alert status."""
    scratch_dir = ScratchDir(spark).location
    risk_service = service.start_risk_service(
        spark, data_dir, f"{scratch_dir}/tables", f"{scratch_dir}/checkpoints", as_of
    )
    risk_service.await_termination()
    feature_columns = (
        "feature_match",
        "update_time",
        "rapid_cycling",
        "sanctions_status",
    )
    results_df = risk_service.outputs.journal.read().select(
        *RESULTS.names, *feature_columns
    )
    return with_alert_status(results_df, risk_service.outputs.deliveries.read())


def enrichment_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the addresses in the trigger event stream and return the check table."""
    location = _run_stream_to_completion(
        scoring.start_enrichment_stream, spark, data_dir, as_of
    )
    return check_table(spark, location).read()


def decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the trigger event stream and return the decision results."""
    location = _run_stream_to_completion(scoring.start_decision_stream, spark, data_dir)
    return DecisionOutputs(spark, location).results.read()


def await_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to a feature row written up to five seconds after it."""
    location = _run_stream_to_completion(
        detectors.start_await_features_stream, spark, data_dir
    )
    return KeyedTable(spark, location, detectors.FEATURE_MATCHES).read()


def rapid_cycling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawals made within five minutes after a deposit by the same user."""
    location = _run_stream_to_completion(
        detectors.start_rapid_cycling_stream, spark, data_dir
    )
    return KeyedTable(spark, location, detectors.RAPID_CYCLES).read()


def impossible_travel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins located too far from the user's previous login."""
    location = _run_stream_to_completion(
        detectors.start_impossible_travel_stream, spark, data_dir
    )
    return KeyedTable(spark, location, detectors.IMPOSSIBLE_TRAVEL).read().drop("ts")


def structuring_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of withdrawals just under the reporting limit."""
    location = _run_stream_to_completion(
        detectors.start_structuring_stream, spark, data_dir
    )
    return KeyedTable(spark, location, detectors.STRUCTURING_EPISODES).read()


def last_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest deposit, trade and login time."""
    location = _run_stream_to_completion(
        registers.start_last_activity_stream, spark, data_dir
    )
    return open_activity_table(spark, location).read()


def known_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices and IPs seen for each user."""
    location = _run_stream_to_completion(
        registers.start_known_devices_stream, spark, data_dir
    )
    return KeyedTable(spark, location, registers.KNOWN_DEVICES).read()


def fan_in_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses paid by three or more users within a one-day sliding window."""
    location = _run_stream_to_completion(registers.start_fan_in_stream, spark, data_dir)
    return KeyedTable(spark, location, registers.FAN_IN_WINDOWS).read()


def hourly_outflow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outflow per hour and currency, adjusted for updates and deletes."""
    location = _run_stream_to_completion(
        registers.start_hourly_outflow_stream, spark, data_dir
    )
    return KeyedTable(spark, location, registers.HOURLY_OUTFLOW).read()
