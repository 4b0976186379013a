"""Queries over the raw CDC log and trigger events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.ingest import changes, quality, requests, triggers
from tidegate.jobs import ingest as jobs
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode CDC messages into typed withdrawal rows, quarantining malformed messages."""
    return jobs.run_change_decode(spark, data_dir, ScratchDir(spark).location)


def withdrawal_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal archive with the CDC log applied."""
    return jobs.run_archive_merge(spark, data_dir, ScratchDir(spark).location)


def edited_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose amount or destination changed after the decision."""
    return changes.edited_withdrawals(
        changes.decode_changes(Tables(spark, data_dir).withdraw_cdc)
    )


def late_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts that arrived behind a ten-second watermark, with their lateness."""
    return changes.late_withdrawals(
        changes.decode_changes(Tables(spark, data_dir).withdraw_cdc)
    )


def trigger_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding and parse outcome of each record in the trigger batches."""
    return triggers.parse_trigger_records(Tables(spark, data_dir).trigger_events)


def trigger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the request key and address key of each withdrawal row in the trigger batches."""
    return triggers.extract_trigger_rows(Tables(spark, data_dir).trigger_events)


def enrichment_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address enrichment worker's outcome for each trigger event."""
    return triggers.summarise_batch_outcomes(Tables(spark, data_dir).trigger_events)


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged API calls into scoring requests."""
    return requests.api_requests(Tables(spark, data_dir).trigger_events)


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigger event's scoring request or rejection reason."""
    return jobs.run_request_intake(spark, data_dir, ScratchDir(spark).location)


def input_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report data quality issues per activity table. Raises ``InputError`` on a schema mismatch."""
    tables = Tables(spark, data_dir)
    tables.check_layout(*quality.ACTIVITY_TIME_COLUMNS, "accounts")
    return quality.input_quality_report(tables, as_of)
