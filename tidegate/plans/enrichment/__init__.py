"""Queries for sanctions screening and wallet age."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.enrichment import refresh, replies, reports
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs.enrichment import run_enrichment
from tidegate.jobs.services import run_address_lookup
from tidegate.plans import DEFAULT_AS_OF
from tidegate.schemas import ADDRESS_CHECKS
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


def enrichment_job(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the requested addresses that are due and return the updated address checks."""
    return run_enrichment(spark, data_dir, ScratchDir(spark).location, as_of).checks


def enrichment_keep_on_error(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Like ``enrichment_job``, but keep the existing sanctions flag and age if a refresh fails."""
    options = refresh.RefreshOptions(keep_on_error=True)
    return run_enrichment(
        spark, data_dir, ScratchDir(spark).location, as_of, options
    ).checks


def address_refresh_due(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested addresses whose check is missing, failed or stale."""
    tables = Tables(spark, data_dir)
    addresses = refresh.requested_addresses(extract_trigger_rows(tables.trigger_events))
    due_checks = refresh.get_due_checks(addresses, tables.address_checks, as_of)
    return due_checks.selectExpr(
        *ADDRESS_CHECKS.key, "reason", "explorer_chain", "n_requests"
    )


def live_address_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ask ``spark.tidegate.screening.url`` and ``spark.tidegate.explorer.url`` about due addresses.

    A service without a URL is not called, and its rows say so in ``error``.
    """
    return run_address_lookup(spark, data_dir, ScratchDir(spark).location, as_of)


def sanctions_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sanctions screening result for each address."""
    return replies.sanctions_screening(Tables(spark, data_dir).service_replies)


def wallet_age(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each wallet's first-seen time and age from the latest block explorer response."""
    return replies.wallet_age(Tables(spark, data_dir).service_replies, as_of)


def sanctions_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new hits, confirmed clearances and hits that a failed screening would overwrite."""
    tables = Tables(spark, data_dir)
    screening = replies.sanctions_screening(tables.service_replies)
    return reports.sanctions_changes(
        tables.address_checks, screening, tables.withdrawals
    )


def sanctions_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical transfers involving currently sanctioned addresses."""
    tables = Tables(spark, data_dir)
    return reports.sanctions_lookback(
        tables.withdrawals, tables.deposits, tables.address_checks
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the destinations per chain with a fresh, stale, failed or missing check."""
    tables = Tables(spark, data_dir)
    return reports.enrichment_coverage(tables.withdrawals, tables.address_checks, as_of)
