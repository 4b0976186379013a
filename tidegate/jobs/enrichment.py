"""Enrichment job: refresh sanctions and wallet-age checks for the addresses in trigger events."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.enrichment.refresh import (
    RefreshOptions,
    get_due_checks,
    build_refreshed_checks,
    requested_addresses,
)
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.stores import check_table, open_inputs
from tidegate.session import run_concurrently
from tidegate.sinks.tables import KeyedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentResult:
    """The full address check table after a run, and the number of withdrawal rows processed."""

    checks: DataFrame
    rows_processed: int


def build_address_batch(events: DataFrame) -> MaterializedBatch:
    """Build a batch of the nullable address and chain of each withdrawal row in trigger events."""
    return build_parsed_address_batch(extract_trigger_rows(events))


def build_parsed_address_batch(withdrawals: DataFrame) -> MaterializedBatch:
    """Build the same batch as ``build_address_batch`` from already parsed withdrawal rows."""
    return MaterializedBatch(
        withdrawals.selectExpr("address", "chain"), addressed="count(address)"
    )


def refresh_address_checks(
    batch: MaterializedBatch,
    replies: DataFrame,
    table: KeyedTable,
    as_of: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> None:
    """Upsert the sanctions and wallet-age checks that are due for the batch's addresses."""
    if batch.measured["addressed"]:
        stored_checks = batch.narrow(
            table.read(batch.keys("address")), "destination_address", "address"
        )
        due_checks = get_due_checks(
            requested_addresses(batch.rows), stored_checks, as_of
        )
        table.upsert(
            build_refreshed_checks(
                due_checks, batch.narrow(replies, "address"), as_of, options
            )
        )
    logger.info(
        "processed %(size)d rows, %(addressed)d with an address", batch.measured
    )


def run_enrichment(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    as_of: datetime,
    options: RefreshOptions = RefreshOptions(),
    *,
    replies_location: str | None = None,
) -> EnrichmentResult:
    """Refresh the address check table, seeding it from the ``address_checks`` input if new."""
    tables = open_inputs(spark, input_location, replies=replies_location)
    table = check_table(spark, table_location)
    batch, _ = run_concurrently(
        spark,
        lambda: build_address_batch(tables.trigger_events),
        lambda: table.seed(tables.address_checks),
    )
    with batch:
        refresh_address_checks(batch, tables.service_replies, table, as_of, options)
    return EnrichmentResult(table.read(), batch.size)
