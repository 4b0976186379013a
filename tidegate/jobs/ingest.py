"""Jobs that store decoded inputs and route undecodable records to dead-letter tables."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.ingest import changes, requests
from tidegate.operators.frames import union_by_name
from tidegate.schemas import WITHDRAW_CDC, WITHDRAWALS
from tidegate.session import run_concurrently
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import KeyedTable, SnapshotTable
from tidegate.sources.tables import Tables

ARCHIVE_SCHEMA = WITHDRAWALS.plus(last_offset="bigint")


def run_change_decode(
    spark: SparkSession, input_location: str, output_location: str
) -> DataFrame:
    """Split CDC messages into typed ``changes`` and ``unreadable_messages``; return the changes."""
    messages = Tables(spark, input_location).withdraw_cdc
    decoded = SnapshotTable(
        spark, f"{output_location}/changes", changes.CHANGES
    ).replace(changes.decode_changes(messages))
    SnapshotTable(
        spark, f"{output_location}/unreadable_messages", WITHDRAW_CDC
    ).replace(changes.unreadable_messages(messages, decoded))
    return decoded


def open_archive_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the withdrawal archive table."""
    return KeyedTable(spark, location, ARCHIVE_SCHEMA, changes.SEQUENCE_COLUMNS)


def run_archive_merge(
    spark: SparkSession, input_location: str, table_location: str
) -> DataFrame:
    """Merge the CDC log into the archive, seeding it from the ``withdrawals`` input if new."""
    tables = Tables(spark, input_location)
    archive = open_archive_table(spark, table_location)
    archive.seed(tables.withdrawals.distinct().selectExpr("*", "NULL AS last_offset"))
    latest_changes = changes.latest_change_per_id(
        changes.decode_changes(tables.withdraw_cdc)
    )
    archive.upsert(
        latest_changes.selectExpr("*", "msg_offset AS last_offset"),
        deleted=changes.IS_DELETE,
    )
    return archive.read()


def run_request_intake(
    spark: SparkSession, input_location: str, output_location: str
) -> DataFrame:
    """Split the trigger events into ``requests`` and ``dead_letters``; return their union."""
    request_table = SnapshotTable(
        spark, f"{output_location}/requests", requests.REQUESTS
    )
    dead_letter_table = SnapshotTable(
        spark, f"{output_location}/dead_letters", requests.REJECTS
    )
    with ScratchDir(spark) as scratch:
        parsed_events = scratch.keep(
            requests.request_intake(Tables(spark, input_location).trigger_events)
        )
        output_dfs = run_concurrently(
            spark,
            lambda: request_table.replace(requests.accepted_requests(parsed_events)),
            lambda: dead_letter_table.replace(requests.rejected_events(parsed_events)),
        )
    return requests.INTAKE.conform(union_by_name(*output_dfs))
