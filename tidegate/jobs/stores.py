"""Shared tables that are maintained by one job and read by others."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.operators.buckets import Keys
from tidegate.schemas import ADDRESS_CHECKS, FEATURES, SERVICE_REPLIES, Schema
from tidegate.sinks import folders
from tidegate.sinks.tables import MAX_FOLDERS, AppendTable, KeyedTable
from tidegate.sources.tables import Tables, read_table

LAST_ACTIVITY_SCHEMA = Schema.of(
    "user_code",
    user_code="bigint",
    last_deposit_ts="bigint",
    last_trade_ts="bigint",
    last_login_ts="bigint",
)


def check_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of sanctions and wallet-age check results."""
    return KeyedTable(spark, location, ADDRESS_CHECKS, bucket_by="destination_address")


def feature_table(
    spark: SparkSession, location: str, schema: Schema = FEATURES
) -> KeyedTable:
    """Open the feature table, which keeps each transaction's latest change in CDC log order.

    Any additional columns in the stored data are merged into ``schema``.
    """
    data_dirs = KeyedTable(spark, location, schema).current_folders()
    # An empty partitioned write leaves only a marker file, so there is no schema to infer.
    if data_dirs and len(folders.children(spark, data_dirs[0])) > 1:
        stored_df = spark.read.parquet(data_dirs[0])
        internal_columns = [name for name in stored_df.columns if name.startswith("_")]
        schema = schema.widened(stored_df.drop(*SEQUENCE_COLUMNS, *internal_columns))
    return KeyedTable(spark, location, schema, SEQUENCE_COLUMNS, bucket_by="user_code")


def open_activity_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of each user's latest deposit, trade and login timestamps."""
    return KeyedTable(spark, location, LAST_ACTIVITY_SCHEMA, bucket_by="user_code")


def read_features(
    tables: Tables, location: str | None = None, user_codes: Keys = None
) -> DataFrame:
    """Read the feature table at ``location``, or else the input one, with any added columns."""
    if location:
        return feature_table(tables.spark, location).require(user_codes)
    path = tables.path("stored_features")
    return read_table(
        tables.spark, path, FEATURES.widened(tables.spark.read.parquet(path))
    )


def reply_log(spark: SparkSession, location: str) -> AppendTable:
    """Open the log of replies from live calls to external services."""
    return AppendTable(spark, location, SERVICE_REPLIES, max_folders=MAX_FOLDERS)


def open_inputs(
    spark: SparkSession,
    input_location: str,
    *,
    checks: str | None = None,
    features: str | None = None,
    replies: str | None = None,
) -> Tables:
    """Open the current inputs, overriding them with the shared tables at any given locations."""
    shared_tables = {
        "address_checks": (check_table, checks),
        "stored_features": (feature_table, features),
        "service_replies": (reply_log, replies),
    }
    overrides = {
        name: open_table(spark, location).require()
        for name, (open_table, location) in shared_tables.items()
        if location
    }
    return Tables(spark, input_location, **overrides)
