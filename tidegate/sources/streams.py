"""Streaming reads of the input tables, from files or from Kafka."""

import re

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.times import millis_to_timestamp
from tidegate.operators.frames import with_columns
from tidegate.schemas import Schema
from tidegate.sinks import folders

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{},]")


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing Parquet files at a location, oldest first, then new files as they arrive."""
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, location):
        # The file source accepts only folders and globs, so express a single file as a glob.
        parent, separator, file_name = location.rpartition("/")
        escaped_name = _GLOB_CHARACTERS.sub(r"\\\g<0>", file_name)
        location = f"{parent}{separator}{{{escaped_name}}}"
    return reader.parquet(location)


def parse_kafka_records(records_df: DataFrame, partition_bits: int = 12) -> DataFrame:
    """Convert Kafka records to ``(msg_offset, received_at, payload)`` CDC messages.

    The partition is packed into the low bits of the offset. That keeps offsets unique across
    partitions and ordered within each, which is sufficient when the topic is keyed by withdrawal.
    """
    return records_df.selectExpr(
        f"shiftleft(offset, {partition_bits}) + `partition` AS msg_offset",
        "timestamp AS received_at",
        "make_valid_utf8(CAST(value AS string)) AS payload",
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream a CDC topic from its earliest offset. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    return parse_kafka_records(
        spark.readStream.load(format="kafka", startingOffsets="earliest", **options)
    )


def with_event_time(
    df: DataFrame, time_column: str, delay: str = "10 seconds"
) -> DataFrame:
    """Add ``event_time`` from an epoch-millisecond column and set a watermark of ``delay``.

    Watermarks affect only stateful operators; all others pass late rows through.
    """
    return with_columns(df, event_time=millis_to_timestamp(time_column)).withWatermark(
        "event_time", delay
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate on ``id``. State is never evicted, so late rows are never miscounted."""
    return df.dropDuplicates(["id"])
