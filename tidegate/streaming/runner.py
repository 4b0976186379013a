"""Shared helpers for configuring, reading and starting streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.schemas import INPUTS
from tidegate.sources.streams import read_file_stream, read_kafka_stream
from tidegate.sources.tables import Tables


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and source options for a streaming query.

    With an ``interval`` such as ``"10 seconds"``, the query runs until stopped; otherwise it
    processes the available data and terminates. A topic on ``kafka_servers`` replaces the file
    source for ``withdraw_cdc`` or ``trigger_events``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    kafka_servers: str | None = None
    changes_topic: str | None = None
    events_topic: str | None = None


def read_input_stream(
    spark: SparkSession, input_location: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read an input table as a stream from the beginning, using its declared schema."""
    topics = {
        "withdraw_cdc": options.changes_topic,
        "trigger_events": options.events_topic,
    }
    if topic := topics.get(name):
        if not options.kafka_servers:
            raise ValueError(f"reading the topic {topic} needs kafka_servers")
        return read_kafka_stream(spark, options.kafka_servers, topic).toDF(
            *INPUTS[name].names
        )
    tables = Tables(spark, input_location)
    stream_df = read_file_stream(
        spark, tables.path(name), INPUTS[name], options.files_per_batch
    )
    return tables.spread(name, stream_df)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_location: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

    Spark disables adaptive query execution, including skew join handling, for stateful streams.
    Their batch handlers therefore write the batch first and join against the stored copy.
    """

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_batch(batch_df)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=str(checkpoint_location))
