"""Run enrichment, features and decisions in order, so decisions use the latest data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.ingest.requests import parse_requests_and_addresses
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.decisions import (
    DecisionOutputs,
    decide_events,
    build_parsed_event_batch,
    load_rules,
    make_replay_reviewer,
)
from tidegate.jobs.enrichment import build_parsed_address_batch, refresh_address_checks
from tidegate.jobs.features import build_cdc_batch, upsert_features
from tidegate.jobs.stores import check_table, feature_table
from tidegate.session import run_concurrently
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables


def _build_address_and_event_batches(events: DataFrame) -> list[MaterializedBatch]:
    with ScratchDir(events.sparkSession) as scratch:
        parsed = scratch.keep(parse_requests_and_addresses(events))
        return run_concurrently(
            events.sparkSession,
            lambda: build_parsed_address_batch(parsed.where("is_withdrawal")),
            lambda: build_parsed_event_batch(parsed.where("is_request")),
        )


def run_end_to_end(
    spark: SparkSession, input_location: str, output_location: str, as_of: datetime
) -> DecisionOutputs:
    """Refresh ``address_checks``, upsert ``features``, then write ``decisions``.

    Every stage is idempotent, so an interrupted run can be completed by rerunning it.
    """
    tables = Tables(spark, input_location)
    checks = check_table(spark, f"{output_location}/address_checks")
    features = feature_table(spark, f"{output_location}/features")
    outputs = DecisionOutputs(spark, f"{output_location}/decisions")
    (address_batch, event_batch), cdc_batch, rules, *_ = run_concurrently(
        spark,
        lambda: _build_address_and_event_batches(tables.trigger_events),
        lambda: build_cdc_batch(tables.withdraw_cdc),
        lambda: load_rules(tables, features.schema.empty(spark), outputs),
        lambda: checks.seed(tables.address_checks),
        lambda: features.seed(tables.stored_features),
    )
    with address_batch, cdc_batch, event_batch:
        refresh_address_checks(address_batch, tables.service_replies, checks, as_of)
        upsert_features(
            cdc_batch, tables.replacing(address_checks=checks.read()), features, as_of
        )
        reviewer = make_replay_reviewer(event_batch, tables.service_replies)
        decide_events(event_batch, features.read(), rules, reviewer, outputs)
    return outputs
