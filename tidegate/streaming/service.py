"""Run the address worker, feature job and decision handler concurrently in one application.

Independent streams can race: a request may be evaluated before its features are stored. Here, each
stage also records row arrival times, and each batch waits for upstream stages to persist their
pending input. Results therefore depend only on arrival times, not on which batch finishes first.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.decisions.resolution import resolve_at_deadline
from tidegate.decisions.review import PROMPT
from tidegate.enrichment.refresh import RefreshOptions
from tidegate.features.arrival import (
    compute_features_at_arrival,
    get_effective_versions,
)
from tidegate.features.current import HAS_FEATURE_KEY
from tidegate.features.definitions import RAPID_CYCLING_MS
from tidegate.ingest.changes import IS_DELETE, SEQUENCE_COLUMNS, decode_changes
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.decisions import DecisionOutputs, build_event_batch
from tidegate.jobs.features import BatchLookups, padded, open_stored_lookups
from tidegate.jobs.stores import feature_table
from tidegate.operators.frames import with_columns, aggregate_by
from tidegate.operators.keyed import latest_per_key
from tidegate.schemas import FEATURES, Schema
from tidegate.session import run_concurrently
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import MAX_FOLDERS, AppendTable, KeyedTable
from tidegate.sources.tables import Tables
from tidegate.streaming.runner import StreamOptions, read_input_stream, start
from tidegate.streaming.scoring import (
    AddressWorker,
    DecisionHandler,
    wait_for_deadlines,
)

_POLL_SECONDS = 0.05

_DEPOSIT_TIMES = Schema.of(user_code="bigint", ts="bigint")
_FIRST_REQUESTS = Schema.of(
    "address", "chain", address="string", chain="string", requested_at="timestamp"
)


@dataclass(frozen=True)
class RiskService:
    """The running streaming queries and their decision output tables."""

    streams: list[StreamingQuery]
    outputs: DecisionOutputs

    def await_termination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while any(query.isActive for query in self.streams):
                self._raise_any_failure()
                time.sleep(_POLL_SECONDS)
            self._raise_any_failure()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in reversed(self.streams):
            query.stop()

    def _raise_any_failure(self) -> None:
        for query in self.streams:
            if exc := query.exception():
                raise exc


def _wait_for_catch_up(query: StreamingQuery, options: StreamOptions) -> None:
    """Block until the query has persisted the input available now, even if more keeps arriving."""
    wait_started_at = datetime.now(UTC)

    def has_caught_up() -> bool:
        progress = query.lastProgress
        return (
            progress is not None
            and datetime.fromisoformat(progress.timestamp) >= wait_started_at
        )

    if options.files_per_batch or not options.interval:
        query.processAllAvailable()
    while options.interval and not has_caught_up():
        if not query.isActive:
            raise query.exception() or RuntimeError(
                "a stream that this one reads was stopped"
            )
        time.sleep(_POLL_SECONDS)


class _FeatureJob:
    """Computes features as of each change's arrival time and stores every version for decisions."""

    def __init__(
        self,
        tables: Tables,
        location: str,
        checks: KeyedTable,
        lookups_location: str | None,
    ) -> None:
        spark = tables.spark
        table_options = {"max_folders": MAX_FOLDERS, "bucket_by": "user_code"}
        self._input_location = tables.location
        self._checks = checks
        self._stored = (
            open_stored_lookups(spark, lookups_location) if lookups_location else {}
        )
        self._deposits = AppendTable(
            spark, f"{location}/deposit_times", _DEPOSIT_TIMES, **table_options
        )
        self._requests = KeyedTable(
            spark,
            f"{location}/first_requests",
            _FIRST_REQUESTS,
            sequence={"earliness": "bigint"},
            bucket_by="address",
        )
        self._latest = feature_table(spark, f"{location}/features")
        self._latest.seed(tables.stored_features)
        self.versions = AppendTable(
            spark,
            f"{location}/feature_versions",
            FEATURES.plus(**SEQUENCE_COLUMNS),
            **table_options,
        )
        if not self.versions.exists():
            self.versions.append(
                with_columns(
                    tables.stored_features, **dict.fromkeys(SEQUENCE_COLUMNS, "NULL")
                )
            )

    def note_deposits(self, deposits: DataFrame) -> None:
        self._deposits.append(deposits.dropna(subset=_DEPOSIT_TIMES.names))

    def note_requests(self, requests: DataFrame) -> None:
        first_requests = aggregate_by(
            requests.dropna(), _FIRST_REQUESTS.key, requested_at="min(received_at)"
        )
        self._requests.upsert(
            with_columns(first_requests, earliness="-unix_micros(requested_at)")
        )

    def score(self, batch: MaterializedBatch, now: datetime) -> None:
        spark = self.versions.spark
        addresses = batch.keys("address")
        lookups = BatchLookups(
            batch, Tables(spark, self._input_location), now, self._stored
        )
        tables, _ = run_concurrently(spark, lookups.all, lookups.check)
        # Older deposits fall outside the rapid cycling window of every withdrawal in the batch.
        min_ts = (batch.measured["first_created"] or 0) - RAPID_CYCLING_MS
        deposits = self._deposits.read(batch.keys("user_code")).where(f"ts >= {min_ts}")
        with ScratchDir(spark) as scratch:
            features = compute_features_at_arrival(
                batch.rows,
                tables,
                batch.narrow(deposits, "user_code"),
                batch.narrow(
                    self._checks.read(addresses), "destination_address", "address"
                ),
                batch.narrow(self._requests.read(addresses), "address"),
                scratch.keep,
            )
            new_versions = self.versions.append(features)
        latest = latest_per_key(new_versions, FEATURES.key, list(SEQUENCE_COLUMNS))
        self._latest.upsert(padded(latest, self._latest))


def start_risk_service(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    checkpoint_location: str,
    as_of: datetime | None = None,
    options: StreamOptions = StreamOptions(),
    refresh: RefreshOptions = RefreshOptions(),
    *,
    lookups_location: str | None = None,
    replies_location: str | None = None,
    prompt: str = PROMPT,
    review_configured: bool = True,
    inputs: Mapping[str, DataFrame] | None = None,
) -> RiskService:
    """Run address checks, features and decisions together, with live deposit times and alerts.

    Features for a change use the deposits made and checks requested before it arrived. Decisions
    use the feature rows that arrived by the request's deadline. ``inputs`` can override the stream
    for any of ``trigger_events``, ``withdraw_cdc`` and ``deposits``.
    """
    # Idle queries must report progress often, so downstream queries can tell they have caught up.
    spark.conf.set("spark.sql.streaming.noDataProgressEventInterval", "100ms")
    lookup_log_location, review_log_location = (
        replies_location and f"{replies_location}/{name}"
        for name in ("lookups", "reviews")
    )
    checks_location = f"{output_location}/address_checks"
    worker = AddressWorker(
        spark, input_location, checks_location, refresh, lookup_log_location
    )
    feature_job = _FeatureJob(
        Tables(spark, input_location), output_location, worker.table, lookups_location
    )
    handler = DecisionHandler(
        spark,
        f"{output_location}/decisions",
        review_log_location,
        prompt,
        review_configured,
    )
    queries: dict[str, StreamingQuery] = {}

    def check_addresses(events: DataFrame) -> None:
        requests = extract_trigger_rows(events, "received_at").select(
            "address", "chain", "received_at"
        )
        with MaterializedBatch(requests, addressed="count(address)") as batch:
            worker.refresh(batch, as_of or datetime.now(UTC))
            feature_job.note_requests(batch.rows)

    def score_changes(messages: DataFrame) -> None:
        changes = decode_changes(messages).where(
            f"NOT {IS_DELETE} AND {HAS_FEATURE_KEY}"
        )
        with MaterializedBatch(changes, first_created="min(create_at)") as batch:
            _wait_for_catch_up(queries["deposits"], options)
            _wait_for_catch_up(queries["checks"], options)
            feature_job.score(batch, as_of or datetime.now(UTC))

    def decide_requests(events: DataFrame) -> None:
        with build_event_batch(events) as batch, ScratchDir(spark) as scratch:
            wait_for_deadlines(batch)
            _wait_for_catch_up(queries["features"], options)
            versions = batch.narrow(
                feature_job.versions.read(batch.keys("user_code")), "user_code"
            )
            effective_versions = scratch.keep(
                get_effective_versions(versions, scratch.keep)
            )

            def resolve(
                requests: DataFrame, _filtered_features: DataFrame
            ) -> DataFrame:
                # The versions are already filtered to the batch's users, so skip the extra join.
                return resolve_at_deadline(requests, effective_versions, scratch.keep)

            handler.decide(
                batch, Tables(spark, input_location), effective_versions, resolve
            )

    with ExitStack() as cleanup_on_error:
        for name, table_name, process_batch in (
            ("deposits", "deposits", feature_job.note_deposits),
            ("checks", "trigger_events", check_addresses),
            ("features", "withdraw_cdc", score_changes),
            ("decisions", "trigger_events", decide_requests),
        ):
            stream_df = (inputs or {}).get(table_name) or read_input_stream(
                spark, input_location, table_name, options
            )
            queries[name] = start(
                stream_df, process_batch, f"{checkpoint_location}/{name}", options
            )
            cleanup_on_error.callback(queries[name].stop)
        cleanup_on_error.pop_all()
    return RiskService(list(queries.values()), handler.outputs)
