"""The three scoring stages as independent streams that share data only through stored tables.

If ``as_of`` is not set, each batch uses the current time. If ``replies_location`` is set, a stream
calls the configured external services and logs their responses there; otherwise it reads the
recorded ``service_replies``.
"""

import logging
import time
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.decisions import records
from tidegate.decisions.resolution import FEATURE_WAIT_MS, resolve_features
from tidegate.decisions.review import PROMPT
from tidegate.decisions.rules import RuleSet
from tidegate.enrichment.refresh import RefreshOptions
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.decisions import (
    DecisionOutputs,
    Resolver,
    get_active_rules,
    decide_events,
    build_event_batch,
    build_id_range_predicate,
    make_replay_reviewer,
)
from tidegate.jobs.enrichment import build_address_batch, refresh_address_checks
from tidegate.jobs.features import build_cdc_batch, open_stored_lookups, upsert_features
from tidegate.jobs.services import look_up_addresses, post_alerts, request_reviews
from tidegate.jobs.stores import (
    open_activity_table,
    check_table,
    feature_table,
    read_features,
    reply_log,
)
from tidegate.sources.http import Endpoint
from tidegate.sources.tables import Tables
from tidegate.streaming.runner import StreamOptions, read_input_stream, start

logger = logging.getLogger(__name__)


class AddressWorker:
    """Refreshes the address check table for each batch, using recorded or live responses."""

    def __init__(
        self,
        spark: SparkSession,
        input_location: str,
        table_location: str,
        refresh: RefreshOptions,
        replies_location: str | None,
    ) -> None:
        self._open_inputs = partial(Tables, spark, input_location)
        self.table = check_table(spark, table_location)
        self.table.seed(self._open_inputs().address_checks)
        self._refresh, self._log = refresh, None
        if replies_location:
            enabled_flags = (refresh.screening_configured, refresh.explorer_configured)
            self._endpoints = [
                Endpoint.from_settings(spark, name) if is_enabled else None
                for name, is_enabled in zip(
                    ("screening", "explorer"), enabled_flags, strict=True
                )
            ]
            self._refresh = RefreshOptions(
                *map(bool, self._endpoints), refresh.keep_on_error
            )
            self._log = reply_log(spark, replies_location)

    def refresh(self, batch: MaterializedBatch, now: datetime) -> None:
        """Upsert the checks due for refresh in a batch from ``build_address_batch``."""
        if self._log is None:
            replies = self._open_inputs().service_replies
        else:
            checks = self.table.read(batch.keys("address"))
            replies = look_up_addresses(
                batch.rows, checks, now, *self._endpoints, self._log
            )
        refresh_address_checks(batch, replies, self.table, now, self._refresh)


def start_enrichment_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    as_of: datetime | None = None,
    options: StreamOptions = StreamOptions(),
    refresh: RefreshOptions = RefreshOptions(),
    *,
    replies_location: str | None = None,
    events: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the address check table. Freshness is based on the checks stored by earlier batches.

    ``events`` overrides the input with any stream that has the ``trigger_events`` schema.
    """
    worker = AddressWorker(
        spark, input_location, table_location, refresh, replies_location
    )

    def process_batch(batch_df: DataFrame) -> None:
        with build_address_batch(batch_df) as batch:
            worker.refresh(batch, as_of or datetime.now(UTC))

    if events is None:
        events = read_input_stream(spark, input_location, "trigger_events", options)
    return start(events, process_batch, checkpoint_location, options)


def start_feature_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    as_of: datetime | None = None,
    options: StreamOptions = StreamOptions(),
    *,
    checks_location: str | None = None,
    lookups_location: str | None = None,
    activity_location: str | None = None,
    apply_deletes: bool = False,
    normalize_chain: bool = False,
    messages: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert features for withdrawal CDC events into a table seeded from ``stored_features``.

    Each batch reads the current lookup tables; earlier rows are not recomputed when these change.
    ``checks_location`` is the enrichment stream's output table. ``lookups_location`` holds
    precomputed activity aggregates; without it, each batch recomputes them for its users and
    addresses. Deposit times are always current, read from ``activity_location`` (the last-activity
    stream's output) if set, otherwise from the deposits. ``messages`` overrides the input stream.
    """
    table = feature_table(spark, table_location)
    table.seed(Tables(spark, input_location).stored_features)
    stored_lookups = (
        open_stored_lookups(spark, lookups_location) if lookups_location else {}
    )
    if activity_location:
        stored_lookups["last_deposit"] = open_activity_table(spark, activity_location)

    def process_batch(batch_df: DataFrame) -> None:
        now = as_of or datetime.now(UTC)
        with build_cdc_batch(batch_df, apply_deletes) as batch:
            tables = Tables(spark, input_location)
            if checks_location:
                checks = check_table(spark, checks_location).require(
                    batch.keys("address")
                )
                tables = tables.replacing(address_checks=checks)
            upsert_features(batch, tables, table, now, stored_lookups, normalize_chain)

    if messages is None:
        messages = read_input_stream(spark, input_location, "withdraw_cdc", options)
    return start(messages, process_batch, checkpoint_location, options)


def wait_for_deadlines(batch: MaterializedBatch) -> None:
    """Sleep until the batch's latest request deadline so that features have time to arrive."""
    seconds_left = (batch.measured["last_deadline_us"] or 0) / 1e6 - time.time()
    if seconds_left > 0:
        time.sleep(min(seconds_left, FEATURE_WAIT_MS / 1000))


class DecisionHandler:
    """Evaluates each batch against the latest rules and posts alerts if a webhook is configured."""

    def __init__(
        self,
        spark: SparkSession,
        output_location: str,
        replies_location: str | None,
        prompt: str,
        review_configured: bool,
    ) -> None:
        self.outputs = DecisionOutputs(spark, output_location)
        self._log = reply_log(spark, replies_location) if replies_location else None
        self._model = Endpoint.from_settings(spark, "review")
        self._webhook = Endpoint.from_settings(spark, "webhook")
        self._prompt = prompt
        self._review_configured = review_configured
        self._rules: RuleSet | None = None

    def decide(
        self,
        batch: MaterializedBatch,
        tables: Tables,
        features: DataFrame,
        resolver: Resolver = resolve_features,
    ) -> None:
        """Evaluate a batch from ``build_event_batch``. Log failed alert posts without retrying."""
        self._reload_rules(tables, features)
        if not self._review_configured:
            reviewer = make_replay_reviewer(batch, None)
        elif self._log is None:
            reviewer = make_replay_reviewer(batch, tables.service_replies)
        else:
            reviewer = self._ask_model
        decide_events(batch, features, self._rules, reviewer, self.outputs, resolver)
        if self._webhook is not None:
            id_predicate = build_id_range_predicate(batch)
            delivery_log = self.outputs.deliveries
            alerts = records.alerts(self.outputs.journal.read().where(id_predicate))
            post_alerts(
                delivery_log.missing(alerts, id_predicate), self._webhook, delivery_log
            )

    def _ask_model(self, cases: DataFrame) -> DataFrame | None:
        if self._model is None:
            return None
        request_reviews(cases, self._prompt, self._model, self._log)
        return self._log.read()

    def _reload_rules(self, tables: Tables, features: DataFrame) -> None:
        """Reload the active rules. On failure, keep the last good set, or raise if none exists."""
        try:
            rules = get_active_rules(tables, features)
        except (PySparkException, Py4JJavaError, ValueError) as exc:
            if self._rules is None:
                raise
            logger.warning(
                "keeping the last good rules, since the reload failed: %s", exc
            )
            return
        if rules != self._rules:
            self.outputs.broken_rules.replace(rules.broken_report(tables.spark))
            self._rules = rules


def start_decision_stream(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
    *,
    features_location: str | None = None,
    replies_location: str | None = None,
    prompt: str = PROMPT,
    review_configured: bool = True,
    events: DataFrame | None = None,
) -> StreamingQuery:
    """Make decisions on trigger events as they arrive. Rule changes apply from the next batch.

    ``features_location`` is the feature stream's output table. It is read at least five seconds
    after a request is received, so that the request's feature row has time to arrive. ``events``
    overrides the input with any stream that has the ``trigger_events`` schema.
    """
    handler = DecisionHandler(
        spark, output_location, replies_location, prompt, review_configured
    )

    def process_batch(batch_df: DataFrame) -> None:
        with build_event_batch(batch_df) as batch:
            if features_location:
                wait_for_deadlines(batch)
            tables = Tables(spark, input_location)
            features = read_features(tables, features_location, batch.keys("user_code"))
            handler.decide(batch, tables, features)

    if events is None:
        events = read_input_stream(spark, input_location, "trigger_events", options)
    return start(events, process_batch, checkpoint_location, options)
