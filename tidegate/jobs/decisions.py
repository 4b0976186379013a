"""Decision job: turn trigger events into results, audit rows and alerts.

Each event is decided once. The decision is written to a journal first and the other tables are
derived from it, so they stay consistent even if a run is interrupted and the rules then change.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions import records, review
from tidegate.decisions.resolution import DEADLINE_MICROS, resolve_features
from tidegate.decisions.routing import HAS_FEATURES, RESULTS, route_decisions
from tidegate.decisions.rules import INVALID_RULES, RuleSet, with_first_hit
from tidegate.functions.literals import literal
from tidegate.ingest.requests import (
    REJECTS,
    accepted_requests,
    rejected_events,
    request_intake,
)
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.stores import open_inputs, read_features
from tidegate.schemas import FEATURES, Schema
from tidegate.session import run_concurrently
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import (
    MAX_FOLDERS,
    AppendTable,
    ChangeLogTable,
    SnapshotTable,
)
from tidegate.sources.tables import Tables

CASE_FILE_SCHEMA = Schema.of(
    *review.CASE_KEY,
    user_code="string",
    txn_id="string",
    rule_id="bigint",
    rule_name="string",
    rule_narrative="string",
    case_json="string",
    prompted_case="string",
)

DELIVERY_LOG_SCHEMA = Schema.of(
    "event_id",
    event_id="bigint",
    title="string",
    delivered="boolean",
    http_status="int",
    error="string",
    replied_at="timestamp",
)

# Maps the review cases of held transactions to review replies, or None if no service is configured.
Reviewer = Callable[[DataFrame], DataFrame | None]
# Takes requests and a feature table, and joins each request to the feature row used to score it.
Resolver = Callable[[DataFrame, DataFrame], DataFrame]


class DecisionOutputs:
    """Output tables of the decision job, stored under one base location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.journal = ChangeLogTable(spark, f"{location}/journal", records.JOURNAL)
        self.results = AppendTable(spark, f"{location}/results", RESULTS)
        self.audit_log = AppendTable(spark, f"{location}/audit_log", records.AUDIT_LOG)
        self.alerts = AppendTable(spark, f"{location}/alerts", records.ALERTS, "json")
        self.rejects = AppendTable(
            spark, f"{location}/rejects", REJECTS, max_folders=MAX_FOLDERS
        )
        self.broken_rules = SnapshotTable(
            spark, f"{location}/broken_rules", INVALID_RULES
        )
        self.deliveries = AppendTable(
            spark,
            f"{location}/deliveries",
            DELIVERY_LOG_SCHEMA,
            max_folders=MAX_FOLDERS,
        )


def build_event_batch(events: DataFrame) -> MaterializedBatch:
    """Parse trigger events into a batch of requests and rejects, deduplicated by ``event_id``."""
    return build_parsed_event_batch(request_intake(events))


def build_parsed_event_batch(parsed_events: DataFrame) -> MaterializedBatch:
    """Build the same batch as ``build_event_batch`` from already parsed events."""
    return MaterializedBatch(
        parsed_events.selectExpr(*REJECTS.names).dropDuplicates(["event_id"]),
        first_id="min(event_id)",
        last_id="max(event_id)",
        last_deadline_us=f"max({DEADLINE_MICROS})",
    )


def build_id_range_predicate(batch: MaterializedBatch) -> str:
    """Return a predicate on the batch's ``event_id`` range, so that scans can skip files."""
    min_id = batch.measured["first_id"]
    max_id = batch.measured["last_id"]
    return f"event_id BETWEEN {literal(min_id)} AND {literal(max_id)}"


def get_active_rules(tables: Tables, features: DataFrame | None = None) -> RuleSet:
    """Load the active rules, validated against the ``features`` schema or else the standard one.

    The layout check prevents a directory that is empty mid-overwrite from being read as no rules.
    """
    tables.check_layout("risk_rules", types=False)
    column_types = FEATURES.columns if features is None else dict(features.dtypes)
    return RuleSet.load(tables.risk_rules, column_types, ["ACTIVE"]).active()


def load_rules(
    tables: Tables, features: DataFrame, outputs: DecisionOutputs
) -> RuleSet:
    """Load the active rules and write a report of the invalid ones, which will be skipped."""
    rules = get_active_rules(tables, features)
    outputs.broken_rules.replace(rules.broken_report(tables.spark))
    return rules


def make_replay_reviewer(
    batch: MaterializedBatch, replies: DataFrame | None
) -> Reviewer:
    """Return a reviewer that replays recorded replies instead of calling the review service."""
    return lambda _cases: (
        None if replies is None else batch.narrow(replies, "user_code")
    )


def decide_events(
    batch: MaterializedBatch,
    features: DataFrame,
    rules: RuleSet,
    reviewer: Reviewer,
    outputs: DecisionOutputs,
    resolver: Resolver = resolve_features,
) -> None:
    """Decide the new requests in an event batch and update all output tables."""
    spark = batch.rows.sparkSession
    journal = outputs.journal
    id_filter = build_id_range_predicate(batch)

    def write_journal() -> None:
        requests = journal.missing(accepted_requests(batch.rows), id_filter).drop(
            "channel", "outcome"
        )
        resolved = resolver(requests, batch.narrow(features, "user_code"))
        with ScratchDir(spark) as scratch:
            evaluated = scratch.keep(
                with_first_hit(resolved, rules, applies=HAS_FEATURES)
            )
            held = evaluated.where(review.IS_HELD).dropDuplicates(review.CASE_KEY)
            replies = reviewer(review.build_review_cases(held, features.columns))
            journal.append(
                route_decisions(
                    records.with_feature_snapshot(evaluated, features.columns), replies
                )
            )

    rejected = rejected_events(batch.rows)
    run_concurrently(
        spark,
        write_journal,
        lambda: outputs.rejects.append_missing(rejected, id_filter),
    )
    run_concurrently(
        spark,
        lambda: outputs.results.follow(journal, RESULTS.conform),
        lambda: outputs.audit_log.follow(journal, records.audit_rows),
        lambda: outputs.alerts.follow(journal, records.alerts),
    )


def run_decisions(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    *,
    features_location: str | None = None,
    replies_location: str | None = None,
    review_configured: bool = True,
) -> DecisionOutputs:
    """Decide the trigger events. The job is idempotent: a rerun appends only missing rows.

    Rules may reference any column of the feature table, including non-standard ones.
    """
    tables = open_inputs(spark, input_location, replies=replies_location)
    outputs = DecisionOutputs(spark, output_location)

    def load_features_and_rules() -> tuple[DataFrame, RuleSet]:
        features = read_features(tables, features_location)
        return features, load_rules(tables, features, outputs)

    batch, (features, rules) = run_concurrently(
        spark, lambda: build_event_batch(tables.trigger_events), load_features_and_rules
    )
    with batch:
        reviewer = make_replay_reviewer(
            batch, tables.service_replies if review_configured else None
        )
        decide_events(batch, features, rules, reviewer, outputs)
    return outputs


def run_case_export(
    spark: SparkSession, input_location: str, output_location: str, prompt: str
) -> DataFrame:
    """Write one JSON line per held transaction, with its review case appended to ``prompt``."""
    tables = Tables(spark, input_location)
    features = read_features(tables)
    cases = review.review_cases(features, get_active_rules(tables, features))
    prompted_cases = cases.selectExpr(
        "*", f"{review.prompted_case(prompt)} AS prompted_case"
    )
    return SnapshotTable(spark, output_location, CASE_FILE_SCHEMA, "json").replace(
        prompted_cases
    )
