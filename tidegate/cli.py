"""Command-line interface: ``tidegate COMMAND --input ... --output ...``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate import plans
from tidegate.jobs import (
    decisions,
    end_to_end,
    enrichment,
    features,
    ingest,
    maintenance,
    models,
    services,
)
from tidegate.session import build_session
from tidegate.streaming import detectors, registers, scoring, service


def discover_queries() -> dict[str, Callable]:
    """Return all public query functions in ``tidegate.plans``, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{subpackage}")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    input_location: str,
    output_location: str,
    as_of: datetime,
) -> None:
    """Run a built-in query and write the result to a new Parquet directory."""
    query = discover_queries()[name]
    as_of_kwargs = (
        {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    query(spark, input_location, **as_of_kwargs).write.parquet(output_location)


COMMANDS = {
    "query": run_query,
    "end-to-end": end_to_end.run_end_to_end,
    "stream-all": service.start_risk_service,
    "decode-changes": ingest.run_change_decode,
    "merge-archive": ingest.run_archive_merge,
    "take-in-requests": ingest.run_request_intake,
    "enrich": enrichment.run_enrichment,
    "refresh-lookups": features.run_lookup_refresh,
    "rebuild-features": features.run_feature_rebuild,
    "backfill-features": features.run_feature_backfill,
    "add-hourly-count": maintenance.run_column_rollout,
    "repair-checks": maintenance.run_check_repair,
    "decide": decisions.run_decisions,
    "export-cases": decisions.run_case_export,
    "look-up-addresses": services.run_address_lookup,
    "review-cases": services.run_case_review,
    "deliver-alerts": services.run_alert_delivery,
    "score-verdicts": models.run_verdict_model,
    "score-accounts": models.run_fraud_model,
    "segment-accounts": models.run_segmentation,
    "stream-enrichment": scoring.start_enrichment_stream,
    "stream-features": scoring.start_feature_stream,
    "stream-decisions": scoring.start_decision_stream,
    "stream-feature-matches": detectors.start_await_features_stream,
    "stream-rapid-cycling": detectors.start_rapid_cycling_stream,
    "stream-impossible-travel": detectors.start_impossible_travel_stream,
    "stream-structuring": detectors.start_structuring_stream,
    "stream-last-activity": registers.start_last_activity_stream,
    "stream-known-devices": registers.start_known_devices_stream,
    "stream-fan-in": registers.start_fan_in_stream,
    "stream-hourly-outflow": registers.start_hourly_outflow_stream,
}


def _zoned_time(value: str) -> datetime:
    dt = datetime.fromisoformat(value)
    if dt.tzinfo is None:
        raise argparse.ArgumentTypeError("give a zone, as in 2024-01-31T00:00Z")
    return dt


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


_ON = {"action": "store_true"}
_OFF = {"action": "store_false"}

# Maps a command function's parameter name to its (flag, help text, argparse options).
_FLAGS = {
    "name": (
        "--name",
        "the query to run",
        {"choices": sorted(discover_queries()), "metavar": "NAME"},
    ),
    "input_location": ("--input", "folder of the input tables", {}),
    "output_location": ("--output", "where to write", {}),
    "table_location": ("--output", "the table to keep current", {}),
    "checkpoint_location": (
        "--checkpoint",
        "where the stream records its progress",
        {},
    ),
    "checks_location": ("--checks", "a maintained check table to read instead", {}),
    "features_location": (
        "--features",
        "a maintained feature table to read instead",
        {},
    ),
    "replies_location": ("--replies", "the log of live service replies", {}),
    "lookups_location": ("--lookups", "the output of refresh-lookups", {}),
    "activity_location": ("--activity", "the output of stream-last-activity", {}),
    "decisions_location": (
        "--decisions",
        "the output of decide or stream-decisions",
        {},
    ),
    "model_location": ("--model", "where the model is saved", {}),
    "as_of": (
        "--as-of",
        "the clock, in ISO 8601 with a zone; default now",
        {"type": _zoned_time},
    ),
    "prompt": ("--prompt-file", "text to set before each case", {"type": _file_text}),
    "interval": (
        "--interval",
        "run until stopped, with a batch every '10 seconds' or so",
        {},
    ),
    "files_per_batch": (
        "--files-per-batch",
        "new files to take per batch",
        {"type": int},
    ),
    "kafka_servers": ("--kafka-servers", "the brokers that hold the topics", {}),
    "changes_topic": ("--changes-topic", "a topic to read instead of withdraw_cdc", {}),
    "events_topic": ("--events-topic", "a topic to read instead of trigger_events", {}),
    "apply_deletes": ("--apply-deletes", "let deletes remove feature rows", _ON),
    "normalize_chain": (
        "--normalize-chain",
        "find address checks in any chain spelling",
        _ON,
    ),
    "keep_on_error": (
        "--keep-on-error",
        "keep the known value when a recheck fails",
        _ON,
    ),
    "screening_configured": ("--no-screening", "run without a screening service", _OFF),
    "explorer_configured": ("--no-explorer", "run without a block explorer", _OFF),
    "review_configured": (
        "--no-review",
        "run without review, so that holds stand",
        _OFF,
    ),
    "train": ("--no-training", "score with the saved model", _OFF),
}


def _add_flags(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.default):
            _add_flags(parser, type(parameter.default))
        elif name in _FLAGS:
            flag, help_text, extra_kwargs = _FLAGS[name]
            if parameter.default is not parameter.empty:
                default_kwargs = {"default": argparse.SUPPRESS}
            else:
                default_kwargs = (
                    {"default": datetime.now(UTC)}
                    if name == "as_of"
                    else {"required": True}
                )
            parser.add_argument(
                flag, dest=name, help=help_text, **default_kwargs, **extra_kwargs
            )


def _build_kwargs(function: Callable, parsed_args: dict) -> dict:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.default):
            options_cls = type(parameter.default)
            kwargs[name] = options_cls(**_build_kwargs(options_cls, parsed_args))
        elif name in parsed_args:
            kwargs[name] = parsed_args[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags derived from the job's parameters."""
    parser = argparse.ArgumentParser(
        prog="tidegate", description="Score withdrawals on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.partition("\n")[0]
        _add_flags(
            subparsers.add_parser(command, help=summary, description=description),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a batch job to completion, or start a stream and wait for it to terminate."""
    parsed_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegate").setLevel(logging.INFO)
    function = COMMANDS[parsed_args["command"]]
    spark = SparkSession.getActiveSession() or build_session(
        f"tidegate {parsed_args['command']}"
    )
    result = function(spark, **_build_kwargs(function, parsed_args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, service.RiskService):
        result.await_termination()
