"""Streaming detectors whose results depend on event order and can change with late data.

A watermark would drop late rows, and per-user state would skew a high-volume user onto one task.
Instead, these streams persist the history they need in a table alongside the findings. Each
micro-batch reruns the batch detector on only the affected time range of each user's history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.decisions.resolution import DEADLINE_MICROS, resolve_with_feature_wait
from tidegate.features.definitions import RAPID_CYCLING_MS
from tidegate.ingest.requests import accepted_requests, request_intake
from tidegate.investigations import sequences
from tidegate.jobs.batches import MaterializedBatch
from tidegate.operators.buckets import collect_keys_if_small
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.keyed import latest_per_key, lookup_join
from tidegate.schemas import Schema
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import MAX_FOLDERS, AppendTable, KeyedTable
from tidegate.sources.streams import deduplicate_by_id
from tidegate.streaming.runner import StreamOptions, read_input_stream, start

RAPID_CYCLES = Schema.of(
    "id",
    id="bigint",
    user_code="bigint",
    n_deposits="bigint",
    deposited="double",
    last_deposit_id="bigint",
    gap_ms="bigint",
)

IMPOSSIBLE_TRAVEL = Schema.of(
    "id",
    id="bigint",
    user_code="bigint",
    ts="bigint",
    previous_id="bigint",
    distance_km="double",
    gap_ms="bigint",
)

STRUCTURING_EPISODES = Schema.of(
    "user_code",
    "first_ms",
    user_code="bigint",
    first_ms="bigint",
    last_ms="bigint",
    n_withdrawals="bigint",
    total_amount="double",
)

FEATURE_MATCHES = Schema.of(
    "event_id",
    event_id="bigint",
    user_code="string",
    txn_id="string",
    feature_match="string",
    update_time="timestamp",
    wait_ms="bigint",
)

_TRANSFERS = Schema.of(
    user_code="bigint", ts="bigint", is_out="boolean", id="bigint", amount="double"
)
_POSITIONS = Schema.of(
    "user_code",
    user_code="bigint",
    ts="bigint",
    id="bigint",
    lat="double",
    lon="double",
)
_POSITIONS_WITH_ORIGIN = _POSITIONS.plus(
    origin="struct<ts:bigint,id:bigint,lat:double,lon:double>"
)
_STRUCTURING_DAYS = Schema.of(
    "user_code", "day", day="bigint", **STRUCTURING_EPISODES.columns
)
# Request rows have an event_id and use their deadline as ts; feature rows have a null event_id.
_ARRIVALS = Schema.of(
    user_code="string",
    ts="bigint",
    event_id="bigint",
    txn_id="string",
    arrived_at="timestamp",
)


def _open_history_table(
    spark: SparkSession, location: str, schema: Schema
) -> AppendTable:
    """Open an append-only history table. Replays may add duplicates, which detectors ignore."""
    return AppendTable(
        spark, location, schema, max_folders=MAX_FOLDERS, bucket_by="user_code"
    )


def _open_user_keyed_table(
    spark: SparkSession, location: str, schema: Schema
) -> KeyedTable:
    """Open a keyed table bucketed by user, so small batches can use bucket pruning."""
    return KeyedTable(spark, location, schema, bucket_by="user_code")


def _filter_to_affected_users(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Filter to users in ``new_rows`` and add ``since``, each user's earliest new ``ts``."""
    affected_users = aggregate_by(new_rows, ["user_code"], since="min(ts)")
    return lookup_join(df, affected_users, ["user_code"], "inner")


def _trim_to_recompute_range(df: DataFrame) -> DataFrame:
    """Return each user's rows from ``since`` onward, plus those at the latest prior timestamp."""
    lower_bounds = aggregate_by(df.where("ts < since"), ["user_code"], anchor="max(ts)")
    with_bounds = lookup_join(df, lower_bounds, ["user_code"])
    return with_bounds.where("ts >= coalesce(anchor, since)").drop("anchor")


def start_rapid_cycling_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``RAPID_CYCLES`` table of withdrawals made shortly after a deposit."""
    findings_table = KeyedTable(spark, table_location, RAPID_CYCLES)
    history_table = _open_history_table(
        spark, f"{table_location}/transfers", _TRANSFERS
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_rows = history_table.append(batch_df)
        min_ts = new_rows.selectExpr("min(ts)").first()[0]
        if min_ts is None:
            return
        user_codes = collect_keys_if_small(new_rows, "user_code")
        recent = history_table.read(user_codes).where(
            f"ts >= {min_ts - RAPID_CYCLING_MS}"
        )
        with ScratchDir(spark) as scratch:
            range_filter = (
                f"ts >= try_subtract(since, IF(is_out, 0, {RAPID_CYCLING_MS}))"
            )
            affected = scratch.keep(
                _filter_to_affected_users(recent, new_rows).where(range_filter)
            )
            withdrawals = affected.where("is_out").withColumnRenamed("ts", "create_at")
            findings_table.upsert(
                sequences.detect_rapid_cycles(withdrawals, affected.where("NOT is_out"))
            )

    transfers = union_by_name(
        read_input_stream(spark, input_location, "withdrawals", options).selectExpr(
            "user_code", "create_at AS ts", "true AS is_out", "id"
        ),
        read_input_stream(spark, input_location, "deposits", options).selectExpr(
            "user_code", "ts", "false AS is_out", "id", "amount"
        ),
    )
    return start(
        transfers.dropna(subset=["user_code", "ts"]),
        process_batch,
        checkpoint_location,
        options,
    )


def start_impossible_travel_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain an ``IMPOSSIBLE_TRAVEL`` table of logins too far from the user's previous login.

    A late login that falls between two others can invalidate a finding, which is then deleted.
    """
    findings_table = _open_user_keyed_table(spark, table_location, IMPOSSIBLE_TRAVEL)
    history_table = _open_history_table(
        spark, f"{table_location}/journeys", _POSITIONS_WITH_ORIGIN
    )
    positions_table = _open_user_keyed_table(
        spark, f"{table_location}/last_positions", _POSITIONS
    )

    def process_batch(batch_df: DataFrame) -> None:
        with MaterializedBatch(batch_df, earliest="min(ts)") as batch, ScratchDir(
            spark
        ) as scratch:
            if not batch.size:
                return
            user_codes = batch.keys("user_code")
            recent = history_table.read(user_codes).where(
                f"ts >= {batch.measured['earliest']}"
            )
            later_logins = _filter_to_affected_users(recent, batch.rows).where(
                "ts >= since"
            )
            # A new login's predecessor is either the user's last known position or the origin of
            # a later login, so older history never needs to be read.
            relevant_logins = union_by_name(
                batch.rows,
                later_logins,
                later_logins.selectExpr("user_code", "origin.*"),
                _filter_to_affected_users(positions_table.read(user_codes), batch.rows),
            )
            recomputed = _filter_to_affected_users(
                sequences.add_previous_login_location(relevant_logins), batch.rows
            ).where("ts >= since")
            recomputed = scratch.keep(recomputed)
            stale_findings = _filter_to_affected_users(
                findings_table.read(user_codes), batch.rows
            ).where("ts >= since")
            findings_table.revise(
                stale_findings, sequences.detect_impossible_travel(recomputed)
            )
            history_table.append(recomputed)
            positions_table.upsert(
                latest_per_key(recomputed, ["user_code"], ["ts", "id"])
            )

    logins = read_input_stream(spark, input_location, "logins", options)
    return start(
        sequences.filter_geolocated_logins(logins),
        process_batch,
        checkpoint_location,
        options,
    )


def start_structuring_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``STRUCTURING_EPISODES`` table of withdrawal runs just under the reporting limit.

    A late withdrawal can bridge two episodes, which are then merged.
    """
    episodes_table = _open_user_keyed_table(spark, table_location, STRUCTURING_EPISODES)
    daily_table = _open_user_keyed_table(
        spark, f"{table_location}/days", _STRUCTURING_DAYS
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_users = daily_table.upsert(batch_df).selectExpr("user_code")
        user_codes = collect_keys_if_small(affected_users, "user_code")
        daily_totals, existing_episodes = (
            table.read(user_codes).join(affected_users, "user_code", "left_semi")
            for table in (daily_table, episodes_table)
        )
        episodes_table.revise(
            existing_episodes, sequences.detect_structuring_episodes(daily_totals)
        )

    withdrawals = read_input_stream(spark, input_location, "withdrawals", options)
    structured = sequences.filter_structured_withdrawals(withdrawals)
    deduplicated = deduplicate_by_id(structured)
    return start(
        sequences.aggregate_daily_structuring(deduplicated),
        process_batch,
        checkpoint_location,
        options,
    )


def start_await_features_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``FEATURE_MATCHES`` table of each request's best feature row as of its deadline.

    Requests are matched immediately against the available features. A match is updated if a
    better row, written by the deadline, arrives later.
    """
    matches_table = KeyedTable(spark, table_location, FEATURE_MATCHES)
    history_table = _open_history_table(spark, f"{table_location}/arrivals", _ARRIVALS)

    def process_batch(batch_df: DataFrame) -> None:
        new_rows = history_table.append(batch_df)
        affected = _filter_to_affected_users(
            history_table.read(collect_keys_if_small(new_rows, "user_code")), new_rows
        )
        open_requests = affected.where("event_id IS NOT NULL AND ts >= since")
        feature_history = affected.where("event_id IS NULL")
        exact_matches = feature_history.join(
            open_requests.selectExpr("user_code", "txn_id").distinct(),
            ["user_code", "txn_id"],
        )
        with ScratchDir(spark) as scratch:
            affected = scratch.keep(
                union_by_name(
                    open_requests,
                    exact_matches,
                    _trim_to_recompute_range(feature_history),
                ).distinct()
            )
            affected = with_columns(
                affected, received_at="arrived_at", update_time="arrived_at"
            )
            requests = affected.where("event_id IS NOT NULL")
            features = affected.where("event_id IS NULL")
            matches_table.upsert(resolve_with_feature_wait(requests, features))

    events = read_input_stream(spark, input_location, "trigger_events", options)
    arrivals = union_by_name(
        accepted_requests(request_intake(events)).selectExpr(
            "user_code",
            f"{DEADLINE_MICROS} AS ts",
            "event_id",
            "txn_id",
            "received_at AS arrived_at",
        ),
        read_input_stream(spark, input_location, "stored_features", options).selectExpr(
            "user_code",
            "unix_micros(update_time) AS ts",
            "txn_id",
            "update_time AS arrived_at",
        ),
    )
    return start(arrivals, process_batch, checkpoint_location, options)
