"""Streaming aggregates and lookup tables that stay correct with arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.clock import DAY_MS, HOUR_MS
from tidegate.features.definitions import AMOUNT
from tidegate.features.dimensions import last_activity
from tidegate.functions.times import period_start, millis_to_timestamp
from tidegate.ingest.changes import (
    IS_DELETE,
    SEQUENCE_COLUMNS,
    decode_changes,
    latest_change_per_id,
)
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.stores import open_activity_table
from tidegate.operators.buckets import collect_keys_if_small
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.schemas import Schema
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import KeyedTable
from tidegate.sources.streams import deduplicate_by_id
from tidegate.streaming.runner import StreamOptions, read_input_stream, start

FAN_IN_WINDOW_MS = DAY_MS
FAN_IN_SLIDE_MS = 6 * HOUR_MS
FAN_IN_MIN_USERS = 3

KNOWN_DEVICES = Schema.of(
    "user_code",
    "kind",
    "device_or_ip",
    user_code="bigint",
    kind="string",
    device_or_ip="string",
    first_ms="bigint",
    last_ms="bigint",
    n_logins="bigint",
)

FAN_IN_WINDOWS = Schema.of(
    "window_start",
    "address",
    window_start="timestamp",
    address="string",
    n_users="bigint",
    n_withdrawals="bigint",
)

HOURLY_OUTFLOW = Schema.of(
    "hour_start",
    "withdraw_currency",
    hour_start="timestamp",
    withdraw_currency="string",
    n_withdrawals="bigint",
    total_amount="double",
)

_PAYMENTS_PER_SLIDE = Schema.of(
    "slide_ms",
    "address",
    "user_code",
    slide_ms="bigint",
    address="string",
    user_code="bigint",
    n_withdrawals="bigint",
)

_OUTFLOW_ITEMS = Schema.of(
    "id",
    id="bigint",
    hour_start="timestamp",
    withdraw_currency="string",
    amount="double",
)
_ITEMS_BY_HOUR = Schema.of("hour_ms", "id", hour_ms="bigint", **_OUTFLOW_ITEMS.columns)


def start_last_activity_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``LAST_ACTIVITY_SCHEMA`` table of users' latest deposit, trade and login times."""
    streams = {
        activity_type: read_input_stream(
            spark, input_location, f"{activity_type}s", options
        )
        for activity_type in ("deposit", "trade", "login")
    }
    table = open_activity_table(spark, table_location)
    return start(last_activity(**streams), table.upsert, checkpoint_location, options)


def start_known_devices_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``KNOWN_DEVICES`` table of every device and IP each user has logged in from."""
    logins = (
        read_input_stream(spark, input_location, "logins", options)
        .dropna(subset=["user_code", "ts"])
        .selectExpr("id", "user_code", "ts", "device_id", "ip")
    )
    unpivoted = deduplicate_by_id(logins).selectExpr(
        "user_code",
        "ts",
        "stack(2, 'DEVICE', device_id, 'IP', ip) AS (kind, device_or_ip)",
    )
    known_devices = aggregate_by(
        unpivoted.where("device_or_ip IS NOT NULL"),
        KNOWN_DEVICES.key,
        first_ms="min(ts)",
        last_ms="max(ts)",
        n_logins="count(*)",
    )
    table = KeyedTable(spark, table_location, KNOWN_DEVICES)
    return start(known_devices, table.upsert, checkpoint_location, options)


def start_fan_in_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a ``FAN_IN_WINDOWS`` table of addresses paid by several users within 24 hours.

    Storing a set of users per sliding window would let a collection wallet's state row grow without
    bound. Instead, the stream counts per address, user and slide, then recomputes affected windows.
    """
    windows_table = KeyedTable(spark, table_location, FAN_IN_WINDOWS)
    payments_table = KeyedTable(
        spark, f"{table_location}/payments", _PAYMENTS_PER_SLIDE
    )
    lookback_ms = FAN_IN_WINDOW_MS - FAN_IN_SLIDE_MS
    window_starts_sql = ", ".join(
        millis_to_timestamp(f"try_subtract(slide_ms, {offset_ms})")
        for offset_ms in range(0, FAN_IN_WINDOW_MS, FAN_IN_SLIDE_MS)
    )
    explode_windows_sql = f"explode(array({window_starts_sql})) AS window_start"

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = payments_table.upsert(batch_df)
        min_slide_ms = batch_df.selectExpr("min(slide_ms)").first()[0]
        if min_slide_ms is None:
            return
        min_window_start = millis_to_timestamp(f"{min_slide_ms - lookback_ms}")
        recent = payments_table.read().where(
            f"slide_ms >= {min_slide_ms - lookback_ms}"
        )
        # Most addresses have a single payer, so filter them out before exploding into windows.
        address_flags = aggregate_by(
            union_by_name(recent, with_columns(batch_df, is_changed="true")),
            ["address"],
            worth_counting="any(is_changed) AND min(user_code) < max(user_code)",
        )
        candidates = lookup_join(
            recent, address_flags.where("worth_counting"), ["address"], "left_semi"
        )
        window_counts = aggregate_by(
            candidates.selectExpr("*", explode_windows_sql).where(
                f"window_start >= {min_window_start}"
            ),
            FAN_IN_WINDOWS.key,
            n_users="count(DISTINCT user_code)",
            n_withdrawals="sum(n_withdrawals)",
        )
        windows_table.upsert(window_counts.where(f"n_users >= {FAN_IN_MIN_USERS}"))

    withdrawals = (
        read_input_stream(spark, input_location, "withdrawals", options)
        .where("user_code IS NOT NULL AND create_at IS NOT NULL AND address <> ''")
        .selectExpr("id", "user_code", "create_at", "address")
    )
    slide_counts = aggregate_by(
        deduplicate_by_id(withdrawals),
        [
            f"{period_start('create_at', FAN_IN_SLIDE_MS)} AS slide_ms",
            "address",
            "user_code",
        ],
        n_withdrawals="count(*)",
    )
    return start(slide_counts, process_batch, checkpoint_location, options)


def start_hourly_outflow_stream(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    checkpoint_location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``HOURLY_OUTFLOW`` totals per hour and currency, applying CDC updates and deletes.

    Groups that a withdrawal left or entered are fully recomputed, so corrections cause no drift.
    Withdrawals are stored bucketed by id and by hour, so small batches can prune on either key.
    """
    totals_table = KeyedTable(spark, table_location, HOURLY_OUTFLOW)
    by_id_table = KeyedTable(
        spark,
        f"{table_location}/withdrawals",
        _OUTFLOW_ITEMS,
        SEQUENCE_COLUMNS,
        bucket_by="id",
    )
    by_hour_table = KeyedTable(
        spark, f"{table_location}/by_hour", _ITEMS_BY_HOUR, bucket_by="hour_ms"
    )
    group_cols = HOURLY_OUTFLOW.key

    def to_hourly_items(df: DataFrame) -> DataFrame:
        return with_columns(
            df.dropna(subset=group_cols), hour_ms="unix_millis(hour_start)"
        )

    def process_batch(batch_df: DataFrame) -> None:
        with MaterializedBatch(latest_change_per_id(batch_df)) as batch, ScratchDir(
            spark
        ) as scratch:
            ids = batch.keys("id")
            row_versions = union_by_name(
                with_columns(by_id_table.read(ids), is_new="false"),
                with_columns(
                    by_id_table.preview(batch.rows, IS_DELETE, ids), is_new="true"
                ),
            )
            changed = scratch.keep(
                to_hourly_items(row_versions.join(batch.rows, "id", "left_semi"))
            )
            by_hour_table.revise(changed.where("NOT is_new"), changed.where("is_new"))
            hours = collect_keys_if_small(
                changed.select("hour_ms").distinct(), "hour_ms"
            )
            affected_groups = changed.selectExpr(*group_cols).distinct()
            new_totals = aggregate_by(
                lookup_join(
                    by_hour_table.read(hours), affected_groups, group_cols, "left_semi"
                ),
                group_cols,
                n_withdrawals="count(*)",
                total_amount="coalesce(sum(amount), 0D)",
            )
            totals_table.revise(affected_groups, new_totals)
            # Upsert last, so a replayed batch can still see the withdrawals' previous groups.
            by_id_table.upsert(batch.rows, IS_DELETE)

    if by_id_table.exists():
        by_hour_table.seed(to_hourly_items(by_id_table.read()))
    changes = with_columns(
        decode_changes(
            read_input_stream(spark, input_location, "withdraw_cdc", options)
        ),
        hour_start=millis_to_timestamp(period_start("create_at", HOUR_MS)),
        amount=AMOUNT,
    ).selectExpr(*_OUTFLOW_ITEMS.names, *SEQUENCE_COLUMNS, "op")
    return start(changes, process_batch, checkpoint_location, options)
