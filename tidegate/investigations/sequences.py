"""Detect suspicious event sequences within an account. Duplicate rows are counted once."""

from pyspark.sql import DataFrame

from tidegate.clock import DAY_MS, HOUR_MS
from tidegate.features.definitions import AMOUNT, IS_STRUCTURED, RAPID_CYCLING_MS
from tidegate.features.history import get_first_uses
from tidegate.functions import geo
from tidegate.functions.times import period_start
from tidegate.operators.aggregates import Max, Sum
from tidegate.operators.frames import with_columns, with_expensive_columns, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.operators.ordered import OrderedRows
from tidegate.operators.temporal import as_of, sample_timeline, trailing

TAKEOVER_WINDOW_MS = HOUR_MS

SCAM_MIN_HISTORY = 3
SCAM_AMOUNT_MULTIPLIER = 2

EPISODE_GAP_MS = DAY_MS
EPISODE_MIN_WITHDRAWALS = 3


def detect_account_takeovers(withdrawals: DataFrame, logins: DataFrame) -> DataFrame:
    """Find first payments to an address made within an hour after a login from a new device.

    The device used for a user's first login does not count as new.
    """
    dated_logins = logins.dropna(subset=["user_code", "ts"])
    first_logins = aggregate_by(
        dated_logins, ["user_code"], opening_id="min(struct(ts, id)).id"
    )
    first_device_logins = get_first_uses(logins.where("device_id <> ''"), "device_id")
    new_device_logins = lookup_join(
        first_device_logins, first_logins, ["user_code"]
    ).where("id <> opening_id")

    payments = withdrawals.where("address <> ''").withColumnRenamed("create_at", "ts")
    latest_login = Max(
        "CASE WHEN device_id IS NOT NULL THEN struct(ts, id, device_id) END"
    )
    joined = as_of(
        get_first_uses(payments, "address"),
        new_device_logins.drop("opening_id"),
        "user_code",
        {"login": latest_login},
        sample=sample_timeline("user_code", payments, logins),
    )
    return joined.where(
        f"try_subtract(ts, login.ts) <= {TAKEOVER_WINDOW_MS}"
    ).selectExpr(
        "id",
        "user_code",
        "address",
        "login.id AS login_id",
        "login.device_id AS device_id",
        "ts - login.ts AS gap_ms",
    )


def scam_payee_outliers(withdrawals: DataFrame) -> DataFrame:
    """Find first payments to an address far above the user's previous maximum in that currency."""
    columns = ["id", "user_code", "create_at AS ts", "address", "withdraw_currency"]
    payments = (
        withdrawals.selectExpr(*columns, "withdraw_amount")
        .dropna()
        .where("address <> ''")
    )
    payments = (
        with_expensive_columns(payments, amount=AMOUNT)
        .where("amount > 0")
        .drop("withdraw_amount")
    )
    ordered = OrderedRows.of(
        payments, ["user_code", "withdraw_currency"], ["ts", "id"]
    ).distinct()
    with_history = ordered.scan(
        before={"n_earlier": Sum("1"), "earlier_max": Max("amount")}
    )
    outliers = with_history.rows.where(
        f"n_earlier >= {SCAM_MIN_HISTORY} AND amount > {SCAM_AMOUNT_MULTIPLIER} * earlier_max"
    )
    return outliers.join(get_first_uses(payments, "address"), "id", "left_semi").drop(
        "ts"
    )


def detect_rapid_cycles(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Find withdrawals made zero to five minutes (inclusive) after a deposit by the same user."""
    # Shift the probe time and widen the window by 1 ms to include deposits at the same timestamp.
    probes = withdrawals.selectExpr(
        "id", "user_code", "try_add(create_at, 1) AS ts"
    ).dropna()
    deposit_aggregates = {
        "n_deposits": Sum("1"),
        "deposited": Sum("amount"),
        "latest": Max("struct(deposited_at, id)"),
    }
    deposit_events = deposits.selectExpr(
        "id", "user_code", "ts", "ts AS deposited_at", "amount"
    )
    windowed = trailing(
        probes, deposit_events, "user_code", RAPID_CYCLING_MS + 1, deposit_aggregates
    )
    return windowed.where("n_deposits > 0").selectExpr(
        "id",
        "user_code",
        "n_deposits",
        "deposited",
        "latest.id AS last_deposit_id",
        "ts - 1 - latest.deposited_at AS gap_ms",
    )


def filter_geolocated_logins(logins: DataFrame) -> DataFrame:
    """Keep logins with a user, a timestamp and valid coordinates. Supports streaming."""
    geolocated = logins.where(
        f"user_code IS NOT NULL AND ts IS NOT NULL AND {geo.HAS_VALID_COORDINATES}"
    )
    return geolocated.selectExpr("id", "user_code", "ts", "lat", "lon")


def add_previous_login_location(logins: DataFrame) -> DataFrame:
    """Return geolocated logins with ``origin``, the position of the user's previous one."""
    ordered = OrderedRows.of(
        filter_geolocated_logins(logins), ["user_code"], ["ts", "id"]
    ).distinct()
    return ordered.scan(before={"origin": Max(geo.POSITION)}).rows


def detect_impossible_travel(logins_with_origin: DataFrame) -> DataFrame:
    """Find rows from ``add_previous_login_location`` that imply an impossible travel speed."""
    return logins_with_origin.where(geo.too_fast("origin", geo.POSITION)).selectExpr(
        "id",
        "user_code",
        "ts",
        "origin.id AS previous_id",
        f"{geo.distance_km('origin', geo.POSITION)} AS distance_km",
        "ts - origin.ts AS gap_ms",
    )


def filter_structured_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """Keep withdrawals with a user, a timestamp and an amount just under the reporting limit."""
    with_amount = with_expensive_columns(
        withdrawals.dropna(subset=["user_code", "create_at"]), amount=AMOUNT
    )
    return with_amount.where(IS_STRUCTURED).selectExpr(
        "id", "user_code", "create_at", "amount"
    )


def aggregate_daily_structuring(structured_withdrawals: DataFrame) -> DataFrame:
    """Aggregate structured withdrawals per user and day. Supports streaming.

    Expects the deduplicated output of ``filter_structured_withdrawals``. A day is no longer than
    the gap that ends an episode, so it never spans two episodes.
    """
    return aggregate_by(
        structured_withdrawals,
        ["user_code", f"{period_start('create_at', EPISODE_GAP_MS)} AS day"],
        first_ms="min(create_at)",
        last_ms="max(create_at)",
        n_withdrawals="count(*)",
        total_amount="sum(amount)",
    )


def detect_structuring_episodes(daily_totals: DataFrame) -> DataFrame:
    """Sessionize the output of ``aggregate_daily_structuring`` into episodes.

    Only episodes with at least ``EPISODE_MIN_WITHDRAWALS`` withdrawals are kept. A user has at most
    one row per calendar day, so each window partition stays small.
    """
    user_window = "OVER (PARTITION BY user_code ORDER BY day)"
    gap_expr = f"try_subtract(first_ms, lag(last_ms) {user_window})"
    with_start_flag = with_columns(
        daily_totals, starts=f"({gap_expr} <= {EPISODE_GAP_MS}) IS NOT TRUE"
    )
    episodes = aggregate_by(
        with_columns(with_start_flag, episode=f"count_if(starts) {user_window}"),
        ["user_code", "episode"],
        first_ms="min(first_ms)",
        last_ms="max(last_ms)",
        n_withdrawals="sum(n_withdrawals)",
        total_amount="sum(total_amount)",
    )
    return episodes.where(f"n_withdrawals >= {EPISODE_MIN_WITHDRAWALS}").drop("episode")
