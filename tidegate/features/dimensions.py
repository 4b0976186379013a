"""Lookup tables built from raw activity as of a point in time, each unique on its key.

All are aggregations or top-N rankings, which Spark partially computes before the shuffle, so a
hot user, address or IP adds only scan cost and does not cause skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.clock import epoch_ms
from tidegate.features.definitions import (
    ACTIVITY_WINDOW_MS,
    AMOUNT,
    BASELINE_WINDOW_MS,
    IS_NEW_ACCOUNT,
    IS_STRUCTURED,
)
from tidegate.functions import geo
from tidegate.functions.times import in_window
from tidegate.operators.frames import union_by_name, aggregate_by
from tidegate.operators.keyed import latest_per_key, lookup_join

TOTAL_BALANCE_EXPR = """aggregate(
    balances.balance, double(NULL), (total, held) -> coalesce(total + held, total, held))"""


def _filter_last_24h(
    df: DataFrame, as_of: datetime, *required_cols: str, time: str = "ts"
) -> DataFrame:
    return df.where(in_window(time, as_of, ACTIVITY_WINDOW_MS)).dropna(
        subset=list(required_cols)
    )


def _so_far(df: DataFrame, as_of: datetime, time: str = "ts") -> DataFrame:
    return df.where(f"user_code IS NOT NULL AND {time} <= {epoch_ms(as_of)}")


def _count_distinct_users(
    df: DataFrame, as_of: datetime, key: str, output_col: str, time: str
) -> DataFrame:
    recent = _filter_last_24h(df, as_of, key, "user_code", time=time)
    return aggregate_by(
        recent, [key], **{output_col: "CAST(count(DISTINCT user_code) AS int)"}
    )


def user_profile(accounts: DataFrame) -> DataFrame:
    """Return each account's sign-up time and total balance (null if no balance is known)."""
    return accounts.selectExpr(
        "user_code", "create_at", f"{TOTAL_BALANCE_EXPR} AS total_balance_sum"
    )


def signup_times(accounts: DataFrame) -> DataFrame:
    """Return each account's ``signup_at``."""
    return accounts.selectExpr("user_code", "create_at AS signup_at")


def last_session(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``device_profile`` columns and the latest login time in a single scan."""
    detail_cols = ("session_risk_score", "is_root", "is_emulator")
    exploded = _so_far(logins, as_of).selectExpr(
        "user_code",
        "ts",
        "id",
        *detail_cols,
        "posexplode(array(device_id, ip)) AS (kind, value)",
    )
    # The latest login is the first use of a device or IP if and only if it is the only use.
    latest_per_value = aggregate_by(
        exploded,
        ["user_code", "kind", "value"],
        login=f"max(struct(ts, id, {', '.join(detail_cols)}))",
        is_only="min(id) = max(id)",
    )
    usage_struct = "struct(login, value, is_only AND value IS NOT NULL AS is_new)"
    latest_per_user = aggregate_by(
        latest_per_value,
        ["user_code"],
        device=f"max({usage_struct}) FILTER (WHERE kind = 0)",
        ip=f"max({usage_struct}) FILTER (WHERE kind = 1)",
    )
    return latest_per_user.selectExpr(
        "user_code",
        "ip.value AS last_ip",
        "device.value AS last_device_id",
        *(f"ip.login.{name} AS {name}" for name in detail_cols),
        "device.is_new AS is_new_device",
        "ip.is_new AS is_new_ip",
        "ip.login.ts AS last_login_ts",
    )


def device_profile(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's latest login, flagging whether its device and IP are new to the user."""
    return last_session(logins, as_of).drop("last_login_ts")


def structuring_24h(withdrawals: DataFrame, as_of: datetime) -> DataFrame:
    """Count each user's withdrawals just under the reporting limit in the last 24 hours."""
    recent = _filter_last_24h(withdrawals, as_of, "user_code", time="create_at")
    near_limit = recent.selectExpr("user_code", "id", f"{AMOUNT} AS amount").where(
        IS_STRUCTURED
    )
    return aggregate_by(
        near_limit, ["user_code"], structuring_count="CAST(count(DISTINCT id) AS int)"
    )


def trade_volume_24h(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Sum each user's trade volume in dollars over the last 24 hours."""
    recent = _filter_last_24h(trades, as_of, "user_code").selectExpr(
        "id", "user_code", "notional"
    )
    return aggregate_by(
        recent.distinct(), ["user_code"], trade_vol_24h="coalesce(sum(notional), 0D)"
    )


def withdrawal_stats_90d(withdrawals: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the mean and sample standard deviation of each user's amounts in the last 90 days."""
    recent = withdrawals.where(
        f"user_code IS NOT NULL AND {in_window('create_at', as_of, BASELINE_WINDOW_MS)}"
    )
    amounts = recent.selectExpr("id", "user_code", f"{AMOUNT} AS amount").distinct()
    return aggregate_by(
        amounts,
        ["user_code"],
        avg_amount="avg(amount)",
        # Merging partial aggregates can leave a rounding error above 0 that inflates the z-score.
        stddev_amount="stddev_samp(amount) * IF(min(amount) = max(amount), 0, 1)",
    ).where("avg_amount IS NOT NULL")


def market_prices(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the unweighted mean trade price per symbol over the last 24 hours."""
    recent = _filter_last_24h(trades, as_of, "symbol", "price").selectExpr(
        "id", "symbol", "price"
    )
    return aggregate_by(recent.distinct(), ["symbol"], avg_price="avg(price)")


def fan_in_24h(withdrawals: DataFrame, as_of: datetime) -> DataFrame:
    """Count the distinct users who withdrew to each address in the last 24 hours."""
    payments = withdrawals.withColumnRenamed("address", "destination_address")
    return _count_distinct_users(
        payments, as_of, "destination_address", "fan_in_count", "create_at"
    )


def fan_out_24h(deposits: DataFrame, as_of: datetime) -> DataFrame:
    """Count the distinct users funded by each address in the last 24 hours."""
    return _count_distinct_users(
        deposits, as_of, "source_address", "fan_out_count", "ts"
    )


def ip_density_24h(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Count the distinct users who logged in from each IP in the last 24 hours."""
    return _count_distinct_users(logins, as_of, "ip", "distinct_users_24h", "ts")


def device_density_24h(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Count the distinct users who logged in on each device in the last 24 hours."""
    return _count_distinct_users(logins, as_of, "device_id", "user_count", "ts")


def ip_crowding_24h(
    logins: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ``ip_density_24h`` and ``ip_newness_24h`` in a single scan of the logins."""
    recent = _filter_last_24h(logins, as_of, "ip", "user_code")
    ip_users = aggregate_by(recent, ["ip", "user_code"], ts="min(ts)")
    return aggregate_by(
        lookup_join(ip_users, signup_times(accounts), ["user_code"]),
        ["ip"],
        distinct_users_24h="CAST(count(*) AS int)",
        cluster_newness_ratio=f"count_if({IS_NEW_ACCOUNT}) / count(*)",
    )


def ip_newness_24h(
    logins: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the share of each IP's users in the last 24 hours whose account was new at login."""
    return ip_crowding_24h(logins, accounts, as_of).drop("distinct_users_24h")


def last_activity(as_of: datetime | None = None, **activity: DataFrame) -> DataFrame:
    """Return each user's latest ``ts`` per ``KIND=table`` as ``last_KIND_ts``. Works on streams."""
    events = union_by_name(
        *(
            (df if as_of is None else _so_far(df, as_of))
            .where("user_code IS NOT NULL AND ts IS NOT NULL")
            .selectExpr("user_code", f"ts AS {kind}_ts")
            for kind, df in activity.items()
        )
    )
    latest_ts_aggs = {f"last_{kind}_ts": f"max({kind}_ts)" for kind in activity}
    return aggregate_by(events, ["user_code"], **latest_ts_aggs)


def last_journey(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distance and impossible-travel flag for each user's last two geolocated logins."""
    geolocated = _so_far(logins, as_of).where(geo.HAS_VALID_COORDINATES)
    positions = geolocated.selectExpr("user_code", "ts", "id", "lat", "lon").distinct()
    endpoints = aggregate_by(
        latest_per_key(positions, ["user_code"], ["ts", "id"], count=2),
        ["user_code"],
        origin=f"CASE WHEN count(*) = 2 THEN min({geo.POSITION}) END",
        arrival=f"max({geo.POSITION})",
    )
    return endpoints.selectExpr(
        "user_code",
        f"({geo.too_fast('origin', 'arrival')}) IS TRUE AS is_impossible_travel",
        f"{geo.distance_km('origin', 'arrival')} AS distance_km",
    )


def impossible_travel(
    logins: DataFrame, withdrawals: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``last_journey`` joined with the time of each user's latest withdrawal."""
    last_withdrawal = aggregate_by(
        _so_far(withdrawals, as_of, "create_at"),
        ["user_code"],
        last_withdraw_event="max(create_at)",
    )
    return last_journey(logins, as_of).join(last_withdrawal, "user_code", "left")
