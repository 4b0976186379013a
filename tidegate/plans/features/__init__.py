"""Queries for current and point-in-time risk features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.features import definitions, history
from tidegate.features.current import join_lookups
from tidegate.features.definitions import select_features
from tidegate.features.lists import list_conflicts
from tidegate.features.lookups import build_lookups
from tidegate.jobs.features import run_feature_backfill, run_feature_rebuild
from tidegate.jobs.maintenance import run_check_repair, run_column_rollout
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir, materialize
from tidegate.sources.tables import Tables


def _compute_archive_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    fields: list[str],
    lookups: list[str],
    feature_columns: tuple[str, ...],
) -> DataFrame:
    """Compute one feature group for each archived withdrawal, using only the required inputs."""
    tables = Tables(spark, data_dir)
    withdrawals = tables.withdrawals.selectExpr("id", *fields).distinct()
    df = join_lookups(withdrawals, build_lookups(tables, as_of, lookups))
    return select_features(df, ["id", *feature_columns])


def profile_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the key, amount, balance ratio and account age for withdrawals from known accounts."""
    fields = ["code", "user_code", "create_at", "withdraw_amount"]
    lookups = ["user_profile"]
    return _compute_archive_features(
        spark, data_dir, as_of, fields, lookups, definitions.PROFILE_COLUMNS
    )


def behaviour_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each withdrawal with the user's current behaviour and the current market price."""
    fields = [
        "user_code",
        "create_at",
        "withdraw_amount",
        "withdraw_currency",
        "exchange_rate",
    ]
    lookups = [
        "structuring_24h",
        "trade_volume_24h",
        "withdrawal_stats_90d",
        "last_deposit",
        "market_prices",
    ]
    return _compute_archive_features(
        spark, data_dir, as_of, fields, lookups, definitions.BEHAVIOUR_COLUMNS
    )


def session_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each withdrawal with the user's current session and its IP and device density."""
    fields = ["user_code", "create_at"]
    lookups = ["last_session", "last_journey", "ip_crowding_24h", "device_density_24h"]
    return _compute_archive_features(
        spark, data_dir, as_of, fields, lookups, definitions.SESSION_COLUMNS
    )


def address_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each withdrawal with its destination's fan-in, fan-out, sanctions status and age."""
    fields = ["address", "chain"]
    lookups = ["fan_in_24h", "fan_out_24h", "wallet_checks"]
    return _compute_archive_features(
        spark, data_dir, as_of, fields, lookups, definitions.ADDRESS_COLUMNS
    )


def control_list_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check each withdrawal's user, destination and last IP against allow, deny and watch lists."""
    fields = ["user_code", "address"]
    lookups = ["last_session", "listed_users", "listed_addresses", "listed_ips"]
    return _compute_archive_features(
        spark, data_dir, as_of, fields, lookups, definitions.LIST_COLUMNS
    )


def control_list_conflicts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find allowlisted users and addresses that are also on a denylist or watchlist."""
    tables = Tables(spark, data_dir)
    return list_conflicts(tables.control_lists, tables.withdrawals, as_of)


def feature_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the feature table by replaying the full CDC log."""
    return run_feature_rebuild(spark, data_dir, ScratchDir(spark).location, as_of)


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time values of all 43 features for each archived withdrawal."""
    return run_feature_backfill(spark, data_dir, ScratchDir(spark).location)


def feature_column_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first matching rule before and after adding a new column."""
    return run_column_rollout(spark, data_dir, ScratchDir(spark).location)


def pending_check_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the rules for transactions whose address check results arrived after scoring."""
    return run_check_repair(spark, data_dir, ScratchDir(spark).location)


def asof_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest deposit, trade and login as of each withdrawal."""
    tables = Tables(spark, data_dir)
    df = history.last_activity_at(
        tables.withdrawals,
        deposit=tables.deposits,
        trade=tables.trades,
        login=tables.logins,
    )
    columns = [
        "id",
        "last_deposit_ts",
        "last_trade_ts",
        "last_login_ts",
        "hours_since_fiat_deposit",
        "rapid_cycling",
        "time_since_user_login",
    ]
    return select_features(df, columns)


def asof_device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest session as of each withdrawal."""
    tables = Tables(spark, data_dir)
    df = history.session_at(tables.withdrawals, tables.logins)
    columns = [
        "id",
        "login_id",
        "last_ip",
        "last_device_id",
        "session_risk_score",
        "is_new_device",
        "is_new_ip",
        "is_impossible_travel",
    ]
    return select_features(df, columns)


def asof_login_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the user's IP and device in the 24 hours before each withdrawal."""
    tables = Tables(spark, data_dir)
    sessions = materialize(history.last_login_at(tables.withdrawals, tables.logins))
    df = history.ip_device_density_at(sessions, tables.logins, tables.accounts)
    columns = ["id", "ip_density", "device_density", "cluster_newness_ratio"]
    return select_features(df, columns)


def asof_address_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the destination's fan-in and fan-out in the 24 hours before each withdrawal."""
    tables = Tables(spark, data_dir)
    df = history.address_fan_at(tables.withdrawals, tables.deposits)
    columns = ["id", "withdrawal_fan_in", "deposit_fan_out"]
    return select_features(df, columns)


def asof_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's structuring and trading activity in the 24 hours before each withdrawal."""
    tables = Tables(spark, data_dir)
    df = history.velocity_at(tables.withdrawals, tables.trades)
    columns = [
        "id",
        "withdrawals_24h",
        "structuring_velocity",
        "trade_vol_24h",
        "passthrough_turnover",
    ]
    return select_features(df, columns)


def asof_withdrawal_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each withdrawal with the user's baseline over the preceding 90 days."""
    df = history.baseline_at(Tables(spark, data_dir).withdrawals)
    columns = [
        "id",
        "n_baseline",
        "avg_amount",
        "stddev_amount",
        "withdrawal_deviation",
    ]
    return select_features(df, columns)


def asof_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each withdrawal's exchange rate with the market price over the preceding 24 hours."""
    tables = Tables(spark, data_dir)
    df = history.market_price_at(tables.withdrawals, tables.trades)
    columns = ["id", "avg_price", "arbitrage_flag"]
    return select_features(df, columns)
