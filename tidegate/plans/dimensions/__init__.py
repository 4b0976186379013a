"""Queries for the lookup tables used to compute risk features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.features import dimensions
from tidegate.features.lookups import LOOKUP_CATALOG
from tidegate.jobs.features import run_lookup_refresh
from tidegate.plans import DEFAULT_AS_OF
from tidegate.sinks.folders import ScratchDir
from tidegate.sources.tables import Tables, compute_key_stats


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sign-up time and total balance."""
    return dimensions.user_profile(Tables(spark, data_dir).accounts)


def device_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each user's latest login, with new-device and new-IP flags."""
    return dimensions.device_profile(Tables(spark, data_dir).logins, as_of)


def structuring_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each user's withdrawals just below the reporting threshold in the last 24 hours."""
    return dimensions.structuring_24h(Tables(spark, data_dir).withdrawals, as_of)


def trade_volume_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each user's trade volume in dollars over the last 24 hours."""
    return dimensions.trade_volume_24h(Tables(spark, data_dir).trades, as_of)


def withdrawal_stats_90d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each user's 90-day baseline of withdrawal amounts."""
    return dimensions.withdrawal_stats_90d(Tables(spark, data_dir).withdrawals, as_of)


def fan_in_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the users who withdrew to each address in the last 24 hours."""
    return dimensions.fan_in_24h(Tables(spark, data_dir).withdrawals, as_of)


def fan_out_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the users who received deposits from each address in the last 24 hours."""
    return dimensions.fan_out_24h(Tables(spark, data_dir).deposits, as_of)


def market_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean trade price per symbol over the last 24 hours."""
    return dimensions.market_prices(Tables(spark, data_dir).trades, as_of)


def ip_density_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the users per IP in the last 24 hours."""
    return dimensions.ip_density_24h(Tables(spark, data_dir).logins, as_of)


def device_density_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the users per device in the last 24 hours."""
    return dimensions.device_density_24h(Tables(spark, data_dir).logins, as_of)


def ip_newness_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of new accounts among each IP's users in the last 24 hours."""
    tables = Tables(spark, data_dir)
    return dimensions.ip_newness_24h(tables.logins, tables.accounts, as_of)


def impossible_travel(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag users whose last two login locations are too far apart for the elapsed time."""
    tables = Tables(spark, data_dir)
    return dimensions.impossible_travel(tables.logins, tables.withdrawals, as_of)


def last_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each user's latest deposit, trade and login timestamps."""
    tables = Tables(spark, data_dir)
    return dimensions.last_activity(
        as_of, deposit=tables.deposits, trade=tables.trades, login=tables.logins
    )


def lookup_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write all aggregated lookup tables and return row and key counts for each."""
    lookups = run_lookup_refresh(spark, data_dir, ScratchDir(spark).location, as_of)
    return compute_key_stats(
        {name: (df, LOOKUP_CATALOG[name].schema.key) for name, df in lookups.items()}
    )
