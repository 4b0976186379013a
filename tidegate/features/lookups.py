"""The catalog of lookup tables that live scoring joins to a withdrawal."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.features import dimensions
from tidegate.features.definitions import LIST_FLAGS
from tidegate.features.lists import list_flags
from tidegate.schemas import Schema
from tidegate.sources.tables import Tables

# Join key columns for each subject (the entity that a lookup table describes).
JOIN_KEYS = {
    "user": ("user_code",),
    "ip": ("last_ip",),
    "device": ("last_device_id",),
    "address": ("address",),
    "wallet": ("chain", "address"),
    "currency": ("withdraw_currency",),
}


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table's subject, its schema, and the function that builds it from the inputs."""

    subject: str
    schema: Schema
    build: Callable[[Tables, datetime], DataFrame]


def wallet_checks(address_checks: DataFrame) -> DataFrame:
    """Join the stored sanctions and age results into one row per chain and address."""
    join_keys = ["chain", "destination_address"]
    sanctions_checks = address_checks.where("check_kind = 'SANCTIONS'").selectExpr(
        *join_keys, "is_sanctioned", "status AS sanctions_status"
    )
    age_checks = address_checks.where("check_kind = 'AGE'").selectExpr(
        *join_keys, "destination_age_hours", "status AS age_status"
    )
    return sanctions_checks.join(age_checks, join_keys, "full")


def listed_users(entries: DataFrame) -> DataFrame:
    """Key list rows by ``user_code``. Only canonical integers match, so ``007`` is not user 7."""
    keyed = entries.selectExpr("try_cast(entity_value AS bigint) AS user_code", "*")
    return keyed.where("CAST(user_code AS string) = entity_value").drop("entity_value")


def _user_keyed_schema(**columns: str) -> Schema:
    return Schema.of("user_code", user_code="bigint", **columns)


def _string_keyed_schema(key: str, **columns: str) -> Schema:
    return Schema.of(key, **{key: "string"}, **columns)


def _list_flag_types(entity_type: str) -> dict[str, str]:
    return dict.fromkeys(LIST_FLAGS[entity_type], "boolean")


LOOKUP_CATALOG = {
    "user_profile": LookupSpec(
        "user",
        _user_keyed_schema(signup_at="bigint", total_balance_sum="double"),
        lambda t, _: dimensions.user_profile(t.accounts).withColumnRenamed(
            "create_at", "signup_at"
        ),
    ),
    "last_session": LookupSpec(
        "user",
        _user_keyed_schema(
            last_ip="string",
            last_device_id="string",
            session_risk_score="int",
            is_new_device="boolean",
            is_new_ip="boolean",
            last_login_ts="bigint",
        ),
        lambda t, as_of: dimensions.last_session(t.logins, as_of),
    ),
    "structuring_24h": LookupSpec(
        "user",
        _user_keyed_schema(structuring_count="int"),
        lambda t, as_of: dimensions.structuring_24h(t.withdrawals, as_of),
    ),
    "trade_volume_24h": LookupSpec(
        "user",
        _user_keyed_schema(trade_vol_24h="double"),
        lambda t, as_of: dimensions.trade_volume_24h(t.trades, as_of),
    ),
    "withdrawal_stats_90d": LookupSpec(
        "user",
        _user_keyed_schema(avg_amount="double", stddev_amount="double"),
        lambda t, as_of: dimensions.withdrawal_stats_90d(t.withdrawals, as_of),
    ),
    "last_deposit": LookupSpec(
        "user",
        _user_keyed_schema(last_deposit_ts="bigint"),
        lambda t, as_of: dimensions.last_activity(as_of, deposit=t.deposits),
    ),
    "last_journey": LookupSpec(
        "user",
        _user_keyed_schema(is_impossible_travel="boolean"),
        lambda t, as_of: dimensions.last_journey(t.logins, as_of),
    ),
    "listed_users": LookupSpec(
        "user",
        _user_keyed_schema(**_list_flag_types("USER_CODE")),
        lambda t, as_of: listed_users(list_flags(t.control_lists, "USER_CODE", as_of)),
    ),
    "ip_crowding_24h": LookupSpec(
        "ip",
        _string_keyed_schema(
            "ip", distinct_users_24h="int", cluster_newness_ratio="double"
        ),
        lambda t, as_of: dimensions.ip_crowding_24h(t.logins, t.accounts, as_of),
    ),
    "listed_ips": LookupSpec(
        "ip",
        _string_keyed_schema("entity_value", **_list_flag_types("IP_ADDRESS")),
        lambda t, as_of: list_flags(t.control_lists, "IP_ADDRESS", as_of),
    ),
    "device_density_24h": LookupSpec(
        "device",
        _string_keyed_schema("device_id", user_count="int"),
        lambda t, as_of: dimensions.device_density_24h(t.logins, as_of),
    ),
    "fan_in_24h": LookupSpec(
        "address",
        _string_keyed_schema("destination_address", fan_in_count="int"),
        lambda t, as_of: dimensions.fan_in_24h(t.withdrawals, as_of),
    ),
    "fan_out_24h": LookupSpec(
        "address",
        _string_keyed_schema("source_address", fan_out_count="int"),
        lambda t, as_of: dimensions.fan_out_24h(t.deposits, as_of),
    ),
    "listed_addresses": LookupSpec(
        "address",
        _string_keyed_schema("entity_value", **_list_flag_types("DESTINATION_ADDRESS")),
        lambda t, as_of: list_flags(t.control_lists, "DESTINATION_ADDRESS", as_of),
    ),
    "wallet_checks": LookupSpec(
        "wallet",
        Schema.of(
            "chain",
            "destination_address",
            chain="string",
            destination_address="string",
            is_sanctioned="boolean",
            sanctions_status="string",
            destination_age_hours="double",
            age_status="string",
        ),
        lambda t, _: wallet_checks(t.address_checks),
    ),
    "market_prices": LookupSpec(
        "currency",
        _string_keyed_schema("symbol", avg_price="double"),
        lambda t, as_of: dimensions.market_prices(t.trades, as_of),
    ),
}

# These must never be served stale. Most mirror tables updated manually or by the address worker,
# and the last deposit feeds a signal with a five-minute window.
LIVE_LOOKUPS = (
    "user_profile",
    "listed_users",
    "listed_ips",
    "listed_addresses",
    "wallet_checks",
    "last_deposit",
)
# These aggregate the activity tables, so they are worth caching between batches.
AGGREGATED_LOOKUPS = tuple(name for name in LOOKUP_CATALOG if name not in LIVE_LOOKUPS)


def build_lookups(
    tables: Tables, as_of: datetime, names: Iterable[str] = LOOKUP_CATALOG
) -> dict[str, DataFrame]:
    """Build the named lookup tables at ``as_of``. The DataFrames are evaluated lazily."""
    return {name: LOOKUP_CATALOG[name].build(tables, as_of) for name in names}


def select_with_join_key(name: str, df: DataFrame) -> DataFrame:
    """Cast a lookup table to its declared schema and alias its key to the subject's join key."""
    spec = LOOKUP_CATALOG[name]
    key_aliases = dict(zip(spec.schema.key, JOIN_KEYS[spec.subject], strict=True))
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {key_aliases.get(column, column)}"
            for column, data_type in spec.schema.columns.items()
        )
    )
