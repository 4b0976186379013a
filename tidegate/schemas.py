"""Explicit schemas for the input tables. Jobs never infer a schema from their input."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.literals import quoted


@dataclass(frozen=True)
class Schema:
    """A table's column names, Spark SQL types and primary key."""

    key: tuple[str, ...]
    columns: Mapping[str, str]

    @classmethod
    def of(cls, *key: str, **columns: str) -> Schema:
        """Build a schema from the key column names, followed by every column as ``name=type``."""
        return cls(key, columns)

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def _quoted(self) -> list[tuple[str, str]]:
        return [(quoted(name), dtype) for name, dtype in self.columns.items()]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self._quoted)

    def plus(self, **columns: str) -> Schema:
        """Return a copy of this schema with additional columns."""
        return Schema(self.key, {**self.columns, **columns})

    def widened(self, df: DataFrame) -> Schema:
        """Return a copy of this schema extended with any extra columns in ``df``."""
        extra_columns = {
            name: dtype for name, dtype in df.dtypes if name not in self.columns
        }
        return Schema(self.key, {**self.columns, **extra_columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order and cast them to the declared types."""
        return df.selectExpr(
            [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._quoted]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, which the optimizer prunes from joins and unions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self._quoted
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


WITHDRAW_CDC = Schema.of(
    "msg_offset", msg_offset="bigint", received_at="timestamp", payload="string"
)

TRIGGER_EVENTS = Schema.of(
    "event_id", event_id="bigint", received_at="timestamp", payload="string"
)

# The four activity tables have at-least-once delivery: rows with the same id are exact duplicates.
WITHDRAWALS = Schema.of(
    "id",
    id="bigint",
    code="bigint",
    user_code="bigint",
    create_at="bigint",
    withdraw_amount="string",
    address="string",
    withdraw_currency="string",
    exchange_rate="string",
    chain="string",
)

LOGINS = Schema.of(
    "id",
    id="bigint",
    user_code="bigint",
    ts="bigint",
    ip="string",
    device_id="string",
    session_risk_score="int",
    is_root="boolean",
    is_emulator="boolean",
    lat="double",
    lon="double",
)

DEPOSITS = Schema.of(
    "id",
    id="bigint",
    user_code="bigint",
    ts="bigint",
    source_address="string",
    amount="double",
)

TRADES = Schema.of(
    "id",
    id="bigint",
    user_code="bigint",
    ts="bigint",
    symbol="string",
    price="double",
    notional="double",
)

ACCOUNTS = Schema.of(
    "user_code",
    user_code="bigint",
    create_at="bigint",
    balances="array<struct<currency:string,balance:double>>",
    confirmed_fraud="boolean",
)

CONTROL_LISTS = Schema.of(
    "entity_value",
    "entity_type",
    "list_name",
    entity_value="string",
    entity_type="string",
    list_name="string",
    chain="string",
    reason="string",
    created_at="timestamp",
    expires_at="timestamp",
    status="string",
)

ADDRESS_CHECKS = Schema.of(
    "destination_address",
    "chain",
    "check_kind",
    destination_address="string",
    chain="string",
    check_kind="string",
    status="string",
    is_sanctioned="boolean",
    destination_age_hours="double",
    first_seen_at="timestamp",
    last_checked_at="timestamp",
    last_error="string",
)

FEATURES = Schema.of(
    "user_code",
    "txn_id",
    user_code="string",
    txn_id="string",
    deposit_fan_out="int",
    withdrawal_fan_in="int",
    ip_density="int",
    device_density="int",
    cluster_newness_ratio="double",
    is_new_device="boolean",
    is_new_ip="boolean",
    is_impossible_travel="boolean",
    time_since_critical_event="double",
    withdrawal_ratio="double",
    session_risk_score="int",
    is_sanctioned="boolean",
    kyc_limit_utilization="double",
    source_risk_score="int",
    destination_age_hours="int",
    passthrough_turnover="double",
    structuring_velocity="int",
    account_maturity="int",
    is_round_number="boolean",
    abnormal_pnl="double",
    days_since_whitelist_add="double",
    hours_since_fiat_deposit="double",
    arbitrage_flag="double",
    update_time="timestamp",
    destination_address="string",
    withdrawal_deviation="double",
    rapid_cycling="boolean",
    time_since_user_login="int",
    withdrawal_amount="double",
    sanctions_status="string",
    age_status="string",
    user_whitelisted="boolean",
    address_whitelisted="boolean",
    user_blacklisted="boolean",
    address_blacklisted="boolean",
    ip_blacklisted="boolean",
    user_greylisted="boolean",
    address_greylisted="boolean",
    ip_greylisted="boolean",
    withdraw_currency="string",
    chain="string",
)

RISK_RULES = Schema.of(
    "rule_id",
    rule_id="bigint",
    rule_name="string",
    logic_expression="string",
    action="string",
    narrative="string",
    priority="int",
    status="string",
)

SERVICE_REPLIES = Schema.of(
    "reply_id",
    reply_id="bigint",
    service="string",
    replied_at="timestamp",
    chain="string",
    address="string",
    user_code="string",
    txn_id="string",
    attempt="int",
    latency_ms="int",
    http_status="int",
    body="string",
    error="string",
)

INPUTS = {
    "withdraw_cdc": WITHDRAW_CDC,
    "trigger_events": TRIGGER_EVENTS,
    "withdrawals": WITHDRAWALS,
    "logins": LOGINS,
    "deposits": DEPOSITS,
    "trades": TRADES,
    "accounts": ACCOUNTS,
    "control_lists": CONTROL_LISTS,
    "address_checks": ADDRESS_CHECKS,
    "stored_features": FEATURES,
    "risk_rules": RISK_RULES,
    "service_replies": SERVICE_REPLIES,
}
