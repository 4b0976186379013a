"""Risk feature definitions shared by live scoring and the historical backfill.

Each formula reads the withdrawal's own fields, its parsed ``amount`` and ``rate``, and the joined
lookup columns. An unmatched lookup yields null, and the formula supplies the default.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tidegate.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tidegate.functions.numbers import parse_double
from tidegate.schemas import FEATURES

ACTIVITY_WINDOW_MS = DAY_MS
BASELINE_WINDOW_MS = 90 * DAY_MS
NEW_ACCOUNT_MS = 7 * DAY_MS
RAPID_CYCLING_MS = 5 * MINUTE_MS

# Amounts in this range suggest structuring: an attempt to stay just under the reporting limit.
STRUCTURING_FLOOR = 9000
REPORTING_LIMIT = 10000

# Sentinel values for "never", which rules can compare like any other long duration.
NO_DEPOSIT_HOURS = 99999
NO_LOGIN_MINUTES = 999999

AMOUNT = parse_double("withdraw_amount")
RATE = parse_double("exchange_rate")
IS_STRUCTURED = f"amount >= {STRUCTURING_FLOOR} AND amount < {REPORTING_LIMIT}"
IS_NEW_ACCOUNT = f"ts < try_add(signup_at, {NEW_ACCOUNT_MS})"

# Per entity type, maps each flag column to the control list that sets it.
LIST_FLAGS = {
    "USER_CODE": {
        "user_whitelisted": "WHITE",
        "user_blacklisted": "BLACK",
        "user_greylisted": "GREY",
    },
    "DESTINATION_ADDRESS": {
        "address_whitelisted": "WHITE",
        "address_blacklisted": "BLACK",
        "address_greylisted": "GREY",
    },
    "IP_ADDRESS": {"ip_blacklisted": "BLACK", "ip_greylisted": "GREY"},
}

PROFILE_COLUMNS = (
    "user_code",
    "txn_id",
    "withdrawal_amount",
    "withdrawal_ratio",
    "account_maturity",
    "is_round_number",
)
BEHAVIOUR_COLUMNS = (
    "structuring_velocity",
    "passthrough_turnover",
    "withdrawal_deviation",
    "arbitrage_flag",
    "hours_since_fiat_deposit",
    "rapid_cycling",
)
SESSION_COLUMNS = (
    "is_new_device",
    "is_new_ip",
    "session_risk_score",
    "ip_density",
    "cluster_newness_ratio",
    "device_density",
    "is_impossible_travel",
    "time_since_user_login",
)
ADDRESS_COLUMNS = (
    "withdrawal_fan_in",
    "deposit_fan_out",
    "is_sanctioned",
    "sanctions_status",
    "destination_age_hours",
    "age_status",
)
LIST_COLUMNS = tuple(name for name in FEATURES.names if name.endswith("listed"))

# Features copied directly from a lookup, as (source column, default if null).
_LOOKUP_FEATURES = {
    "structuring_velocity": ("structuring_count", "0"),
    "is_new_device": ("is_new_device", "false"),
    "is_new_ip": ("is_new_ip", "false"),
    "session_risk_score": ("session_risk_score", "0"),
    "ip_density": ("distinct_users_24h", "1"),
    "cluster_newness_ratio": ("cluster_newness_ratio", "0D"),
    "device_density": ("user_count", "1"),
    "is_impossible_travel": ("is_impossible_travel", "false"),
    "withdrawal_fan_in": ("fan_in_count", "0"),
    "deposit_fan_out": ("fan_out_count", "0"),
    "is_sanctioned": ("is_sanctioned", "false"),
    "sanctions_status": ("sanctions_status", "'PENDING'"),
    "destination_age_hours": ("destination_age_hours", "0D"),
    "age_status": ("age_status", "'PENDING'"),
    **{flag: (flag, "false") for flag in LIST_COLUMNS},
}

# Placeholder features that rules can reference but that have no data source yet.
_PLACEHOLDER_FEATURES = {
    "time_since_critical_event": "NULL",
    "kyc_limit_utilization": "NULL",
    "source_risk_score": "0",
    "abnormal_pnl": "NULL",
    "days_since_whitelist_add": "NULL",
}


def _elapsed_since(ts_col: str) -> str:
    return f"try_subtract(create_at, {ts_col})"


def rapid_cycling(deposit_ts_col: str) -> str:
    """Return SQL for whether the withdrawal is at most ``RAPID_CYCLING_MS`` after the deposit."""
    return (
        f"({_elapsed_since(deposit_ts_col)} BETWEEN 0 AND {RAPID_CYCLING_MS}) IS TRUE"
    )


FORMULAS = {
    "user_code": "user_code",
    "txn_id": "coalesce(code, id)",
    "update_time": "update_time",
    "destination_address": "address",
    "withdraw_currency": "withdraw_currency",
    "chain": "chain",
    "withdrawal_amount": "amount",
    # Without a positive balance, any withdrawal counts as emptying the account.
    "withdrawal_ratio": "IF(total_balance_sum > 0, amount / total_balance_sum, 1D)",
    "account_maturity": f"{_elapsed_since('signup_at')} DIV {DAY_MS}",
    "is_round_number": "(amount = rint(amount)) IS TRUE",
    "passthrough_turnover": "IF(amount <= 0, 0D, coalesce(trade_vol_24h, 0D) / amount)",
    "withdrawal_deviation": "IF(stddev_amount <> 0, (amount - avg_amount) / stddev_amount, 0D)",
    "arbitrage_flag": "IF(avg_price > 0, (rate - avg_price) / avg_price, 0D)",
    "hours_since_fiat_deposit": f"""IF(last_deposit_ts IS NULL,
        {NO_DEPOSIT_HOURS}D, {_elapsed_since("last_deposit_ts")} / {HOUR_MS}D)""",
    "rapid_cycling": rapid_cycling("last_deposit_ts"),
    "time_since_user_login": f"""IF(last_login_ts IS NULL OR last_login_ts >= create_at,
        {NO_LOGIN_MINUTES}, {_elapsed_since("last_login_ts")} DIV {MINUTE_MS})""",
    **{
        name: f"coalesce({source_col}, {default})"
        for name, (source_col, default) in _LOOKUP_FEATURES.items()
    },
    **_PLACEHOLDER_FEATURES,
}


def select_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, computing the risk features and passing the others through."""
    return df.selectExpr(
        *(
            (
                f"try_cast({FORMULAS[name]} AS {FEATURES.columns[name]}) AS {name}"
                if name in FORMULAS
                else name
            )
            for name in columns
        )
    )
