"""Point-in-time scoring: every lookup computed as of each historical withdrawal.

Scoring old withdrawals against current lookup tables would leak future data into a backtest. Each
``..._at`` function instead returns one row per withdrawal ``id`` with the values as of that time,
under the column names that the feature formulas expect. Later activity never changes a row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tidegate.features.definitions import (
    ACTIVITY_WINDOW_MS,
    AMOUNT,
    BASELINE_WINDOW_MS,
    IS_NEW_ACCOUNT,
    IS_STRUCTURED,
    LIST_COLUMNS,
    RATE,
    select_features,
)
from tidegate.features.dimensions import signup_times, user_profile
from tidegate.features.lists import list_validity_periods, is_valid_at
from tidegate.features.lookups import listed_users, wallet_checks
from tidegate.functions import geo
from tidegate.functions.literals import string_list_literal
from tidegate.functions.times import millis_to_timestamp
from tidegate.operators.aggregates import Max, Moments, Sum
from tidegate.operators.frames import with_columns, union_by_name
from tidegate.operators.keyed import join_one_to_one, lookup_join
from tidegate.operators.ordered import OrderedRows, Sample
from tidegate.operators.temporal import (
    as_of,
    sample_timeline,
    trailing,
    add_trailing_distinct_counts,
    derive_window_sample,
)
from tidegate.schemas import FEATURES
from tidegate.session import run_concurrently
from tidegate.sinks.folders import materialize
from tidegate.sources.tables import Tables

_FIRST_USE_COLUMNS = ("device_id", "ip")
_WINDOW_KEYS = ("address", "symbol", "last_ip", "last_device_id")


def _to_probes(withdrawals: DataFrame, *columns: str) -> DataFrame:
    return withdrawals.selectExpr("id", "create_at AS ts", *columns)


def _probes_with_amount(withdrawals: DataFrame) -> DataFrame:
    """Convert withdrawals to probe rows that include ``amount``."""
    return _to_probes(withdrawals, "user_code", f"{AMOUNT} AS amount")


def _sample_users(withdrawals: DataFrame, *activity: DataFrame) -> Sample:
    """Sample user activity (user, time and subkeys) for splitting skewed timelines."""
    subkeys = (*_FIRST_USE_COLUMNS, *_WINDOW_KEYS, "source")
    timestamped = with_columns(withdrawals, ts="create_at")
    return sample_timeline("user_code", timestamped, *activity, subkeys=subkeys)


def _sample_activity(withdrawals: DataFrame, tables: Tables) -> Sample:
    """Run ``_sample_users`` on all timelines, tagging rows with ``source`` and window keys."""
    return _sample_users(
        with_columns(withdrawals, source="'withdrawal'", symbol="withdraw_currency"),
        with_columns(
            tables.logins, source="'login'", last_ip="ip", last_device_id="device_id"
        ),
        with_columns(tables.deposits, source="'deposit'", address="source_address"),
        with_columns(tables.trades, source="'trade'"),
    )


def _day_window_sample(
    sample: Sample | None,
    key: str,
    probe_source: str,
    *event_sources: str,
    event_id: str = "user_code",
) -> Sample | None:
    """Derive a 24-hour window sample for the given sources from the ``_sample_activity`` result."""
    source_filters = (
        f"source = '{probe_source}'",
        f"source IN {string_list_literal(event_sources)}",
    )
    return sample and derive_window_sample(
        sample, key, ACTIVITY_WINDOW_MS, *source_filters, event_id
    )


def get_first_uses(
    logins: DataFrame,
    column: str,
    sample: Sample | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the ``ts`` and ``id`` of each user's first login with each value of ``column``.

    Pass a ``sample`` that covers the logins and includes that column to avoid resampling.
    ``within`` lists additional columns to group by.
    """
    key_cols = ["user_code", *within, column]
    order_cols = ["ts", "id"]

    def select_uses(df: DataFrame) -> DataFrame:
        return df.dropna(subset=[*key_cols, "ts"]).select(*key_cols, *order_cols)

    ordered = OrderedRows.of(
        select_uses(logins), key_cols, order_cols, sample and sample.map(select_uses)
    ).distinct()
    counted = ordered.scan(before={"n_earlier": Sum("1")}).rows
    return counted.where("n_earlier = 0").drop("n_earlier")


def _first_device_and_ip_uses(logins: DataFrame, users: Sample) -> DataFrame:
    """Return the first use of each device and IP, labeled by ``kind``, in one scan of logins."""
    explode_expr = (
        f"posexplode(array({', '.join(_FIRST_USE_COLUMNS)})) AS (position, value)"
    )

    def explode_values(df: DataFrame) -> DataFrame:
        return df.selectExpr("user_code", "ts", "id", explode_expr)

    # Exploding adds rows but does not grow any single group, so the slice size is unchanged.
    sample = replace(
        users.map(explode_values), n_rows=users.n_rows * len(_FIRST_USE_COLUMNS)
    )
    first_uses = get_first_uses(
        explode_values(logins), "value", sample, within=["position"]
    )
    kind_expr = f"array{string_list_literal(_FIRST_USE_COLUMNS)}[position] AS kind"
    return first_uses.selectExpr("user_code", "ts", "id", kind_expr)


def _activity_times(activity: Mapping[str, DataFrame]) -> tuple[list[DataFrame], dict]:
    """Return an event DataFrame and a ``last_KIND_ts`` aggregate for each kind of activity."""
    events = [
        df.selectExpr("user_code", "ts", f"ts AS {k}_ts") for k, df in activity.items()
    ]
    return events, {f"last_{kind}_ts": Max(f"{kind}_ts") for kind in activity}


def last_activity_at(withdrawals: DataFrame, **activity: DataFrame) -> DataFrame:
    """Return the user's ``last_KIND_ts`` for every ``KIND=table`` as of each withdrawal."""
    activity_dfs, latest_ts_aggs = _activity_times(activity)
    joined = as_of(
        _to_probes(withdrawals, "user_code"),
        union_by_name(*activity_dfs),
        "user_code",
        latest_ts_aggs,
    )
    return joined.selectExpr("id", "ts AS create_at", *latest_ts_aggs)


def last_login_at(withdrawals: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the IP and device of the user's latest login as of each withdrawal."""
    events = logins.selectExpr(
        "user_code", "ts", "id", "ip", "device_id", "true AS is_login"
    )
    latest_login = Max("CASE WHEN is_login THEN struct(ts, id, ip, device_id) END")
    joined = as_of(
        _to_probes(withdrawals, "user_code"),
        events,
        "user_code",
        {"login": latest_login},
    )
    return joined.selectExpr(
        "id", "ts", "login.ip AS last_ip", "login.device_id AS last_device_id"
    )


def session_at(
    withdrawals: DataFrame,
    logins: DataFrame,
    users: Sample | None = None,
    **activity: DataFrame,
) -> DataFrame:
    """Extend ``last_login_at`` with the risk score and new-device, new-IP and travel flags.

    Additional ``KIND=table`` arguments share the same as-of join and each add a ``last_KIND_ts``.
    """
    activity_dfs, latest_ts_aggs = _activity_times(activity)
    users = users or _sample_users(withdrawals, logins, *activity_dfs)
    session_cols = "ts, id, ip, device_id, session_risk_score"
    events = union_by_name(
        logins.selectExpr(
            "user_code", *session_cols.split(", "), "lat", "lon", "'login' AS kind"
        ),
        _first_device_and_ip_uses(logins, users),
        *activity_dfs,
    )
    exceeds_max_speed = geo.too_fast("origin", geo.POSITION)
    joined = as_of(
        _to_probes(withdrawals, "user_code"),
        events,
        "user_code",
        sample=users,
        preceding={
            "origin": Max(
                f"CASE WHEN {geo.HAS_VALID_COORDINATES} THEN {geo.POSITION} END"
            )
        },
        aggregates={
            "login": Max(f"CASE WHEN kind = 'login' THEN struct({session_cols}) END"),
            "new_device": Max("CASE WHEN kind = 'device_id' THEN struct(ts, id) END"),
            "new_ip": Max("CASE WHEN kind = 'ip' THEN struct(ts, id) END"),
            "journey": Max(
                f"CASE WHEN {geo.HAS_VALID_COORDINATES} THEN struct(ts, id, {exceeds_max_speed} AS too_fast) END"
            ),
            **latest_ts_aggs,
        },
    )
    return joined.selectExpr(
        "id",
        "ts",
        "login.id AS login_id",
        "login.ts AS last_login_ts",
        "login.ip AS last_ip",
        "login.device_id AS last_device_id",
        "login.session_risk_score AS session_risk_score",
        "new_device.id = login.id AS is_new_device",
        "new_ip.id = login.id AS is_new_ip",
        "journey.too_fast AS is_impossible_travel",
        *latest_ts_aggs,
    )


def ip_device_density_at(
    sessions: DataFrame,
    logins: DataFrame,
    accounts: DataFrame,
    n_rows: int | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Compute IP and device user counts and the IP's new-account ratio over the prior 24 hours.

    ``sessions`` is the result of ``last_login_at`` or ``session_at``; it is read several times.
    ``n_rows`` is its approximate row count, if known. ``sample`` must cover it and the logins.
    """
    logins_with_signup = lookup_join(logins, signup_times(accounts), ["user_code"])
    ip_event_cols = ("ip AS last_ip", "user_code AS id", "ts")
    ip_density = add_trailing_distinct_counts(
        sessions.selectExpr("id", "ts", "last_ip"),
        logins_with_signup.selectExpr(*ip_event_cols, "signup_at"),
        "last_ip",
        ACTIVITY_WINDOW_MS,
        {"users": "true", "new_users": IS_NEW_ACCOUNT},
        like=logins.selectExpr(*ip_event_cols),
        outline=_day_window_sample(sample, "last_ip", "session", "login"),
    ).selectExpr(
        "id",
        "nullif(users, 0) AS distinct_users_24h",
        "try_divide(new_users, users) AS cluster_newness_ratio",
    )
    device_density = add_trailing_distinct_counts(
        sessions.selectExpr("id", "ts", "last_device_id"),
        logins.selectExpr("device_id AS last_device_id", "user_code AS id", "ts"),
        "last_device_id",
        ACTIVITY_WINDOW_MS,
        {"users": "true"},
        outline=_day_window_sample(sample, "last_device_id", "session", "login"),
    ).selectExpr("id", "nullif(users, 0) AS user_count")
    return join_one_to_one(
        "id", sessions.count() if n_rows is None else n_rows, ip_density, device_density
    )


def address_fan_at(
    withdrawals: DataFrame, deposits: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Count the users who paid the destination, and those it funded, in the prior 24 hours."""
    transfers = union_by_name(
        withdrawals.selectExpr(
            "address", "user_code AS id", "create_at AS ts", "true AS paid_in"
        ),
        deposits.selectExpr(
            "source_address AS address", "user_code AS id", "ts", "false AS paid_in"
        ),
    )
    count_filters = {"fan_in_count": "paid_in", "fan_out_count": "NOT paid_in"}
    probes = _to_probes(withdrawals, "address")
    window_sample = _day_window_sample(
        sample, "address", "withdrawal", "withdrawal", "deposit"
    )
    windowed = add_trailing_distinct_counts(
        probes,
        transfers,
        "address",
        ACTIVITY_WINDOW_MS,
        count_filters,
        outline=window_sample,
    )
    return windowed.selectExpr("id", *count_filters)


def velocity_at(
    withdrawals: DataFrame, trades: DataFrame, users: Sample | None = None
) -> DataFrame:
    """Compute the user's withdrawal and structuring counts and trade volume in the prior 24h."""
    probes = _probes_with_amount(withdrawals)
    probe_event_cols = {"structured": f"({IS_STRUCTURED}) IS TRUE"}
    events = trades.where("notional IS NOT NULL").selectExpr(
        "user_code", "ts", "id", "notional"
    )
    aggs = {
        "withdrawn": Sum("IF(structured IS NULL, 0, 1)"),
        "structuring_count": Sum("IF(structured, 1, 0)"),
        "trade_vol_24h": Sum("notional"),
    }
    windowed = trailing(
        probes,
        events,
        "user_code",
        ACTIVITY_WINDOW_MS,
        aggs,
        users,
        own_events=probe_event_cols,
    )
    return windowed.selectExpr(
        "id",
        "amount",
        "try_cast(withdrawn AS int) AS withdrawals_24h",
        "structuring_count",
        "trade_vol_24h",
    )


def baseline_at(withdrawals: DataFrame, users: Sample | None = None) -> DataFrame:
    """Compute the count, mean and sample stddev of the user's amounts in the prior 90 days."""
    probes = _probes_with_amount(withdrawals)
    probe_event_cols = {"amount": "amount"}
    aggs = {"past": Moments("amount")}
    windowed = trailing(
        probes,
        None,
        "user_code",
        BASELINE_WINDOW_MS,
        aggs,
        users,
        own_events=probe_event_cols,
    )
    return windowed.selectExpr(
        "id",
        "amount",
        "past.n AS n_baseline",
        "try_divide(past.total, past.n) AS avg_amount",
        """CASE
            WHEN past.n < 2 THEN NULL
            WHEN past.low = past.high THEN 0D
            ELSE sqrt(past.m2 / (past.n - 1)) END AS stddev_amount""",
    )


def market_price_at(
    withdrawals: DataFrame, trades: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Compute the mean trade price of the withdrawn currency over the prior 24 hours."""
    probes = _to_probes(withdrawals, "withdraw_currency AS symbol", f"{RATE} AS rate")
    prices = trades.where("price IS NOT NULL").selectExpr("symbol", "ts", "id", "price")
    aggs = {"price_sum": Sum("price"), "n_prices": Sum("1")}
    window_sample = _day_window_sample(
        sample, "symbol", "withdrawal", "trade", event_id="id"
    )
    windowed = trailing(
        probes, prices, "symbol", ACTIVITY_WINDOW_MS, aggs, outline=window_sample
    )
    return windowed.selectExpr(
        "id", "rate", "try_divide(price_sum, n_prices) AS avg_price"
    )


def _with_static_lookups(withdrawals: DataFrame, tables: Tables) -> DataFrame:
    """Join the lookups that have no history: accounts, address checks and list validity periods."""
    profiles = user_profile(tables.accounts).withColumnRenamed("create_at", "signup_at")
    user_periods = listed_users(
        list_validity_periods(tables.control_lists, "USER_CODE")
    )
    address_periods = list_validity_periods(tables.control_lists, "DESTINATION_ADDRESS")
    users = profiles.join(user_periods, "user_code", "left")
    enriched = lookup_join(withdrawals.distinct(), users, ["user_code"], "inner")
    enriched = lookup_join(enriched, address_periods, {"entity_value": "address"})
    wallet_join_keys = {"chain": "chain", "destination_address": "address"}
    return lookup_join(enriched, wallet_checks(tables.address_checks), wallet_join_keys)


def historical_features(
    tables: Tables, persist: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return ``id`` and the 43 risk columns for every timestamped withdrawal of a known account.

    ``persist`` materializes the sample shared by all timelines and the sessions the result reads.
    """
    withdrawals = tables.withdrawals.where("create_at IS NOT NULL")
    n_rows = withdrawals.count()
    sample = _sample_activity(withdrawals, tables).map(persist)

    def build_sessions_and_density() -> tuple[DataFrame, DataFrame]:
        sessions = persist(
            session_at(withdrawals, tables.logins, sample, deposit=tables.deposits)
        )
        ip_periods = list_validity_periods(tables.control_lists, "IP_ADDRESS")
        enriched_sessions = lookup_join(
            sessions, ip_periods, {"entity_value": "last_ip"}
        )
        probes = sessions.selectExpr(
            "id", "ts", "last_ip", "last_device_id", "'session' AS source"
        )
        extended_sample = sample.map(
            lambda df: persist(union_by_name(df, probes.sample(sample.rate, seed=0)))
        )
        return enriched_sessions, ip_device_density_at(
            sessions, tables.logins, tables.accounts, n_rows, extended_sample
        )

    facts, (sessions, density), prices, *window_dfs = run_concurrently(
        tables.spark,
        partial(_with_static_lookups, withdrawals, tables),
        build_sessions_and_density,
        partial(market_price_at, withdrawals, tables.trades, sample),
        partial(velocity_at, withdrawals, tables.trades, sample),
        lambda: baseline_at(withdrawals, sample).drop("amount"),
        partial(address_fan_at, withdrawals, tables.deposits, sample),
    )
    # Each DataFrame shuffles only the id and its own output columns. The join key is the id, so hot
    # keys cannot cause skew. Join the narrow DataFrames first so the wide ones are shuffled once.
    metrics = join_one_to_one("id", n_rows, density, *window_dfs)
    joined = join_one_to_one("id", n_rows, facts, sessions, metrics, prices)
    joined = with_columns(joined, update_time=millis_to_timestamp("create_at"))
    joined = with_columns(
        joined, **{flag: is_valid_at(flag, "update_time") for flag in LIST_COLUMNS}
    )
    return select_features(joined, ["id", *FEATURES.names])
