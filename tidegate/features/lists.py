"""The allow (WHITE), deny (BLACK) and watch (GREY) lists.

They grow with the number of users, so they are joined like any other table, without a broadcast
hint.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.features.definitions import LIST_FLAGS
from tidegate.functions.literals import timestamp_literal
from tidegate.operators.frames import aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.sinks.folders import materialize

_ENTITY_KEY = ["entity_type", "entity_value"]


def get_active_entries(control_lists: DataFrame, as_of: datetime) -> DataFrame:
    """Return active, unexpired entries. An entry expiring exactly at ``as_of`` is excluded."""
    return control_lists.where(
        f"status = 'ACTIVE' AND (expires_at IS NULL OR expires_at > {timestamp_literal(as_of)})"
    )


def list_flags(
    control_lists: DataFrame, entity_type: str, as_of: datetime
) -> DataFrame:
    """Return one row per listed ``entity_value`` of the given type, with a flag for each list."""
    entries = get_active_entries(control_lists, as_of).where(
        f"entity_type = '{entity_type}'"
    )
    flag_aggs = {
        flag: f"any(list_name = '{name}')"
        for flag, name in LIST_FLAGS[entity_type].items()
    }
    return aggregate_by(entries, ["entity_value"], **flag_aggs)


def list_validity_periods(control_lists: DataFrame, entity_type: str) -> DataFrame:
    """Like ``list_flags``, but each column holds a validity period for ``is_valid_at``."""
    entries = control_lists.where(
        f"status = 'ACTIVE' AND entity_type = '{entity_type}'"
    )
    period_aggs = {
        flag: f"max(struct(created_at, expires_at)) FILTER (WHERE list_name = '{name}')"
        for flag, name in LIST_FLAGS[entity_type].items()
    }
    return aggregate_by(entries, ["entity_value"], **period_aggs)


def is_valid_at(period: str, timestamp: str) -> str:
    """Return a SQL predicate for whether an entry existed and was unexpired at ``timestamp``."""
    return f"""{period} IS NOT NULL
        AND ({period}.created_at <= {timestamp}) IS NOT FALSE
        AND ({period}.expires_at > {timestamp}) IS NOT FALSE"""


def list_conflicts(
    control_lists: DataFrame, withdrawals: DataFrame, as_of: datetime
) -> DataFrame:
    """Find allowlisted users and addresses also on a deny or watch list, with withdrawal stats."""
    entries = get_active_entries(control_lists, as_of)
    memberships = aggregate_by(
        entries.where("entity_type IN ('USER_CODE', 'DESTINATION_ADDRESS')"),
        _ENTITY_KEY,
        on_whitelist="any(list_name = 'WHITE')",
        on_blacklist="any(list_name = 'BLACK')",
        on_greylist="any(list_name = 'GREY')",
    )
    conflicts = materialize(
        memberships.where("on_whitelist AND (on_blacklist OR on_greylist)")
    )
    withdrawal_entities = withdrawals.selectExpr(
        "id",
        "create_at",
        """stack(2, 'USER_CODE', CAST(user_code AS string), 'DESTINATION_ADDRESS', address)
            AS (entity_type, entity_value)""",
    )
    withdrawal_stats = aggregate_by(
        lookup_join(withdrawal_entities, conflicts, _ENTITY_KEY, "left_semi"),
        _ENTITY_KEY,
        n_withdrawals="count(DISTINCT id)",
        last_withdrawal="max(create_at)",
    )
    report = conflicts.drop("on_whitelist").join(withdrawal_stats, _ENTITY_KEY, "left")
    return report.fillna({"n_withdrawals": 0})
