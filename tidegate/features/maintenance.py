"""Backfills for a scored feature table: a new column and late-arriving address check results."""

from pyspark.sql import DataFrame

from tidegate.clock import HOUR_MS
from tidegate.enrichment.policy import WORKER_CHAIN
from tidegate.features.lookups import wallet_checks
from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import with_columns
from tidegate.operators.keyed import lookup_join
from tidegate.operators.temporal import trailing
from tidegate.schemas import FEATURES


def with_withdrawals_last_hour(
    features: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Add the user's withdrawal count for the hour before each row's ``update_time``."""
    # Round up so the window covers the same whole milliseconds as it would for the exact timestamp.
    update_time_ms = "unix_millis(update_time + INTERVAL 999 MICROSECONDS)"
    probes = features.selectExpr(
        *FEATURES.key, f"{update_time_ms} AS ts", "xxhash64(txn_id) AS id"
    )
    events = withdrawals.selectExpr(
        "string(user_code) AS user_code", "create_at AS ts", "id"
    )
    windowed = trailing(probes, events, "user_code", HOUR_MS, {"n": Sum("1")})
    counts = windowed.selectExpr(
        *FEATURES.key, "try_cast(n AS int) AS withdrawals_last_hour"
    )
    return features.drop("withdrawals_last_hour").join(counts, list(FEATURES.key))


def backfill_address_checks(
    features: DataFrame, address_checks: DataFrame
) -> DataFrame:
    """Backfill address checks that were unresolved at scoring time and have since completed.

    Adds ``is_repaired``. All other values are unchanged, so the backfill is idempotent.
    """
    completed_checks = wallet_checks(
        address_checks.where("status = 'CHECKED'")
    ).selectExpr(
        "chain",
        "destination_address",
        "struct(* EXCEPT (chain, destination_address)) AS _known",
    )
    wallet_join_keys = {
        "chain": WORKER_CHAIN,
        "destination_address": "destination_address",
    }
    has_new_sanctions, has_new_age = (
        f"(_known.{status_col} IS NOT NULL AND {status_col} IS DISTINCT FROM 'CHECKED')"
        for status_col in ("sanctions_status", "age_status")
    )
    age_hours = "try_cast(coalesce(_known.destination_age_hours, 0D) AS int)"
    return with_columns(
        lookup_join(features, completed_checks, wallet_join_keys),
        is_repaired=f"{has_new_sanctions} OR {has_new_age}",
        sanctions_status=f"IF({has_new_sanctions}, 'CHECKED', sanctions_status)",
        is_sanctioned=f"IF({has_new_sanctions}, _known.is_sanctioned IS TRUE, is_sanctioned)",
        age_status=f"IF({has_new_age}, 'CHECKED', age_status)",
        destination_age_hours=f"IF({has_new_age}, {age_hours}, destination_age_hours)",
    ).drop("_known")
