"""Compliance reports on the stored address checks."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tidegate.enrichment.policy import WORKER_CHAIN
from tidegate.enrichment.refresh import with_stored_checks
from tidegate.operators.frames import union_by_name, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.sinks.folders import materialize


def sanctions_hits(checks: DataFrame) -> DataFrame:
    """Return ``(address, chain)`` for every stored sanctions hit, regardless of status or age."""
    hits_df = checks.where("check_kind = 'SANCTIONS' AND is_sanctioned")
    return materialize(hits_df.selectExpr("destination_address AS address", "chain"))


def sanctions_changes(
    checks: DataFrame, screening: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Report stored flags that ``screening`` would change, with withdrawal and user counts."""
    stored_df = checks.where("check_kind = 'SANCTIONS'").selectExpr(
        "destination_address AS address",
        "chain",
        "is_sanctioned IS TRUE AS was_sanctioned",
    )
    joined_df = stored_df.join(screening, "address")
    changed_df = materialize(joined_df.where("is_sanctioned <> was_sanctioned"))
    affected_counts_df = aggregate_by(
        lookup_join(withdrawals, changed_df, ["address"], "left_semi"),
        ["address"],
        n_withdrawals="count(DISTINCT id)",
        n_users="count(DISTINCT user_code)",
    )
    return changed_df.join(affected_counts_df, "address", "left").selectExpr(
        "address AS destination_address",
        "chain",
        """CASE
            WHEN is_sanctioned THEN 'NEW_HIT'
            WHEN status = 'CHECKED' THEN 'CLEARED'
            ELSE 'LOST_TO_ERROR' END AS change_kind""",
        "last_error",
        "coalesce(n_withdrawals, 0) AS n_withdrawals",
        "coalesce(n_users, 0) AS n_users",
    )


def sanctions_lookback(
    withdrawals: DataFrame, deposits: DataFrame, checks: DataFrame
) -> DataFrame:
    """Find past transfers to or from a sanctioned address, ignoring chain, case and padding.

    ``missed_by_lookup`` flags the withdrawals missed by the exact-match lookup used in scoring.
    """
    # Lowercase ASCII letters only. For pure ASCII strings, lower() is much faster than translate().
    normalized_address = f"""trim(IF(length(address) = octet_length(address),
        lower(address), translate(address, '{ascii_uppercase}', '{ascii_lowercase}')))"""
    hits_df = sanctions_hits(checks)
    transfers_df = union_by_name(
        withdrawals.selectExpr(
            "'OUT' AS direction",
            "id",
            "user_code",
            "address",
            "create_at AS event_ms",
            "chain",
        ),
        deposits.selectExpr(
            "'IN' AS direction",
            "id",
            "user_code",
            "source_address AS address",
            "ts AS event_ms",
        ),
    )
    matched_df = lookup_join(
        transfers_df,
        hits_df.selectExpr(f"{normalized_address} AS hit"),
        {"hit": normalized_address},
        "left_semi",
    )
    joined_df = lookup_join(
        matched_df.distinct(),
        hits_df.selectExpr("*", "true AS is_exact"),
        ["address", "chain"],
    )
    return joined_df.selectExpr(
        "* EXCEPT (chain, is_exact)",
        "CASE WHEN direction = 'OUT' THEN is_exact IS NULL END AS missed_by_lookup",
    )


def enrichment_coverage(
    withdrawals: DataFrame, checks: DataFrame, as_of: datetime
) -> DataFrame:
    """Count missing, pending or failed, stale and fresh address checks per chain and check kind."""
    wallets_df = withdrawals.where("address <> ''").selectExpr(
        "address AS destination_address", f"{WORKER_CHAIN} AS chain"
    )
    return aggregate_by(
        with_stored_checks(wallets_df.distinct(), checks, as_of),
        ["chain", "check_kind"],
        n_addresses="count(*)",
        n_missing="count_if(reason = 'MISSING')",
        n_open="count_if(reason = 'STATUS')",
        n_stale="count_if(reason IN ('UNDATED', 'STALE'))",
        n_fresh="count_if(reason IS NULL)",
    )
