"""Find the address checks that are due for a refresh and build their replacement rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.enrichment.policy import (
    EXPLODE_CHECK_KINDS,
    due_reason_expr,
    explorer_chain,
)
from tidegate.enrichment.replies import (
    NO_REPLY_ERROR,
    STATUS,
    sanctions_screening,
    wallet_age,
)
from tidegate.functions.literals import timestamp_literal
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.schemas import ADDRESS_CHECKS
from tidegate.sources.http import NOT_CONFIGURED


@dataclass(frozen=True)
class RefreshOptions:
    """Which services are configured, and whether a failed refresh keeps the stored values."""

    screening_configured: bool = True
    explorer_configured: bool = True
    keep_on_error: bool = False


def requested_addresses(triggers: DataFrame) -> DataFrame:
    """Return the distinct wallets in the trigger rows, with a request count for each."""
    addresses_df = triggers.where("address IS NOT NULL").withColumnRenamed(
        "address", "destination_address"
    )
    return aggregate_by(
        addresses_df, ["destination_address", "chain"], n_requests="count(*)"
    )


def with_stored_checks(
    wallets: DataFrame, checks: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a row per wallet and check kind, with any stored check and its due ``reason``."""
    required_df = wallets.selectExpr("*", EXPLODE_CHECK_KINDS)
    joined_df = required_df.join(
        with_columns(checks, is_stored="true"), list(ADDRESS_CHECKS.key), "left"
    )
    return with_columns(joined_df, reason=due_reason_expr(as_of))


def get_due_checks(wallets: DataFrame, checks: DataFrame, as_of: datetime) -> DataFrame:
    """Return the due rows of ``with_stored_checks``, with ``explorer_chain`` set for AGE checks."""
    due_df = with_stored_checks(wallets, checks, as_of).where("reason IS NOT NULL")
    return with_columns(
        due_df,
        explorer_chain=f"CASE WHEN check_kind = 'AGE' THEN {explorer_chain('chain')} END",
    )


def build_refreshed_checks(
    due_df: DataFrame,
    replies: DataFrame,
    as_of: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Build the replacement for each row of ``get_due_checks`` from the latest service replies.

    New values overwrite stored ones, even on failure unless ``options.keep_on_error`` is set.
    A wallet's existing ``first_seen_at`` is never overwritten.
    """
    # Screening is keyed by address only, so its results use an empty chain in the join key.
    results_df = union_by_name(
        with_columns(
            sanctions_screening(replies), check_kind="'SANCTIONS'", explorer_chain="''"
        ),
        with_columns(wallet_age(replies, as_of), check_kind="'AGE'"),
    ).selectExpr(
        "address",
        "check_kind",
        "explorer_chain",
        "struct(is_sanctioned, destination_age_hours, first_seen_at, last_error) AS answer",
    )
    join_keys = {
        "address": "destination_address",
        "check_kind": "check_kind",
        "explorer_chain": "IF(check_kind = 'AGE', explorer_chain, '')",
    }
    is_configured = f"IF(check_kind = 'AGE', {options.explorer_configured}, {options.screening_configured})"
    joined_df = with_columns(
        lookup_join(
            due_df, results_df.where(f"{is_configured} AND address <> ''"), join_keys
        ),
        last_error=f"""CASE
            WHEN NOT {is_configured} THEN '{NOT_CONFIGURED}'
            WHEN destination_address = '' THEN 'NO_ADDRESS'
            WHEN check_kind = 'AGE' AND explorer_chain IS NULL THEN concat('UNMAPPED_CHAIN_', chain)
            WHEN answer IS NULL THEN '{NO_REPLY_ERROR}'
            ELSE answer.last_error END""",
    )

    def build_update_expr(column: str) -> str:
        return f"IF({options.keep_on_error} AND last_error IS NOT NULL, {column}, answer.{column})"

    is_sanctioned_expr = f"CASE WHEN check_kind = 'SANCTIONS' THEN {build_update_expr('is_sanctioned')} IS TRUE END"
    refreshed_df = with_columns(
        joined_df,
        status=STATUS,
        is_sanctioned=is_sanctioned_expr,
        destination_age_hours=f"IF(check_kind = 'AGE', {build_update_expr('destination_age_hours')}, NULL)",
        first_seen_at="IF(check_kind = 'AGE', coalesce(first_seen_at, answer.first_seen_at), NULL)",
        last_checked_at=timestamp_literal(as_of),
    )
    return ADDRESS_CHECKS.conform(refreshed_df)
