"""Refresh policy and chain name mappings for address checks."""

from datetime import datetime, timedelta

from tidegate.functions.literals import timestamp_literal
from tidegate.ingest.triggers import UNKNOWN_CHAIN

CHECK_TTL = timedelta(hours=24)

# Maps each supported chain code to its name in the block explorer.
EXPLORER_CHAINS = {
    "BTC": "bitcoin",
    "ETH": "ethereum",
    "TRX": "tron",
    "LTC": "litecoin",
    "BCH": "bitcoin-cash",
}

# Normalised chain of a typed withdrawal row, used as part of the key of its stored checks.
WORKER_CHAIN = f"upper(coalesce(nullif(chain, ''), nullif(withdraw_currency, ''), '{UNKNOWN_CHAIN}'))"

EXPLODE_CHECK_KINDS = "explode(array('SANCTIONS', 'AGE')) AS check_kind"


def explorer_chain(chain: str) -> str:
    """Return SQL mapping a case-insensitive chain code to its explorer name; null if unmapped."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in EXPLORER_CHAINS.items()
    )
    return f"CASE upper({chain}) {when_clauses} END"


def due_reason_expr(as_of: datetime) -> str:
    """Return SQL for the reason a check is due, which is null if the check is fresh.

    The expression reads ``is_stored``, ``status`` and ``last_checked_at``.
    """
    return f"""CASE
        WHEN is_stored IS NULL THEN 'MISSING'
        WHEN coalesce(status, '') IN ('', 'PENDING', 'ERROR') THEN 'STATUS'
        WHEN last_checked_at IS NULL THEN 'UNDATED'
        WHEN last_checked_at < {timestamp_literal(as_of - CHECK_TTL)} THEN 'STALE' END"""
