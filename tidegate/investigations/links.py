"""Link analysis for accounts that share devices, IPs or destination addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.operators.frames import union_by_name, aggregate_by
from tidegate.operators.graph import connected_components
from tidegate.operators.keyed import latest_per_key, lookup_join
from tidegate.operators.similarity import find_similar_sets
from tidegate.sinks.folders import materialize

# An identifier with more users than this is treated as public (e.g. a carrier IP or an exchange
# wallet) and is not evidence of a link between them.
MAX_USERS_PER_PRIVATE_KEY = 20

# Comparing footprints (each user's full set of identifiers) tolerates far more users per
# identifier, so it also detects large account farms.
FOOTPRINT_MAX_USERS_PER_KEY = 1000
FOOTPRINT_MIN_SIZE = 8
FOOTPRINT_MIN_JACCARD = 0.25

_IDENTIFIER_COLUMNS = ["kind", "value"]
_COUNT_COLUMN_TO_KIND = {"n_devices": "DEVICE", "n_ips": "IP", "n_addresses": "ADDRESS"}


def find_public_keys(
    df: DataFrame, key_cols: Sequence[str], max_users: int = MAX_USERS_PER_PRIVATE_KEY
) -> DataFrame:
    """Return the keys shared by more than ``max_users`` distinct users."""
    user_counts = aggregate_by(df, key_cols, n_users="count(DISTINCT user_code)")
    return materialize(user_counts.where(f"n_users > {max_users}").drop("n_users"))


def aggregate_private_keys(
    df: DataFrame, key_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate by key, excluding public keys. ``df`` must have one row per key and user.

    Each key is capped at one row over the user limit, which is enough to identify public keys
    without dropping any rows of private keys. This bounds the size of collected lists, so the
    number of pairs generated from them stays linear.
    """
    capped = latest_per_key(
        df, key_cols, ["user_code"], count=MAX_USERS_PER_PRIVATE_KEY + 1
    )
    groups = aggregate_by(capped, key_cols, n_users="count(*)", **aggregates)
    return groups.where(f"n_users <= {MAX_USERS_PER_PRIVATE_KEY}")


def _extract_identifiers(logins: DataFrame, withdrawals: DataFrame) -> DataFrame:
    identifiers = union_by_name(
        logins.selectExpr(
            "user_code", "stack(2, 'DEVICE', device_id, 'IP', ip) AS (kind, value)"
        ),
        withdrawals.selectExpr("user_code", "'ADDRESS' AS kind", "address AS value"),
    )
    return identifiers.where("user_code IS NOT NULL AND value <> ''").distinct()


def find_linked_pairs(logins: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Find pairs of users who share private identifiers, with a count per identifier kind."""
    groups = aggregate_private_keys(
        _extract_identifiers(logins, withdrawals),
        _IDENTIFIER_COLUMNS,
        users="sort_array(collect_list(user_code))",
    )
    pairs = groups.selectExpr(
        "kind", "users", "posexplode(users) AS (place, user_b)"
    ).selectExpr("kind", "explode(slice(users, 1, place)) AS user_a", "user_b")
    count_exprs = {
        name: f"count_if(kind = '{kind}')"
        for name, kind in _COUNT_COLUMN_TO_KIND.items()
    }
    return aggregate_by(pairs, ["user_a", "user_b"], **count_exprs)


def find_account_rings(logins: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Find connected components of users linked by at least two kinds of shared identifier."""
    n_shared_kinds = " + ".join(f"int({name} > 0)" for name in _COUNT_COLUMN_TO_KIND)
    links = find_linked_pairs(logins, withdrawals).where(f"{n_shared_kinds} >= 2")
    rings = connected_components(links.selectExpr("user_a AS src", "user_b AS dst"))
    return rings.selectExpr(
        "node AS user_code", "component AS ring_id", "size AS ring_size"
    )


def find_similar_accounts(logins: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Find user pairs whose footprints have Jaccard similarity >= ``FOOTPRINT_MIN_JACCARD``."""
    identifiers = _extract_identifiers(logins, withdrawals)
    public_identifiers = find_public_keys(
        identifiers, _IDENTIFIER_COLUMNS, FOOTPRINT_MAX_USERS_PER_KEY
    )
    footprint_items = lookup_join(
        identifiers, public_identifiers, _IDENTIFIER_COLUMNS, "left_anti"
    ).selectExpr("user_code AS owner", "concat(kind, ':', value) AS item")
    pairs = find_similar_sets(
        footprint_items, FOOTPRINT_MIN_JACCARD, FOOTPRINT_MIN_SIZE
    )
    return pairs.selectExpr("owner_a AS user_a", "owner_b AS user_b", "jaccard")
