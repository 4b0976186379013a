"""Live scoring: compute withdrawal features from the current state of the lookup tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.enrichment.policy import WORKER_CHAIN
from tidegate.features.definitions import AMOUNT, FORMULAS, RATE, select_features
from tidegate.features.lookups import LOOKUP_CATALOG, JOIN_KEYS, select_with_join_key
from tidegate.functions.literals import timestamp_literal
from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.operators.frames import with_columns
from tidegate.operators.keyed import latest_per_key, lookup_join, merge_on_key
from tidegate.schemas import FEATURES

HAS_FEATURE_KEY = f"user_code IS NOT NULL AND {FORMULAS['txn_id']} IS NOT NULL"


def join_lookups(
    withdrawals: DataFrame,
    lookups: Mapping[str, DataFrame],
    normalize_chain: bool = False,
) -> DataFrame:
    """Join the given lookup tables to the withdrawals and add the parsed amount and rate.

    Tables with the same subject are merged first, and the lookups for a user's last IP and device
    are joined to the user table. The withdrawals, which are the large and skewed side, therefore go
    through at most four joins. If ``lookups`` has ``user_profile``, users without one are dropped.

    Address checks are keyed by the upper-cased chain, so a withdrawal on ``eth`` does not match
    them unless ``normalize_chain`` is set.
    """
    tables_by_subject = defaultdict(list)
    for name, table in lookups.items():
        keyed_df = select_with_join_key(name, table)
        if name == "user_profile":
            keyed_df = with_columns(keyed_df, has_profile="true")
        tables_by_subject[LOOKUP_CATALOG[name].subject].append(keyed_df)
    merged_lookups = {
        subject: merge_on_key(JOIN_KEYS[subject], *tables)
        for subject, tables in tables_by_subject.items()
    }

    df = withdrawals
    if "user" in merged_lookups:
        users_df = merged_lookups["user"]
        for subject in ("ip", "device"):
            if subject in merged_lookups:
                users_df = lookup_join(
                    users_df, merged_lookups[subject], JOIN_KEYS[subject]
                )
        if "user_profile" in lookups:
            df = lookup_join(
                df, users_df.where("has_profile"), JOIN_KEYS["user"], "inner"
            )
        else:
            df = lookup_join(df, users_df, JOIN_KEYS["user"])
    for subject in ("address", "wallet", "currency"):
        if subject in merged_lookups:
            join_keys = {column: column for column in JOIN_KEYS[subject]}
            if normalize_chain and subject == "wallet":
                join_keys["chain"] = WORKER_CHAIN
            df = lookup_join(df, merged_lookups[subject], join_keys)
    parse_exprs = {
        "withdraw_amount": f"{AMOUNT} AS amount",
        "exchange_rate": f"{RATE} AS rate",
    }
    return df.selectExpr(
        "*", *(parse_exprs[name] for name in withdrawals.columns if name in parse_exprs)
    )


def risk_features(
    withdrawals: DataFrame,
    lookups: Mapping[str, DataFrame],
    as_of: datetime,
    passthrough_cols: Sequence[str] = (),
    normalize_chain: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols`` and the 43 risk columns for each withdrawal of a known account.

    ``lookups`` must hold every table in ``LOOKUP_CATALOG``, whether built, stored or user-supplied.
    """
    joined_df = join_lookups(withdrawals, lookups, normalize_chain)
    return select_features(
        with_columns(joined_df, update_time=timestamp_literal(as_of)),
        [*passthrough_cols, *FEATURES.names],
    )


def latest_change_per_transaction(changes: DataFrame) -> DataFrame:
    """Return the latest change per feature key, since superseded changes need no scoring."""
    key_exprs = ["user_code", FORMULAS["txn_id"]]
    return latest_per_key(
        changes.where(HAS_FEATURE_KEY), key_exprs, list(SEQUENCE_COLUMNS)
    )
