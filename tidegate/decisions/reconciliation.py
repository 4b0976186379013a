"""Check that every withdrawal inserted in the CDC log received its own features and decision."""

from pyspark.sql import DataFrame

from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.ingest.requests import accepted_requests, request_intake
from tidegate.ingest.triggers import extract_trigger_rows
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.schemas import FEATURES


def reconcile_transactions(
    changes_df: DataFrame,
    events_df: DataFrame,
    accounts_df: DataFrame,
    features_df: DataFrame,
) -> DataFrame:
    """Return each transaction's first insert with its request count and ``outcome``.

    PASSED_OVER means that the transaction was in a trigger batch but not in its first row, the only
    row that is scored. Inserts with a null key are reported individually rather than deduplicated.
    """
    key_cols = FEATURES.key
    inserts_df = changes_df.where("op = 'INSERT'").selectExpr(
        f"struct({', '.join(SEQUENCE_COLUMNS)}) AS place",
        "string(user_code) AS user_code",
        "string(coalesce(code, id)) AS txn_id",
    )
    has_null_key = "(user_code IS NULL OR txn_id IS NULL)"
    transactions_df = aggregate_by(
        inserts_df, [*key_cols, f"IF({has_null_key}, place, NULL)"], first="min(place)"
    )
    txn_refs_df = union_by_name(
        accepted_requests(request_intake(events_df)).selectExpr(*key_cols, "event_id"),
        extract_trigger_rows(events_df).selectExpr(*key_cols, "true AS in_batch"),
        features_df.selectExpr(*key_cols, "true AS is_stored"),
    )
    txn_status_df = aggregate_by(
        txn_refs_df,
        key_cols,
        n_requests="count(event_id)",
        first_event_id="min(event_id)",
        in_batch="any(in_batch)",
        is_stored="any(is_stored)",
    )
    users_df = accounts_df.selectExpr(
        "string(user_code) AS user_code", "true AS has_account"
    )
    joined_df = lookup_join(
        lookup_join(transactions_df, txn_status_df, key_cols), users_df, ["user_code"]
    )
    joined_df = with_columns(
        joined_df,
        has_features=f"NOT {has_null_key} AND (has_account OR is_stored) IS TRUE",
    )
    return joined_df.selectExpr(
        "first.*",
        *key_cols,
        "has_features",
        "coalesce(n_requests, 0) AS n_requests",
        "first_event_id",
        f"""CASE
            WHEN {has_null_key} THEN 'NO_KEY'
            WHEN n_requests > 0 THEN IF(has_features, 'DECIDED', 'DECIDED_WITHOUT_FEATURES')
            WHEN in_batch THEN 'PASSED_OVER'
            ELSE 'NOT_REQUESTED' END AS outcome""",
    )
