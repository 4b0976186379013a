"""Match each request to the feature row used to score it."""

from pyspark.sql import DataFrame

from tidegate.clock import SECOND_MS
from tidegate.operators.aggregates import Max
from tidegate.operators.frames import with_columns, aggregate_by
from tidegate.operators.keyed import latest_per_key, lookup_join
from tidegate.operators.ordered import RowFilter
from tidegate.operators.temporal import as_of
from tidegate.schemas import FEATURES

FEATURE_WAIT_MS = 5 * SECOND_MS

# Inclusive cutoff, in epoch microseconds, for feature rows that a request can use. Only requests
# with a ``txn_id`` wait for their features.
DEADLINE_MICROS = (
    f"unix_micros(received_at) + IF(txn_id IS NULL, 0, {FEATURE_WAIT_MS * 1000})"
)


def latest_features(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each user, breaking ties by the greatest ``txn_id``."""
    return latest_per_key(features, ["user_code"], ["update_time", "txn_id"])


def resolve_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Join each ``(user_code, txn_id)`` request to one feature row.

    ``feature_match`` is EXACT for a key match, FALLBACK for the user's latest row and NO_DATA if
    neither exists. A fallback replaces ``txn_id``; ``requested_txn_id`` keeps the original.
    Matching uses a narrow projection of the keys, so the wide table is joined only once.
    """
    keys_df = features.selectExpr(*FEATURES.key, "update_time")
    exact_df = keys_df.selectExpr(*FEATURES.key, "true AS is_exact")
    latest_df = latest_features(keys_df).selectExpr(
        "user_code", "txn_id AS latest_txn_id"
    )
    resolved_df = with_columns(
        lookup_join(
            lookup_join(requests, exact_df, FEATURES.key), latest_df, ["user_code"]
        ),
        requested_txn_id="txn_id",
        txn_id="IF(is_exact, txn_id, coalesce(latest_txn_id, txn_id))",
        feature_match="""CASE
            WHEN is_exact THEN 'EXACT'
            WHEN latest_txn_id IS NOT NULL THEN 'FALLBACK'
            ELSE 'NO_DATA' END""",
    )
    return lookup_join(
        resolved_df.drop("is_exact", "latest_txn_id"), features, FEATURES.key
    )


def resolve_with_feature_wait(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Resolve each request using only the feature rows written by its deadline."""
    probes_df = requests.selectExpr(
        "event_id AS id",
        "user_code",
        "txn_id",
        "received_at",
        f"{DEADLINE_MICROS} AS ts",
    )
    # All rows from one job share a timestamp. The hash breaks ties so they can be range-partitioned.
    writes_df = features.selectExpr(
        "user_code",
        "unix_micros(update_time) AS ts",
        "xxhash64(txn_id) AS id",
        "txn_id AS written",
    )
    latest_agg = Max("CASE WHEN written IS NOT NULL THEN struct(ts, written) END")
    matches_df = lookup_join(
        as_of(probes_df, writes_df, "user_code", {"latest": latest_agg}),
        features.selectExpr(*FEATURES.key, "unix_micros(update_time) AS own_ts"),
        FEATURES.key,
    )
    wait_ms_expr = "greatest((own_ts - unix_micros(received_at)) DIV 1000, 0)"
    return matches_df.selectExpr(
        "id AS event_id",
        "user_code",
        "IF(own_ts <= ts, txn_id, coalesce(latest.written, txn_id)) AS txn_id",
        """CASE
            WHEN own_ts <= ts THEN 'EXACT'
            WHEN latest IS NOT NULL THEN 'FALLBACK'
            ELSE 'NO_DATA' END AS feature_match""",
        "timestamp_micros(IF(own_ts <= ts, own_ts, latest.ts)) AS update_time",
        f"CASE WHEN own_ts <= ts THEN {wait_ms_expr} END AS wait_ms",
    )


def resolve_at_deadline(
    requests: DataFrame, versions_df: DataFrame, keep: RowFilter | None = None
) -> DataFrame:
    """Like ``resolve_features``, but with a point-in-time join as of each request's deadline.

    ``versions_df`` may hold several rows per transaction, each effective from its ``update_time``.
    ``keep`` materializes the sample used to detect skewed user keys.
    """
    # Explode each request and version into two join scopes: per transaction and per user.
    scopes_expr = "posexplode(array(array(user_code, txn_id), array(user_code))) AS (is_wide, scope)"
    probes_df = requests.selectExpr(
        "event_id AS id", f"{DEADLINE_MICROS} AS ts", scopes_expr
    )
    writes_df = versions_df.selectExpr(
        "unix_micros(update_time) AS ts",
        "xxhash64(txn_id) AS id",
        "struct(update_time, txn_id) AS version",
        scopes_expr,
    )
    matches_df = aggregate_by(
        as_of(probes_df, writes_df, "scope", {"latest": Max("version")}, keep=keep),
        ["id AS event_id"],
        _own="max(latest) FILTER (WHERE is_wide = 0)",
        _any="max(latest)",
    )
    resolved_df = with_columns(
        requests.join(matches_df, "event_id"),
        requested_txn_id="txn_id",
        txn_id="coalesce(_own.txn_id, _any.txn_id, txn_id)",
        update_time="coalesce(_own, _any).update_time",
        feature_match="nvl2(_own, 'EXACT', nvl2(_any, 'FALLBACK', 'NO_DATA'))",
    )
    return lookup_join(
        resolved_df.drop("_own", "_any"), versions_df, [*FEATURES.key, "update_time"]
    )
