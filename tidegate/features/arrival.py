"""Point-in-time features as of each change's arrival, and selection of the effective versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidegate.features.current import join_lookups
from tidegate.features.definitions import rapid_cycling, select_features
from tidegate.features.lookups import wallet_checks
from tidegate.ingest.changes import SEQUENCE_COLUMNS
from tidegate.operators.aggregates import Max
from tidegate.operators.frames import with_columns
from tidegate.operators.keyed import lookup_join
from tidegate.operators.ordered import RowFilter, OrderedRows, Sample
from tidegate.operators.temporal import as_of
from tidegate.schemas import FEATURES

_CHECK_RESULTS = (
    "is_sanctioned",
    "sanctions_status",
    "destination_age_hours",
    "age_status",
)


def _with_last_deposit_at_arrival(
    changes: DataFrame, deposits: DataFrame, persist_sample: RowFilter | None
) -> DataFrame:
    probes_df = with_columns(
        changes, own_id="id", id="msg_offset", ts="unix_millis(received_at)"
    )
    events_df = deposits.selectExpr("user_code", "ts", "ts AS deposit_ts")
    aggregates = {"live_deposit_ts": Max("deposit_ts")}
    joined_df = as_of(
        probes_df, events_df, "user_code", aggregates, keep=persist_sample
    )
    return with_columns(joined_df, id="own_id").drop("own_id", "ts")


def compute_features_at_arrival(
    changes: DataFrame,
    lookups: Mapping[str, DataFrame],
    deposits: DataFrame,
    refreshed_checks: DataFrame,
    first_requests: DataFrame,
    persist_sample: RowFilter | None = None,
) -> DataFrame:
    """Return the sequence columns and the 43 risk columns for every change.

    ``update_time`` is the change's ``received_at``, and ``rapid_cycling`` uses the user's last
    deposit as of that time. A wallet's refreshed checks override those in ``lookups`` only if the
    wallet was first requested strictly earlier. ``persist_sample`` persists the sample used to
    detect skewed user keys.
    """
    wallet_join_keys = {"destination_address": "address", "chain": "chain"}
    refreshed_df = lookup_join(
        first_requests, wallet_checks(refreshed_checks), wallet_join_keys
    ).selectExpr(
        "address",
        "chain",
        "requested_at",
        f"struct({', '.join(_CHECK_RESULTS)}) AS refreshed",
    )
    df = join_lookups(
        _with_last_deposit_at_arrival(changes, deposits, persist_sample), lookups
    )
    df = with_columns(
        lookup_join(df, refreshed_df, ["address", "chain"]),
        update_time="received_at",
        is_cycling=rapid_cycling("live_deposit_ts"),
        **{
            c: f"IF(requested_at < received_at, refreshed.{c}, {c})"
            for c in _CHECK_RESULTS
        },
    )
    features_df = select_features(
        df, [*SEQUENCE_COLUMNS, *FEATURES.names, "is_cycling"]
    )
    return with_columns(features_df, rapid_cycling="is_cycling").drop("is_cycling")


def get_effective_versions(
    versions: DataFrame, persist_sample: RowFilter | None = None
) -> DataFrame:
    """Return the deduplicated feature rows that were ever their transaction's current version.

    A row is dropped if a change with a higher sequence arrived earlier or at the same time. Stored
    rows have no sequence, so they rank below any change. ``persist_sample`` persists the sample
    used to detect skewed keys.
    """
    sequence_struct = f"struct({', '.join(SEQUENCE_COLUMNS)})"
    order_by = [
        "unix_micros(update_time)",
        "msg_offset IS NULL",
        *(f"~{name}" for name in SEQUENCE_COLUMNS),
    ]
    sample = Sample.of(
        versions.select(*FEATURES.key, "update_time", *SEQUENCE_COLUMNS), persist_sample
    )
    ordered_rows = OrderedRows.of(versions, FEATURES.key, order_by, sample)
    running_max = ordered_rows.scan(before={"rival": Max(sequence_struct)})
    return running_max.rows.where(f"rival IS NULL OR rival < {sequence_struct}").select(
        FEATURES.names
    )
