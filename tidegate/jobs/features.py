"""Jobs that write the feature table and the lookup tables it depends on."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegate.features.current import latest_change_per_transaction, risk_features
from tidegate.features.history import historical_features
from tidegate.features.lookups import (
    AGGREGATED_LOOKUPS,
    LOOKUP_CATALOG,
    JOIN_KEYS,
    build_lookups,
)
from tidegate.ingest.changes import IS_DELETE, SEQUENCE_COLUMNS, decode_changes
from tidegate.jobs.batches import MaterializedBatch
from tidegate.jobs.stores import feature_table, open_inputs
from tidegate.operators.buckets import Keys, build_key_filter
from tidegate.operators.frames import with_columns
from tidegate.schemas import FEATURES, INPUTS, Schema
from tidegate.session import run_concurrently
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import KeyedTable, SnapshotTable
from tidegate.sources.tables import Tables, require_unique_keys

HISTORICAL_FEATURE_SCHEMA = Schema.of("id", id="bigint", **FEATURES.columns)

_KEYED_INPUTS = ("accounts", "address_checks", "control_lists")

# Maps each subject (entity type) to its key column in each input table.
_SUBJECT_COLUMNS = {
    "user": dict.fromkeys(
        ("accounts", "withdrawals", "logins", "deposits", "trades"), "user_code"
    ),
    "address": {"withdrawals": "address", "deposits": "source_address"},
    "wallet": {"address_checks": "destination_address"},
    "currency": {"trades": "symbol"},
    "ip": {"logins": "ip"},
    "device": {"logins": "device_id"},
}
# If a batch is too large to collect its keys, only these are selective enough to filter by a join.
_SELECTIVE_SUBJECTS = ("user", "address", "wallet")

StoredLookups = Mapping[str, SnapshotTable | KeyedTable]


def _open_lookup_table(spark: SparkSession, location: str, name: str) -> SnapshotTable:
    schema = LOOKUP_CATALOG[name].schema
    return SnapshotTable(spark, f"{location}/{name}", schema, bucket_by=schema.key[-1])


def run_lookup_refresh(
    spark: SparkSession, input_location: str, output_location: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Materialize the aggregated lookup tables so that scoring does not have to recompute them."""
    lookups = build_lookups(Tables(spark, input_location), as_of, AGGREGATED_LOOKUPS)
    write_tasks = (
        partial(_open_lookup_table(spark, output_location, name).replace, df)
        for name, df in lookups.items()
    )
    return dict(zip(lookups, run_concurrently(spark, *write_tasks), strict=True))


def open_stored_lookups(spark: SparkSession, location: str) -> dict[str, SnapshotTable]:
    """Open the tables written by ``run_lookup_refresh``. As aggregates, they have unique keys."""
    return {
        name: _open_lookup_table(spark, location, name) for name in AGGREGATED_LOOKUPS
    }


def validate_lookups(tables: Tables, filtered_tables: Tables | None = None) -> None:
    """Raise ``InputError`` if a keyed input is missing a column or has duplicate keys.

    If ``filtered_tables`` is given, only its rows are checked for duplicates.
    """
    keyed_inputs = {
        name: (getattr(filtered_tables or tables, name), INPUTS[name].key)
        for name in _KEYED_INPUTS
    }
    run_concurrently(
        tables.spark,
        lambda: tables.check_layout(*_KEYED_INPUTS, types=False),
        lambda: require_unique_keys(keyed_inputs),
    )


def build_cdc_batch(
    messages: DataFrame, apply_deletes: bool = False
) -> MaterializedBatch:
    """Decode CDC messages into a batch with the latest change for each transaction."""
    changes = decode_changes(messages)
    if not apply_deletes:
        changes = changes.where(f"NOT {IS_DELETE}")
    return MaterializedBatch(latest_change_per_transaction(changes))


class BatchLookups:
    """Lookup tables filtered to a batch's keys, read from storage or built from ``tables``.

    For a small batch, the keys are pushed down as scan filters. This requires collecting each
    user's latest IP and device first.
    """

    def __init__(
        self,
        batch: MaterializedBatch,
        tables: Tables,
        as_of: datetime,
        stored_lookups: StoredLookups,
    ) -> None:
        self._batch = batch
        self._tables = tables
        self._as_of = as_of
        self._stored = stored_lookups
        self._keys: dict[str, Keys] = dict.fromkeys(JOIN_KEYS)
        self._lists = tables.control_lists
        for subject in (*_SELECTIVE_SUBJECTS, "currency"):
            self._keys[subject] = batch.keys(JOIN_KEYS[subject][-1])
        if self._keys["user"] is not None:
            sessions = self.table("last_session").collect()
            for subject in ("ip", "device"):
                self._keys[subject] = {
                    row[JOIN_KEYS[subject][-1]] for row in sessions
                } - {None}
            entity_values = {
                str(key)
                for entity_type in ("user", "address", "ip")
                for key in self._keys[entity_type]
            }
            self._lists = self._lists.where(
                build_key_filter("entity_value", entity_values)
            )

    def table(self, name: str) -> DataFrame:
        subject = LOOKUP_CATALOG[name].subject
        key_column = LOOKUP_CATALOG[name].schema.key[-1]
        if name in self._stored:
            return self._narrow(
                self._stored[name].require(self._keys[subject]), key_column, subject
            )
        return LOOKUP_CATALOG[name].build(self._inputs(subject), self._as_of)

    def all(self) -> dict[str, DataFrame]:
        tasks = (partial(self.table, name) for name in LOOKUP_CATALOG)
        return dict(
            zip(
                LOOKUP_CATALOG,
                run_concurrently(self._tables.spark, *tasks),
                strict=True,
            )
        )

    def check(self) -> None:
        """Run ``validate_lookups`` on the keys that the batch can join to."""
        validate_lookups(self._tables, self._inputs("user", "wallet"))

    def _narrow(self, df: DataFrame, column: str, subject: str) -> DataFrame:
        if self._keys[subject] is None and subject in _SELECTIVE_SUBJECTS:
            return self._batch.narrow(df, column, JOIN_KEYS[subject][-1])
        return df.where(build_key_filter(column, self._keys[subject]))

    def _inputs(self, *subjects: str) -> Tables:
        return self._tables.replacing(control_lists=self._lists).filtered(
            {
                name: partial(self._narrow, column=column, subject=subject)
                for subject in subjects
                for name, column in _SUBJECT_COLUMNS[subject].items()
            }
        )


def upsert_features(
    batch: MaterializedBatch,
    tables: Tables,
    table: KeyedTable,
    as_of: datetime,
    stored_lookups: StoredLookups | None = None,
    normalize_chain: bool = False,
) -> None:
    """Compute and upsert features for the withdrawals in a CDC batch. Other rows are unchanged.

    Lookup tables missing from ``stored_lookups`` are built from ``tables``. Columns that were added
    to the feature table externally are null in the new rows.
    """
    if not batch.size:
        return
    lookups = BatchLookups(batch, tables, as_of, stored_lookups or {})

    def build_features() -> DataFrame:
        return risk_features(
            batch.rows, lookups.all(), as_of, [*SEQUENCE_COLUMNS, "op"], normalize_chain
        )

    features, _ = run_concurrently(tables.spark, build_features, lookups.check)
    table.upsert(padded(features, table), deleted=IS_DELETE)


def padded(features: DataFrame, table: KeyedTable) -> DataFrame:
    """Add a null column for each column of ``table`` outside the standard feature schema."""
    return with_columns(
        features, **dict.fromkeys(table.schema.columns.keys() - FEATURES.names, "NULL")
    )


def run_feature_rebuild(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    as_of: datetime,
    *,
    checks_location: str | None = None,
    normalize_chain: bool = False,
) -> DataFrame:
    """Rebuild the feature table by replaying the full CDC log, including deletes."""
    tables = open_inputs(spark, input_location, checks=checks_location)
    changes = latest_change_per_transaction(decode_changes(tables.withdraw_cdc))
    lookups, _ = run_concurrently(
        spark, lambda: build_lookups(tables, as_of), lambda: validate_lookups(tables)
    )
    table = feature_table(spark, table_location)
    features = risk_features(
        changes, lookups, as_of, [*SEQUENCE_COLUMNS, "op"], normalize_chain
    )
    table.replace(features, deleted=IS_DELETE)
    return table.read()


def run_feature_backfill(
    spark: SparkSession, input_location: str, output_location: str
) -> DataFrame:
    """Overwrite the historical table with point-in-time features for every archived withdrawal."""
    table = SnapshotTable(spark, output_location, HISTORICAL_FEATURE_SCHEMA)
    with ScratchDir(spark) as scratch:
        return table.replace(
            historical_features(Tables(spark, input_location), scratch.keep)
        )
