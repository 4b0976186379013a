"""Typed access to the input tables, with schema and key validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.frames import union_by_name, aggregate_by
from tidegate.schemas import INPUTS, Schema
from tidegate.sinks import folders

# Tables with JSON payloads, which take far longer to parse than to read.
_PARSED_TABLES = ("withdraw_cdc", "trigger_events", "service_replies")
_STORED_BYTES_PER_PARSING_TASK = 256 * 1024
_STORED_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024


class InputError(ValueError):
    """Raised when an input table does not have the expected schema or keys."""


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder with its declared schema."""
    return spark.read.schema(schema.ddl).parquet(location)


class Tables:
    """The input tables under one location, exposed as attributes such as ``tables.logins``.

    Each is stored as ``NAME.parquet``, a file or a folder. Its file listing is cached on first use,
    so create a new ``Tables`` to see new data. A DataFrame passed as a keyword argument overrides
    the stored table, which allows inputs from JDBC or a catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str, **overrides: DataFrame
    ) -> None:
        unknown_names = sorted(overrides.keys() - INPUTS.keys())
        if unknown_names:
            raise InputError(f"no such input table: {', '.join(unknown_names)}")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._supplied = overrides
        self._opened: dict[str, DataFrame] = {}
        self._filters: Mapping[str, Callable[[DataFrame], DataFrame]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        df = self._whole(name)
        return self._filters[name](df) if name in self._filters else df

    def _whole(self, name: str) -> DataFrame:
        if name in self._supplied:
            return self._supplied[name]
        if name not in self._opened:
            df = read_table(self.spark, self.path(name), INPUTS[name])
            self._opened.setdefault(name, self.spread(name, df))
        return self._opened[name]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a JSON payload table that has too few files to use the available cores.

        A table whose scan already has enough parallelism is not shuffled.
        """
        if name not in _PARSED_TABLES:
            return df
        parallelism = self.spark.sparkContext.defaultParallelism
        file_sizes = folders.list_file_sizes(
            self.spark, self.path(name), up_to=parallelism
        )
        target_partitions = min(
            parallelism, sum(file_sizes) // _STORED_BYTES_PER_PARSING_TASK
        )
        scan_partitions = sum(
            1 + size // _STORED_BYTES_PER_SCAN_TASK for size in file_sizes
        )
        return (
            df.repartition(target_partitions)
            if scan_partitions < target_partitions
            else df
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        tables = Tables(self.spark, self.location, **{**self._supplied, **overrides})
        tables._opened, tables._filters = self._opened, self._filters
        return tables

    def filtered(
        self, filters: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> Tables:
        """Return a copy that applies the given per-table filters on every access."""
        tables = self.replacing()
        tables._filters = filters
        return tables

    def check_layout(self, *names: str, types: bool = True) -> None:
        """Raise ``InputError`` on missing columns or, if ``types`` is set, on type mismatches.

        Without this check, the Parquet reader would silently fill a missing column with nulls,
        which could disable a deny list or every rule. Incompatible types already fail on read.
        """
        errors = []
        for name in names:
            override_df = self._supplied.get(name)
            df = (
                self.spark.read.parquet(self.path(name))
                if override_df is None
                else override_df
            )
            actual_types = dict(df.dtypes)
            for column, expected in INPUTS[name].columns.items():
                if column not in actual_types:
                    errors.append(f"{name}.{column} is missing, expected {expected}")
                elif types and actual_types[column] != expected:
                    errors.append(
                        f"{name}.{column} is {actual_types[column]}, expected {expected}"
                    )
        if errors:
            raise InputError("; ".join(errors))


def compute_key_stats(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count rows, distinct keys and duplicate keys for each non-empty ``name: (df, key)``."""
    keys_df = union_by_name(
        *(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"array({', '.join(f'CAST({column} AS string)' for column in key)}) AS key",
            )
            for name, (df, key) in tables.items()
        )
    )
    return aggregate_by(
        aggregate_by(keys_df, ["table_name", "key"], n="count(*)"),
        ["table_name"],
        n_rows="sum(n)",
        n_keys="count(*)",
        n_repeated_keys="count_if(n > 1)",
    )


def require_unique_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise ``InputError`` if a lookup table has duplicate keys, which would cause join fan-out."""
    violations = compute_key_stats(tables).where("n_repeated_keys > 0").collect()
    if violations:
        raise InputError(
            "; ".join(
                f"{row.table_name} repeats {row.n_repeated_keys} key(s)"
                for row in violations
            )
        )
