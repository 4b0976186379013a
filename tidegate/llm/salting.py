"""Salted lookup joins for skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tidegate.llm.staging import get_shuffle_partitions
from tidegate.operators.frames import with_columns, aggregate_by

# Limits the keys collected to the driver. Any key beyond the limit has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1024
ROWS_PER_SALT = 1024


def _hash(key: Iterable[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _find_hot_keys(rows: DataFrame, key: Iterable[str], weight: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs."""
    salt_counts = aggregate_by(
        rows, [f"{_hash(key)} AS code"], n=f"ceil(sum({weight}) / {ROWS_PER_SALT})"
    )
    hot_keys = salt_counts.where("n > 1").orderBy(desc("n"), "code").limit(MAX_HOT_KEYS)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    return {
        key_hash: min(n_salts, n_partitions) for key_hash, n_salts in hot_keys.collect()
    }


def _build_salt_count_sql(key: Iterable[str], hot_keys: Mapping[int, int]) -> str:
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    map_entries_sql = ", ".join(
        f"{key_hash}L, {n_salts}L" for key_hash, n_salts in hot_keys.items()
    )
    return (
        f"IF({_hash(key)} IN ({hashes_sql}), map({map_entries_sql})[{_hash(key)}], 1L)"
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    *,
    identity: str = "key",
    like: DataFrame | None = None,
    weight: str = "1",
) -> DataFrame:
    """Left-join ``table`` to ``rows``, salting hot keys to distribute them across tasks.

    ``on`` lists the shared join keys, or maps each key column of ``table`` to one of ``rows``.
    The join is null-safe, and the lookup table's key columns are dropped from the result.

    Rows with a hot key are salted by a hash of their ``identity``, and the matching lookup row is
    replicated once per salt. Hot keys are detected by counting ``rows`` by key, or by counting the
    cheaper proxy ``like``, in which each row represents ``weight`` rows. This detection never
    affects the result.
    """
    join_keys = (
        dict(on) if isinstance(on, Mapping) else {column: column for column in on}
    )
    # Equal keys only hash to the same value if they have the same data type.
    dtypes = {name.lower(): dtype for name, dtype in rows.dtypes}
    table = with_columns(
        table,
        **{
            key: f"try_cast({key} AS {dtypes[left_key]})"
            for key, left_key in join_keys.items()
        },
    )
    if hot_keys := _find_hot_keys(
        rows if like is None else like, join_keys.values(), weight
    ):
        salts_sql = f"sequence(0L, {_build_salt_count_sql(join_keys, hot_keys)} - 1)"
        table = table.selectExpr("*", f"explode({salts_sql}) AS _salt")
        join_keys["_salt"] = (
            f"pmod(xxhash64({identity}), {_build_salt_count_sql(join_keys.values(), hot_keys)})"
        )
    key_aliases = {column: f"_key_{column}" for column in join_keys}
    join_condition = " AND ".join(
        f"{left_key} <=> {key_aliases[column]}"
        for column, left_key in join_keys.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), "left"
    )
    return joined.drop(*key_aliases.values())
