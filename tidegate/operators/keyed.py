"""Joins and merges on keys that may be heavily skewed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegate.functions.literals import quoted
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.sizing import estimate_task_count


def _with_key_hash(df: DataFrame, keys: Iterable[str], hash_col: str) -> DataFrame:
    # Cast to string so equal keys hash the same even if one side is an int and the other a bigint.
    string_keys = ", ".join(f"CAST({column} AS string)" for column in keys)
    return df.selectExpr("*", f"xxhash64({string_keys}) AS {hash_col}")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` so that adaptive execution can split skewed partitions.

    ``on`` lists the shared join keys, or maps each key column of ``lookup_df`` to an expression
    over ``df``. The lookup's key columns are dropped from the result, and null keys never match.

    Spark broadcasts a side whose measured size is small. Otherwise it splits skewed partitions, but
    only if both sides come directly from a shuffle, which is not the case for a table that was just
    aggregated by the key. Also joining on a hash of the key forces that shuffle on both sides.
    """
    key_exprs = on if isinstance(on, Mapping) else {column: column for column in on}
    key_aliases = {column: f"_key_{column}" for column in key_exprs}
    left = _with_key_hash(df, key_exprs.values(), "_probe_hash")
    right = _with_key_hash(lookup_df, key_exprs, "_hash").withColumnsRenamed(
        key_aliases
    )
    conditions = [
        f"{expression} = {key_aliases[column]}"
        for column, expression in key_exprs.items()
    ]
    joined = left.join(
        right, expr(" AND ".join(["_probe_hash = _hash", *conditions])), how
    )
    return joined.drop("_probe_hash", "_hash", *key_aliases.values())


def join_one_to_one(join_key: str, n_rows: int, *dfs: DataFrame) -> DataFrame:
    """Inner-join DataFrames of about ``n_rows`` rows each on a ``join_key`` that is not skewed.

    Each task sorts its partition of every input at once, so the task count scales with ``n_rows``.
    """
    if n_tasks := estimate_task_count(dfs[0].sparkSession, n_rows):
        dfs = [df.repartition(n_tasks, join_key).hint("merge") for df in dfs]
    return reduce(lambda left, right: left.join(right, join_key), dfs)


def merge_on_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that are each unique on ``keys``, in a single shuffle."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_by_name(*dfs)
    aggregates = {
        name: f"any_value({name}, true)" for name in unioned.columns if name not in keys
    }
    return aggregate_by(unioned, keys, **aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key by descending ``order``, with nulls last.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``count`` rows from
    each map task.
    """
    order_by = ", ".join(f"{column} DESC" for column in order)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, _rank=rank_expr).where(f"_rank <= {count}").drop("_rank")


def upsert_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Insert or replace whole rows. Both inputs must be unique on ``keys``.

    An update is applied unless ``order`` is given and is greater for the target row. Only keys and
    order are compared, so no wide rows are shuffled as long as the updated keys can be broadcast.
    """
    keys = list(keys)
    columns = list(map(quoted, updates.columns))
    if order:
        version_expr = f"struct({', '.join(order)})"
        target_versions = target.where(f"{order[0]} IS NOT NULL").selectExpr(
            *keys, f"{version_expr} AS _standing"
        )
        stale_keys = (
            updates.join(target_versions, keys)
            .where(f"{version_expr} < _standing")
            .selectExpr(*keys)
        )
        updates = updates.join(stale_keys, keys, "left_anti")
    unchanged = target.join(updates.selectExpr(*keys), keys, "left_anti")
    return updates.unionByName(unchanged).selectExpr(*columns)
