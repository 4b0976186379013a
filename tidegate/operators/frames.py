"""DataFrame helpers that take columns as Spark SQL expression strings."""

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegate.functions.literals import literal

# Randomly generated per process so that no payload can contain it.
_END_MARKER = secrets.token_hex(16)


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Convert ``name: expression`` pairs to aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns, or replace those of the same name."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def aggregate_by(
    df: DataFrame, group_exprs: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``group_exprs`` and compute the named aggregates."""
    return df.groupBy(*map(expr, group_exprs)).agg(
        *map(expr, to_select_exprs(aggregates))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` pairs, keeping ``id_cols``."""
    pairs = ", ".join(f"'{name}', CAST({name} AS double)" for name in feature_cols)
    return df.selectExpr(
        *id_cols, f"stack({len(feature_cols)}, {pairs}) AS (feature, value)"
    )


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals in the JVM, without starting a Python worker."""
    values = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    inline_expr = f"inline(CAST(array({values}) AS array<struct<{ddl}>>))"
    return spark.range(1, numPartitions=1).selectExpr(inline_expr)


def with_expensive_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add new columns that are expensive to compute, avoiding repeated evaluation.

    Catalyst inlines a projected expression into every downstream filter that references it, which
    would parse the same payload many times. It does not inline the output of a generator.
    """
    fields = ", ".join(to_select_exprs(columns))
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def parse_json(
    df: DataFrame, source: str, /, *, flag: str | None = None, **schemas: str
) -> DataFrame:
    """Parse the JSON string ``source`` once and add a column for each ``name=Spark type`` schema.

    A column is null unless the string is exactly one JSON value, and any part that does not match
    the schema is null. ``flag`` names an extra column indicating whether the string is valid JSON.

    Spark's parser stops after the first value and would accept ``{} junk``. Wrapping the string in
    an array, followed by an end marker, forces the parser to consume all of it.
    """
    wrapped_json = f"""try_parse_json(concat('[', {source}, ',"{_END_MARKER}"]'))"""
    is_valid = f"try_variant_get(_framed, '$[1]', 'string') <=> '{_END_MARKER}'"
    columns = {
        name: f"CASE WHEN {is_valid} THEN try_variant_get(_framed, '$[0]', '{schema}') END"
        for name, schema in schemas.items()
    }
    if flag:
        columns[flag] = is_valid
    return with_expensive_columns(
        with_expensive_columns(df, _framed=wrapped_json), **columns
    ).drop("_framed")
