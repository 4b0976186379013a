"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate.schemas import Schema


def to_arrow_table(schema: Schema | str, rows) -> pa.Table:
    """Convert dicts or tuples to a typed Arrow table, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(getattr(schema, "ddl", schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: Schema | str, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows))


def collect_rows(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def index_by(key, result) -> dict:
    """Index rows by the ``key`` column, asserting that its values are unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-9, allow_empty=False):
    """Assert that both results have the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert expected or allow_empty, "an empty expectation proves nothing"
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        names = sorted(row, key=lambda name: (name in float_columns, name))
        return [(row[name] is not None, row[name]) for name in names]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{pick(actual_row, *mismatches)} != {pick(expected_row, *mismatches)} in {actual_row}"
