"""Parquet test datasets, accessible through DuckDB or as Python rows."""

from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tidegate.plans.statements import render_sql
from tidegate.schemas import INPUTS


class DataSet:
    """The input tables stored in one directory."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @cached_property
    def connection(self):
        connection = duckdb.connect()
        for name in INPUTS:
            table_path = self.folder / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection

    def table(self, name):
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name):
        return self.table(name).to_pylist()

    def query(self, sql):
        return self.connection.sql(sql).to_arrow_table().to_pylist()

    def stated(self, name):
        """Run the library's SQL statement for the named query in DuckDB and return the rows."""
        return self.query(render_sql(name))


# Columns to skew by assigning one hot key to about a third of the rows.
_SKEWED_COLUMNS = {
    "withdrawals": ("user_code", "address"),
    "logins": ("user_code", "ip", "device_id"),
    "deposits": ("user_code", "source_address"),
    "trades": ("user_code",),
}
_NON_NULL_COLUMNS = {"received_at", "update_time", "replied_at", "service", "payload"}


def _perturb_column_sql(table, column, row_id):
    def sample_predicate(n, salt):
        return f"hash(concat({row_id}, '{column}', '{salt}')) % {n} = 0"

    value_expr = column
    if column in _SKEWED_COLUMNS.get(table, ()):
        source_table = "withdrawals" if column == "user_code" else table
        value_expr = f"if({sample_predicate(3, 'hot')}, (SELECT mode({column}) FROM {source_table}), {column})"
    elif table in _SKEWED_COLUMNS and column in ("ts", "create_at"):
        value_expr = f"if({sample_predicate(5, 'tie')}, {column} - {column} % 21600000, {column})"
    return f"CASE WHEN NOT {sample_predicate(50, 'null')} THEN {value_expr} END AS {column}"


def make_edge_case_dataset(source: DataSet, folder: Path) -> DataSet:
    """Copy a dataset, adding nulls, hot keys and tied timestamps on exact window boundaries."""
    for name, schema in INPUTS.items():
        preserved_columns = {*schema.key, *_NON_NULL_COLUMNS}
        select_list = ", ".join(
            (
                column
                if column in preserved_columns
                else _perturb_column_sql(name, column, ", ".join(schema.key))
            )
            for column in schema.names
        )
        output_path = folder / f"{name}.parquet"
        source.connection.execute(
            f"COPY (SELECT {select_list} FROM {name}) TO '{output_path}'"
        )
    return DataSet(folder)
