"""Helpers for passing rows with arbitrary ids and extra columns through an operator."""

import re
import string
from collections import Counter
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tidegate.llm.staging import stage
from tidegate.operators.frames import to_select_exprs, with_columns, aggregate_by

_PREFIXED_NAME_PATTERN = re.compile(r"row(\d*)_(\w*)")


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only A to Z, using Spark's faster ``lower`` for pure ASCII text."""
    translate_sql = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_sql})"


def prefix_columns(df: DataFrame) -> DataFrame:
    """Rename each column ``x`` to ``row_x`` to avoid collisions with intermediate columns.

    Names that are ambiguous or need quoting are hex-encoded and prefixed with their position.
    """
    name_counts = Counter(name.lower() for name in df.columns)

    def prefix_name(position: int, name: str) -> str:
        if name_counts[name.lower()] == 1 and re.fullmatch(r"\w+", name, re.ASCII):
            return f"row_{name}"
        return f"row{position}_{name.encode().hex()}"

    return df.toDF(*starmap(prefix_name, enumerate(df.columns)))


def restore_columns(df: DataFrame, /, **output_exprs: str) -> DataFrame:
    """Restore the original columns and add ``output_exprs``, replacing columns of the same name."""
    columns, pending = [], dict(output_exprs)
    for match in filter(None, map(_PREFIXED_NAME_PATTERN.fullmatch, df.columns)):
        name = bytes.fromhex(match[2]).decode() if match[1] else match[2]
        if name.lower() in pending:
            columns.append(expr(pending.pop(name.lower())).alias(name.lower()))
        elif name.lower() not in output_exprs:
            columns.append(col(match[0]).alias(name))
    return df.select(*columns, *map(expr, to_select_exprs(pending)))


def add_surrogate_key(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Apply ``prefix_columns`` and add a unique bigint ``key`` that increases with the id.

    The id itself is used unless there are duplicate or null ids. In that case the rows are numbered
    and staged, with null ids last and ties broken by a content hash. A duplicate row is therefore
    treated as a later document.
    """
    df = with_columns(prefix_columns(df), key=f"CAST(row_{id_column} AS bigint)")
    if aggregate_by(df, ["key"], n="count(*)").where("key IS NULL OR n > 1").isEmpty():
        return df
    # The source partition id lets the sort split a large group of identical rows across partitions.
    with_tiebreakers = with_columns(
        df, tie=f"xxhash64(row_{content_column})", origin="spark_partition_id()"
    )
    sorted_df = with_tiebreakers.orderBy(asc_nulls_last("key"), "tie", "origin")
    return stage(
        with_columns(sorted_df, key="monotonically_increasing_id()").drop(
            "tie", "origin"
        )
    )
