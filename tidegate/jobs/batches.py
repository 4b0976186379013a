"""Materialize the decoded input of a job run or streaming micro-batch."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tidegate.operators.buckets import MAX_LISTED_KEYS, Keys, build_key_filter
from tidegate.sinks.folders import ScratchDir

# At eight bytes per hashed key, a batch of this size is cheap to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


class MaterializedBatch:
    """Decoded rows materialized once in scratch space, with their ``size`` and other metrics.

    Use as a context manager to release the scratch space on exit.
    """

    def __init__(self, df: DataFrame, **metrics: str) -> None:
        self._scratch = ScratchDir(df.sparkSession)
        self.rows, self.measured = self._scratch.keep_measured(
            df, size="count(*)", **metrics
        )
        self.size: int = self.measured["size"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._scratch.discard()

    @cached_property
    def _listed(self) -> list[Row]:
        key_cols = [
            name for name, dtype in self.rows.dtypes if dtype in ("bigint", "string")
        ]
        return self.rows.selectExpr(*key_cols).collect()

    def keys(self, column: str) -> Keys:
        """Return a column's distinct non-null values, or None if the batch is too big to collect."""
        if self.size > MAX_LISTED_KEYS:
            return None
        return {row[column] for row in self._listed} - {None}

    def narrow(
        self, table: DataFrame, key: str, batch_key: str | None = None
    ) -> DataFrame:
        """Pre-filter ``table`` to rows whose ``key`` is in the batch, to reduce shuffle volume.

        ``batch_key`` is the key column's name in the batch, if it differs. A small batch's keys
        are pushed down to the scan, and a medium batch's keys are broadcast. For a large batch the
        table is returned unfiltered, so this is only an optimization and results must not rely on it.
        """
        if (keys := self.keys(batch_key or key)) is not None:
            return table.where(build_key_filter(key, keys))
        if self.size > MAX_BROADCAST_KEYS:
            return table
        key_hashes = self.rows.selectExpr(
            f"xxhash64(string({batch_key or key})) AS _wanted"
        )
        join_condition = expr(f"xxhash64(string({key})) = _wanted")
        return table.join(broadcast(key_hashes), join_condition, "left_semi")
