"""Tiling of pairwise comparisons within buckets, to bound task size under skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegate.llm.staging import Workspace, spread
from tidegate.operators.frames import aggregate_by

_TILE_ASSIGNMENT_SQL = """CASE
    WHEN grid_rows IS NULL THEN array(struct(0L AS tile, resident, visitor))
    WHEN grid_rows > 0 AND grid_columns > 0 THEN concat(
        IF(resident, transform(sequence(0L, grid_columns - 1), x -> struct(
            pmod(xxhash64({identity}), grid_rows) * grid_columns + x AS tile,
            true AS resident, false AS visitor)), array()),
        IF(visitor, transform(sequence(0L, grid_rows - 1), y -> struct(
            y * grid_columns + pmod(xxhash64({identity}), grid_columns) AS tile,
            false AS resident, true AS visitor)), array()))
END"""


def partition_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Partition and sort ``df`` by ``bucket_cols`` and a new ``tile`` column.

    Each row is on the build side (``resident``), the probe side (``visitor``) or both. Every
    build-probe pair in a bucket appears in exactly one tile. A bucket with more than ``tile_rows``
    rows on either side is split into a grid. The build side is replicated along grid rows and the
    probe side along grid columns, so no pair is missed.
    """
    grid_sizes_df = aggregate_by(
        df,
        bucket_cols,
        grid_rows=f"ceil(count_if(resident) / {tile_rows})",
        grid_columns=f"ceil(count_if(visitor) / {tile_rows})",
    )
    skewed_buckets_df = workspace.keep(
        grid_sizes_df.where("grid_rows > 1 OR grid_columns > 1")
    )
    passthrough_cols = [
        name for name in df.columns if name not in ("resident", "visitor")
    ]
    tiled_df = df.join(skewed_buckets_df, list(bucket_cols), "left").selectExpr(
        *passthrough_cols, f"inline({_TILE_ASSIGNMENT_SQL.format(identity=id_col)})"
    )
    # A total ordering ensures that a retried task sees the same batches and emits the same rows.
    sort_cols = (*bucket_cols, "tile", id_col, "resident")
    return spread(tiled_df, *bucket_cols, "tile").sortWithinPartitions(*sort_cols)
