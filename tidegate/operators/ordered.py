"""Running aggregates per key that split hot keys across tasks.

A window partitioned by key sorts all rows of a key in one task. Here a bounded sample first finds
the keys that are too large for that, and the boundaries at which to split each into slices. The
window runs per slice, and each slice then merges in the aggregate of the preceding slices. Sampling
only affects partitioning: results are exact for any sample. All rows are shuffled once, and rows of
hot keys a second time to compute the per-slice aggregates. The task count scales with the row
count, so a larger table produces more tasks rather than larger ones.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from tidegate.functions.literals import record, text
from tidegate.operators.aggregates import Aggregate
from tidegate.operators.frames import to_select_exprs, with_columns, aggregate_by
from tidegate.operators.sizing import estimate_task_count

# A key is split once it exceeds both this many rows and an eighth of an average shuffle partition.
# Slices are that much smaller than partitions because several can hash to the same partition.
MIN_SLICE_ROWS_SETTING = "spark.tidegate.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 8

# Together these cap the sample at about half a million rows, regardless of input size.
MAX_CUTS = 16_384
SAMPLES_PER_SLICE = 32

# Materializes a DataFrame by writing it and reading it back, like ``ScratchDir.keep``.
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _SlicePlan:
    """SQL expressions for whether a row's key is split, and which slice the row belongs to.

    ``has_pile`` is true if ties on key and order, which cannot be split, fill an entire slice.
    """

    is_hot: str
    slice_number: str
    has_pile: bool


def _get_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the target slice size for a table of ``n_rows`` rows."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, estimate_task_count(spark, n_rows) or 1)
    n_slices = min(n_tasks * SLICES_PER_PARTITION, MAX_CUTS)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows, math.ceil(n_rows / n_slices))


def _count_and_sample(df: DataFrame, keep: RowFilter) -> tuple[int, DataFrame, float]:
    """Return the row count, a materialized sample dense enough for any table size, and its rate."""
    rate = min(1.0, SAMPLES_PER_SLICE / _get_rows_per_slice(df.sparkSession, 1))
    observation = Observation()
    sampled_df = keep(
        df.observe(observation, expr("count(*) AS n_rows")).sample(rate, seed=0)
    )
    return observation.get["n_rows"], sampled_df, rate


@dataclass(frozen=True)
class Sample:
    """Sampled ``rows``, of which ``per_slice`` represent one slice; None if no split is needed.

    ``n_rows`` is the row count of the full table, and ``rate`` is the sampling fraction.
    """

    rows: DataFrame | None
    per_slice: int
    n_rows: int
    rate: float

    @classmethod
    def of(cls, df: DataFrame, keep: RowFilter | None = None) -> Sample:
        """Count the rows of ``df`` and take a sample of bounded size.

        With ``keep``, one pass does both: the sample is materialized, then downsampled once the
        count is known.
        """
        if keep is None:
            n_rows, base_df, base_rate = df.count(), df, 1.0
        else:
            n_rows, base_df, base_rate = _count_and_sample(df, keep)
        rows_per_slice = _get_rows_per_slice(df.sparkSession, n_rows)
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        rate = samples_per_slice / rows_per_slice
        sampled_df = (
            base_df.sample(rate / base_rate, seed=0)
            if n_rows > rows_per_slice
            else None
        )
        return cls(sampled_df, samples_per_slice, n_rows, rate)

    def map(
        self, transform: Callable[[DataFrame], DataFrame], copies: int = 1
    ) -> Sample:
        """Apply a ``transform`` that produces at most ``copies`` rows per sampled row."""
        sampled_df = None if self.rows is None else transform(self.rows)
        return Sample(
            sampled_df, self.per_slice * copies, self.n_rows * copies, self.rate
        )

    def recounted(self) -> Sample:
        """Re-estimate the row count from the sample after transforms that drop or duplicate rows.

        The estimate is padded by several standard deviations to avoid oversized tasks.
        """
        if self.rows is None:
            return self
        n_sampled = self.rows.count()
        return replace(
            self, n_rows=math.ceil((n_sampled + 5 * math.sqrt(n_sampled)) / self.rate)
        )


def _plan_slices(
    sample: Sample, keys: Sequence[str], order: Sequence[str]
) -> _SlicePlan | None:
    if sample.rows is None:
        return None

    sort_exprs = {"key_hash": f"xxhash64({', '.join(keys)})" if keys else "0L"}
    sort_exprs |= {f"order_{position}": column for position, column in enumerate(order)}
    sort_keys_df = sample.rows.selectExpr(*to_select_exprs(sort_exprs))
    step = sample.per_slice
    samples_by_key = defaultdict(list)
    for row in sort_keys_df.collect():
        samples_by_key[row.key_hash].append(row)
    boundaries = [
        row
        for key_hash in sorted(samples_by_key)
        for row in sorted(samples_by_key[key_hash], key=_nulls_first_sort_key)[
            step::step
        ]
    ]
    if not boundaries:
        return None

    hot_keys = ", ".join(
        f"{key_hash}L" for key_hash in sorted({row.key_hash for row in boundaries})
    )
    boundaries_json = text(
        json.dumps([row.asDict() for row in boundaries], default=int)
    )
    boundaries_expr = (
        f"from_json({boundaries_json}, 'array<{sort_keys_df.schema.simpleString()}>')"
    )
    # Binary search for the number of boundaries at or below the row.
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_expr = f"""aggregate(array({strides}), 0, (_passed, _stride) -> _passed + IF(
        get({boundaries_expr}, _passed + _stride - 1) <= {record(**sort_exprs)}, _stride, 0))"""
    return _SlicePlan(
        f"{sort_exprs['key_hash']} IN ({hot_keys})",
        search_expr,
        len(set(boundaries)) < len(boundaries),
    )


def _nulls_first_sort_key(values: Sequence) -> list[tuple]:
    return [(value is not None, value) for value in values]


@dataclass(frozen=True)
class _WindowFrame:
    """The window frame of a running aggregate, relative to the current row."""

    direction: str
    end: str

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = ", ".join(f"{column} {self.direction}" for column in order)
        return f"OVER ({partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {self.end})"

    def without_current(self) -> _WindowFrame:
        return replace(self, end="1 PRECEDING")


_THROUGH_CURRENT_ROW = _WindowFrame("ASC", "CURRENT ROW")
_BEFORE_CURRENT_ROW = _THROUGH_CURRENT_ROW.without_current()
_AFTER_CURRENT_ROW = replace(_BEFORE_CURRENT_ROW, direction="DESC")


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order``. Successive scans share one shuffle.

    ``_n_tasks`` is that shuffle's partition count, or None for small or already repartitioned data.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: _SlicePlan | None
    _n_tasks: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | Sample | None = None,
    ) -> OrderedRows:
        """Detect hot keys and plan their slices, which requires counting and sampling ``df``.

        ``keys`` are column names; if empty, the whole table is one group. ``order`` holds numeric,
        boolean or string expressions, sorted ascending with nulls first. If ``df`` is expensive to
        compute, pass as ``like`` a cheaper DataFrame with a similar size and distribution of keys
        and order values, or an existing sample of one.
        """
        like = df if like is None else like
        sample = like if isinstance(like, Sample) else Sample.of(like)
        slice_plan = _plan_slices(sample, keys, order)
        if slice_plan:
            df = with_columns(
                df,
                _slice=f"CASE WHEN {slice_plan.is_hot} THEN {slice_plan.slice_number} END",
            )
        return cls(
            df,
            keys,
            order,
            slice_plan,
            estimate_task_count(df.sparkSession, sample.n_rows),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    @property
    def _group(self) -> list[str]:
        return [*self._keys, "_slice"] if self._cuts else list(self._keys)

    def _dealt_out(self) -> OrderedRows:
        """Repartition by key and slice for scanning. Small inputs are left to Spark."""
        if not (self._group and self._n_tasks):
            return self
        repartitioned = self._rows.repartition(self._n_tasks, *self._group)
        return replace(self, _rows=repartitioned, _n_tasks=None)

    def _thinned(self) -> OrderedRows:
        """Deduplicate per input partition, so heavily duplicated rows never overload one task."""
        salted = with_columns(self._rows, _source="spark_partition_id()")
        repartitioned = salted.repartition(self._n_tasks, *self._group, "_source")
        return replace(self, _rows=repartitioned.distinct().drop("_source"))

    def distinct(self) -> OrderedRows:
        """Deduplicate rows, reusing the scan shuffle unless duplicates would overload one task."""
        has_heavy_ties = self._cuts and self._cuts.has_pile
        if self._group and self._n_tasks:
            repartitioned = (self._thinned() if has_heavy_ties else self)._dealt_out()
            return replace(repartitioned, _rows=repartitioned._rows.distinct())
        if not self._group or has_heavy_ties:
            return replace(self, _rows=self._rows.distinct())
        return replace(self, _rows=self._rows.repartition(*self._group).distinct())

    def scan(
        self,
        *,
        through: Mapping[str, Aggregate] | None = None,
        before: Mapping[str, Aggregate] | None = None,
        after: Mapping[str, Aggregate] | None = None,
    ) -> OrderedRows:
        """Add running aggregates per key ``through``, ``before`` or ``after`` the current row."""
        agg_specs = {
            name: (aggregate, frame)
            for frame, aggregates in (
                (_THROUGH_CURRENT_ROW, through),
                (_BEFORE_CURRENT_ROW, before),
                (_AFTER_CURRENT_ROW, after),
            )
            for name, aggregate in (aggregates or {}).items()
        }
        window_exprs = {
            name: aggregate.of_rows(frame.over(self._group, self._order))
            for name, (aggregate, frame) in agg_specs.items()
        }
        repartitioned = self._dealt_out()
        windowed_df = repartitioned._rows.selectExpr(
            "*", *to_select_exprs(window_exprs)
        )
        return replace(
            repartitioned,
            _rows=(
                self._join_slices(windowed_df, agg_specs) if self._cuts else windowed_df
            ),
        )

    def _join_slices(self, windowed_df: DataFrame, agg_specs: Mapping) -> DataFrame:
        """Merge each slice's running aggregates with the partials of the key's other slices."""
        group_cols = self._group
        hot_rows = self._rows.where(self._cuts.is_hot)
        partial_exprs = {
            name: aggregate.of_rows() for name, (aggregate, _) in agg_specs.items()
        }
        carry_exprs = {
            f"_carry_{name}": aggregate.of_parts(
                name, frame.without_current().over(self._keys, ["_slice"])
            )
            for name, (aggregate, frame) in agg_specs.items()
        }
        carry_exprs |= {f"_carry_{column}": column for column in group_cols}
        # One row per slice of a hot key, so at most about 2 * MAX_CUTS rows.
        carry_df = aggregate_by(hot_rows, group_cols, **partial_exprs).selectExpr(
            *to_select_exprs(carry_exprs)
        )

        same_slice = expr(
            " AND ".join(f"{column} <=> _carry_{column}" for column in group_cols)
        )
        joined = windowed_df.join(broadcast(carry_df), same_slice, "left")
        merge_exprs = {
            name: f"IF(_slice IS NULL, {name}, {aggregate.merge(f'_carry_{name}', name)})"
            for name, (aggregate, _) in agg_specs.items()
        }
        return with_columns(joined, **merge_exprs).drop(*carry_exprs)
