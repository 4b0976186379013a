"""Mixing sources to target weights by Poisson resampling."""

import math
from collections.abc import Mapping
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tidegate.functions.literals import literal
from tidegate.llm.batches import find_runs
from tidegate.llm.rows import restore_columns, prefix_columns
from tidegate.llm.salting import salted_lookup
from tidegate.llm.staging import spread, stage
from tidegate.operators.frames import with_columns, create_literal_df, aggregate_by

# Count one extra end-of-document byte so that a source of empty texts has a nonzero size.
_SIZE_EXPRS = {"bytes": "coalesce(octet_length(row_text), 0) + 1L", "documents": "1L"}
_COPIES_PER_TASK = 1024
_TAIL_STDDEVS = 10


def compute_poisson_quantiles(uniforms: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds each uniform sample.

    The PMF is computed in log space around the mean to avoid underflow for large means.
    """
    counts = np.zeros(len(means), np.int64)
    order = np.argsort(means)
    for start, length in zip(*find_runs(means[order])):
        indices = order[start : start + length]
        if (mean := means[indices[0]]) > 0:
            half_width = _TAIL_STDDEVS * (math.sqrt(mean) + 1)
            support = np.arange(
                max(int(mean - half_width), 0), int(mean + half_width) + 1
            )
            log_pmf = np.concatenate(([0], np.cumsum(np.log(mean / support[1:]))))
            cumulative_mass = np.cumsum(np.exp(log_pmf - log_pmf.max()))
            counts[indices] = support[
                np.searchsorted(
                    cumulative_mass / cumulative_mass[-1], uniforms[indices], "right"
                )
            ]
    return counts


def _sample_copy_counts(draws: pa.Array, rates: pa.Array) -> pa.Array:
    uniforms = (draws.to_numpy().view(np.uint64) >> 11) / 2.0**53
    return pa.array(compute_poisson_quantiles(uniforms, rates.to_numpy()))


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    unit: Literal["bytes", "documents"] = "bytes",
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and required sampling ``rate``.

    ``weights`` are normalised to sum to 1 over the sources present, and unlisted sources get 0.
    By default, a source's weight is its size raised to ``exponent``, which upsamples small sources.
    The mixture is ``epochs`` times the size of the input. Null is treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    sizes = aggregate_by(
        prefix_columns(docs), ["row_source AS source"], size=f"sum({_SIZE_EXPRS[unit]})"
    )
    if weights is None:
        sizes = with_columns(sizes, weight=f"pow(size, {literal(float(exponent))})")
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in {None: 0, **weights}.items()
        ]
        weights_df = create_literal_df(
            docs.sparkSession, "name string, weight double", weight_rows
        )
        sizes = sizes.join(weights_df, expr("source <=> name"), "left").fillna(
            {"weight": 0.0}
        )
    sizes = stage(sizes)
    total_size, total_weight = sizes.selectExpr("sum(size)", "sum(weight)").first()
    share_sql = f"weight / {literal(total_weight or 1.0)}"
    target_size_sql = literal(float(epochs * (total_size or 0)))
    return sizes.selectExpr(
        "source",
        "size",
        f"{share_sql} AS share",
        f"{share_sql} * {target_size_sql} / size AS rate",
    )


def _resample_documents(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    df = with_columns(
        prefix_columns(docs), draw=f"xxhash64({seed}L, row_doc_id, row_text)"
    )
    df = salted_lookup(
        df, rates["source", "rate"], {"source": "row_source"}, identity="draw"
    )
    df = df.where("rate IS NOT NULL")
    df = df.withColumn("n", arrow_udf(_sample_copy_counts, "bigint")("draw", "rate"))
    df = df.selectExpr("*", f"explode(sequence(0L, n, {_COPIES_PER_TASK})) AS first")
    if not rates.where(f"rate > {_COPIES_PER_TASK}").isEmpty():
        df = spread(df, "draw", "first")
    copy_indices_sql = f"IF(first < n, sequence(first, least(first + {_COPIES_PER_TASK}, n) - 1), NULL)"
    copies = df.selectExpr("*", f"explode({copy_indices_sql}) AS copy")
    return with_columns(copies, shuffle_key="xxhash64(draw, copy)").orderBy(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, number: bool = True
) -> DataFrame:
    """Resample each document with a Poisson count at its source's rate, then shuffle all rows.

    ``rates`` has one ``rate`` per ``source``, as returned by ``compute_sampling_rates``; unlisted
    sources are dropped. If ``number`` is set, the output includes a zero-based ``copy`` index and
    the ``shuffle_key`` it is sorted by, replacing any columns with those names. All other columns
    pass through, including null, empty and long texts.

    Counts and order derive from a hash of the seed, id and text, so they are deterministic across
    retries and repartitioning. Null ids are allowed, and duplicate rows get the same count. Empty
    input produces empty output.
    """
    extra_columns = {"copy": "copy", "shuffle_key": "shuffle_key"} if number else {}
    return restore_columns(_resample_documents(docs, rates, seed), **extra_columns)
