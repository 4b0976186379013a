"""Tests for Poisson resampling: distribution, target weights and determinism."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_df_with_extra_columns
from tests.support.rows import index_by, create_df, collect_rows
from tidegate.llm.mixing import (
    mix_sources,
    compute_poisson_quantiles,
    compute_sampling_rates,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("mean", [0.01, 1, 7.5, 3000])
def test_poisson_quantiles_match_cumulative_pmf(mean):
    def reference_quantile(uniform):
        count, cdf = 0, math.exp(-mean)
        while cdf <= uniform:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    uniforms = np.linspace(0.0001, 0.9999, 101)
    actual = compute_poisson_quantiles(uniforms, np.full(101, float(mean)))
    assert actual.tolist() == list(map(reference_quantile, uniforms))


def test_mixture_matches_weights_and_is_shuffled_deterministically(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9500 THEN 'books' WHEN id < 9900 THEN '' END"
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )
    rates = compute_sampling_rates(
        docs, {"web": 2, "books": 2, None: 1, "absent": 9}, epochs=2
    )
    mixed_rows = collect_rows(mix_sources(docs, rates))
    source_counts = Counter(row["source"] for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 8000, "books": 8000, None: 4000}, rel=0.05
    )
    assert Counter(row["source"] for row in mixed_rows[:2000])["web"] == pytest.approx(
        800, rel=0.15
    )
    assert mixed_rows == collect_rows(mix_sources(docs.repartition(5), rates))
    assert mixed_rows != collect_rows(mix_sources(docs, rates, seed=1))


def test_default_weights_are_square_roots_of_source_sizes(spark):
    docs = create_df(
        spark, SOURCE_DOCS_SCHEMA, [(1, "x" * 15, "large"), (2, None, "small")]
    )
    rates = index_by("source", compute_sampling_rates(docs))
    assert rates["large"]["share"] == pytest.approx(0.8)
    assert rates["small"]["rate"] == pytest.approx(0.2 * 17)
    assert (
        index_by("source", compute_sampling_rates(docs, unit="documents"))["small"][
            "rate"
        ]
        == 1
    )


def test_copy_indices_are_contiguous_at_high_sampling_rates(spark):
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, [(1, "a", "rare")])
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=9000))
    copy_indices = [row["copy"] for row in collect_rows(mixed_df)]
    assert sorted(copy_indices) == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(9000, rel=0.05)


def test_edge_case_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "long " * 200_000, "a")]
    docs = create_df_with_extra_columns(spark, SOURCE_DOCS_SCHEMA, rows, "rate", "copy")
    mixed_df = mix_sources(
        docs, compute_sampling_rates(docs, unit="documents", epochs=20), number=False
    )
    counts = dict(mixed_df.where("copy = 'extra'").groupBy("doc_id").count().collect())
    assert mixed_df.columns == docs.columns
    assert counts.keys() == {None, 1, 2}
    assert counts[1] % 2 == 0
    assert mix_sources(docs, compute_sampling_rates(docs, {})).isEmpty()


def test_empty_input(spark):
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, [])
    assert not collect_rows(mix_sources(docs, compute_sampling_rates(docs)))
