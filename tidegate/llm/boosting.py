"""Gradient-boosted trees with logistic loss, trained by SQL aggregation and scored as SQL.

Each tree level needs one aggregation of gradients by node, feature and value. Features have low
cardinality, so the histogram stays small regardless of the number of examples.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidegate.functions.literals import literal
from tidegate.operators.frames import with_columns, unpivot_features, aggregate_by

# Sum gradients as fixed-point integers so that training does not depend on row order.
_FIXED_POINT_SCALE = 1 << 20
# With imbalanced classes the Hessian is tiny, and an unclipped Newton step would badly overshoot.
_MAX_NEWTON_STEP = 4.0


class BoostingParams(NamedTuple):
    """Hyperparameters: tree count, maximum depth, learning rate and L2 penalty on leaf values."""

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    l2: float = 1.0


class Split(NamedTuple):
    """A tree split with one Newton step per child. Rows with ``feature <= threshold`` go left."""

    gain: float
    feature: str
    threshold: float
    steps: tuple[float, float]


def _build_tree_sql(
    splits: dict[int, Split], leaf_sql: Callable[[int], str], node: int = 1
) -> str:
    """Build the SQL expression for a tree where node ``n`` has children ``2n`` and ``2n + 1``."""
    if node not in splits:
        return leaf_sql(node)
    condition = f"{splits[node].feature} <= {literal(splits[node].threshold)}"
    return f"IF({condition}, {_build_tree_sql(splits, leaf_sql, 2 * node)}, {_build_tree_sql(splits, leaf_sql, 2 * node + 1)})"


def _build_probability_sql(terms: Sequence[str]) -> str:
    return f"1 / (1 + exp(-({' + '.join(terms)})))"


def _compute_histograms(
    examples: DataFrame,
    features: Sequence[str],
    terms: Sequence[str],
    splits: dict[int, Split],
) -> dict[tuple[int, str], list[tuple]]:
    """Return sorted ``(value, gradient sum, Hessian sum)`` bins for each leaf and feature."""
    scored_df = with_columns(
        examples, p=_build_probability_sql(terms), node=_build_tree_sql(splits, str)
    )
    sums_df = aggregate_by(
        unpivot_features(scored_df, features, "node", "p", "n", "n_positive"),
        ["node", "feature", "value"],
        gradient=f"sum(bigint((n * p - n_positive) * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}",
        curvature=f"sum(bigint(n * p * (1 - p) * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}",
    )
    histograms = defaultdict(list)
    for node, feature, *bin_stats in sorted(sums_df.collect()):
        histograms[node, feature].append(bin_stats)
    return histograms


def _find_best_splits(histograms: dict, l2: float) -> dict[int, Split]:
    best_splits = {}
    for (node, feature), bins in histograms.items():
        values, gradients, hessians = zip(*bins)
        total_g, total_h = sum(gradients), sum(hessians)
        for value, g, h in zip(
            values[:-1], accumulate(gradients), accumulate(hessians)
        ):
            steps = (-g / (h + l2), (g - total_g) / (total_h - h + l2))
            gain = (
                -g * steps[0] + (g - total_g) * steps[1] - total_g**2 / (total_h + l2)
            )
            if gain > (best_splits[node].gain if node in best_splits else 0):
                best_splits[node] = Split(gain, feature, value, steps)
    return best_splits


def _grow_tree(
    examples: DataFrame,
    features: Sequence[str],
    terms: list[str],
    params: BoostingParams,
) -> dict:
    splits = {}
    for _ in range(params.depth):
        new_splits = _find_best_splits(
            _compute_histograms(examples, features, terms, splits), params.l2
        )
        if not new_splits:
            break
        splits |= new_splits
    return splits


def _build_tree_term_sql(splits: dict[int, Split], learning_rate: float) -> str:
    def build_leaf_sql(leaf: int) -> str:
        return literal(
            learning_rate
            * max(
                -_MAX_NEWTON_STEP,
                min(splits[leaf // 2].steps[leaf % 2], _MAX_NEWTON_STEP),
            )
        )

    return _build_tree_sql(splits, build_leaf_sql)


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> str:
    """Fit the model and return a SQL expression for the positive-class probability.

    Each row of ``examples`` represents ``n`` examples, of which ``n_positive`` are positive. The
    expression reads the ``features`` columns, which must not be null. Ties in gain are broken by
    feature name. With no examples, the predicted probability is 0.5.
    """
    n, n_positive = examples.selectExpr(
        "nvl(sum(n), 0)", "nvl(sum(n_positive), 0)"
    ).first()
    terms = [literal(math.log((n_positive + 1) / (n - n_positive + 1)))]
    while len(terms) <= params.n_trees and (
        splits := _grow_tree(examples, features, terms, params)
    ):
        terms.append(_build_tree_term_sql(splits, params.learning_rate))
    return _build_probability_sql(terms)
