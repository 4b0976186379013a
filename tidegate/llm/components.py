"""Connected components of duplicates, using union-find within tasks and pointer jumping across them.

Duplicates form dense, shallow clusters. Each task contracts its edges to one edge per node, so a
cluster's full set of pairs is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    map_batches,
    rebatch_by_group,
)
from tidegate.llm.salting import salted_lookup
from tidegate.llm.staging import Workspace
from tidegate.operators.frames import aggregate_by

EDGES_DDL = "node bigint, parent bigint"


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def build_star_edges(left: np.ndarray, right: np.ndarray) -> dict:
    """Return an edge from each non-root ``node`` to its component's smallest node (``parent``)."""
    nodes, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    parents = nodes[
        label_components(len(nodes), inverse[: len(left)], inverse[len(left) :])
    ]
    return {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}


def _contract_edges(batches: RecordBatches) -> Iterator[dict]:
    for batch, _ in rebatch_by_group(batches, ["node"], min_rows=500_000):
        yield build_star_edges(*to_numpy_arrays(batch, "node", "parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees_df = aggregate_by(
        endpoints_df, ["node"], is_child="any(is_child)", n="count(*)"
    )
    return degrees_df.where("is_child AND n > 1").isEmpty()


def find_component_roots(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), omitting the roots.

    ``edges_df`` holds the output of ``build_star_edges``. Iterates until convergence, materialising
    each iteration.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = workspace.keep(
            map_batches(partitioned_df, EDGES_DDL, _contract_edges)
        )
        if _is_star_forest(edges_df):
            return edges_df.selectExpr("node", "parent AS root")
        grandparents_df = aggregate_by(edges_df, ["node"], grandparent="min(parent)")
        edges_df = salted_lookup(
            edges_df, grandparents_df, {"node": "parent"}, identity="node"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")
