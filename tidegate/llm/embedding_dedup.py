"""Near-duplicate embedding detection with an inverted multi-index and exact cosine verification.

Each vector is indexed in its nearest cell (``resident``) and queries its few nearest cells
(``visitor``). A cell's indexed and query vectors are shuffled together and compared exactly.
Identical vectors are indexed only once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    map_batches,
    find_runs,
    rebatch_by_group,
)
from tidegate.llm.components import find_component_roots, label_components
from tidegate.llm.multi_index import (
    MultiIndex,
    fit_multi_index,
    resize_vectors,
    l2_normalise_rows,
)
from tidegate.llm.rows import add_surrogate_key, restore_columns, prefix_columns
from tidegate.llm.salting import salted_lookup
from tidegate.llm.staging import Workspace, stage
from tidegate.llm.tiles import partition_into_tiles
from tidegate.operators.frames import with_columns, aggregate_by

_IS_VALID_VECTOR = """label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"""
_BLOCKING_KEY = ["label", "width"]
_SAMPLES_PER_CODEWORD = 32
_VECTORS_PER_CHUNK = 512


def _add_vector_columns(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        label="string(row_label)",
        vector="row_embedding",
        width="size(row_embedding)",
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _assign_probe_cells(
    batches: RecordBatches, codebooks: Broadcast, n_probes: int
) -> Iterator[dict]:
    index = MultiIndex(codebooks.value, n_probes)
    for batch in batches:
        (widths,) = to_numpy_arrays(batch, "width")
        cells = np.empty((len(batch), n_probes), np.int32)
        for width in np.unique(widths):
            same_width_idx = np.flatnonzero(widths == width)
            for chunk_idx in np.array_split(
                same_width_idx, -(-len(same_width_idx) // _VECTORS_PER_CHUNK)
            ):
                vectors = l2_normalise_rows(_to_matrix(batch["vector"].take(chunk_idx)))
                cells[chunk_idx] = np.column_stack(list(index.traverse(vectors)))
        yield {**dict(zip(batch.schema.names, batch.columns)), "cells": list(cells)}


def _compare_tiles(
    batch: pa.RecordBatch, tile_ids: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield the query indices, candidate indices and match matrix of each tile with a match."""
    nodes, is_candidate, is_query = to_numpy_arrays(
        batch, "node", "resident", "visitor"
    )
    for start, size in zip(*find_runs(tile_ids)):
        query_idx, candidate_idx = (
            np.flatnonzero(mask[start : start + size])
            for mask in (is_query, is_candidate)
        )
        if len(query_idx) and len(candidate_idx):
            vectors = l2_normalise_rows(_to_matrix(batch["vector"].slice(start, size)))
            matches = vectors[query_idx] @ vectors[candidate_idx].T >= min_cosine
            matches &= nodes[start + query_idx, None] != nodes[start + candidate_idx]
            if matches.any():
                yield start + query_idx, start + candidate_idx, matches


def _link_similar_vectors(batches: RecordBatches, min_cosine: float) -> Iterator[dict]:
    """Yield each matched vector's weighted degree and smallest connected node, per batch."""
    for batch, tile_ids in rebatch_by_group(
        batches, [*_BLOCKING_KEY, "cell", "tile"], min_rows=1
    ):
        nodes, weights = to_numpy_arrays(batch, "node", "weight")
        cells = _to_matrix(batch["cells"])
        degrees = np.zeros(len(batch), np.int64)
        parents = nodes.copy()
        for query_idx, candidate_idx, matches in _compare_tiles(
            batch, tile_ids, min_cosine
        ):
            # Count pairs that probe each other's cells only once, with the smaller node as query.
            is_mutual = np.zeros_like(matches)
            for probed_cells in cells[candidate_idx].T:
                is_mutual |= cells[query_idx, :1] == probed_cells
            matches &= ~is_mutual | (nodes[query_idx, None] < nodes[candidate_idx])
            degrees[query_idx] += matches @ weights[candidate_idx]
            degrees[candidate_idx] += weights[query_idx] @ matches
            row_idx = np.concatenate((query_idx, candidate_idx))
            unique_nodes, inverse = np.unique(nodes[row_idx], return_inverse=True)
            left, right = np.nonzero(matches)
            roots = label_components(
                len(unique_nodes), inverse[left], inverse[len(query_idx) + right]
            )
            parents[row_idx] = unique_nodes[roots[inverse]]
        has_match = degrees > 0
        yield {
            "node": nodes[has_match],
            "parent": parents[has_match],
            "degree": degrees[has_match],
        }


def _sample_unit_vectors(
    distinct_df: DataFrame, n_distinct: int, sample_size: int, seed: int
) -> np.ndarray:
    """Hash-sample up to ``sample_size`` unit vectors, resized to a common even dimension."""
    hashed_df = with_columns(
        distinct_df, draw=f"pmod(xxhash64({seed}, node), {n_distinct})"
    )
    sample_df = (
        hashed_df.where(f"draw < {sample_size}")
        .orderBy("draw", "node")
        .limit(sample_size)
    )
    vectors = sample_df.select("vector").toArrow()["vector"].to_numpy()
    width = 2 * math.ceil(np.median([len(vector) for vector in vectors]) / 2)
    return np.vstack(
        [resize_vectors(l2_normalise_rows(vector[None]), width) for vector in vectors]
    )


def _cluster_distinct_vectors(
    distinct_df: DataFrame,
    index: MultiIndex,
    min_cosine: float,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Add the ``degree`` and connected-component ``root`` to each distinct vector."""
    codebooks = distinct_df.sparkSession.sparkContext.broadcast(index.codebooks)
    vectors_df = distinct_df.drop("vec_id")
    ddl = f"{vectors_df.schema.toDDL()}, cells array<int>"
    probes_df = map_batches(
        vectors_df, ddl, _assign_probe_cells, codebooks, index.n_probes
    )
    probes_df = probes_df.selectExpr("*", "explode(cells) AS cell", "true AS visitor")
    members_df = with_columns(probes_df, resident="cell = cells[0]")
    tiles_df = partition_into_tiles(
        members_df, [*_BLOCKING_KEY, "cell"], "node", tile_rows, workspace
    )
    edges_df = workspace.keep(
        map_batches(
            tiles_df,
            "node bigint, parent bigint, degree bigint",
            _link_similar_vectors,
            min_cosine,
        )
    )
    roots_df = find_component_roots(
        edges_df.where("node <> parent").select("node", "parent"), workspace
    )
    degrees_df = aggregate_by(edges_df, ["node"], degree="sum(degree)")
    return distinct_df.join(degrees_df, "node", "left").join(roots_df, "node", "left")


def mark_similar_vectors(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.98,
    target_recall: float = 0.98,
    cell_rows: int = 64,
    sample_rows: int = 65_536,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Annotate each ``vec_id``, ``embedding``, ``label`` row with its near-duplicate cluster.

    Two vectors match if they have the same label and dimension and a double-precision cosine
    similarity of at least ``min_cosine``. There are no false positives. The number of probed cells
    is tuned to reach ``target_recall`` on trial pairs at the threshold; recall is higher for more
    similar pairs, and a pair can be found from either vector. The codebooks target ``cell_rows``
    vectors per cell and are trained on at most ``sample_rows`` vectors, which bounds the data
    collected and broadcast. Every row is indexed.

    ``n_links`` is the number of other rows matched directly, ``component_id`` is the smallest id in
    the connected component, and exactly one row with that id is marked ``kept``. Duplicate rows
    match each other, and null ids sort last. A row never matches if its label is null or its vector
    is null, empty, all zeros or contains a null or non-finite element. Other columns pass through
    unless an output column has the same name. Empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    if sample_rows < _SAMPLES_PER_CODEWORD:
        raise ValueError(f"sample_rows must be at least {_SAMPLES_PER_CODEWORD}")
    keyed_df = _add_vector_columns(add_surrogate_key(vectors_df, "vec_id", "embedding"))
    distinct_df = aggregate_by(
        keyed_df.where(_IS_VALID_VECTOR),
        [*_BLOCKING_KEY, "vector"],
        node="min(key)",
        vec_id="min(row_vec_id)",
        weight="count(*)",
    )
    with Workspace(vectors_df.sparkSession) as workspace:
        distinct_df = workspace.keep(distinct_df)
        clustered_df = with_columns(distinct_df, degree="0L", root="node")
        if n_distinct := distinct_df.count():
            sample = _sample_unit_vectors(distinct_df, n_distinct, sample_rows, seed)
            target_codewords = math.ceil(math.sqrt(n_distinct / cell_rows))
            n_codewords = min(target_codewords, sample_rows // _SAMPLES_PER_CODEWORD)
            index = fit_multi_index(
                sample, n_codewords, min_cosine, target_recall, seed
            )
            clustered_df = _cluster_distinct_vectors(
                distinct_df, index, min_cosine, tile_rows, workspace
            )
        clustered_df = with_columns(
            clustered_df,
            root="coalesce(root, node)",
            n_links="nvl(degree, 0) + weight - 1",
        )
        component_ids_df = distinct_df.selectExpr("node", "vec_id AS component_id")
        components_df = salted_lookup(
            clustered_df, component_ids_df, {"node": "root"}, identity="node"
        )
        lookup_df = stage(
            components_df.select("label", "vector", "root", "n_links", "component_id")
        )
    return restore_columns(
        salted_lookup(keyed_df, lookup_df, ["label", "vector"]),
        n_links="coalesce(n_links, 0)",
        component_id="bigint(coalesce(component_id, row_vec_id))",
        kept="coalesce(root = key, true)",
    )


def _count_exact_matches(batches: RecordBatches, min_cosine: float) -> Iterator[dict]:
    for batch, tile_ids in rebatch_by_group(
        batches, [*_BLOCKING_KEY, "tile"], min_rows=1
    ):
        yield {
            "n": [
                int(matches.sum())
                for *_, matches in _compare_tiles(batch, tile_ids, min_cosine)
            ]
        }


def measure_recall(
    marked_df: DataFrame,
    min_cosine: float = 0.98,
    query_every: int = 100,
    tile_rows: int = 1024,
) -> float:
    """Return the fraction of true matches found by ``mark_similar_vectors``, or 1 if none exist.

    Rows whose id is divisible by ``query_every`` serve as queries and are compared with all rows in
    their block by brute force. Ids must be unique.
    """
    valid_df = _add_vector_columns(prefix_columns(marked_df)).where(_IS_VALID_VECTOR)
    valid_df = valid_df.selectExpr(
        *_BLOCKING_KEY, "vector", "row_vec_id AS node", "row_n_links AS n_links"
    )
    with Workspace(marked_df.sparkSession) as workspace:
        members_df = workspace.keep(
            with_columns(valid_df, resident="true", visitor=f"node % {query_every} = 0")
        )
        tiles_df = partition_into_tiles(
            members_df, _BLOCKING_KEY, "node", tile_rows, workspace
        )
        exact_counts_df = map_batches(
            tiles_df, "n bigint", _count_exact_matches, min_cosine
        )
        (n_true,) = exact_counts_df.selectExpr("sum(n)").first()
        (n_found,) = members_df.where("visitor").selectExpr("sum(n_links)").first()
    return n_found / n_true if n_true else 1.0
