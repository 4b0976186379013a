"""Test graph algorithms on random graphs and on topologies that are slow to converge."""

import random
from unittest.mock import patch

import pytest

from tests.support.graph_model import (
    build_adjacency,
    shortest_distances,
    component_rows,
    find_strong_components,
)
from tests.support.rows import assert_rows_equal, create_df, get_executed_plan
from tidegate.operators.graph import (
    EdgeRule,
    IterationState,
    connected_components,
    propagate_min_label,
    strongly_connected_components,
)

COMPONENT_COLUMNS = ("node", "component", "size")


def create_edges_df(spark, edges):
    return create_df(spark, "src bigint, dst bigint", edges)


def random_edges(n_nodes, n_edges):
    randrange = random.Random(5).randrange
    return [(randrange(-5, n_nodes), randrange(-5, n_nodes)) for _ in range(n_edges)]


def test_min_label_propagation_converges_quickly_on_long_chain(spark):
    edges = [(n, n + 1) for n in range(1500)] + [
        (3, 3),
        (9, 2),
        (4, 8),
        (4, 8),
        (-50, 0),
    ]
    seeds_df = create_df(spark, "node bigint, label int", [(0, 0), (-99, 0)])
    edges_df = create_edges_df(spark, edges).selectExpr("*", "1 AS step")
    with patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        labels_df = propagate_min_label(
            seeds_df, edges_df, EdgeRule("label + step", "first + second")
        )
    expected = shortest_distances(0, build_adjacency(edges)) | {-99: 0}
    assert_rows_equal(
        labels_df, [dict(node=node, label=hops) for node, hops in expected.items()]
    )
    assert advance_spy.call_count < 20


def test_min_label_propagation_never_broadcasts_graph(spark):
    edges_df = create_edges_df(spark, [(n, n + 1) for n in range(12)]).selectExpr(
        "*", "1 AS step"
    )
    seeds_df = create_df(spark, "node bigint, label int", [(0, 0)])
    original_advance = IterationState.advance
    plans = []

    def capture_plan_and_advance(self, state_df, *args):
        state_df.collect()
        plans.append(get_executed_plan(state_df))
        return original_advance(self, state_df, *args)

    with patch.object(IterationState, "advance", capture_plan_and_advance):
        labels_df = propagate_min_label(
            seeds_df, edges_df, EdgeRule("label + step", "first + second")
        )
    assert_rows_equal(labels_df, [dict(node=n, label=n) for n in range(13)])
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_connected_components_on_chain_star_and_random_edges(spark):
    edges = [(n, n + 1) for n in range(1000, 1500)] + [
        (2000, n) for n in range(2001, 2100)
    ]
    edges += random_edges(200, 120)
    components = find_strong_components(edges + [(b, a) for a, b in edges])
    assert_rows_equal(
        connected_components(create_edges_df(spark, edges)),
        component_rows(components, COMPONENT_COLUMNS),
    )


def test_strong_components_separate_chained_cycles(spark):
    edges = random_edges(40, 70) + [
        (1000 + n, 1000 + (n + 1) % 100) for n in range(100)
    ]
    for n in range(100, 112, 3):
        edges += [(n, n + 1), (n + 1, n + 2), (n + 2, n), (n, n + 3)]
    components_df = strongly_connected_components(create_edges_df(spark, edges))
    assert_rows_equal(
        components_df, component_rows(find_strong_components(edges), COMPONENT_COLUMNS)
    )


@pytest.mark.parametrize(
    "search", [connected_components, strongly_connected_components]
)
def test_isolated_self_loop_yields_no_component(spark, search):
    assert search(create_edges_df(spark, [(1, 1)])).isEmpty()


def test_strong_components_converge_quickly_on_long_bidirectional_chain(spark):
    edges = [edge for n in range(1999) for edge in ((n, n + 1), (n + 1, n))]
    edges += [(5, 3000), (3000, 3001), (3001, 1500), (7, 4000)]
    with patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        components_df = strongly_connected_components(create_edges_df(spark, edges))
    assert sorted(components_df.collect()) == [
        (n, 0, 2002) for n in (*range(2000), 3000, 3001)
    ]
    assert advance_spy.call_count < 15
