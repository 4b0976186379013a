"""Iterative graph algorithms as joins and aggregations. Edges have the columns ``src`` and ``dst``.

Each runs to convergence, regardless of graph depth. Several hops are planned as one job, and the
state is then checkpointed to shared scratch space, so losing an executor costs at most one pass.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.keyed import latest_per_key, lookup_join
from tidegate.sinks.folders import ScratchDir, materialize

HOPS_PER_PASS = 5
# Most searches converge within this many passes. Only deeper ones incur the cost of shortcut edges.
PASSES_BEFORE_SHORTCUTS = 2


class EdgeRule(NamedTuple):
    """SQL expressions for propagating labels along edges, each of which has a ``step`` value.

    ``offer`` is the message an edge sends given its source's ``label``, or null to send nothing. It
    must be at least the label and monotonically non-decreasing in it. ``chained`` is the combined
    step of the consecutive edges ``first`` and ``second``, or null if they cannot be composed.
    """

    offer: str = "label"
    chained: str = "first"


class IterationState:
    """The ``state`` of an iterative algorithm. Only the latest checkpoint is retained."""

    state: DataFrame

    def __init__(self) -> None:
        self._scratch: ScratchDir | None = None

    def discard(self) -> None:
        if self._scratch is not None:
            self._scratch.discard()

    def advance(self, state: DataFrame, remaining_expr: str = "count(*)") -> int:
        """Checkpoint the next state and return the aggregate ``remaining_expr`` over it."""
        previous_scratch, self._scratch = self._scratch, ScratchDir(state.sparkSession)
        self.state, metrics = self._scratch.keep_measured(
            state, remaining=remaining_expr
        )
        if previous_scratch is not None:
            previous_scratch.discard()
        return metrics["remaining"]


def _add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to each node to preserve its own label across a hop.

    Each hop then reads the state only once, so the plan of a multi-hop pass stays linear.
    """
    loop_nodes = union_by_name(
        edges.selectExpr("dst"), nodes.selectExpr("node AS dst")
    ).distinct()
    return union_by_name(
        with_columns(edges, is_loop="false"),
        with_columns(loop_nodes, src="dst", is_loop="true"),
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join with ``df``.

    Spark estimates a stored graph's size from its compressed files, and would otherwise collect it
    to the driver for a broadcast in every pass.
    """
    return df.hint("merge")


def _run_propagation_pass(
    state: DataFrame, edges: DataFrame, message_expr: str
) -> DataFrame:
    """Propagate labels for several hops, forwarding only those that have just improved."""
    for _ in range(HOPS_PER_PASS):
        labeled_edges = lookup_join(
            edges, _disable_broadcast(state), {"node": "src"}, "inner"
        )
        min_labels = aggregate_by(
            labeled_edges.where("is_loop OR improved"),
            ["dst AS node"],
            held="min(CASE WHEN is_loop THEN label END)",
            label=f"min(IF(is_loop, label, {message_expr}))",
        )
        state = min_labels.where("label IS NOT NULL").selectExpr(
            "node", "label", "NOT label <=> held AS improved"
        )
    return state


def _double_shortcuts(shortcuts: DataFrame, rule: EdgeRule) -> DataFrame:
    """Compose each node's single incoming shortcut with that of its source (pointer jumping)."""
    first_hop = shortcuts.selectExpr("src AS start", "dst AS middle", "step AS first")
    second_hop = shortcuts.selectExpr("src AS middle", "dst", "step AS second")
    paths = lookup_join(second_hop, _disable_broadcast(first_hop), ["middle"], "inner")
    return paths.selectExpr("start AS src", "dst", f"{rule.chained} AS step").dropna()


def propagate_min_label(
    seeds: DataFrame, edges: DataFrame, rule: EdgeRule = EdgeRule()
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``node`` from the ``(node, label)`` seeds.

    In a deep search each node also gets one shortcut edge from a distant ancestor. Its span grows
    fourfold per pass, so a long chain takes a logarithmic number of passes. Shortcuts represent
    real paths, so they never change the result.
    """
    label_state = IterationState()
    shortcut_state = IterationState()
    label_state.advance(with_columns(seeds, improved="true"))
    with ScratchDir(edges.sparkSession) as scratch:
        base_edges = scratch.keep(_add_self_loops(edges, label_state.state))
        hash_order = ["xxhash64(src, dst)", "step"]
        shortcuts = latest_per_key(base_edges.where("NOT is_loop"), ["dst"], hash_order)
        for n_passes in count():
            state, pass_edges = label_state.state, base_edges
            if n_passes >= PASSES_BEFORE_SHORTCUTS:
                shortcut_state.advance(
                    _double_shortcuts(_double_shortcuts(shortcuts, rule), rule)
                )
                shortcuts = shortcut_state.state
                state = with_columns(state, improved="true")
                pass_edges = union_by_name(
                    base_edges, with_columns(shortcuts, is_loop="false")
                )
            if not label_state.advance(
                _run_propagation_pass(state, pass_edges, rule.offer),
                "count_if(improved)",
            ):
                break
    shortcut_state.discard()
    return label_state.state.drop("improved")


def _random_label_expr(node: str, seed: int) -> str:
    """Return SQL for a label that is unique per bigint node, in an order that varies by seed."""
    return f"xxhash64({seed}, CAST({node} AS bigint))"


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.selectExpr("node", f"label AS {endpoint}_label")
        edges = lookup_join(edges, endpoint_labels, {"node": endpoint}, "inner")
    return edges


def _assign_component_ids(node_labels: DataFrame) -> DataFrame:
    components = aggregate_by(
        node_labels, ["label"], component="min(node)", size="count(*)"
    )
    return lookup_join(node_labels, components, ["label"]).selectExpr(
        "node", "component", "size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component`` id and component ``size``.

    The id is the component's minimum node. Each pass contracts nodes that share the same minimum
    label in their neighborhood. Labels are re-randomized each time, so even a long chain shrinks by
    a constant factor per pass.
    """

    def to_undirected(pairs: DataFrame, left: str, right: str) -> DataFrame:
        bidirectional_expr = f"stack(2, {left}, {right}, {right}, {left}) AS (src, dst)"
        return (
            pairs.where(f"{left} <> {right}").selectExpr(bidirectional_expr).distinct()
        )

    scratch = ScratchDir(edges.sparkSession)
    graph = IterationState()
    graph.advance(to_undirected(edges, "src", "dst"))
    node_labels = None
    for iteration in count():
        nodes = aggregate_by(graph.state, ["src AS node"], improved="true")
        seeds = with_columns(nodes, label=_random_label_expr("node", iteration))
        pass_labels = scratch.keep(
            _run_propagation_pass(seeds, _add_self_loops(graph.state, nodes), "label")
        )
        if node_labels is None:
            node_labels = pass_labels.selectExpr("node", "label")
        else:
            relabeled = lookup_join(
                node_labels,
                pass_labels.selectExpr("node", "label AS wider"),
                {"node": "label"},
            )
            node_labels = relabeled.selectExpr(
                "node", "coalesce(wider, label) AS label"
            )
        if not graph.advance(
            to_undirected(
                _join_endpoint_labels(graph.state, pass_labels),
                "src_label",
                "dst_label",
            )
        ):
            break
    components = materialize(_assign_component_ids(node_labels))
    graph.discard()
    scratch.discard()
    return components


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    with_predecessor = lookup_join(
        edges, edges.selectExpr("dst").distinct(), {"dst": "src"}, "left_semi"
    )
    return lookup_join(
        with_predecessor,
        edges.selectExpr("src").distinct(),
        {"src": "dst"},
        "left_semi",
    )


def _min_ancestor_and_descendant_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's minimum ancestor label and minimum descendant label."""
    # Search the graph and its transpose together, as two disjoint subgraphs of one graph.
    combined_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, tail, head)"
    ).selectExpr(
        "struct(forward, tail AS id) AS src", "struct(forward, head AS id) AS dst"
    )
    nodes = combined_edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    seeds = with_columns(nodes, label=_random_label_expr("node.id", iteration))
    return aggregate_by(
        propagate_min_label(seeds, with_columns(combined_edges, step="true")),
        ["node.id AS node"],
        label="""struct(
            min(label) FILTER (WHERE node.forward) AS above,
            min(label) FILTER (WHERE NOT node.forward) AS below)""",
    )


def _label_strong_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Give each ``node`` that may lie on a cycle the ``label`` of its strongly connected component.

    Each node gets its minimum ancestor and descendant labels. If the two match, the node is in the
    same component as that label's origin. The search repeats on edges whose endpoints share the
    same pair of unequal labels, since only those can still lie on a cycle.
    """
    graph = IterationState()
    n_edges = graph.advance(edges.where("src <> dst").distinct())
    label_dfs = [edges.selectExpr("src AS node", "src AS label").limit(0)]
    for iteration in count():
        if not n_edges or not graph.advance(_trim_sources_and_sinks(graph.state)):
            break
        label_pairs = scratch.keep(
            _min_ancestor_and_descendant_labels(graph.state, iteration)
        )
        resolved_nodes = label_pairs.where("label.above = label.below")
        label_dfs.append(resolved_nodes.selectExpr("node", "label.above AS label"))
        unresolved_edges = _join_endpoint_labels(
            graph.state, label_pairs.where("label.above <> label.below")
        )
        n_edges = graph.advance(
            unresolved_edges.where("src_label = dst_label").selectExpr("src", "dst")
        )
    graph.discard()
    return union_by_name(*label_dfs)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but for strongly connected components of two or more nodes.

    Nodes linked by bidirectional edges are contracted first. That takes few passes even for a long
    chain, where the shortcuts of a directed search would only oscillate between neighbors.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.keep(
            edges.where("src <> dst").selectExpr("src", "dst").distinct()
        )
        bidirectional_edges = edges.intersect(
            edges.selectExpr("dst AS src", "src AS dst")
        )
        nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
        contracted_labels = nodes.join(
            connected_components(bidirectional_edges), "node", "left"
        )
        contracted_labels = scratch.keep(
            contracted_labels.selectExpr("node", "coalesce(component, node) AS label")
        )
        contracted_edges = _join_endpoint_labels(edges, contracted_labels).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        scc_labels = _label_strong_components(contracted_edges, scratch).selectExpr(
            "node", "label AS cycle"
        )
        node_labels = lookup_join(
            contracted_labels, scc_labels, {"node": "label"}
        ).selectExpr(
            "node",
            "struct(cycle IS NULL AS alone, coalesce(cycle, label) AS name) AS label",
        )
        return materialize(_assign_component_ids(node_labels).where("size > 1"))
