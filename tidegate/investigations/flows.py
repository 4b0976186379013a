"""Transfer graph analysis: deposits are address-to-user edges, withdrawals user-to-address."""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from tidegate.enrichment.reports import sanctions_hits
from tidegate.features.lists import list_flags
from tidegate.features.lookups import listed_users
from tidegate.functions.literals import record
from tidegate.investigations.links import aggregate_private_keys, find_public_keys
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.operators.graph import (
    HOPS_PER_PASS,
    EdgeRule,
    IterationState,
    propagate_min_label,
    strongly_connected_components,
)
from tidegate.operators.keyed import lookup_join
from tidegate.sinks.folders import ScratchDir, materialize

HIGH_RISK_PRIOR = 1.0
LOW_RISK_PRIOR = 0.01
# The fraction of a node's score that comes from its neighbours.
NEIGHBOUR_WEIGHT = 0.5


def union_transfers(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Union all transfers as ``(user_code, address, ts)`` rows; ``is_out`` flags withdrawals."""
    transfers = union_by_name(
        withdrawals.selectExpr(
            "user_code", "address", "create_at AS ts", "true AS is_out"
        ),
        deposits.selectExpr(
            "user_code", "source_address AS address", "ts", "false AS is_out"
        ),
    )
    return transfers.where("user_code IS NOT NULL AND address <> ''")


def _get_sanctioned_addresses(sanctions_checks: DataFrame) -> DataFrame:
    return aggregate_by(
        sanctions_hits(sanctions_checks), ["address"], is_sanctioned="true"
    )


def _build_user_edges(transfers: DataFrame) -> DataFrame:
    """Build an edge from each user who paid a private wallet to each user that wallet funded."""
    user_addresses = aggregate_by(
        transfers,
        ["address", "user_code"],
        paid="any(is_out)",
        funded="any(NOT is_out)",
    )
    wallets = aggregate_private_keys(
        user_addresses,
        ["address"],
        payers="collect_list(user_code) FILTER (WHERE paid)",
        payees="collect_list(user_code) FILTER (WHERE funded)",
    )
    edges = wallets.selectExpr("explode(payers) AS src", "payees")
    return (
        edges.selectExpr("src", "explode(payees) AS dst").where("src <> dst").distinct()
    )


def compute_sanctions_hop_distance(
    transfers: DataFrame, sanctions_checks: DataFrame
) -> DataFrame:
    """Return each reachable user's nearest sanctioned address and its distance in deposit hops."""
    sanctioned_deposits = lookup_join(
        transfers.where("NOT is_out"),
        _get_sanctioned_addresses(sanctions_checks),
        ["address"],
        "left_semi",
    )
    seeds = aggregate_by(
        sanctioned_deposits,
        ["user_code AS node"],
        label=record(hops=1, origin="min(address)"),
    )
    hop_count_rule = EdgeRule(
        offer=record(hops="label.hops + step", origin="label.origin"),
        # Cap the hop count, or a shortcut edge around a cycle would grow until it overflows.
        chained=f"CASE WHEN first + second < {2**29} THEN first + second END",
    )
    return propagate_min_label(
        seeds, with_columns(_build_user_edges(transfers), step="1"), hop_count_rule
    ).selectExpr(
        "node AS user_code", "label.hops AS hops", "label.origin AS origin_address"
    )


def trace_layering(transfers: DataFrame, sanctions_checks: DataFrame) -> DataFrame:
    """Return the earliest time sanctioned funds could have reached each user and private wallet."""
    dated_transfers = transfers.where("ts IS NOT NULL")
    sanctioned_addresses = _get_sanctioned_addresses(sanctions_checks)
    user_node = record(is_user="true", name="CAST(user_code AS string)")
    wallet_node = record(is_user="false", name="address")

    sanctioned_deposits = lookup_join(
        dated_transfers.where("NOT is_out"),
        sanctioned_addresses,
        ["address"],
        "left_semi",
    )
    seeds = aggregate_by(sanctioned_deposits, [f"{user_node} AS node"], label="min(ts)")
    excluded_addresses = union_by_name(
        find_public_keys(dated_transfers, ["address"]), sanctioned_addresses
    )
    edges = lookup_join(
        dated_transfers, excluded_addresses, ["address"], "left_anti"
    ).selectExpr(
        f"IF(is_out, {user_node}, {wallet_node}) AS src",
        f"IF(is_out, {wallet_node}, {user_node}) AS dst",
        f"{record(departs='ts', arrives='ts')} AS step",
    )
    earliest_arrival_rule = EdgeRule(
        offer="CASE WHEN label <= step.departs THEN step.arrives END",
        chained="""CASE WHEN first.arrives <= second.departs
            THEN struct(first.departs, second.arrives) END""",
    )
    return propagate_min_label(seeds, edges, earliest_arrival_rule).selectExpr(
        "IF(node.is_user, 'USER', 'ADDRESS') AS node_type",
        "node.name AS node",
        "label AS exposed_ms",
    )


def find_circular_flow_groups(transfers: DataFrame) -> DataFrame:
    """Find strongly connected groups of users, where funds can cycle through private wallets."""
    components = strongly_connected_components(_build_user_edges(transfers))
    return components.selectExpr(
        "node AS user_code", "component AS group_id", "size AS group_size"
    )


def _build_user_equations(edges: DataFrame) -> DataFrame:
    """Compute each user's coefficients in ``score = base + gain * sum(shared address scores)``.

    The score of a single-user address depends only on its prior and that user's score, so it is
    substituted in here. This keeps the many such addresses out of the iterative solver.
    """
    prior_weight = f"{1 - NEIGHBOUR_WEIGHT}D"
    neighbour_weight = f"{NEIGHBOUR_WEIGHT}D"
    users = aggregate_by(
        edges,
        ["user_code", "user_prior"],
        degree="count(*)",
        echo=f"{neighbour_weight} * {neighbour_weight} * avg(int(NOT is_shared))",
        lone_priors="avg(IF(is_shared, 0D, address_prior))",
    )
    return users.selectExpr(
        "user_code",
        "degree",
        f"{prior_weight} * (user_prior + {neighbour_weight} * lone_priors) / (1 - echo) AS base",
        f"{neighbour_weight} / degree / (1 - echo) AS gain",
    )


def _compute_address_scores(edges: DataFrame, user_scores: DataFrame) -> DataFrame:
    return aggregate_by(
        lookup_join(
            edges, user_scores.selectExpr("user_code", "score"), ["user_code"], "inner"
        ),
        ["address", "address_prior"],
        degree="count(*)",
        score=f"{1 - NEIGHBOUR_WEIGHT}D * address_prior + {NEIGHBOUR_WEIGHT}D * avg(score)",
    )


def _solve_user_scores(edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve for user scores by alternately updating address scores and user scores.

    Each of the two updates shrinks the error by a factor of ``NEIGHBOUR_WEIGHT``.
    """
    iteration_state = IterationState()
    user_scores = aggregate_by(edges, ["user_code"], score=f"{LOW_RISK_PRIOR}D")
    n_iterations = math.ceil(math.log(tolerance, NEIGHBOUR_WEIGHT**2))
    for iteration in range(1, n_iterations + 1):
        address_scores = _compute_address_scores(edges, user_scores).selectExpr(
            "address", "score"
        )
        user_scores = aggregate_by(
            lookup_join(edges, address_scores, ["address"], "inner"),
            ["user_code"],
            score="max(base) + max(gain) * sum(score)",
        )
        if iteration % HOPS_PER_PASS == 0 or iteration == n_iterations:
            iteration_state.advance(user_scores)
            user_scores = iteration_state.state
    return user_scores


def propagate_risk(
    transfers: DataFrame,
    sanctions_checks: DataFrame,
    control_lists: DataFrame,
    as_of: datetime,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Score each user and address as a weighted mean of its prior and its neighbours' mean score.

    Sanctioned addresses and blacklisted users have a high prior. Scores are accurate to within
    ``tolerance``.
    """
    user_flags = listed_users(list_flags(control_lists, "USER_CODE", as_of))
    addresses = aggregate_by(
        transfers, ["address"], is_shared="min(user_code) < max(user_code)"
    )
    addresses = addresses.join(
        _get_sanctioned_addresses(sanctions_checks), "address", "left"
    )
    edges = transfers.selectExpr("user_code", "address").distinct()
    edges = materialize(
        lookup_join(
            lookup_join(edges, addresses, ["address"]), user_flags, ["user_code"]
        ).selectExpr(
            "user_code",
            "address",
            "is_shared",
            f"IF(user_blacklisted, {HIGH_RISK_PRIOR}D, {LOW_RISK_PRIOR}D) AS user_prior",
            f"IF(is_sanctioned, {HIGH_RISK_PRIOR}D, {LOW_RISK_PRIOR}D) AS address_prior",
        )
    )
    equations = _build_user_equations(edges)
    with ScratchDir(transfers.sparkSession) as scratch:
        shared_edges = scratch.keep(
            lookup_join(edges.where("is_shared"), equations, ["user_code"])
        )
        solved_scores = _solve_user_scores(shared_edges, tolerance)
    user_scores = with_columns(
        equations.join(solved_scores, "user_code", "left"),
        score="coalesce(score, base)",
    )
    nodes = union_by_name(
        with_columns(user_scores, node_type="'USER'", node="CAST(user_code AS string)"),
        with_columns(
            _compute_address_scores(edges, user_scores),
            node_type="'ADDRESS'",
            node="address",
        ),
    )
    clamped_score = f"least(greatest(score, {LOW_RISK_PRIOR}D), {HIGH_RISK_PRIOR}D)"
    return nodes.selectExpr("node_type", "node", "degree", f"{clamped_score} AS score")
