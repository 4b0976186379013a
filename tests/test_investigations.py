"""Tests for fund tracing and account linking, checked against brute-force implementations."""

import heapq
import math
from collections import defaultdict, deque
from itertools import combinations
from statistics import fmean

import pytest

from tests.support.graph_model import (
    build_adjacency,
    shortest_distances,
    component_rows,
    find_strong_components,
)
from tests.support.rows import assert_rows_equal, create_df, collect_rows
from tidegate.clock import HOUR_MS
from tidegate.investigations.flows import (
    trace_layering,
    propagate_risk,
    union_transfers,
)
from tidegate.investigations.funding import match_deposits
from tidegate.investigations.links import find_linked_pairs, find_similar_accounts
from tidegate.investigations.sequences import detect_account_takeovers
from tidegate.operators import similarity
from tidegate.operators.ordered import MIN_SLICE_ROWS_SETTING
from tidegate.plans import DEFAULT_AS_OF, investigations
from tidegate.schemas import (
    ADDRESS_CHECKS,
    CONTROL_LISTS,
    DEPOSITS,
    LOGINS,
    WITHDRAWALS,
)


@pytest.fixture(scope="module")
def flows(data):
    """Return transfers as (source, target, timestamp). Users are ints and addresses are strings."""
    transfers = [
        (w["user_code"], w["address"], w["create_at"]) for w in data.rows("withdrawals")
    ]
    transfers += [
        (d["source_address"], d["user_code"], d["ts"]) for d in data.rows("deposits")
    ]
    return [transfer for transfer in transfers if not {None, ""} & set(transfer[:2])]


@pytest.fixture(scope="module")
def sanctioned(data):
    sanctions_checks = (
        row for row in data.rows("address_checks") if row["check_kind"] == "SANCTIONS"
    )
    return {
        row["destination_address"] for row in sanctions_checks if row["is_sanctioned"]
    }


def bidirectional_edges(edges):
    return [pair for a, b, *_ in edges for pair in ((a, b), (b, a))]


def exclude_service_addresses(transfers, exempt=frozenset()):
    neighbours = build_adjacency(bidirectional_edges(transfers))
    service_addresses = {
        n for n, users in neighbours.items() if isinstance(n, str) and len(users) > 20
    }
    return [
        transfer
        for transfer in transfers
        if not (service_addresses & set(transfer[:2])) - exempt
    ]


def node_columns(node):
    return dict(
        node_type="ADDRESS" if isinstance(node, str) else "USER", node=str(node)
    )


def test_hop_distance(spark, data, flows, sanctioned):
    adjacency = build_adjacency(
        transfer[:2] for transfer in exclude_service_addresses(flows, sanctioned)
    )
    paths = defaultdict(list)
    for origin in sanctioned:
        for node, distance in shortest_distances(origin, adjacency).items():
            if isinstance(node, int):
                paths[node].append(((distance + 1) // 2, origin))
    expected = [
        dict(zip(("hops", "origin_address"), min(candidates)), user_code=user)
        for user, candidates in paths.items()
    ]
    assert_rows_equal(investigations.sanctions_hop_distance(spark, data.path), expected)


def test_layering_trace(spark, data, flows, sanctioned):
    transfers = exclude_service_addresses(
        [edge for edge in flows if edge[2] is not None], sanctioned
    )
    adjacency = build_adjacency(
        (source, (ts, target)) for source, target, ts in transfers
    )
    exposed_at = {}
    queue = sorted((-math.inf, repr(node), node) for node in sanctioned)
    while queue:
        exposure_ts, _, node = heapq.heappop(queue)
        if node not in exposed_at:
            exposed_at[node] = exposure_ts
            for ts, target in adjacency[node]:
                if ts >= exposure_ts:
                    heapq.heappush(queue, (ts, repr(target), target))
    expected = [
        dict(node_columns(n), exposed_ms=exposed_at[n])
        for n in exposed_at.keys() - sanctioned
    ]
    assert_rows_equal(investigations.layering_trace(spark, data.path), expected)


def test_layering_follows_long_path_until_timestamps_decrease(spark):
    timestamps = [n if n < 90 else n - 50 for n in range(120)]
    transfers = [
        (n // 2, f"wallet {(n + 1) // 2}", ts, n % 2 == 1)
        for n, ts in enumerate(timestamps)
    ]
    transfers_df = create_df(
        spark, "user_code bigint, address string, ts bigint, is_out boolean", transfers
    )
    checks = create_df(
        spark, ADDRESS_CHECKS, [("wallet 0", "BTC", "SANCTIONS", "CHECKED", True)]
    )
    expected = [
        dict(node_columns(address if is_out else user), exposed_ms=ts)
        for user, address, ts, is_out in transfers[:90]
    ]
    assert_rows_equal(trace_layering(transfers_df, checks), expected)


def test_round_trip_groups(spark, data, flows):
    components = find_strong_components(
        [transfer[:2] for transfer in exclude_service_addresses(flows)]
    )
    user_components = {
        node: {member for member in component if isinstance(member, int)}
        for node, component in components.items()
        if isinstance(node, int)
    }
    result = investigations.round_trip_groups(spark, data.path)
    assert_rows_equal(
        result, component_rows(user_components, ("user_code", "group_id", "group_size"))
    )


def test_account_rings(spark, data):
    links = [
        (pair["user_a"], pair["user_b"])
        for pair in data.stated("linked_account_pairs")
        if sum(pair[name] > 0 for name in ("n_devices", "n_ips", "n_addresses")) >= 2
    ]
    expected = component_rows(
        find_strong_components(bidirectional_edges(links)),
        ("user_code", "ring_id", "ring_size"),
    )
    assert_rows_equal(investigations.account_rings(spark, data.path), expected)


def test_identifier_shared_by_more_than_twenty_users_creates_no_links(spark):
    users_by_ip = {"private": range(20), "public": range(100, 121), "": range(200, 202)}
    logins = [
        dict(user_code=user, ip=ip)
        for ip, users in users_by_ip.items()
        for user in users
    ]
    pairs = find_linked_pairs(
        create_df(spark, LOGINS, logins * 2), create_df(spark, WITHDRAWALS, [])
    )
    assert sorted(pairs.collect()) == [
        (a, b, 0, 1, 0) for a, b in combinations(range(20), 2)
    ]


def test_takeover_window_is_one_hour_inclusive_after_new_device_login(spark):
    logins = [
        (1, 7, -10, None, "own"),
        (2, 7, 0, None, "strange"),
        (3, 7, 5, None, "own"),
    ]
    timestamps = [-1, 0, HOUR_MS, HOUR_MS + 1]
    withdrawals = [
        dict(id=ts, user_code=7, create_at=ts, address=str(ts)) for ts in timestamps
    ]
    withdrawals.append(dict(id=1, user_code=7, create_at=1, address="-1"))
    takeovers = detect_account_takeovers(
        create_df(spark, WITHDRAWALS, withdrawals), create_df(spark, LOGINS, logins)
    )
    assert sorted(takeovers.select("gap_ms", "login_id").collect()) == [
        (0, 2),
        (HOUR_MS, 2),
    ]


def test_risk_propagation(spark, data, flows, sanctioned):
    blacklisted = {
        row["entity_value"]
        for row in data.rows("control_lists")
        if (row["list_name"], row["entity_type"], row["status"])
        == ("BLACK", "USER_CODE", "ACTIVE")
        and (row["expires_at"] is None or row["expires_at"] > DEFAULT_AS_OF)
    }
    adjacency = build_adjacency(bidirectional_edges(flows))
    scores = priors = {
        node: (
            1
            if str(node) in (sanctioned if isinstance(node, str) else blacklisted)
            else 0.01
        )
        for node in adjacency
    }
    for _ in range(45):
        scores = {
            node: (
                priors[node] + fmean([scores[neighbour] for neighbour in neighbours])
            )
            / 2
            for node, neighbours in adjacency.items()
        }
    expected = [
        dict(node_columns(n), degree=len(adjacency[n]), score=scores[n]) for n in scores
    ]
    assert_rows_equal(
        investigations.risk_propagation(spark, data.path), expected, tolerance=1e-10
    )


def test_similar_accounts_are_exact_and_complete(spark, data):
    def jaccard_by_pair(rows):
        return {(row["user_a"], row["user_b"]): row["jaccard"] for row in rows}

    expected = jaccard_by_pair(data.stated("_all_similar_accounts"))
    actual = collect_rows(investigations.approx_similar_accounts(spark, data.path))
    assert jaccard_by_pair(actual) == expected
    assert len(actual) == len(expected) > 0


def test_account_farm_is_detected_at_jaccard_threshold_but_not_below(spark):
    def make_farm_logins(first_user, n_shared, n_unique):
        return [
            dict(user_code=user, device_id=device)
            for user in range(first_user, first_user + 60)
            for device in [None, ""]
            + [f"shared {first_user} {n}" for n in range(n_shared)]
            + [f"own {user} {n}" for n in range(n_unique)]
        ]

    logins = create_df(
        spark,
        LOGINS,
        make_farm_logins(0, 4, 6) * 2
        + make_farm_logins(100, 4, 7)
        + make_farm_logins(200, 7, 0),
    )
    pairs = collect_rows(
        find_similar_accounts(logins, create_df(spark, WITHDRAWALS, []))
    )
    assert {(row["user_b"] < 60, row["jaccard"]) for row in pairs} == {(True, 0.25)}
    assert len(pairs) == math.comb(60, 2)


def test_large_account_farm_generates_no_duplicate_candidate_pairs(spark):
    owner_items = spark.range(8000).selectExpr("id DIV 8 AS owner", "id % 8 AS item")
    item_sets = similarity._group_shared_items(owner_items, min_size=8)
    assert item_sets.count() == 1000
    assert similarity._generate_candidate_pairs(item_sets, 0.25).count() == math.comb(
        1000, 2
    )


def test_risk_propagation_from_sanctioned_wallet_matches_hand_computed_scores(spark):
    edges = [
        (1, "listed"),
        (1, "listed"),
        (2, "other"),
        (3, "other"),
        (None, "listed"),
        (4, ""),
    ]
    withdrawals = create_df(
        spark, WITHDRAWALS, [dict(user_code=u, address=a) for u, a in edges]
    )
    scores = propagate_risk(
        union_transfers(withdrawals, create_df(spark, DEPOSITS, [])),
        create_df(
            spark, ADDRESS_CHECKS, [("listed", "BTC", "SANCTIONS", "ERROR", True)]
        ),
        create_df(spark, CONTROL_LISTS, []),
        DEFAULT_AS_OF,
    )
    expected = {"listed": 0.67, "1": 0.34, "other": 0.01, "2": 0.01, "3": 0.01}
    assert dict(scores.select("node", "score").collect()) == pytest.approx(expected)


def expected_fifo_matches(withdrawals, deposits):
    entries = {(d["ts"], False, d["id"], d["user_code"], d["amount"]) for d in deposits}
    entries |= {
        (w["create_at"], True, w["id"], w["user_code"], w["amount"] * w["rate"])
        for w in withdrawals
        if None not in (w["amount"], w["rate"])
    }
    queues = defaultdict(deque)
    for ts, is_out, transfer_id, user, dollars in sorted(
        e for e in entries if None not in e
    ):
        cents = math.floor(dollars * 100 + 0.5)
        queue = queues[user]
        if cents > 0 and not is_out:
            queue.append((transfer_id, ts, cents))
        while is_out and cents > 0 and queue:
            deposit_id, deposit_ts, remaining_cents = queue.popleft()
            yield dict(
                withdrawal_id=transfer_id,
                deposit_id=deposit_id,
                user_code=user,
                cents=min(cents, remaining_cents),
                held_ms=ts - deposit_ts,
            )
            if remaining_cents > cents:
                queue.appendleft((deposit_id, deposit_ts, remaining_cents - cents))
            cents -= remaining_cents


@pytest.mark.parametrize("slice_rows", ["20", "100000"])
def test_deposit_matching_equals_per_user_fifo_queue(
    spark, data, configure, slice_rows
):
    configure(
        {MIN_SLICE_ROWS_SETTING: slice_rows, "spark.sql.shuffle.partitions": "50"}
    )
    expected = expected_fifo_matches(
        data.stated("_withdrawal_amounts"), data.rows("deposits")
    )
    assert_rows_equal(
        investigations.deposit_withdrawal_matching(spark, data.path), expected
    )


def test_pass_through_accounts(spark, data):
    matches_by_user = defaultdict(list)
    for match in expected_fifo_matches(
        data.stated("_withdrawal_amounts"), data.rows("deposits")
    ):
        matches_by_user[match["user_code"]].append(
            (match["held_ms"] / HOUR_MS, match["cents"])
        )
    user_stats = [
        dict(
            user_code=user,
            matched_cents=sum(cents),
            quick_share=fmean([held_hours <= 1 for held_hours in hours], cents),
            mean_held_hours=fmean(hours, cents),
        )
        for user, (hours, cents) in (
            (user, zip(*pairs)) for user, pairs in matches_by_user.items()
        )
    ]
    expected = [stats for stats in user_stats if stats["quick_share"] > 0.5]
    assert_rows_equal(investigations.pass_through_accounts(spark, data.path), expected)


def test_shortfall_is_not_matched_to_later_deposits(spark):
    deposits = create_df(
        spark, DEPOSITS, [(1, 7, 10, None, 1.0), (2, 7, 30, None, 5.0)]
    )
    withdrawals = [
        dict(
            id=withdrawal_id,
            user_code=7,
            create_at=ts,
            withdraw_amount=amount,
            exchange_rate="1",
        )
        for withdrawal_id, ts, amount in [(1, 5, "9"), (2, 10, "3"), (3, 40, "2")]
    ]
    matches = match_deposits(create_df(spark, WITHDRAWALS, withdrawals), deposits)
    actual = {
        (row["withdrawal_id"], row["deposit_id"], row["cents"])
        for row in collect_rows(matches)
    }
    assert actual == {(2, 1, 100), (3, 2, 200)}


def test_amounts_that_overflow_int64_are_still_matched(spark):
    deposit_amounts = {7: 5.0, 8: 5.0, 9: 1e300}
    deposits = create_df(
        spark,
        DEPOSITS,
        [(user, user, 0, None, deposit_amounts[user]) for user in deposit_amounts],
    )
    withdrawal_amounts = [
        (7, "1e18"),
        (7, "1"),
        (8, "5e16"),
        (8, "5e16"),
        (9, "1e16"),
        (9, "0.01"),
    ]
    withdrawals = [
        dict(
            id=withdrawal_id,
            user_code=user,
            create_at=1,
            withdraw_amount=amount,
            exchange_rate="1",
        )
        for withdrawal_id, (user, amount) in enumerate(withdrawal_amounts)
    ]
    matches = match_deposits(create_df(spark, WITHDRAWALS, withdrawals), deposits)
    cents = {row["withdrawal_id"]: row["cents"] for row in collect_rows(matches)}
    assert cents == {0: 500, 2: 500, 4: 10**18, 5: 1}
