"""Tests for the rule condition language and review reply parsing.

The malicious conditions and model replies in this module are synthetic test data.
"""

import json
import random
from itertools import product

import pytest

from tests.support import decision_model as model
from tests.support.rows import (
    assert_rows_equal,
    index_by,
    create_df,
    pick,
    collect_rows,
)
from tidegate.decisions import review, rules
from tidegate.decisions.conditions import BrokenCondition, compile_condition
from tidegate.decisions.routing import decide
from tidegate.decisions.rules import RuleSet
from tidegate.schemas import FEATURES, RISK_RULES, SERVICE_REPLIES

ROWS = [
    dict(withdrawal_amount=amount, ip_density=density, is_new_ip=flag, chain=chain)
    for amount, density, flag, chain in product(
        [None, -7.5, 3.0], [None, 0, 2, -3], [None, True], [None, "BTC", "btc"]
    )
]

CONDITIONS = [
    "withdrawal_amount / ip_density > 1",
    "is_new_ip or withdrawal_amount / ip_density > 1",
    "withdrawal_amount / ip_density > 1 or is_new_ip",
    "not (1 / ip_density > 0 and False)",
    "withdrawal_amount / (ip_density or 1) < 0",
    "(is_new_ip and ip_density) == 2",
    "0 < ip_density <= 6 / withdrawal_amount",
    "ip_density / 4 == 0.5",
    "withdrawal_amount % ip_density > 0",
    "is_new_ip + True == 2",
    "is_new_ip == 1",
    "not ip_density == 2",
    "-withdrawal_amount * 2 - 1 >= +14",
    "ip_density * 2147483647 * 2147483647 * 4 > 0",
    "chain",
    "chain == ''",
    """chain not in ('BTC', "it's")""",
    "chain < 'a' and chain != 0",
    "ip_density in [0, -3, 'x']",
    "  True ",
    "is_new_ip or 1 / ip_density > 0 or chain == 'BTC' or 1 / withdrawal_amount > 0",
    "(" * 40 + "1 / ip_density" + " and is_new_ip) or chain)" * 20,
    "chain > 1",
    "is_new_ip or chain > 1",
    "chain > 1 or is_new_ip",
    "0 < 6 / ip_density < 4 in (4, 'x')",
    "ip_density not in ('a', 'b')",
    "withdrawal_amount < 1" + "0" * 400,
    " + ".join(["ip_density"] * 1000) + " == 2000",
    "1e16" + " + 1" * 200 + " - 1e16 + withdrawal_amount / ip_density > 0",
    "0 < " + "(" * 20 + "ip_density" + " or 1)" * 20,
    "7 % (" * 20 + "ip_density" + " + 9)" * 20 + " == 7",
]


def random_condition(choice, depth):
    def numeric_expr(depth):
        if not depth:
            return choice(["withdrawal_amount", "ip_density", "0", "2"])
        return f"({numeric_expr(depth - 1)} {choice('+-*/')} {numeric_expr(choice(range(depth)))})"

    if not depth:
        return f"{numeric_expr(choice([0, 1, 2]))} {choice(['==', '!=', '<', '>='])} {numeric_expr(0)}"
    left, right = (random_condition(choice, depth - 1) for _ in range(2))
    return f"{choice(['', 'not '])}({left} {choice(['and', 'or'])} {right})"


def make_rule_set(spark, *rows):
    return RuleSet.load(create_df(spark, RISK_RULES, rows))


def test_compiled_conditions_match_python_semantics(spark):
    choice = random.Random(3).choice
    conditions = CONDITIONS + [random_condition(choice, 2) for _ in range(30)]
    sql_exprs = ", ".join(
        compile_condition(condition, FEATURES.columns) for condition in conditions
    )
    for row in collect_rows(
        create_df(spark, FEATURES, ROWS).selectExpr("*", f"array({sql_exprs}) AS got")
    ):
        for condition, actual in zip(conditions, row["got"], strict=True):
            assert actual == model.evaluate_condition(condition, row), (
                condition,
                pick(row, *ROWS[0]),
            )


@pytest.mark.parametrize(
    "condition",
    [
        None,
        " ",
        "ip_density >",
        "ip_density = 1",
        "true",
        "True or no_such_column",
        "IP_DENSITY > 1",
        "chain in 'BTC'",
        "chain.lower() == 'btc'",
        "__import__('os').getcwd()",
        "reflect('java.util.UUID', 'randomUUID')",
        "ip_density\0",
    ],
)
def test_invalid_conditions_are_rejected(condition):
    with pytest.raises(BrokenCondition):
        compile_condition(condition, FEATURES.columns)


def test_rules_are_ordered_by_priority_then_id_with_nulls_last(spark):
    priorities = {1: None, 2: 5, 3: -1, 4: 5, 0: None}
    rule_set = make_rule_set(
        spark,
        *(dict(rule_id=n, priority=priority) for n, priority in priorities.items()),
    )
    assert [rule.rule_id for rule in rule_set] == [3, 2, 4, 0, 1]


def test_too_deeply_nested_rule_raises_instead_of_being_skipped(spark):
    with pytest.raises(ValueError, match="rule 1 is nested too deeply"):
        make_rule_set(spark, (1, "deep", "not " * 5000 + "True"))


def test_rule_with_large_in_list_rejects_listed_address(spark):
    denylist = tuple(f"address {n}" for n in range(10_000))
    rule_set = make_rule_set(
        spark, (1, "deny", f"destination_address in {(*denylist, 0)}", "REJECT")
    )
    rows = [
        dict(txn_id=address, destination_address=address)
        for address in (denylist[-1], "other")
    ]
    matches = index_by(
        "txn_id", rules.first_matching_rule(create_df(spark, FEATURES, rows), rule_set)
    )
    assert (matches[denylist[-1]]["action"], matches["other"]["action"]) == (
        "REJECT",
        None,
    )


def test_rule_order_is_preserved_across_projections(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PROJECTION", 2)
    rule_set = make_rule_set(spark, *((n, "", f"ip_density <= {n}") for n in range(7)))
    features_df = create_df(spark, FEATURES, [dict(ip_density=n) for n in range(8)])
    evaluated_df = rules.with_rule_ids(
        rules.with_first_hit(features_df, rule_set), rule_set, "TRUE"
    )
    for n, row in index_by("ip_density", evaluated_df).items():
        assert row["rule_ids"] == list(range(n, 7))
        assert row["hit"] is None if n == 7 else row["hit"]["rule_id"] == n


def test_rule_action_and_narrative_are_preserved_verbatim(spark):
    narrative = "It's \\n ${env:HOME} 异地 %s"
    rule_set = make_rule_set(spark, (7, None, "True", "hold", narrative))
    (hit,) = collect_rows(
        rules.first_matching_rule(create_df(spark, FEATURES, [("1", "1")]), rule_set)
    )
    assert (hit["action"], hit["narrative"]) == ("hold", f"[Rule #7] {narrative}")


def test_default_decisions_without_rules_or_review(spark):
    features_df = create_df(spark, FEATURES, [("known", "1")])
    requests_df = create_df(
        spark, "user_code string, txn_id string", [("known", None), ("new", "2")]
    )

    def get_outcomes(*rule_rows):
        decisions = index_by(
            "user_code",
            decide(requests_df, features_df, make_rule_set(spark, *rule_rows), None),
        )
        return [
            tuple(
                pick(
                    decisions[user], "decision", "primary_threat", "confidence"
                ).values()
            )
            for user in ("known", "new")
        ]

    assert get_outcomes() == [("PASS", "NONE", 0.0), ("HOLD", "UNKNOWN", 0.0)]
    assert get_outcomes((1, "all", "True", "HOLD")) == [
        ("HOLD", "NONE", 0.5),
        ("HOLD", "UNKNOWN", 0.0),
    ]


def make_review_reply(reply_id, payload, **overrides):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})
    row = dict(
        reply_id=reply_id, service="REVIEWER", http_status=200, error=None, body=body
    )
    return row | dict(user_code="1", txn_id="1", attempt=1) | overrides


def test_review_reply_edge_cases_match_reference_model(spark):
    payloads = [
        {},
        [],
        " ```json\n{}\n``` ",
        "{} I hope this helps.",
        {"narrative": "a```b"},
    ]
    payloads += [
        {"final_decision": None, "narrative": ""},
        '{},"end of document"] junk',
    ]
    payloads += [
        {"risk_score": x}
        for x in (-7.9, " 12 ", "0", "7.5", True, [], [1], {"a": 1}, 1e3)
    ]
    payloads += [
        {"confidence": x} for x in (0, "0", "1e-1", 5, "sure", True, None, [0.5])
    ]
    replies = [
        make_review_reply(reply_id, payload)
        for reply_id, payload in enumerate(payloads)
    ]
    bodies = [
        "[]",
        '{"candidates": ""}',
        '{"candidates": [{}]}',
        '{"candidates": 1}',
        None,
    ]
    bodies += ['{},"end of document"] junk']
    bodies += ['{"candidates": [{"content": {"parts": [{"text": {}}]}}]}']
    replies += [
        make_review_reply(100 + n, {}, body=body) for n, body in enumerate(bodies)
    ]
    parsed = index_by(
        "reply_id", review.parse_replies(create_df(spark, SERVICE_REPLIES, replies))
    )
    for reply in replies:
        actual = parsed[reply["reply_id"]]
        assert (actual["outcome"], actual["verdict"]) == model.parse_reply(
            reply
        ), reply["body"]


def test_verdict_uses_first_terminal_reply_within_three_attempts(spark):
    pass_payload = {"final_decision": "PASS"}
    replies = [
        make_review_reply(1, "junk", txn_id="retried"),
        make_review_reply(2, pass_payload, txn_id="retried", attempt=2),
        make_review_reply(3, {"final_decision": "REJECT"}, txn_id="retried"),
        make_review_reply(4, {}, txn_id="refused", body="{}"),
        make_review_reply(5, pass_payload, txn_id="refused", attempt=2),
        make_review_reply(6, pass_payload, txn_id="too late", attempt=4),
    ]
    verdicts_df = review.review_verdicts(create_df(spark, SERVICE_REPLIES, replies))
    expected = [
        ("retried", "PASS", False),
        ("refused", "HOLD", True),
        ("too late", "HOLD", True),
    ]
    columns = ("txn_id", "final_decision", "is_fallback")
    assert_rows_equal(
        verdicts_df.select(*columns), [dict(zip(columns, row)) for row in expected]
    )

    unreviewed_df = review.review_verdicts(
        create_df(spark, SERVICE_REPLIES, replies), configured=False
    )
    fallback_df = unreviewed_df.select(
        "final_decision", "primary_threat", "risk_score", "confidence"
    )
    assert fallback_df.collect() == [("HOLD", "NONE", 0, 0.5)] * 3
