"""Test the decision pipeline and its reports against a row-by-row reference model."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import decision_model as model
from tests.support import intake_model
from tests.support.rows import assert_rows_equal, index_by, pick, collect_rows
from tidegate.decisions.routing import RESULTS
from tidegate.jobs.decisions import run_case_export, run_decisions
from tidegate.operators.ordered import MIN_SLICE_ROWS_SETTING
from tidegate.plans import decisions, streams
from tidegate.schemas import FEATURES

HIT_COLUMNS = ("rule_id", "rule_name", "action", "narrative")


@pytest.fixture(scope="module")
def features(data):
    return data.rows("stored_features")


@pytest.fixture(scope="module")
def decider(data, features):
    return model.DecisionModel(
        features, data.rows("risk_rules"), data.rows("service_replies")
    )


@pytest.fixture(scope="module")
def decided(data, decider):
    return [
        decider.decide(event)
        for event in intake_model.expected_requests(data.rows("trigger_events"))
    ]


@pytest.fixture(scope="module")
def rescored(features, decider):
    """Return each feature row merged with its first matching rule and final decision stage."""
    no_hit = dict.fromkeys(HIT_COLUMNS)
    return [
        row
        | (model.first_match(decider.rules, row) or no_hit)
        | decider.stages(row)[-1]
        for row in features
    ]


@pytest.fixture(scope="module")
def outputs(spark, data, tmp_path_factory):
    """Run the decision job twice to exercise idempotency and return its output tables."""
    output_dir = tmp_path_factory.mktemp("decisions")
    run_decisions(spark, data.path, output_dir)
    return run_decisions(spark, data.path, output_dir)


def assert_columns_match(actual_df, expected):
    assert_rows_equal(actual_df, [pick(row, *actual_df.columns) for row in expected])


def parse_update_time(features):
    return features | {"update_time": datetime.fromisoformat(features["update_time"])}


def test_results(outputs, decided):
    assert_columns_match(outputs.results.read(), decided)
    assert len({row["source"] for row in decided}) == 4


def test_audit_log(outputs, decided):
    audit_rows = collect_rows(outputs.audit_log.read())
    events_by_id = index_by("event_id", decided)
    for row in audit_rows:
        snapshot = json.loads(row.pop("features_snapshot"))
        if row["decision_source"] == "NO_DATA":
            assert snapshot == {}
        else:
            assert parse_update_time(snapshot) == pick(
                events_by_id[row["event_id"]], *FEATURES.names
            )

    def build_audit_row(event, stage_number, stage):
        no_data = stage["source"] == "NO_DATA"
        narrative = (
            "Risk data not found in rt.risk_features." if no_data else stage["reason"]
        )
        return dict(
            pick(event, "event_id", "user_code"),
            **pick(stage, "decision", "primary_threat", "confidence"),
            stage=stage_number,
            txn_id=str(event["txn_id"]),
            decision_source=stage["source"],
            narrative=narrative,
            llm_reasoning=narrative,
        )

    assert_rows_equal(
        audit_rows,
        [
            build_audit_row(e, n, stage)
            for e in decided
            for n, stage in enumerate(e["stages"], 1)
        ],
    )


def test_alerts(outputs, decided):
    expected = [
        dict(
            pick(
                row,
                "event_id",
                "user_code",
                "txn_id",
                "primary_threat",
                "risk_score",
                "source",
            ),
            title=f"Risk Decision: {row['decision']}",
            token=row["withdraw_currency"],
            amount=row["withdrawal_amount"],
            reason="No details provided" if row["reason"] is None else row["reason"],
        )
        for row in decided
        if row["decision"] in ("HOLD", "REJECT")
    ]
    assert_rows_equal(outputs.alerts.read(), expected)


def test_rejects_and_broken_rules_are_reported(outputs, data, decider):
    parsed_events = [
        event | intake_model.intake(event) for event in data.rows("trigger_events")
    ]
    assert_rows_equal(
        outputs.rejects.read(),
        [event for event in parsed_events if event["outcome"] != "OK"],
    )
    broken_rule_ids = {
        r["rule_id"] for r in decider.rules if not model.compiled(r["logic_expression"])
    }
    assert index_by("rule_id", outputs.broken_rules.read()).keys() == broken_rule_ids


def test_decision_stream(spark, data, decided):
    expected = [pick(row, *RESULTS.names) for row in decided]
    assert_rows_equal(streams.decision_stream(spark, data.path), expected)


def test_feature_resolution(spark, data, decided):
    assert_columns_match(decisions.feature_resolution(spark, data.path), decided)


def test_decide_every_row(spark, data, decider):
    rows = intake_model.rows(data.rows("trigger_events"))
    expected = [decider.decide(row) for row in rows if row["user_code"] is not None]
    assert_columns_match(decisions.decide_every_row(spark, data.path), expected)


def test_await_features_stream(spark, data, decider):
    requests = intake_model.expected_requests(data.rows("trigger_events"))
    assert_rows_equal(
        streams.await_features_stream(spark, data.path), map(decider.awaited, requests)
    )


def test_first_matching_rule(spark, data, rescored):
    expected = [row | {"triggered": row["rule_id"] is not None} for row in rescored]
    assert_columns_match(decisions.first_matching_rule(spark, data.path), expected)


def test_rescore_stored_features(spark, data, rescored):
    assert_columns_match(decisions.rescore_stored_features(spark, data.path), rescored)


def test_case_export_appends_case_json_to_prompt(spark, data, rescored, tmp_path):
    prompt = "Don't expand ${env:HOME} or \\n."
    cases = collect_rows(run_case_export(spark, data.path, tmp_path, prompt))
    held_by_key = {
        model.case_key(row): row for row in rescored if row["action"] == "HOLD"
    }
    assert sorted(map(model.case_key, cases)) == sorted(held_by_key)
    for case in cases:
        row, payload = held_by_key[model.case_key(case)], json.loads(case["case_json"])
        rule = dict(pick(row, "rule_id", "rule_name"), rule_narrative=row["narrative"])
        assert pick(case, *rule) == rule
        assert payload["rule_engine"] == rule | {"initial_decision": "HOLD"}
        assert parse_update_time(payload["features"]) == pick(row, *FEATURES.names)
        assert case["prompted_case"] == f"{prompt}\n\nCase JSON:\n{case['case_json']}"


def test_review_reply_parse(spark, data):
    expected = []
    for reply in data.rows("service_replies"):
        if reply["service"] == "REVIEWER":
            outcome, verdict = model.parse_reply(reply)
            verdict = verdict or dict.fromkeys(model.VERDICT_DEFAULTS)
            expected.append(dict(verdict, reply_id=reply["reply_id"], outcome=outcome))
    assert_rows_equal(decisions.review_reply_parse(spark, data.path), expected)


def test_review_verdicts(spark, data, decider):
    expected = [
        dict(v, user_code=user, txn_id=txn)
        for (user, txn), v in decider.verdicts.items()
    ]
    assert_rows_equal(decisions.review_verdicts(spark, data.path), expected)


def test_rule_validation(spark, data, features, decider):
    expected = [
        dict(
            rule_id=rule["rule_id"],
            eval_order=decider.rules.index(rule) + 1 if rule in decider.rules else None,
            is_broken=model.compiled(rule["logic_expression"]) is None,
            action_known=rule["action"] in ("PASS", "HOLD", "REJECT"),
            failed_rows=sum(
                model.evaluate_condition(rule["logic_expression"], row) is None
                for row in features
            ),
        )
        for rule in data.rows("risk_rules")
    ]
    assert_rows_equal(decisions.rule_validation(spark, data.path), expected)


def assert_hit_report(report_df, data, features, rules):
    fraud_labels = {
        str(row["user_code"]): row["confirmed_fraud"] for row in data.rows("accounts")
    }
    counts = Counter()
    for row in features:
        matched_ids = [rule["rule_id"] for rule in model.matching_rules(rules, row)]
        counts.update((rule_id, "n_matches") for rule_id in matched_ids)
        for first_rule_id in matched_ids[:1]:
            counts[first_rule_id, "n_first"] += 1
            counts[first_rule_id, "n_only"] += len(matched_ids) == 1
            counts[first_rule_id, "n_first_fraud"] += (
                fraud_labels.get(row["user_code"]) is True
            )
            counts[first_rule_id, "n_first_clean"] += (
                fraud_labels.get(row["user_code"]) is False
            )
    expected = [
        {name: counts[rule["rule_id"], name] for name in report_df.columns}
        | pick(rule, "rule_id")
        for rule in rules
    ]
    assert_rows_equal(report_df, expected)


def test_rule_hit_report(spark, data, features, decider):
    assert_hit_report(
        decisions.rule_hit_report(spark, data.path), data, features, decider.rules
    )


def test_historical_rule_backtest(spark, tiny):
    rules = model.sort_rules(tiny.rows("risk_rules"), ("ACTIVE", "DRAFT"))
    report_df = decisions.historical_rule_backtest(spark, tiny.path)
    assert_hit_report(report_df, tiny, tiny.stated("feature_backfill"), rules)


def test_rule_change_backtest(spark, data, features, decider):
    proposed_rules = model.sort_rules(data.rows("risk_rules"), ("ACTIVE", "DRAFT"))
    transitions = defaultdict(list)
    for row in features:
        hits = [
            model.first_match(rules, row) or {}
            for rules in (decider.rules, proposed_rules)
        ]
        actions = [hit.get("action") for hit in hits]
        routes = tuple(
            action if action in ("HOLD", "REJECT") else "PASS" for action in actions
        )
        transitions[routes].append((row["user_code"], hits[1].get("status") == "DRAFT"))
    expected = [
        dict(
            current_route=current,
            proposed_route=proposed,
            n_txns=len(rows),
            n_users=len({user for user, _ in rows}),
            n_by_draft=sum(is_draft_hit for _, is_draft_hit in rows),
        )
        for (current, proposed), rows in transitions.items()
    ]
    assert_rows_equal(decisions.rule_change_backtest(spark, data.path), expected)


def test_override_report(spark, data, rescored, decider):
    alignments = dict(
        PASS="OVERRIDES_TO_PASS", HOLD="AGREES_WITH_RULE", REJECT="OVERRIDES_TO_REJECT"
    )
    counts_by_rule = defaultdict(Counter)
    for row in rescored:
        if row["action"] == "HOLD":
            verdict = decider.verdicts.get(model.case_key(row), model.FALLBACK)
            category = (
                verdict["final_decision"]
                if verdict["final_decision"] in alignments
                else "other"
            )
            category = "fallback" if verdict["is_fallback"] else category
            is_misaligned = (
                category in alignments
                and verdict["rule_alignment"] != alignments[category]
            )
            counts_by_rule[row["rule_id"]].update(
                {
                    "n_cases": 1,
                    f"n_{category.lower()}": 1,
                    "n_misaligned": int(is_misaligned),
                }
            )
    for rule_id, counts in counts_by_rule.items():
        n_reviewed = counts["n_cases"] - counts["n_fallback"]
        counts["rule_id"] = rule_id
        n_overridden = counts["n_pass"] + counts["n_reject"]
        counts["override_rate"] = n_overridden / n_reviewed if n_reviewed else None
    assert_columns_match(
        decisions.reviewer_override_report(spark, data.path), counts_by_rule.values()
    )


def test_daily_summary(spark, data, rescored):
    groups = defaultdict(list)
    for row in rescored:
        day = str((row["update_time"] + timedelta(hours=8)).date())
        outcome = (
            row["decision"]
            if row["decision"] in ("PASS", "HOLD", "REJECT")
            else "OTHER"
        )
        for group_key in (
            (day, row["source"], outcome),
            (day, "ALL", "ALL"),
            ("ALL", "ALL", "ALL"),
        ):
            groups[group_key].append(row)
    expected = [
        dict(
            zip(("business_day", "source", "outcome"), group_key),
            n_txns=len(rows),
            n_users=len({row["user_code"] for row in rows}),
            n_alerts=(
                n_alerts := sum(row["decision"] in ("HOLD", "REJECT") for row in rows)
            ),
            alert_rate=n_alerts / len(rows),
        )
        for group_key, rows in groups.items()
    ]
    assert_rows_equal(decisions.daily_decision_summary(spark, data.path), expected)


@pytest.mark.parametrize("slice_rows", ["5", "100000"])
def test_review_queue(spark, data, rescored, configure, slice_rows):
    configure({MIN_SLICE_ROWS_SETTING: slice_rows})
    held_by_user = defaultdict(list)
    for row in sorted(rescored, key=lambda row: (-row["risk_score"], row["txn_id"])):
        if row["decision"] == "HOLD":
            held_by_user[row["user_code"]].append(row)
    users = [
        dict(
            user_code=user,
            n_held=len(rows),
            top_score=rows[0]["risk_score"],
            oldest_update=min(row["update_time"] for row in rows),
            top_txn_id=rows[0]["txn_id"],
            top_threat=rows[0]["primary_threat"],
        )
        for user, rows in held_by_user.items()
    ]
    users.sort(
        key=lambda user: (-user["top_score"], user["oldest_update"], user["user_code"])
    )
    expected = [dict(user, queue_position=n) for n, user in enumerate(users, start=1)]
    assert_rows_equal(decisions.manual_review_queue(spark, data.path), expected)


def test_reconciliation(spark, data, features):
    events = data.rows("trigger_events")
    get_key = model.case_key
    event_ids_by_key = defaultdict(list)
    for request in intake_model.expected_requests(events):
        event_ids_by_key[get_key(request)].append(request["event_id"])
    trigger_keys = set(map(get_key, intake_model.rows(events)))
    feature_keys = set(map(get_key, features))
    users = {str(row["user_code"]) for row in data.rows("accounts")}
    expected = {}
    for change in sorted(
        data.stated("cdc_decode"), key=lambda c: (c["msg_offset"], c["row_pos"])
    ):
        raw_key = change["user_code"], (
            change["id"] if change["code"] is None else change["code"]
        )
        user, txn = key = tuple(None if part is None else str(part) for part in raw_key)
        event_ids = [] if None in key else event_ids_by_key[key]
        has_features = None not in key and (user in users or key in feature_keys)
        outcome = "PASSED_OVER" if key in trigger_keys else "NOT_REQUESTED"
        if event_ids:
            outcome = "DECIDED" if has_features else "DECIDED_WITHOUT_FEATURES"
        row = dict(pick(change, "msg_offset", "row_pos"), user_code=user, txn_id=txn)
        row |= dict(
            has_features=has_features, outcome="NO_KEY" if None in key else outcome
        )
        row |= dict(
            n_requests=len(event_ids), first_event_id=min(event_ids, default=None)
        )
        if change["op"] == "INSERT":
            expected.setdefault(object() if None in key else key, row)
    assert_rows_equal(
        decisions.decision_reconciliation(spark, data.path), expected.values()
    )
