"""Row-by-row reference implementation of rule evaluation, reviews and decisions."""

from collections import defaultdict
from datetime import timedelta
from functools import cache
from operator import itemgetter

from tests.support.intake_model import load
from tidegate.schemas import FEATURES

DEFAULTS_BY_TYPE = {"string": "", "boolean": False}
VERDICT_DEFAULTS = dict(
    final_decision="HOLD",
    primary_threat="NONE",
    risk_score=0,
    confidence=0.7,
    narrative="AI evaluation.",
    rule_alignment="AGREES_WITH_RULE",
)
FALLBACK = VERDICT_DEFAULTS | dict(
    is_fallback=True,
    primary_threat="AI_NET_ERR",
    risk_score=-1,
    confidence=0.5,
    narrative="AI unavailable or invalid response. Keeping HOLD for manual review.",
)
DEFAULT_PASS_REASON = (
    "No whitelist/blacklist/greylist or dynamic rule triggered. Default PASS."
)

case_key = itemgetter("user_code", "txn_id")


@cache
def compiled(expression):
    """Compile a rule condition; return None if it has invalid syntax or uses unknown names."""
    try:
        code = compile((expression or "").strip(), "<rule>", "eval")
    except SyntaxError:
        return None
    return code if set(code.co_names) <= set(FEATURES.names) else None


def evaluate_condition(expression, row):
    """Evaluate a condition on a row with Python's ``eval``; return None if it cannot be evaluated."""
    if compiled(expression) is None:
        return None
    values = {
        name: row.get(name) or DEFAULTS_BY_TYPE.get(dtype, 0)
        for name, dtype in FEATURES.columns.items()
    }
    try:
        return bool(eval(compiled(expression), {}, values))
    except (ZeroDivisionError, TypeError):
        return None


def sort_rules(rules, statuses=("ACTIVE",)):
    selected_rules = [rule for rule in rules if rule["status"] in statuses]
    return sorted(
        selected_rules,
        key=lambda r: (r["priority"] is None, r["priority"], r["rule_id"]),
    )


def matching_rules(ordered_rules, row):
    return [
        rule | {"narrative": f"[Rule #{rule['rule_id']}] {rule['narrative']}"}
        for rule in ordered_rules
        if evaluate_condition(rule["logic_expression"], row)
    ]


def first_match(ordered_rules, row):
    return next(iter(matching_rules(ordered_rules, row)), None)


def parse_reply(reply):
    """Parse a reviewer reply into an ``(outcome, verdict)`` tuple."""
    if (reply["error"], reply["http_status"]) != (None, 200):
        return "FAILED", None
    match load(reply["body"]):
        case dict(body) if not body.get("candidates"):
            return "NO_CANDIDATES", None
        case {"candidates": [{"content": {"parts": [{"text": str(text)}, *_]}}, *_]}:
            raw_verdict = load(
                "".join("".join(text.split("```json")).split("```")).strip()
            )
        case _:
            return "INVALID", None
    try:
        return "VALID", {
            name: (
                raw_verdict.get(name, default)
                if isinstance(default, str)
                else type(default)(raw_verdict.get(name) or default)
            )
            for name, default in VERDICT_DEFAULTS.items()
        }
    except (AttributeError, TypeError, ValueError):
        return "INVALID", None


def verdicts(replies):
    verdicts_by_case = defaultdict(list)
    for reply in sorted(replies, key=itemgetter("reply_id")):
        if reply["service"] == "REVIEWER" and None not in case_key(reply):
            outcome, verdict = parse_reply(reply)
            is_terminal = reply["attempt"] in (1, 2, 3) and outcome in (
                "VALID",
                "NO_CANDIDATES",
            )
            verdicts_by_case[case_key(reply)] += [verdict] if is_terminal else []
    return {
        key: (
            case_verdicts[0] | {"is_fallback": False}
            if case_verdicts and case_verdicts[0]
            else FALLBACK
        )
        for key, case_verdicts in verdicts_by_case.items()
    }


def stage(*values):
    names = (
        "source",
        "decision",
        "primary_threat",
        "risk_score",
        "confidence",
        "reason",
    )
    return dict(zip(names, values, strict=True))


class DecisionModel:
    def __init__(self, features, rules, replies):
        self.features_of = defaultdict(list)
        for row in features:
            self.features_of[row["user_code"]].append(row)
        self.rules = sort_rules(rules)
        self.verdicts = verdicts(replies)

    def resolve(self, request, deadline=None):
        """Look up the feature row for a request and return ``(match_type, row)``."""
        user_rows = self.features_of[request["user_code"]]
        user_rows = [
            row
            for row in user_rows
            if deadline is None or row["update_time"] <= deadline
        ]
        for row in user_rows:
            if row["txn_id"] == request["txn_id"]:
                return "EXACT", row
        if user_rows:
            return "FALLBACK", max(user_rows, key=itemgetter("update_time", "txn_id"))
        return "NO_DATA", dict.fromkeys(FEATURES.names) | dict(
            zip(FEATURES.key, case_key(request))
        )

    def stages(self, row):
        """Return the decision stages for a feature row, in order; the last is the final decision."""
        default_stage = stage(
            "RULE_ENGINE_DEFAULT_PASS", "PASS", "NONE", 0, 0.0, DEFAULT_PASS_REASON
        )
        rule = first_match(self.rules, row)
        if rule is None:
            return [default_stage]
        verdict = self.verdicts.get(case_key(row), FALLBACK)
        review_stage = stage(
            "AI_AGENT_REVIEW", *(verdict[name] for name in list(VERDICT_DEFAULTS)[:5])
        )
        next_stages = {"PASS": [], "REJECT": [], "HOLD": [review_stage]}.get(
            rule["action"], [default_stage]
        )
        rule_stage = stage(
            "RULE_ENGINE_RULES", rule["action"], "RULE_HIT", 100, 1.0, rule["narrative"]
        )
        return [rule_stage, *next_stages]

    def decide(self, request):
        """Return the request merged with its feature row, decision stages and final decision."""
        match_type, row = self.resolve(request)
        no_data_stage = stage(
            "NO_DATA", "HOLD", "UNKNOWN", 0, 0.0, "Risk Data Not Found"
        )
        stages = [no_data_stage] if match_type == "NO_DATA" else self.stages(row)
        metadata = dict(
            requested_txn_id=request["txn_id"], feature_match=match_type, stages=stages
        )
        return (
            request | row | stages[-1] | metadata | {"reasons": [stages[-1]["reason"]]}
        )

    def awaited(self, request):
        """Match a request against the feature rows written by its deadline and report the wait time."""
        received_at = request["received_at"]
        match_type, row = self.resolve(
            request, received_at + timedelta(seconds=5 if request["txn_id"] else 0)
        )
        wait_ms = None
        if match_type == "EXACT":
            wait_ms = max(
                (row["update_time"] - received_at) // timedelta(milliseconds=1), 0
            )
        matched_fields = {
            name: row[name] for name in ("user_code", "txn_id", "update_time")
        }
        return dict(
            matched_fields,
            event_id=request["event_id"],
            feature_match=match_type,
            wait_ms=wait_ms,
        )
