"""LLM review of held transactions: build review cases and parse the replies into verdicts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidegate.decisions.rules import RuleSet, with_first_hit
from tidegate.functions.literals import literal, record, struct_of, text
from tidegate.functions.numbers import parse_double, parse_bigint
from tidegate.functions.payloads import (
    as_text,
    is_truthy,
    is_string,
    serialize_json,
    object_schema,
    strip_whitespace,
)
from tidegate.operators.frames import (
    to_select_exprs,
    with_columns,
    with_expensive_columns,
    parse_json,
    aggregate_by,
)
from tidegate.operators.keyed import lookup_join

MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 1
CASE_KEY = ["user_code", "txn_id"]
IS_HELD = "hit.action = 'HOLD'"

# Minimal prompt that specifies the reply format; deployments supply their own policy text.
PROMPT = (
    "A rule has put the cryptocurrency withdrawal below on hold. Weigh its features and answer "
    "with one JSON object: final_decision (PASS, HOLD or REJECT), primary_threat (AML, SCAM, ATO, "
    "INTEGRITY or NONE), risk_score (0 to 100), confidence (0 to 1), narrative, and rule_alignment "
    "(AGREES_WITH_RULE, OVERRIDES_TO_PASS or OVERRIDES_TO_REJECT)."
)

# A case is not retried after one of these outcomes.
IS_TERMINAL_REPLY = "outcome IN ('VALID', 'NO_CANDIDATES')"

_REPLY_SCHEMA = "struct<candidates: array<struct<content: struct<parts: array<struct<text: variant>>>>>>"


class Verdict(NamedTuple):
    """The review result for a case. Defaults apply to fields missing from the reply."""

    final_decision: str = "HOLD"
    primary_threat: str = "NONE"
    risk_score: int = 0
    confidence: float = 0.7
    narrative: str = "AI evaluation."
    rule_alignment: str = "AGREES_WITH_RULE"

    @property
    def sql(self) -> str:
        return record(
            **{name: literal(value) for name, value in self._asdict().items()}
        )


# Fail closed: every fallback verdict keeps the withdrawal on hold.
NOT_CONFIGURED_VERDICT = Verdict(
    confidence=0.5, narrative="AI config missing. Keeping HOLD for manual review."
)
NO_VALID_REPLY_VERDICT = Verdict(
    primary_threat="AI_NET_ERR",
    risk_score=-1,
    confidence=0.5,
    narrative="AI unavailable or invalid response. Keeping HOLD for manual review.",
)
CASE_ERROR_VERDICT = NO_VALID_REPLY_VERDICT._replace(
    primary_threat="AI_ERR", narrative="AI exception: the case file could not be built"
)


def get_held_rows(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the feature rows whose first matching rule is a HOLD, with that rule as ``hit``."""
    return with_first_hit(features, rules).where(IS_HELD)


def filter_replies_for_cases(replies: DataFrame, cases: DataFrame) -> DataFrame:
    """Filter replies to the given cases. Shuffling a reply is much cheaper than parsing it."""
    return lookup_join(replies, cases.selectExpr(*CASE_KEY), CASE_KEY, "left_semi")


def review_cases(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Build a JSON review case for each feature row held by a rule."""
    return build_review_cases(get_held_rows(features, rules), features.columns)


def build_review_cases(held_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Build a JSON review case for each held row. The rows must already have a ``hit`` column."""
    rule_fields = {
        "rule_id": "hit.rule_id",
        "rule_name": "hit.rule_name",
        "rule_narrative": "hit.narrative",
    }
    case_struct = record(
        features=struct_of(feature_names),
        rule_engine=record(initial_decision="hit.action", **rule_fields),
    )
    return held_df.selectExpr(
        *CASE_KEY,
        *to_select_exprs(rule_fields),
        f"{serialize_json(case_struct)} AS case_json",
    )


def prompted_case(prompt: str) -> str:
    """Return SQL for the full model input: ``prompt`` followed by ``case_json``."""
    prefix = f"{prompt}\n\nCase JSON:\n"
    return f"concat({text(prefix)}, case_json)"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each review reply into an ``outcome`` and, if the outcome is VALID, a ``verdict``."""
    is_success = "error IS NULL AND http_status <=> 200"
    df = replies.where("service = 'REVIEWER'")
    df = parse_json(df, f"CASE WHEN {is_success} THEN body END", answer=_REPLY_SCHEMA)
    df = with_expensive_columns(
        df, written="get(get(answer.candidates, 0).content.parts, 0).text"
    )
    without_code_fences = f"replace(replace({as_text('written')}, '```json'), '```')"
    verdict_json = f"CASE WHEN {is_string('written')} THEN {strip_whitespace(without_code_fences)} END"
    df = parse_json(df, verdict_json, said=object_schema(*Verdict._fields))

    defaults = Verdict()
    score = "said.risk_score"
    confidence = "said.confidence"
    df = with_expensive_columns(
        df,
        risk_score=f"""CASE
            WHEN NOT {is_truthy(score)} THEN {defaults.risk_score}
            WHEN {is_string(score)} THEN try_cast({parse_bigint(strip_whitespace(as_text(score)))} AS int)
            ELSE try_cast(try_cast({score} AS double) AS int) END""",
        confidence=f"""CASE
            WHEN NOT {is_truthy(confidence)} THEN {defaults.confidence}D
            WHEN {is_string(confidence)} THEN {parse_double(strip_whitespace(as_text(confidence)))}
            ELSE try_cast({confidence} AS double) END""",
    )
    verdict_fields = {
        name: (
            f"IF(said.{name} IS NULL, {text(default)}, {as_text(f'said.{name}')})"
            if isinstance(default, str)
            else name
        )
        for name, default in defaults._asdict().items()
    }
    is_valid = "said IS NOT NULL AND risk_score IS NOT NULL AND confidence IS NOT NULL"
    # This parses the body a second time, but only for the few replies without a verdict.
    has_candidates = is_truthy("try_variant_get(try_parse_json(body), '$.candidates')")
    classified_df = with_expensive_columns(
        df,
        outcome=f"""CASE
            WHEN NOT ({is_success}) THEN 'FAILED'
            WHEN {is_valid} THEN 'VALID'
            WHEN answer IS NOT NULL AND NOT {has_candidates} THEN 'NO_CANDIDATES'
            ELSE 'INVALID' END""",
        verdict=f"CASE WHEN {is_valid} THEN {record(**verdict_fields)} END",
    )
    return classified_df.selectExpr(
        "reply_id", *CASE_KEY, "attempt", "outcome", "verdict"
    )


def resolve_case_verdicts(replies: DataFrame) -> DataFrame:
    """Return the ``verdict`` of the first terminal reply for each case in ``replies``, or null."""
    is_eligible = f"attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND {IS_TERMINAL_REPLY}"
    first_replies_df = aggregate_by(
        parse_replies(replies.dropna(subset=CASE_KEY)),
        CASE_KEY,
        first=f"min(struct(reply_id, verdict)) FILTER (WHERE {is_eligible})",
    )
    return first_replies_df.selectExpr(*CASE_KEY, "first.verdict AS verdict")


def with_verdicts(cases: DataFrame, replies: DataFrame | None) -> DataFrame:
    """Add ``verdict`` and ``is_fallback``. ``replies`` is None if review is not configured."""
    if replies is None:
        return with_columns(
            cases, is_fallback="true", verdict=NOT_CONFIGURED_VERDICT.sql
        )
    return _with_fallback_verdict(
        lookup_join(cases, resolve_case_verdicts(replies), CASE_KEY)
    )


def case_verdicts(cases: DataFrame, replies: DataFrame | None) -> DataFrame:
    """Return the flattened verdict for each row of ``review_cases``, with or without a reply."""
    verdicts_df = with_verdicts(
        cases, None if replies is None else filter_replies_for_cases(replies, cases)
    )
    verdicts_df = with_columns(
        verdicts_df,
        is_fallback="is_fallback OR case_json IS NULL",
        verdict=f"IF(case_json IS NULL, {CASE_ERROR_VERDICT.sql}, verdict)",
    )
    return verdicts_df.selectExpr(*CASE_KEY, "is_fallback", "verdict.*")


def review_verdicts(replies: DataFrame, configured: bool = True) -> DataFrame:
    """Return the flattened verdict for each case in ``replies``, as ``case_verdicts`` does."""
    resolved_df = resolve_case_verdicts(replies)
    verdicts_df = (
        _with_fallback_verdict(resolved_df)
        if configured
        else with_verdicts(resolved_df, None)
    )
    return verdicts_df.selectExpr(*CASE_KEY, "is_fallback", "verdict.*")


def _with_fallback_verdict(cases: DataFrame) -> DataFrame:
    verdict_or_fallback = f"coalesce(verdict, {NO_VALID_REPLY_VERDICT.sql})"
    return with_columns(
        cases, is_fallback="verdict IS NULL", verdict=verdict_or_fallback
    )
