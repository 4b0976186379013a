"""Compile the prioritised rule table into projections that need no join or shuffle."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tidegate.decisions.conditions import BrokenCondition, compile_condition
from tidegate.functions.literals import text, string_list_literal
from tidegate.operators.frames import with_expensive_columns, create_literal_df
from tidegate.schemas import FEATURES, Schema

logger = logging.getLogger(__name__)

ACTIONS = ("PASS", "HOLD", "REJECT")

# Larger rule sets are split across successive projections, each small enough for codegen.
RULES_PER_PROJECTION = 250

INVALID_RULES = Schema.of(
    "rule_id",
    rule_id="bigint",
    rule_name="string",
    logic_expression="string",
    problem="string",
)
HIT_TYPE = "struct<rule_id:bigint,rule_name:string,action:string,narrative:string>"


@dataclass(frozen=True)
class Rule:
    """A rule table row with its compiled SQL ``condition``, or the compile error in ``problem``."""

    rule_id: int
    rule_name: str | None
    logic_expression: str | None
    action: str | None
    narrative: str | None
    priority: int | None
    status: str | None
    condition: str = "CAST(NULL AS boolean)"
    problem: str | None = None

    @property
    def hit(self) -> dict:
        """The fields added to a row when this rule is its first match."""
        return {
            "rule_id": self.rule_id,
            "rule_name": self.rule_name,
            "action": self.action,
            "narrative": f"[Rule #{self.rule_id}] {self.narrative}",
        }


@dataclass(frozen=True)
class RuleSet:
    """Rules in evaluation order: by priority (nulls last), then by id."""

    rules: tuple[Rule, ...]

    @classmethod
    def load(
        cls,
        rules_df: DataFrame,
        columns: Mapping[str, str] = FEATURES.columns,
        statuses: Sequence[str] = (),
    ) -> RuleSet:
        """Load the rules, optionally filtered by ``statuses``, and compile against ``columns``."""
        rows = (
            rules_df.where(f"status IN {string_list_literal(statuses)}")
            if statuses
            else rules_df
        ).collect()
        rules = []
        for row in sorted(
            rows, key=lambda row: (row.priority is None, row.priority, row.rule_id)
        ):
            try:
                compile_result = {
                    "condition": compile_condition(row.logic_expression, columns)
                }
            except BrokenCondition as error:
                compile_result = {"problem": f"the condition {error}"}
            except RecursionError as error:
                raise ValueError(
                    f"rule {row.rule_id} is nested too deeply to be read"
                ) from error
            rules.append(Rule(**row.asDict(), **compile_result))
        return cls(tuple(rules))

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def with_status(self, *statuses: str) -> RuleSet:
        return RuleSet(tuple(rule for rule in self if rule.status in statuses))

    def active(self) -> RuleSet:
        """Return the ACTIVE rules, logging a warning for invalid ones, which never match."""
        active_rules = self.with_status("ACTIVE")
        for rule in active_rules.broken():
            logger.warning("rule %s is skipped: %s", rule.rule_id, rule.problem)
        return active_rules

    def broken(self) -> list[Rule]:
        return [rule for rule in self if rule.problem]

    def broken_report(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of the invalid rules and their compile errors."""
        rows = [
            [getattr(rule, name) for name in INVALID_RULES.names]
            for rule in self.broken()
        ]
        return create_literal_df(spark, INVALID_RULES.ddl, rows)


def _combine_in_projections(
    df: DataFrame, name: str, combine_func: str, parts: Iterable[str]
) -> DataFrame:
    """Add column ``name`` by reducing ``parts`` with a SQL function, one part per projection."""
    first_part, *remaining_parts = parts
    df = with_expensive_columns(df, **{name: first_part})
    for part in remaining_parts:
        df = with_expensive_columns(df, _combined=f"{combine_func}({name}, {part})")
        df = df.selectExpr(f"* EXCEPT ({name}, _combined)", f"_combined AS {name}")
    return df


def with_first_hit(
    features: DataFrame, rules: RuleSet, name: str = "hit", applies: str = "true"
) -> DataFrame:
    """Add the first matching rule as struct ``name``; null if none or ``applies`` is not true."""
    valid_rules = [rule for rule in rules if not rule.problem]
    when_clauses = (
        f"WHEN {rule.condition} THEN {index}" for index, rule in enumerate(valid_rules)
    )
    case_exprs = [
        f"CASE {' '.join(batch)} END"
        for batch in batched(when_clauses, RULES_PER_PROJECTION)
    ]
    indexed_df = _combine_in_projections(
        features, "_place", "coalesce", case_exprs or ["int(NULL)"]
    )
    # The hit array is constant-folded, which keeps the plan and the generated code per rule small.
    hits_array = f"from_json({text(json.dumps([rule.hit for rule in valid_rules]))}, 'array<{HIT_TYPE}>')"
    hit_expr = f"get({hits_array}, IF({applies}, _place, NULL))"
    return indexed_df.selectExpr("* EXCEPT (_place)", f"{hit_expr} AS {name}")


def with_rule_ids(features: DataFrame, rules: RuleSet, outcome: str) -> DataFrame:
    """Add ``rule_ids``: the rules whose condition evaluates to ``outcome``, in evaluation order."""
    id_exprs = (
        f"CASE WHEN {rule.condition} IS {outcome} THEN {rule.rule_id}L END"
        for rule in rules
    )
    array_exprs = [
        f"array({', '.join(batch)})"
        for batch in batched(id_exprs, RULES_PER_PROJECTION)
    ]
    evaluated_df = _combine_in_projections(
        features, "_ids", "concat", array_exprs or ["array(bigint(NULL))"]
    )
    return with_expensive_columns(evaluated_df, rule_ids="array_compact(_ids)").drop(
        "_ids"
    )


def first_matching_rule(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the first matching rule, if any, for each feature row."""
    return with_first_hit(features, rules).selectExpr(
        "user_code", "txn_id", "hit IS NOT NULL AS triggered", "hit.*"
    )
