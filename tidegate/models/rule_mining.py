"""Mine short candidate rules for confirmed fraud that the active rules miss.

A beam search adds one predicate at a time. Each step is a single aggregation that builds a histogram
per candidate and feature. The result size is bounded by the constants below, not by data volume.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tidegate.decisions.conditions import compile_condition
from tidegate.decisions.rule_reports import with_fraud_labels
from tidegate.decisions.rules import RuleSet, with_first_hit
from tidegate.functions.literals import literal
from tidegate.operators.frames import with_columns, create_literal_df, aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.schemas import FEATURES
from tidegate.sinks.folders import materialize

MAX_PREDICATES = 3
BEAM_WIDTH = 10
QUANTILES = (0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98)

_BOOLEAN_FEATURES = [
    name for name, dtype in FEATURES.columns.items() if dtype == "boolean"
]
_NUMERIC_FEATURES = [
    name for name, dtype in FEATURES.columns.items() if dtype in ("int", "double")
]


@dataclass(frozen=True)
class _CandidateRule:
    tests: tuple[str, ...] = ()
    features: frozenset[str] = frozenset()
    merit: float = 0.0

    @property
    def expression(self) -> str:
        return " and ".join(self.tests) or "True"

    def resembles(self, other: Self) -> bool:
        return (
            self.features == other.features or len(self.features & other.features) > 1
        )


def _compute_wilson_lower_bound(
    n_fraud: float, n_flagged: float, z: float = 1.96
) -> float:
    """Return the Wilson lower bound on precision, which penalises rules with low support."""
    margin = z * math.sqrt(
        max(n_fraud * (n_flagged - n_fraud), 0) / n_flagged + z * z / 4
    )
    return (n_fraud + z * z / 2 - margin) / (n_flagged + z * z)


def _feature_value_sql(name: str) -> str:
    return f"coalesce(double({name}), 0D)"


def _explode_matches_sql(candidates: Sequence[_CandidateRule]) -> str:
    """Build SQL that emits one row per matching candidate, with its 1-based index as ``suggestion``."""
    match_exprs = ", ".join(
        f"CASE WHEN {compile_condition(candidate.expression, FEATURES.columns)} THEN {index} END"
        for index, candidate in enumerate(candidates, start=1)
    )
    return f"explode(array_compact(CAST(array({match_exprs}) AS array<int>))) AS suggestion"


def _compute_split_thresholds(train_df: DataFrame) -> dict[str, list[float]]:
    """Compute each feature's split thresholds, to three significant digits to keep rules readable."""
    quantiles = train_df.selectExpr(
        *(
            f"percentile_approx({_feature_value_sql(name)}, array{QUANTILES}, 1000)"
            for name in _NUMERIC_FEATURES
        )
    ).first()
    thresholds = {
        name: sorted(
            {float(f"{value:.3g}") for value in values or () if math.isfinite(value)}
        )
        for name, values in zip(_NUMERIC_FEATURES, quantiles)
    }
    return {name: [0.0] for name in _BOOLEAN_FEATURES} | {
        name: edges for name, edges in thresholds.items() if edges
    }


def _expand_candidates(
    train_df: DataFrame,
    beam: Sequence[_CandidateRule],
    thresholds: Mapping[str, list[float]],
) -> Iterator[_CandidateRule]:
    """Yield every one-predicate extension of a beam candidate that improves its score."""
    bin_counts = aggregate_by(
        train_df.selectExpr("*", _explode_matches_sql(beam)).selectExpr(
            "*", "posexplode(bins) AS (at, bin)"
        ),
        ["suggestion", "at", "bin"],
        flagged="sum(weight)",
        fraud="sum(IF(confirmed_fraud, weight, 0))",
    )
    histograms = defaultdict(list)
    for row in sorted(bin_counts.collect()):
        histograms[beam[row.suggestion - 1], list(thresholds)[row.at]].append(row)
    for (parent, name), histogram in histograms.items():
        for bin_index, threshold in enumerate(
            thresholds[name] if name not in parent.features else ()
        ):
            left = [row for row in histogram if row.bin <= bin_index]
            right = histogram[len(left) :]
            if not left or not right:
                continue
            predicates = (f"{name} <= {threshold:g}", f"{name} > {threshold:g}")
            for predicate, bins in zip(
                (f"not {name}", name) if name in _BOOLEAN_FEATURES else predicates,
                (left, right),
            ):
                score = _compute_wilson_lower_bound(
                    sum(b.fraud for b in bins), sum(b.flagged for b in bins)
                )
                if score > parent.merit:
                    yield _CandidateRule(
                        (*parent.tests, predicate), parent.features | {name}, score
                    )


def _select_top_candidates(
    candidates: Sequence[_CandidateRule],
) -> list[_CandidateRule]:
    """Return the top-scoring candidates, skipping any too similar to one already selected."""
    selected = []
    for candidate in sorted(
        candidates, key=lambda c: (-round(c.merit, 9), c.expression)
    ):
        if not any(map(candidate.resembles, selected)):
            selected.append(candidate)
        if len(selected) == BEAM_WIDTH:
            break
    return selected


def _run_beam_search(train_df: DataFrame) -> list[_CandidateRule]:
    thresholds = _compute_split_thresholds(train_df)
    bin_exprs = ", ".join(
        f"size(filter(array({', '.join(map(literal, edges))}), edge -> edge < {_feature_value_sql(name)}))"
        for name, edges in thresholds.items()
    )
    # Labels are per user, so weight users equally regardless of their transaction count.
    weights = aggregate_by(train_df, ["user_code"], weight="1 / count(*)")
    binned_df = materialize(
        with_columns(
            lookup_join(train_df, weights, ["user_code"]), bins=f"array({bin_exprs})"
        )
    )
    candidates, beam = [], [_CandidateRule()]
    for _ in range(MAX_PREDICATES):
        beam = _select_top_candidates(
            list(_expand_candidates(binned_df, beam, thresholds))
        )
        candidates += beam
    return _select_top_candidates(candidates)


def suggest_rules(
    features: DataFrame, rules: RuleSet, accounts: DataFrame
) -> DataFrame:
    """Return the best candidate rule conditions with their precision on training and held-out users."""
    passed_df = with_first_hit(features, rules).where(
        "(hit.action IN ('HOLD', 'REJECT')) IS NOT TRUE"
    )
    labelled_df = materialize(
        with_fraud_labels(passed_df, accounts, "inner").selectExpr(
            "user_code",
            *_BOOLEAN_FEATURES,
            *_NUMERIC_FEATURES,
            "confirmed_fraud",
            "pmod(xxhash64(user_code), 4) = 0 AS is_test",
        )
    )
    candidates = _run_beam_search(labelled_df.where("NOT is_test"))
    metrics = aggregate_by(
        labelled_df.selectExpr(
            "confirmed_fraud", "is_test", _explode_matches_sql(candidates)
        ),
        ["suggestion"],
        n_flagged="count(*)",
        n_fraud="count_if(confirmed_fraud)",
        train_precision="avg(int(confirmed_fraud)) FILTER (WHERE NOT is_test)",
        n_test_flagged="count_if(is_test)",
        test_precision="avg(int(confirmed_fraud)) FILTER (WHERE is_test)",
    )
    expressions = create_literal_df(
        features.sparkSession,
        "suggestion int, logic_expression string",
        list(enumerate((candidate.expression for candidate in candidates), start=1)),
    )
    return expressions.join(metrics, "suggestion")
