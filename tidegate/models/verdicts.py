"""A fallback model for triaging held transactions while the review service is unavailable."""

from pyspark.sql import DataFrame

from tidegate.decisions.review import CASE_KEY, resolve_case_verdicts
from tidegate.models.classifier import split_name
from tidegate.operators.frames import with_columns
from tidegate.schemas import FEATURES

VERDICT_FEATURES = tuple(
    name
    for name, dtype in FEATURES.columns.items()
    if dtype in ("int", "double", "boolean")
)

# Split by user to prevent user-level leakage between the training and test sets.
_IS_TEST = "right(user_code, 1) IN ('0', '5')"

_IS_HELD_OR_REJECTED = """CASE
    WHEN verdict.final_decision = 'PASS' THEN false
    WHEN verdict.final_decision IN ('HOLD', 'REJECT') THEN true END"""


def build_verdict_training_data(features: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each feature row with its dataset split and ``label`` (true if held or rejected in review)."""
    labelled_df = features.join(
        resolve_case_verdicts(replies), CASE_KEY, "left"
    ).selectExpr(*CASE_KEY, *VERDICT_FEATURES, f"{_IS_HELD_OR_REJECTED} AS label")
    return with_columns(labelled_df, split_name=split_name("label", _IS_TEST))
