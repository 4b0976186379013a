"""A binary classifier over nullable numeric and boolean columns.

Logistic regression trains by aggregating gradients, so it scales with the cluster, and its result
does not depend on partitioning. Its coefficients are also auditable.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegate.functions.literals import literal
from tidegate.functions.numbers import signed_log
from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import with_columns, create_literal_df, aggregate_by
from tidegate.operators.ordered import OrderedRows
from tidegate.schemas import Schema
from tidegate.sinks.folders import ScratchDir
from tidegate.sinks.tables import SnapshotTable

logger = logging.getLogger(__name__)

REGULARISATION = 0.01
MAX_ITERATIONS = 50
TOLERANCE = 1e-5

# A saved model has one row per feature column, plus an intercept row whose ``input`` is null.
COEFFICIENT_SCHEMA = Schema.of("input", input="string", weight="double")
METRICS_SCHEMA = Schema.of(
    n_train_true="bigint", n_train_false="bigint", test_auc="double"
)


def split_name(label_col: str, is_test: str) -> str:
    """Build SQL that assigns a row to the TRAIN, TEST or UNLABELLED split."""
    return f"IF({label_col} IS NULL, 'UNLABELLED', IF({is_test}, 'TEST', 'TRAIN'))"


def _build_feature_array_sql(feature_cols: Iterable[str]) -> str:
    """Build SQL for the array of signed-log features.

    Transforming each column separately would generate too much code to compile.
    """
    values = f"CAST(array({', '.join(f'double({name})' for name in feature_cols)}) AS array<double>)"
    return f"transform({values}, value -> {signed_log('value')})"


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model on signed-log features, scored with a plain SQL expression."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> Classifier:
        """Fit a model to the boolean ``label`` column. ``df`` must contain both classes."""
        vector = array_to_vector(expr(_build_feature_array_sql(feature_cols)))
        train_df = df.select(vector.alias("features"), expr("double(label) AS label"))
        estimator = LogisticRegression(
            regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(train_df)
        return cls(
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Classifier:
        table = SnapshotTable(spark, f"{location}/coefficients", COEFFICIENT_SCHEMA)
        weights = dict(table.require().collect())
        intercept = weights.pop(None)
        return cls(weights, intercept)

    def save(self, spark: SparkSession, location: str) -> None:
        rows = [(None, self.intercept), *self.weights.items()]
        table = SnapshotTable(spark, f"{location}/coefficients", COEFFICIENT_SCHEMA)
        table.replace(create_literal_df(spark, COEFFICIENT_SCHEMA.ddl, rows))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column with the predicted probability of the positive class."""
        weights = f"CAST(array({', '.join(map(literal, self.weights.values()))}) AS array<double>)"
        terms = f"zip_with({_build_feature_array_sql(self.weights)}, {weights}, (x, weight) -> x * weight)"
        margin = f"aggregate({terms}, {literal(self.intercept)}, (total, term) -> total + term)"
        return with_columns(df, score=f"1 / (1 + exp(-({margin})))")


@dataclass(frozen=True)
class TrainingResult:
    """All rows with their ``score``, and the ROC AUC on the TEST split."""

    scored: DataFrame
    test_auc: float | None


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the exact area under the ROC curve, or None if either class is missing."""
    score_counts = aggregate_by(
        scored_df, ["score"], hits="count_if(label)", misses="count_if(NOT label)"
    )
    ordered = OrderedRows.of(score_counts, [], ["score"], like=scored_df)
    ranked_df = ordered.scan(before={"misses_below": Sum("misses")}).rows
    u_statistic = "sum(hits * (misses_below + misses / 2))"
    return ranked_df.selectExpr(
        f"try_divide({u_statistic}, double(sum(hits)) * sum(misses))"
    ).first()[0]


def train_and_score(
    df: DataFrame, feature_cols: Sequence[str], model_location: str
) -> TrainingResult:
    """Fit on rows whose ``split_name`` is TRAIN, save the model and ``metrics``, and score all rows."""
    spark = df.sparkSession
    df, class_counts = ScratchDir(spark).keep_measured(
        df,
        hits="count_if(split_name = 'TRAIN' AND label)",
        misses="count_if(split_name = 'TRAIN' AND NOT label)",
    )
    if class_counts["hits"] and class_counts["misses"]:
        model = Classifier.fit(df.where("split_name = 'TRAIN'"), feature_cols)
    else:
        logger.warning(
            "the training rows lack one of the labels; scoring with the base rate"
        )
        model = Classifier(
            {}, math.log((class_counts["hits"] + 1) / (class_counts["misses"] + 1))
        )
    model.save(spark, model_location)
    scored_df = model.score(df)
    test_auc = compute_roc_auc(scored_df.where("split_name = 'TEST'"))
    metrics = create_literal_df(
        spark,
        METRICS_SCHEMA.ddl,
        [(class_counts["hits"], class_counts["misses"], test_auc)],
    )
    SnapshotTable(spark, f"{model_location}/metrics", METRICS_SCHEMA).replace(metrics)
    logger.info("saved a model at %s; its test AUC is %s", model_location, test_auc)
    return TrainingResult(scored_df, test_auc)
