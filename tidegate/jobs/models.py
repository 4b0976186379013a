"""Jobs that train or load a model and write its scores."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.models import accounts, verdicts
from tidegate.models.classifier import Classifier, train_and_score
from tidegate.schemas import Schema
from tidegate.session import run_concurrently
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.tables import Tables

VERDICT_SCORE_SCHEMA = Schema.of(
    "user_code",
    "txn_id",
    user_code="string",
    txn_id="string",
    split_name="string",
    label="boolean",
    score="double",
)
FRAUD_SCORE_SCHEMA = Schema.of(
    "user_code", user_code="bigint", split_name="string", score="double"
)
SEGMENT_SCHEMA = Schema.of(
    "user_code",
    user_code="bigint",
    **dict.fromkeys(accounts.ACTIVITY_COUNTS, "bigint"),
    segment="int",
)


def _score_rows(
    df: DataFrame, feature_columns: Sequence[str], model_location: str, train: bool
) -> DataFrame:
    if train:
        return train_and_score(df, feature_columns, model_location).scored
    return Classifier.load(df.sparkSession, model_location).score(df)


def run_verdict_model(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    model_location: str,
    train: bool = True,
) -> DataFrame:
    """Score each stored transaction's likelihood of being held or rejected in review."""
    tables = Tables(spark, input_location)
    dataset = verdicts.build_verdict_training_data(
        tables.stored_features, tables.service_replies
    )
    scored = _score_rows(dataset, verdicts.VERDICT_FEATURES, model_location, train)
    return SnapshotTable(spark, output_location, VERDICT_SCORE_SCHEMA).replace(scored)


def run_fraud_model(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    model_location: str,
    as_of: datetime,
    train: bool = True,
) -> DataFrame:
    """Score how likely each account is to be fraudulent."""
    dataset = accounts.build_fraud_dataset(Tables(spark, input_location), as_of)
    scored = _score_rows(dataset, accounts.FRAUD_FEATURES, model_location, train)
    return SnapshotTable(spark, output_location, FRAUD_SCORE_SCHEMA).replace(scored)


def run_segmentation(
    spark: SparkSession, input_location: str, output_location: str
) -> DataFrame:
    """Write each account's segment to ``accounts`` and per-segment means to ``segment_means``."""
    segments = accounts.segment_accounts(Tables(spark, input_location))
    accounts_table = SnapshotTable(spark, f"{output_location}/accounts", SEGMENT_SCHEMA)
    means_table = SnapshotTable(
        spark, f"{output_location}/segment_means", accounts.SEGMENT_MEANS_SCHEMA
    )
    assignments, _ = run_concurrently(
        spark,
        lambda: accounts_table.replace(segments.accounts),
        lambda: means_table.replace(segments.means),
    )
    return assignments
