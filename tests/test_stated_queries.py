"""Tests that each query with reference SQL returns the same result as that SQL run in DuckDB."""

from importlib import import_module

import pytest

from tests.support.rows import assert_rows_equal
from tidegate.operators.ordered import MIN_SLICE_ROWS_SETTING
from tidegate.plans.statements import list_sql_queries

ORDERED_QUERIES = [
    *(name for name in list_sql_queries() if name.startswith("asof_")),
    "account_takeover_sequences",
    "feature_drift",
    "late_withdrawals",
    "rule_threshold_sweep",
    "scam_payee_outliers",
]


def check(spark, dataset, query_name):
    result_df = getattr(import_module(list_sql_queries()[query_name]), query_name)(
        spark, dataset.path
    )
    expected = dataset.stated(query_name)
    assert_rows_equal(result_df, expected)
    assert result_df.columns == list(expected[0])


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data, name):
    check(spark, data, name)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_slicing_hot_keys_preserves_results(spark, data, configure, name):
    configure({MIN_SLICE_ROWS_SETTING: "20", "spark.sql.shuffle.partitions": "100"})
    check(spark, data, name)
