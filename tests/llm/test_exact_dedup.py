"""Tests for exact deduplication, including hash collisions."""

import pytest

from tests.llm.support import DOCS_SCHEMA, create_df_with_extra_columns
from tests.support.rows import create_df, get_executed_plan, collect_rows
from tidegate.llm import exact_dedup, screens
from tidegate.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

LONG_TEXT = "long " * 400_000
TEXTS = [
    "ab",
    "AB",
    "cd",
    None,
    "",
    "Éa",
    "éa",
    "ÉA",
    LONG_TEXT + "x",
    LONG_TEXT + "y",
    LONG_TEXT + "x",
    "ab",
]


def collect_duplicate_groups(marked_df):
    return [
        tuple(row)
        for row in marked_df.orderBy("doc_id")["keep_id", "group_size"].collect()
    ]


@pytest.mark.parametrize("content_hash", [exact_dedup.CONTENT_HASH, "length(content)"])
def test_keeps_smallest_id_among_identical_texts(spark, monkeypatch, content_hash):
    monkeypatch.setattr(exact_dedup, "CONTENT_HASH", content_hash)
    marked_df = mark_exact_duplicates(
        create_df_with_extra_columns(spark, DOCS_SCHEMA, list(enumerate(TEXTS)), "KEPT")
    )
    keep_ids = [0, 1, 2, 3, 3, 5, 6, 7, 8, 9, 8, 0]
    assert collect_duplicate_groups(marked_df) == [
        (i, keep_ids.count(i)) for i in keep_ids
    ]
    assert marked_df.where("kept <> (doc_id = keep_id) OR content <> 'extra'").isEmpty()


def test_folds_only_ascii_case_and_keeps_largest_id(spark):
    docs = create_df(spark, DOCS_SCHEMA, list(enumerate(TEXTS)))
    marked_df = mark_exact_duplicates(docs, fold_case=True, keep="largest")
    assert [keep_id for keep_id, _ in collect_duplicate_groups(marked_df)] == [
        11,
        11,
        2,
        4,
        4,
        7,
        6,
        7,
        10,
        9,
        10,
        11,
    ]


@pytest.mark.parametrize("keep, winner", [("smallest", -1), ("largest", 2)])
def test_keeps_one_duplicate_row_and_prefers_non_null_ids(spark, keep, winner):
    rows = [
        (None, "a"),
        (-1, "a"),
        (-1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "b"),
        (None, "b"),
    ]
    deduped_df = drop_exact_duplicates(create_df(spark, DOCS_SCHEMA, rows), keep=keep)
    assert deduped_df.orderBy("text").collect() == [(winner, "a"), (None, "b")]


@pytest.mark.parametrize(
    "max_words, least, most",
    [(screens.MAX_WORDS, 1000, 1100), (32, 2000, 8000), (8, 9000, 9000)],
)
def test_saturated_filter_compares_more_texts_without_changing_groups(
    spark, monkeypatch, max_words, least, most
):
    original_compare = exact_dedup._compared
    compared_counts = []

    def compare_spy(df):
        compared_counts.append(df.count())
        return original_compare(df)

    monkeypatch.setattr(exact_dedup, "_compared", compare_spy)
    monkeypatch.setattr(screens, "MAX_WORDS", max_words)
    docs = spark.range(9000).selectExpr("id AS doc_id", "string(id % 8500) AS text")
    expected = [(i % 8500, 2 if i % 8500 < 500 else 1) for i in range(9000)]
    assert collect_duplicate_groups(mark_exact_duplicates(docs)) == expected
    assert least <= sum(compared_counts) <= most


def test_preserves_rows_and_columns_when_there_are_no_duplicates(spark):
    docs = create_df_with_extra_columns(
        spark, DOCS_SCHEMA, [(1, "a"), (2, None), (3, "b")], "word", "mask", "bits"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert deduped_df.orderBy("doc_id").collect() == docs.orderBy("doc_id").collect()


@pytest.mark.parametrize("operator", [mark_exact_duplicates, drop_exact_duplicates])
def test_content_hash_is_not_recomputed_in_filters(spark, operator):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 90) AS text")
    plan_lines = get_executed_plan(operator(docs)).splitlines()
    assert ["Project" in line for line in plan_lines if "md5" in line] == [True]


def test_empty_input(spark):
    assert not collect_rows(mark_exact_duplicates(create_df(spark, DOCS_SCHEMA, [])))
