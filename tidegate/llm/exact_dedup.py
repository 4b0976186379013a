"""Exact deduplication by 128-bit content hash, verified by byte-for-byte comparison.

Hashes are aggregated first, without the text, so only candidate duplicates have their text shuffled.
"""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from tidegate.llm.rows import ascii_lower, add_surrogate_key, restore_columns
from tidegate.llm.salting import salted_lookup
from tidegate.llm.screens import split_by_bloom_filter
from tidegate.llm.staging import Workspace, stage
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by

CONTENT_HASH = "unhex(md5(content))"

# The lowest rank is kept. Keys are non-negative when any id is null, so null ids always rank last.
_RANK_EXPRS = {"smallest": "key", "largest": "IF(row_doc_id IS NULL, key, ~key)"}


def normalise_text_sql(text: str, fold_case: bool) -> str:
    """Return a SQL expression that normalises ``text`` for comparison."""
    return f"coalesce({ascii_lower(text) if fold_case else text}, '')"


def _hashed(rows: DataFrame, fold_case: bool) -> DataFrame:
    rows = with_columns(rows, content=normalise_text_sql("row_text", fold_case))
    return with_columns(rows, content_hash=CONTENT_HASH)


def _split_duplicate_candidates(
    rows: DataFrame, fold_case: bool
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and rows whose hash is known to be unique."""
    with Workspace(rows.sparkSession) as workspace:
        hashes_df = workspace.keep(
            _hashed(rows, fold_case).select("key", "content_hash")
        )
        duplicate_hashes_df = workspace.keep(
            aggregate_by(hashes_df, ["content_hash"], n="count(*)").where("n > 1")
        )
        counts_df = salted_lookup(
            hashes_df,
            duplicate_hashes_df,
            ["content_hash"],
            like=duplicate_hashes_df,
            weight="n",
        )
        return split_by_bloom_filter(
            rows, workspace.keep(counts_df.where("n > 1").select("key"))
        )


def _aggregate_duplicate_groups(rows: DataFrame) -> DataFrame:
    """Group rows by hash and exact content, with partial aggregation before the shuffle."""
    return aggregate_by(
        rows,
        ["content_hash", "content"],
        best="min(rank)",
        keep_id="min_by(row_doc_id, rank)",
        group_size="count(*)",
    )


def _compared(rows: DataFrame) -> DataFrame:
    """Join each hashed row to the duplicate group with identical content."""
    groups_df = stage(_aggregate_duplicate_groups(rows).drop("content"))
    collisions_df = (
        aggregate_by(groups_df, ["content_hash"], n="count(*)").where("n > 1").drop("n")
    )
    join_groups = partial(
        salted_lookup, rows, on=["content_hash"], like=groups_df, weight="group_size"
    )
    if collisions_df.isEmpty():
        return join_groups(groups_df)
    # A colliding hash does not identify a single group, so join those rows on content as well.
    joined_df = join_groups(groups_df.join(collisions_df, "content_hash", "left_anti"))
    unmatched_df = stage(joined_df.where("group_size IS NULL")[rows.columns])
    return union_by_name(
        joined_df.where("group_size IS NOT NULL"),
        salted_lookup(
            unmatched_df,
            _aggregate_duplicate_groups(unmatched_df),
            ["content_hash", "content"],
        ),
    )


def _add_duplicate_groups(docs: DataFrame, fold_case: bool, keep: str) -> DataFrame:
    if keep not in _RANK_EXPRS:
        raise ValueError(f"keep must be one of {', '.join(_RANK_EXPRS)}")
    candidates_df, unique_df = _split_duplicate_candidates(
        with_columns(add_surrogate_key(docs), rank=_RANK_EXPRS[keep]), fold_case
    )
    return union_by_name(
        _compared(_hashed(candidates_df, fold_case)),
        with_columns(unique_df, best="rank", keep_id="row_doc_id", group_size="1L"),
    )


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to each document, grouping by identical text.

    ``keep`` selects whether the row with the smallest or largest ``doc_id`` is kept. ``fold_case``
    lower-cases ASCII letters first. Texts are compared in full regardless of length, and null text
    is treated as empty. Exactly one row per group is kept, even among identical rows; a null id is
    kept only if all ids in its group are null. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    rows = _add_duplicate_groups(docs, fold_case, keep)
    return restore_columns(
        rows, keep_id="keep_id", group_size="group_size", kept="rank = best"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns."""
    # Null-safe equality stops Spark from rewriting the outer join to the groups as an inner join.
    return restore_columns(
        _add_duplicate_groups(docs, fold_case, keep).where("rank <=> best")
    )
