"""Tests for line deduplication, checked against brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    create_df_with_extra_columns,
    apply_random_edits,
    random_text,
)
from tests.support.rows import index_by, create_df, collect_rows
from tidegate.llm import line_dedup
from tidegate.llm.line_dedup import dedup_lines


def brute_force_line_dedup(docs, threshold):
    seen, results = [], {}
    for doc_id, text in sorted(docs):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.encode().lower().split()):
                if any(
                    len(words & prev_words) >= threshold * len(words | prev_words)
                    for prev_words in seen
                ):
                    removed.append(line_no)
                seen.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (text and deduped_text, len(lines), removed)
    return results


@pytest.mark.parametrize(
    "threshold, tile_rows, bits", [("0.8", 2048, 22), ("0.5", 8, 6)]
)
def test_removals_match_brute_force(spark, threshold, tile_rows, bits):
    rng = random.Random(3)
    sizes = [1, 2, 4, 5, 9, 10, 30, 63, 64, 70, 130, 400]
    base_lines = [
        random_text(rng, size, vocab_size) for size in sizes for vocab_size in (12, 900)
    ]

    def make_variant():
        base_line = rng.choice(base_lines)
        return apply_random_edits(
            rng, base_line, rng.randrange(2 + base_line.count(" ") // 3)
        )

    docs = [
        (3 * i - 50, "\n".join(make_variant() for _ in range(5))) for i in range(130)
    ]
    docs += [
        (1000, None),
        (1001, ""),
        (1002, "\n \t\nA b c d\n\na B\tc d e\r\nÉ\né\n\u00a0\n\u00a0\n"),
        (2**62, f"{random_text(rng, 200_000)}\nd c b a a"),
    ]
    docs_df = create_df_with_extra_columns(spark, DOCS_SCHEMA, docs, "n_lines")
    options = {
        "threshold": float(threshold),
        "tile_rows": tile_rows,
        "frequency_bits": bits,
    }
    result = index_by("doc_id", dedup_lines(docs_df, **options))
    actual = {
        i: (row["text"], row["n_lines"], row["removed_lines"])
        for i, row in result.items()
    }
    assert actual == brute_force_line_dedup(docs, Fraction(threshold))
    assert actual[1002][2] == [4, 8]
    assert result[1000]["line"] == "extra"


@pytest.mark.parametrize("tile_rows", [256, 8])
def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, monkeypatch, tile_rows
):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'a b c d e f g h i j no' || id AS text"
    )
    deduped_df = dedup_lines(docs, tile_rows=tile_rows).where("text <> ''")
    assert [row["doc_id"] for row in collect_rows(deduped_df)] == [0]
    assert sum(pair_counts) < 7000


def test_duplicate_rows_and_null_ids_count_as_later_documents(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(None, "a b\nc"), (1, "a b"), (1, "a b")])
    actual = (
        dedup_lines(docs).orderBy("doc_id", "text").select("doc_id", "text").collect()
    )
    assert actual == [(None, "c"), (1, ""), (1, "a b")]


def test_empty_input(spark):
    assert not collect_rows(dedup_lines(create_df(spark, DOCS_SCHEMA, [])))
