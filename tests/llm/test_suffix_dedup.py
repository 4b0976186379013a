"""Tests for suffix-array deduplication, checked against a brute-force sliding window."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    create_df_with_extra_columns,
    apply_random_edits,
    random_text,
)
from tests.support.rows import index_by, create_df, collect_rows
from tidegate.llm import suffix_dedup
from tidegate.llm.suffix_arrays import compute_lcp_array, build_suffix_array
from tidegate.llm.suffix_dedup import remove_repeated_passages


def brute_force_suffix_dedup(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed[start : start + window_size] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return results


@pytest.mark.parametrize("depth", [2, 4, 9, 16, 100])
@pytest.mark.parametrize(
    "alphabet", [b"\x00", b"\x00\xff", b"aaaaaaab", bytes(range(256))]
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(alphabet, depth):
    text = bytes(random.Random(depth).choices(alphabet, k=700)) * 2 + b"a"
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes, runs_per_merge",
    [(100, 1 << 19, 2048), (100, 1500, 4), (7, 900, 50)],
)
def test_removals_match_brute_force(
    spark, configure, length, shard_bytes, runs_per_merge
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(5)
    passages = [random_text(rng, size) for size in (8, 17, 18, 40, 200)] + [
        "é€" * 70,
        "ab" * 90,
    ]

    def make_text():
        parts = (
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(3)
        )
        return random_text(rng, rng.randrange(1, 30)).join(parts)

    boundary_text = random_text(rng, 30, 10**6)
    docs = [(7 * i - 99, make_text()) for i in range(120)]
    docs += [
        (900, None),
        (901, ""),
        (902, "\x00" * 300),
        (2**62, random_text(rng, 9000) + passages[4]),
    ]
    docs += [
        (903, boundary_text[:100]),
        (904, boundary_text[:99]),
        (905, boundary_text[99:]),
        (906, boundary_text),
    ]
    options = {
        "min_bytes": length,
        "shard_bytes": shard_bytes,
        "runs_per_merge": runs_per_merge,
    }
    result = index_by(
        "doc_id",
        remove_repeated_passages(
            create_df_with_extra_columns(spark, DOCS_SCHEMA, docs, "kept"), **options
        ),
    )
    actual = {
        i: (row["n_bytes"], row["spans"], row["kept"]) for i, row in result.items()
    }
    assert actual == brute_force_suffix_dedup(docs, length)
    assert result[900]["text"] == ""


@pytest.mark.parametrize("at_once", [1, 50, 10**6])
def test_chunked_bucket_read_emits_each_repeated_window_once(at_once):
    rng = random.Random(3)
    frequent_text = random_text(rng, 200, 10**6)
    duplicated_text = random_text(rng, 200, 10**6)
    texts = [
        duplicated_text,
        frequent_text,
        random_text(rng, 200, 10**6),
        frequent_text,
        frequent_text,
        frequent_text,
        duplicated_text,
    ]
    partitions = (
        pa.record_batch({"key": [key], "start": [0], "data": [text.encode()]})
        for key, text in enumerate(texts)
    )
    map_output = (
        batch
        for partition in partitions
        for batch in suffix_dedup._bucket_anchor_runs([partition], 100, 4096, 3)
    )
    reduce_input = (
        pa.concat_tables(map(pa.table, map_output)).sort_by("bucket").to_batches()
    )
    actual = [
        (key, start + offset)
        for batch in suffix_dedup._find_candidate_windows(reduce_input, at_once)
        for key, start, n in zip(batch["key"], batch["start"], batch["n"])
        for offset in range(n)
    ]
    duplicate_keys = (0, 1, 3, 4, 5, 6)
    assert sorted(actual) == [
        (key, i) for key in duplicate_keys for i in range(len(texts[key]) - 99)
    ]


def test_duplicate_rows_and_null_ids_count_as_later_documents(spark):
    text = random_text(random.Random(1), 200_000)
    docs = create_df(
        spark, DOCS_SCHEMA, [(None, text + "é"), (4, text), (4, text), (5, text + "è")]
    )
    deduped_df = (
        remove_repeated_passages(docs)
        .select("doc_id", "text")
        .orderBy("doc_id", "text")
    )
    assert deduped_df.collect() == [(None, "\ufffd"), (4, ""), (4, text), (5, "è")]


@pytest.mark.parametrize("docs", [[], [(1, "too short")]])
def test_empty_or_short_input_is_unchanged(spark, docs):
    result = collect_rows(remove_repeated_passages(create_df(spark, DOCS_SCHEMA, docs)))
    assert [(row["doc_id"], row["text"]) for row in result] == docs
