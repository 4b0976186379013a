"""Tests for utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa

from tests.llm.support import DOCS_SCHEMA, create_df_with_extra_columns
from tests.support.rows import create_df, collect_rows
from tidegate.llm.batches import rebatch_by_group
from tidegate.llm.components import EDGES_DDL, find_component_roots
from tidegate.llm.rows import add_surrogate_key, restore_columns
from tidegate.llm.staging import Workspace
from tidegate.llm.tiles import partition_into_tiles
from tidegate.llm.words import hash_words


def test_tiles_cover_each_pair_once_and_have_bounded_size(spark):
    members = [(0 if i < 300 else i % 7, i, i % 3 > 0, i % 5 > 0) for i in range(340)]
    df = create_df(
        spark, "bucket int, id int, resident boolean, visitor boolean", members
    )
    with Workspace(spark) as workspace:
        tiled_rows = collect_rows(
            partition_into_tiles(df, ["bucket"], "id", 20, workspace)
        )
    tiles = {}
    for row in tiled_rows:
        tiles.setdefault((row["bucket"], row["tile"]), []).append(row)
    pair_counts = Counter(
        (probe_row["id"], build_row["id"])
        for rows in tiles.values()
        for probe_row in rows
        for build_row in rows
        if probe_row["visitor"] and build_row["resident"]
    )
    assert pair_counts == {
        (probe_id, build_id): 1
        for probe_bucket, probe_id, _, is_probe in members
        for build_bucket, build_id, is_build, _ in members
        if is_probe and is_build and probe_bucket == build_bucket
    }
    assert max(map(len, tiles.values())) < 80


def test_connected_components_resolve_long_chains_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = random.Random(1).sample(range(100, 180), 80)
    pairs = [(i + 1, i) for i in range(60)] + list(zip(shuffled, shuffled[1:]))
    edges_df = create_df(spark, EDGES_DDL, [(max(pair), min(pair)) for pair in pairs])
    with Workspace(spark) as workspace:
        roots = sorted(map(tuple, find_component_roots(edges_df, workspace).collect()))
    assert roots == [(i, 0) for i in range(1, 61)] + [(i, 100) for i in range(101, 180)]


def test_groups_are_not_split_across_batches():
    batch = pa.record_batch({"group": np.repeat([1, 2, 3, 4], [2, 9, 1, 3])})
    rebatched = rebatch_by_group(
        (batch[i : i + 3] for i in range(0, 15, 3)), ["group"], min_rows=1
    )
    assert [b["group"].to_pylist() for b, _ in rebatched] == [
        [1, 1],
        [2] * 9,
        [3],
        [4] * 3,
    ]


def test_surrogate_keys_are_unique_and_ordered_by_id(spark):
    docs = create_df_with_extra_columns(
        spark,
        DOCS_SCHEMA,
        [(7, "a"), (None, "b"), (7, "a"), (-2, None)],
        "twice",
        "twice",
    )
    keyed_df = add_surrogate_key(docs)
    ordered = (
        keyed_df.orderBy("key").selectExpr("key", "row_doc_id AS doc_id").collect()
    )
    assert [row.doc_id for row in ordered] == [-2, 7, 7, None]
    assert len({row.key for row in ordered}) == 4
    assert restore_columns(keyed_df, extra="1").columns == [*docs.columns, "extra"]


def test_workspace_preserves_session_config(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with Workspace(spark) as workspace:
        workspace.keep(spark.range(1))
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaaaaaAb\x00é \x0b", k=rng.randrange(90)))
        for _ in range(5000)
    ]
    hashes, counts = hash_words(pa.array(texts))
    words = [text.encode().lower().split() for text in texts]
    pairs = set(zip(chain.from_iterable(words), hashes.tolist(), strict=True))
    assert counts.tolist() == list(map(len, words))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))
