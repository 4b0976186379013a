"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from duckdb import connect

import corpus_pipeline
from tests.llm.support import create_df_with_extra_columns, ascii_lower
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.support.rows import (
    assert_rows_equal,
    index_by,
    create_df,
    get_executed_plan,
    collect_rows,
)
from tidegate.llm import queries
from tidegate.llm.staging import stage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    "query, table, key",
    [
        (queries.deduplicated_lines, "documents", "doc_id"),
        (queries.simhash_groups, "documents", "doc_id"),
        (queries.embedding_groups, "embeddings", "vec_id"),
        (queries.warc_round_trip, "pages", "page_id"),
        (queries.url_verdicts, "pages", "page_id"),
    ],
)
def test_returns_one_row_per_input_row(spark, folder, query, table, key):
    ids = pq.read_table(f"{folder}/{table}.parquet")[key].to_pylist()
    result_df = query(spark, folder)
    assert index_by(key, result_df).keys() == set(ids)
    assert "html:string" not in get_executed_plan(result_df)


def test_exact_duplicates_match_reference_sql(spark, folder):
    conn = connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    reference = conn.sql(queries.EXACT_DUPLICATES_SQL)
    expected = [dict(zip(reference.columns, row)) for row in reference.fetchall()]
    assert_rows_equal(queries.exact_duplicates(spark, folder), expected)


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force_suffix_dedup(
            texts.items(), 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, folder).collect())) == expected
    )


def test_piece_checksums_match_reference_tokenizer(spark, folder, texts):
    token_ids = dict(zip(texts, reference_token_ids(texts.values())))
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        expected_ids = [*token_ids[piece.doc_id], 0][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) >= 0.98 * 1024 * n_sequences


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (
        queries.languages(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.95


def test_source_mixture_preserves_document_text(spark, folder, texts):
    mixed_rows = collect_rows(queries.source_mixture(spark, folder))
    assert len(mixed_rows) == pytest.approx(len(texts), rel=0.3)
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed_rows)


def test_pipeline_packs_only_deduplicated_documents(spark, folder, texts):
    packed_ids = {
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(spark, folder))
    }
    assert (
        len({ascii_lower(texts[doc_id]) for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 3
    )


def test_each_stage_transforms_edge_case_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(50_000))
    texts = [None, "", "123", "Same text", "same TEXT", long_text, long_text + " more"]
    rows = [(i, text, "en", "web", None) for i, text in enumerate(texts)]
    docs = create_df_with_extra_columns(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[4], (None, "other", None, None, None)],
        "kept",
    )
    columns, ids_by_stage = docs.columns, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(stage_fn(spark, docs, ""))
        per_doc_df = docs.where("start = 0") if "start" in docs.columns else docs
        ids_by_stage.append(
            [
                row.doc_id
                for row in per_doc_df.select("doc_id").orderBy("doc_id").collect()
            ]
        )
    assert ids_by_stage[:3] == [[None, 3, 4, 4, 5, 6], [None, 4, 5, 6], [None, 4, 5]]
    assert ids_by_stage[4] == ids_by_stage[3] != ids_by_stage[2]


def test_each_stage_handles_empty_input(spark):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert not collect_rows(
            stage_fn(spark, create_df(spark, DOCUMENTS_SCHEMA, []), "")
        )
