"""Tests for harmonic bin packing, checked by reconstructing each document from its pieces."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, create_df_with_extra_columns, random_text
from tests.support.rows import create_df, get_executed_plan, collect_rows
from tidegate.llm.packing import (
    Piece,
    assemble_sequences,
    get_default_tokenizer,
    pack_harmonic,
    pack_documents,
)
from tidegate.llm.tokenizing import Encoder, splits_at_spaces


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(str(path or get_default_tokenizer()))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_level_encoding_matches_reference_tokenizer(name):
    rng = random.Random(8)
    parts = [*"    \n\t\r\x0b\x1c\x00\x7f\x85\xa0\u2003\u3000é×ж日😀1.'"]
    parts += ["the", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    path = Path(get_default_tokenizer()).with_name(name)
    tokenizer_json = path.read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, splits_at_spaces(tokenizer_json))
    for batch in (texts, [""], ["", " a", ""]):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == reference_token_ids(batch, path)


def test_sequence_of_size_class_k_holds_k_pieces():
    pieces = [Piece(0, n, 0, n, bytes(4 * n)) for n in (5, 7, 4, 6, 4, 3, 4, 12, 5)]
    lengths = [
        [piece.length for piece in sequence]
        for sequence in pack_harmonic(pieces, 12, 0)
    ]
    assert lengths == [[7], [5, 6], [4, 4, 4], [12], [5, 3]]


@pytest.mark.parametrize("capacity, min_fill", [(1024, 0.97), (100, 0), (7, 1)])
def test_pieces_reconstruct_every_document(spark, capacity, min_fill):
    rng = random.Random(9)
    texts = [random_text(rng, rng.randrange(1, 300)) for _ in range(150)] + [
        None,
        "",
        random_text(rng, 20_000),
    ]
    docs = create_df_with_extra_columns(
        spark, DOCS_SCHEMA, list(enumerate(texts)), "ids"
    )
    packed_df = pack_documents(
        docs, get_default_tokenizer(), capacity=capacity, min_fill=min_fill
    )
    pieces = collect_rows(packed_df)
    expected = [[*ids, 0] for ids in reference_token_ids(texts)]
    reconstructed = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        assert 4 * piece["length"] == len(piece["ids"]) > 0
        assert min_fill or piece["start"] % capacity == 0
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reconstructed == dict(enumerate(expected))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sum(size < min_fill * capacity for size in sequence_lengths.values()) <= 3


@pytest.mark.parametrize("n_rows, ids", [(3, [0, 0, 0, 9, 9, 9]), (4, [0, 0, 0, 0])])
def test_duplicate_rows_are_packed_and_padded_unless_length_is_power_of_two(
    spark, n_rows, ids
):
    docs = create_df(spark, DOCS_SCHEMA, [(None, None)] * n_rows).coalesce(1)
    packed_df = pack_documents(docs, get_default_tokenizer(), capacity=6)
    (sequence,) = collect_rows(assemble_sequences(packed_df, capacity=6, pad_id=9))
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == ids
    assert sequence["offsets"] == list(range(n_rows))
    assert "Exchange" not in get_executed_plan(packed_df)


def test_empty_input(spark):
    assert not collect_rows(
        pack_documents(create_df(spark, DOCS_SCHEMA, []), get_default_tokenizer())
    )
