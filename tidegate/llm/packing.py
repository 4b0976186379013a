"""Harmonic packing of tokenized documents into training sequences.

A piece of more than ``1 / (k + 1)`` and at most ``1 / k`` of the capacity is in size class ``k``,
and a sequence of that class holds exactly ``k`` pieces (Lee and Lee, "A Simple On-Line Bin-Packing
Algorithm", 1985). The algorithm is online and needs only one open sequence per class, so each task
packs its own documents as it reads them, without a shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from tidegate.llm.batches import RecordBatches, split_batches_by_bytes, map_batches
from tidegate.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, splits_at_spaces
from tidegate.operators.frames import aggregate_by

_PIECE_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "doc_tokens",
    "start",
    "length",
    "ids",
)
_PIECES_DDL = ", ".join(
    f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in _PIECE_COLUMNS
)
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_BITS = 33


class Piece(NamedTuple):
    """A span of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[
            offset
            * TOKEN_ID_DTYPE.itemsize : (offset + length)
            * TOKEN_ID_DTYPE.itemsize
        ]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, length, ids)


def split_into_size_classes(
    documents: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[Piece]:
    """Greedily split documents into the longest pieces that fill ``min_fill`` of a size-class slot."""
    lengths = np.arange(capacity + 1)
    meets_min_fill = capacity // np.maximum(lengths, 1) * lengths >= min_fill * capacity
    max_valid_length = np.maximum.accumulate(
        np.where(meets_min_fill, lengths, 0)
    ).tolist()
    for document in documents:
        offset = 0
        while offset < document.length:
            length = max_valid_length[min(document.length - offset, capacity)]
            yield document.part(offset, length)
            offset += length


def _pack_next_fit(
    pieces: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[list[Piece]]:
    sequence, remaining = [], capacity
    for piece in pieces:
        if piece.length > remaining:
            if capacity - remaining < min_fill * capacity:
                sequence.append(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length - remaining)
            yield sequence
            sequence, remaining = [], capacity
        sequence.append(piece)
        remaining -= piece.length
    if sequence:
        yield sequence


def pack_harmonic(
    pieces: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[list[Piece]]:
    """Yield each class-``k`` sequence once it has ``k`` pieces, then pack leftovers with next-fit."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    leftovers = chain.from_iterable(open_sequences[k] for k in sorted(open_sequences))
    yield from _pack_next_fit(leftovers, capacity, min_fill)


def _tokenize_documents(
    batches: RecordBatches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(
                doc_id, len(ids) + 1, 0, len(ids) + 1, ids.tobytes() + eos_bytes
            )


def _pack_partition(
    batches: RecordBatches,
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    min_fill: float,
) -> Iterator[dict]:
    documents = _tokenize_documents(batches, Encoder(*tokenizer.value), end_id)
    pieces = split_into_size_classes(documents, capacity, min_fill)
    first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    sequences = enumerate(pack_harmonic(pieces, capacity, min_fill), first_id)
    for sequence_batch in batched(sequences, 1 + _TOKENS_PER_BATCH // capacity):
        rows = []
        for sequence_id, sequence in sequence_batch:
            offset = 0
            for piece in sequence:
                rows.append((sequence_id, offset, *piece))
                offset += piece.length
        yield dict(zip(_PIECE_COLUMNS, zip(*rows)))


def get_default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer definition in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    min_fill: float = 0.97,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the ids into sequences of ``capacity`` tokens.

    Returns one row per piece: its ``sequence_id`` and ``offset`` in that sequence, its ``doc_id``
    and ``doc_tokens``, its ``start`` and ``length`` in the document, and its ``ids`` as
    little-endian 32-bit integers. Documents are split so that every sequence except the last of
    each task is at least ``min_fill`` full; at 0, only documents longer than a sequence are split.
    Sequence ids are unique but not consecutive and depend on the input partitioning, so materialise
    the result before reusing it.

    A null or empty text produces only ``end_id``, and a long text produces multiple pieces. Every
    row is packed, including duplicates and rows with a null id. Pieces of equal length keep their
    order. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("need a positive capacity and a min_fill from 0 to 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, splits_at_spaces(tokenizer_json))
    )
    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    return map_batches(
        texts, _PIECES_DDL, _pack_partition, tokenizer, capacity, end_id, min_fill
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine materialised pieces into one row per sequence: ``n_tokens``, ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = aggregate_by(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_ids_sql = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail))"
    byte_length_sql = f"{TOKEN_ID_DTYPE.itemsize} * int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.offset AS offsets",
        f"rpad({concat_ids_sql}, {byte_length_sql}, X'{pad_hex}') AS ids",
    )
