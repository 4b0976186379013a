"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidegate.llm.batches import read_uint64_windows, get_binary_buffers

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorised 8-byte steps, falling back to per-word xxHash for rare long words."""
    windows = read_uint64_windows(data)

    def read_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)

    hashes = _mix_bits(
        lengths.view(np.uint64) * _HASH_MULTIPLIER ^ read_blocks(starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        next_blocks = read_blocks(starts[pending] + offset, lengths[pending] - offset)
        hashes[pending] = _mix_bits(hashes[pending] ^ next_blocks)
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    data, offsets = get_binary_buffers(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:])
    return _hash_byte_ranges(data, starts, ends - starts + 1), np.diff(
        np.searchsorted(starts, offsets)
    )
