"""Batch tokenization that encodes each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidegate.llm.batches import (
    build_binary_array,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
    get_binary_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64
_WORDS_PER_CHUNK = 1 << 17
_SPACING, _PUNCTUATION = list(b" \n"), list(b".,")
_MAY_START_TOKEN = np.isin(np.arange(256), _SPACING + _PUNCTUATION)


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a space after a word starts a token."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
    )


def _is_token_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is guaranteed to start a token. False negatives only cost time.

    A token starts at a space or newline that follows visible ASCII or U+00C0 to U+07FF (none of
    which is whitespace), and at a period or comma that follows an ASCII letter.
    """
    current, prev1, prev2 = (data[np.maximum(positions - lag, 0)] for lag in range(3))
    after_word = ((prev1 > 0x20) & (prev1 < 0x7F)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    return _MAY_START_TOKEN[current] & np.where(
        current <= max(_SPACING), after_word, after_letter
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.append(_MAY_START_TOKEN[data], False)
    candidates = np.flatnonzero(is_boundary)
    is_boundary[candidates] = _is_token_boundary(data, candidates)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A ``tokenizers.Tokenizer`` wrapper that encodes special token strings as ordinary text."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # Each task has one core, so extra threads would only add heap and cache overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        if by_word:
            # Disable the model's word cache: words are deduplicated first, so it would only miss.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for batch in batched(texts.cast(pa.large_string()), 64):
            strings = [text.as_py() for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word offsets, encoding adjacent words together where safe."""
        data, offsets = get_binary_buffers(words)
        split_mask = np.ones(len(offsets), bool)
        split_mask[1:-1] = ~_is_token_boundary(data, offsets[1:-1])
        split_mask[::_WORDS_PER_CALL] = True
        encoded = self._encode_each(build_binary_array(data, offsets[split_mask]))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, identical to the tokenizer's output. Texts must be non-null."""
        data, offsets = get_binary_buffers(texts)
        if not self._by_word or not len(data):
            yield from (
                np.array(ids, TOKEN_ID_DTYPE) for ids in self._encode_each(texts)
            )
            return
        boundaries = _find_word_boundaries(data, offsets)
        dict_encoded = build_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = self._encode_words(dict_encoded.dictionary)
        word_ids = dict_encoded.indices.to_numpy()
        id_counts = np.diff(id_offsets)
        word_offsets = np.searchsorted(boundaries, offsets)
        for chunk in slice_by_weight(np.diff(word_offsets), _WORDS_PER_CHUNK):
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            chunk_word_ids = word_ids[bounds[0] : bounds[-1]]
            counts = id_counts[chunk_word_ids]
            split_points = counts_to_offsets(counts)[bounds[1:-1] - bounds[0]]
            yield from np.split(
                ids[concat_ranges(id_offsets[chunk_word_ids], counts)], split_points
            )
