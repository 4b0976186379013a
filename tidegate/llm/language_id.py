"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tidegate.llm.batches import (
    RecordBatches,
    split_batches_by_bytes,
    counts_to_offsets,
    slice_by_weight,
    get_binary_buffers,
    find_runs,
)
from tidegate.llm.counters import aggregate_slot_counts
from tidegate.llm.rows import restore_columns, prefix_columns

UNDETERMINED_LANGUAGE = "und"
# Caps the broadcast matrix at 512 MB: 1 MB per language at the default 18 hash bits.
MAX_MODEL_CELLS = 1 << 27

# Up to this many languages, looking up each n-gram occurrence is cheaper than sorting to merge them.
_SMALL_MODEL_LANGUAGES = 8

_CHARS_PER_CHUNK = 1 << 16
_WEIGHTS_PER_CHUNK = 1 << 18
_GROUPING_BATCH_BYTES = 1 << 21
_HASH_MULTIPLIER = 0x9E3779B1
_LETTER_PATTERN = r"\p{L}"


class NGramHasher(NamedTuple):
    """Hashes all n-grams of 1 to ``longest`` characters into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 18

    def _hashed(
        self, code_points: np.ndarray, row_ids: np.ndarray, n_starts: int
    ) -> Iterator[tuple]:
        hashes = np.zeros(n_starts, np.uint32)
        for offset in range(self.longest):
            hashes ^= hashes >> 15
            hashes += code_points[offset : offset + n_starts] + 1
            hashes *= _HASH_MULTIPLIER
            yield hashes >> (32 - self.bits), row_ids[:n_starts] == row_ids[
                offset : offset + n_starts
            ]

    def by_character(
        self, texts: pa.Array, chunk_size: int = _CHARS_PER_CHUNK
    ) -> Iterator[tuple]:
        """Yield ``(row_ids, hashed_ngrams)`` chunks of the lower-cased texts.

        ``row_ids`` holds the row index of each character. For each n-gram length, ``hashed_ngrams``
        yields the feature starting at each character and a mask of the n-grams that end within
        their own text. A long text spans multiple chunks.
        """
        # A minimum row weight caps the rows per chunk, so row index and feature pack into 32 bits.
        min_weight = 1 + (chunk_size >> (32 - self.bits))
        weights = pc.binary_length(texts).fill_null(0).to_numpy() + min_weight
        overlap = self.longest - 1
        for row_slice in slice_by_weight(weights, chunk_size):
            lowercased = pc.utf8_lower(texts[row_slice].fill_null(""))
            # Pad with a row of spaces so n-grams of every length can start at the last character.
            padded = str(get_binary_buffers(lowercased)[0], "utf-8") + " " * overlap
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
            offsets = counts_to_offsets(
                np.append(pc.utf8_length(lowercased).to_numpy(), overlap)
            )
            slice_row_ids = np.arange(
                row_slice.start, row_slice.stop + 1, dtype=np.uint32
            )
            for start in range(0, len(code_points) - overlap, chunk_size):
                chunk = code_points[start : start + chunk_size + overlap]
                row_ids = np.repeat(
                    slice_row_ids, np.diff(np.clip(offsets, start, start + len(chunk)))
                )
                n_starts = len(chunk) - overlap
                yield row_ids[:n_starts], self._hashed(chunk, row_ids, n_starts)

    def _count_cells(
        self, row_ids: np.ndarray, hashed_ngrams: Iterator[tuple], merge: bool
    ) -> Iterator:
        if not merge:
            for features, in_bounds in hashed_ngrams:
                yield row_ids[in_bounds], features[in_bounds], np.broadcast_to(
                    1, np.count_nonzero(in_bounds)
                )
            return
        row_prefixes = (row_ids - row_ids[0]) << self.bits
        packed_keys = np.sort(
            np.concatenate(
                [
                    (row_prefixes | features)[in_bounds]
                    for features, in_bounds in hashed_ngrams
                ]
            )
        )
        starts, counts = find_runs(packed_keys)
        packed_keys = packed_keys[starts]
        features = (packed_keys & ((1 << self.bits) - 1)).astype(np.int64)
        yield (packed_keys >> self.bits) + row_ids[0], features, counts

    def sparse_counts(self, texts: pa.Array, merge: bool = True) -> Iterator[tuple]:
        """Yield ``(row_ids, features, counts)`` chunks of the text-by-feature matrix, sorted by row.

        Texts are lower-cased. A long text spans multiple chunks, whose counts must be summed. With
        ``merge=False``, each occurrence is a separate entry, which avoids sorting the chunk.
        """
        for row_ids, hashed_ngrams in self.by_character(texts):
            yield from self._count_cells(row_ids, hashed_ngrams, merge)


class LanguageModel(NamedTuple):
    """Naive Bayes model with per-language log priors and language-by-feature log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NGramHasher

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of summed n-gram log probabilities."""
        totals = np.zeros((len(texts), len(self.languages)))
        if len(self.languages) > _SMALL_MODEL_LANGUAGES:
            for row_ids, features, counts in self.ngrams.sparse_counts(texts):
                starts, _ = find_runs(row_ids)
                for total, weights in zip(totals.T, self.log_probabilities):
                    total[row_ids[starts]] += np.add.reduceat(
                        weights[features] * counts, starts
                    )
            return totals
        weights_by_feature = np.ascontiguousarray(self.log_probabilities.T)
        chunk_size = min(_CHARS_PER_CHUNK, _WEIGHTS_PER_CHUNK // len(self.languages))
        for row_ids, hashed_ngrams in self.ngrams.by_character(texts, chunk_size):
            starts, _ = find_runs(row_ids)
            for features, in_bounds in hashed_ngrams:
                weights = weights_by_feature.take(features, axis=0)
                weights[np.flatnonzero(~in_bounds)] = 0
                totals[row_ids[starts]] += np.add.reduceat(
                    weights, starts, dtype=np.float64
                )
        return totals

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``lang`` of each text and its posterior probability as ``score``."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self._log_likelihoods(texts) + self.log_priors
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            log_joint = log_joint[has_letter]
            best_idx[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def _count_ngrams(
    batches: RecordBatches, languages: list[str], ngrams: NGramHasher
) -> Iterator[tuple]:
    """Count n-grams one language at a time, so that its counters stay in the CPU cache."""
    for batch in split_batches_by_bytes(batches, "text", _GROUPING_BATCH_BYTES):
        labels = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for label in np.unique(labels):
            texts = batch["text"].filter(labels == label)
            for _, features, counts in ngrams.sparse_counts(texts, merge=False):
                yield label << ngrams.bits | features, counts


def train_language_model(
    docs: DataFrame, *, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``text`` and ``lang``.

    Rows are not deduplicated. ``smoothing`` is added to every count. With no usable rows, the model
    has no languages. Raises ``ValueError`` if the label count would exceed ``MAX_MODEL_CELLS``
    matrix entries.
    """
    training_df = (
        docs.select("lang", "text").dropna().withColumn("text", make_valid_utf8("text"))
    )
    max_languages = MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        sorted(training_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {ngrams.bits} hash bits"
        )
    languages = list(doc_counts)
    if not languages:
        return LanguageModel(
            [], np.zeros(0), np.zeros((0, 1 << ngrams.bits), np.float32), ngrams
        )
    counts = aggregate_slot_counts(
        training_df, len(languages) << ngrams.bits, _count_ngrams, languages, ngrams
    )
    counts = counts.reshape(len(languages), -1) + smoothing
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(priors), np.log(probabilities, dtype=np.float32), ngrams
    )


def _add_language_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    languages, log_priors, weights, ngrams = model
    # Broadcast the matrix in the memory layout used for scoring, so tasks do not have to copy it.
    order = "C" if len(languages) > _SMALL_MODEL_LANGUAGES else "F"
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        np.asarray(weights, order=order)
    )

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(
            languages, log_priors, broadcast_weights.value, ngrams
        ).predict(texts)

    return prefix_columns(docs).withColumn(
        "guess", predict(make_valid_utf8("row_text"))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to each document, based only on its full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. There is no shuffle and ids
    are ignored, so duplicate rows get the same prediction. Other columns pass through unless an
    output column has the same name. Empty input produces empty output.
    """
    return restore_columns(
        _add_language_prediction(docs, model),
        lang_pred="guess.lang",
        score="guess.score",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows that contain a letter and score at least ``min_score``.

    A model with no languages cannot score texts, so every row that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(docs["text"].rlike(_LETTER_PATTERN))
    condition = (
        f"guess.lang <> '{UNDETERMINED_LANGUAGE}' AND guess.score >= {min_score}"
    )
    return restore_columns(_add_language_prediction(docs, model).where(condition))
