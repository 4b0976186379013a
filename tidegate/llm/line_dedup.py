"""Line deduplication by an exact set-similarity join.

Each line is treated as a set of words, ordered by ascending frequency. Similar lines must share
words near the start of that order, so only these prefixes are shuffled, and candidate pairs pass
length and positional filters before their Jaccard similarity is verified (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Two further filters are also lossless: a
parity signature gives a lower bound on the number of differing words, and long lines, which
saturate the signature, get an extended prefix in which they must share several words.

A single earlier match is enough to remove a line. Each line is therefore verified against its best
candidate first, which resolves large duplicate groups without enumerating their pairs. Only the
remaining lines are compared with all of their candidates.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    split_batches_by_bytes,
    iter_index_pairs,
    map_batches,
    concat_ranges,
    assign_run_ids,
    find_runs,
    rebatch_by_group,
)
from tidegate.llm.counters import aggregate_slot_counts
from tidegate.llm.parcels import (
    PACKED_RECORDS_DDL,
    to_structured_array,
    estimate_bucket_count,
    deliver,
    pack_records,
    unpack_records,
)
from tidegate.llm.rows import add_surrogate_key, restore_columns
from tidegate.llm.staging import Workspace, stage
from tidegate.llm.tiles import partition_into_tiles
from tidegate.llm.words import hash_words
from tidegate.operators.frames import (
    with_columns,
    with_expensive_columns,
    union_by_name,
    aggregate_by,
)
from tidegate.operators.keyed import lookup_join

# An entry is one word of a line's prefix. ``reach`` is an upper bound on the overlap for a match at that word.
_INT_COLUMNS = ("token", "line_no", "size", "reach")
_BIGINT_COLUMNS = ("line_id", "key", "low_bits", "high_bits")
_ENTRY_DDL = ", ".join(
    [
        *(f"{name} int" for name in _INT_COLUMNS),
        *(f"{name} bigint" for name in _BIGINT_COLUMNS),
    ]
)
_ENTRY_DTYPE = np.dtype(
    [(name, "<i4") for name in (*_INT_COLUMNS, "slice")]
    + [(n, "<i8") for n in _BIGINT_COLUMNS]
)

_TEXT_BYTES_PER_BATCH = 4 << 20
_CACHE_BLOCK_BYTES = 1 << 18
_WORDS_PER_EXTRA_MATCH = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = (1 << 32) - 1
_NO_MATCH_SENTINEL = np.iinfo(np.int64).max
_SPLIT_LINES_SQL = r"split(row_text, '\n')"
_HAS_WORD = r"line RLIKE '\\S'"


def _count_words(batches: RecordBatches, n_slots: int) -> Iterator[tuple]:
    for batch in split_batches_by_bytes(batches, "line", _CACHE_BLOCK_BYTES):
        yield (hash_words(batch["line"])[0] & (n_slots - 1)).view(np.int64), 1


def _rank_words_by_frequency(
    hashes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's rank by (frequency, hash), and the hash and frequency at each rank."""
    hash_order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[hash_order])
    unique_hashes = hashes[hash_order[run_starts]]
    counts = frequencies[unique_hashes & (len(frequencies) - 1)].astype(np.uint64)
    indices = np.arange(len(unique_hashes))
    frequency_order = (
        np.sort(counts << 32 | indices.view(np.uint64)).view(np.int64)
        & _LOW_32_BITS_MASK
    )
    unique_ranks = np.empty_like(frequency_order)
    ranks = np.empty_like(hash_order)
    unique_ranks[frequency_order] = indices
    ranks[hash_order] = np.repeat(unique_ranks, run_lengths)
    return ranks, unique_hashes[frequency_order], counts[frequency_order]


def _build_prefix_entries(
    batch: pa.RecordBatch, frequencies: np.ndarray, threshold: Fraction, tile_rows: int
) -> np.ndarray:
    """Build each line's prefix entries, salting frequent words into slices numbered from 1."""
    hashes, n_words = hash_words(batch["line"])
    word_ranks, hashes, counts = _rank_words_by_frequency(hashes, frequencies)
    line_words = np.sort(np.repeat(np.arange(len(batch)) << 32, n_words) | word_ranks)
    line_words = line_words[find_runs(line_words)[0]]
    (starts, sizes), word_ranks = (
        find_runs(line_words >> 32),
        line_words & _LOW_32_BITS_MASK,
    )

    bits = np.uint64(1) << (hashes >> 58)
    is_high = hashes >> 57 & 1
    low_bits = np.bitwise_xor.reduceat((bits * (1 - is_high))[word_ranks], starts)
    high_bits = np.bitwise_xor.reduceat((bits * is_high)[word_ranks], starts)

    initial_overlap_bound = sizes + sizes // _WORDS_PER_EXTRA_MATCH
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    positions = concat_ranges(
        starts, np.minimum(initial_overlap_bound - min_overlap + 1, sizes)
    )
    positions = positions[counts[word_ranks[positions]] > 1]
    lines = line_words[positions] >> 32
    word_ranks = word_ranks[positions]
    line_ids, keys, line_numbers = to_numpy_arrays(batch, "line_id", "key", "line_no")
    salt = (
        line_ids[lines].view(np.uint64) ^ hashes[word_ranks]
    ) * _HASH_MULTIPLIER >> 32
    n_slices = (counts[word_ranks] - 1) // tile_rows + 1
    return to_structured_array(
        _ENTRY_DTYPE,
        token=hashes[word_ranks],
        slice=np.where(n_slices > 1, 1 + salt % n_slices, 0),
        line_id=line_ids[lines],
        key=keys[lines],
        line_no=line_numbers[lines],
        size=sizes[lines],
        reach=initial_overlap_bound[lines] - (positions - starts[lines]),
        low_bits=low_bits[lines],
        high_bits=high_bits[lines],
    )


def _by_word(entries: np.ndarray, n_buckets: int) -> dict:
    return pack_records(
        entries, entries["token"].astype(np.int64) + entries["slice"], n_buckets
    )


def _bucket_prefix_entries(
    batches: RecordBatches,
    frequencies: Broadcast,
    threshold: Fraction,
    tile_rows: int,
    n_buckets: int,
) -> Iterator[dict]:
    for batch in split_batches_by_bytes(batches, "line", _TEXT_BYTES_PER_BATCH):
        chunks = split_batches_by_bytes([batch], "line", _CACHE_BLOCK_BYTES)
        entries = np.concatenate(
            [
                _build_prefix_entries(chunk, frequencies.value, threshold, tile_rows)
                for chunk in chunks
            ]
        )
        yield _by_word(entries, n_buckets)


def _generate_candidate_pairs(
    entries: Mapping[str, np.ndarray], groups: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(later, earlier, signature distance)`` for pairs within a group that pass all filters."""
    p, q = threshold.numerator, threshold.denominator
    sort_keys = groups << 32 | entries["size"]
    order = np.argsort(sort_keys)
    sorted_keys = sort_keys[order]
    groups = groups[order] << 32
    columns = ("key", "line_no", "size", "reach", "low_bits", "high_bits")
    keys, line_numbers, sizes, overlap_bounds, low, high = (
        entries[c].astype(np.int64)[order] for c in columns
    )

    # A pair needs an overlap of t / (1 + t) of its combined size. The larger line probes for the
    # smaller one, within the size range allowed by the length and positional filters.
    indexed = np.flatnonzero(overlap_bounds * (p + q) >= 2 * p * sizes)
    max_candidate_size = overlap_bounds * (p + q) // p - sizes
    starts = np.searchsorted(sorted_keys[indexed], groups | -(-sizes * p // q))
    stops = np.searchsorted(
        sorted_keys[indexed], groups | np.minimum(max_candidate_size, sizes), "right"
    )
    stops = np.minimum(stops, np.searchsorted(indexed, np.arange(len(order))))
    for x, y in iter_index_pairs(starts, stops):
        y = indexed[y]
        distances = np.bitwise_count((low[x] ^ low[y]).view(np.uint64)).astype(np.int64)
        distances += np.bitwise_count((high[x] ^ high[y]).view(np.uint64))
        is_candidate = sizes[x] <= max_candidate_size[y]
        is_candidate &= distances * (p + q) <= (sizes[x] + sizes[y]) * (q - p)
        x, y = x[is_candidate], y[is_candidate]
        x_is_later = (keys[x] > keys[y]) | (
            (keys[x] == keys[y]) & (line_numbers[x] > line_numbers[y])
        )
        later, earlier = np.where(x_is_later, (x, y), (y, x))
        yield order[later], order[earlier], distances[is_candidate]


def _prune_unmatched_entries(
    batches: RecordBatches, threshold: Fraction
) -> Iterator[dict]:
    """Keep entries that are in a candidate pair or may match in another slice of the same word."""
    for entries in unpack_records(batches, _ENTRY_DTYPE):
        group_keys = entries["token"].astype(np.int64) << 32 | entries["slice"]
        order = np.argsort(group_keys)
        entries, groups = entries.take(order), assign_run_ids(group_keys[order])
        keep_mask, best_match = entries["slice"] > 0, np.full(
            len(entries), _NO_MATCH_SENTINEL
        )
        for later, earlier, distances in _generate_candidate_pairs(
            entries, groups, threshold
        ):
            keep_mask[later] = keep_mask[earlier] = True
            np.minimum.at(best_match, later, distances << 32 | earlier)
        line_ids = entries["line_id"]
        best_match = best_match[keep_mask]
        is_unmatched = best_match == _NO_MATCH_SENTINEL
        yield {
            **{
                name: entries[name][keep_mask]
                for name in (*_INT_COLUMNS, *_BIGINT_COLUMNS)
            },
            "partner": pa.array(
                line_ids[np.where(is_unmatched, 0, best_match & _LOW_32_BITS_MASK)],
                mask=is_unmatched,
            ),
            "distance": pa.array(
                (best_match >> 32).astype(np.int32), mask=is_unmatched
            ),
        }


def _reslice_hot_tokens(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Return the entries of tokens with more than ``tile_rows`` entries, salted into new slices."""
    slice_counts = aggregate_by(
        entries, ["token"], n_slices=f"ceil(count(*) / {tile_rows})"
    )
    hot_entries = lookup_join(
        entries, slice_counts.where("n_slices > 1"), ["token"], "inner"
    )
    return with_columns(
        hot_entries, slice="pmod(xxhash64(token, line_id), n_slices)"
    ).select(*_ENTRY_DTYPE.names)


def _rebucket_entries(batches: RecordBatches, n_buckets: int) -> Iterator[dict]:
    for batch in batches:
        columns = dict(
            zip(_ENTRY_DTYPE.names, to_numpy_arrays(batch, *_ENTRY_DTYPE.names))
        )
        yield _by_word(to_structured_array(_ENTRY_DTYPE, **columns), n_buckets)


def _generate_remaining_candidates(
    batches: RecordBatches, threshold: Fraction
) -> Iterator[dict]:
    for batch, tiles in rebatch_by_group(batches, ["token", "tile"]):
        entries = {
            name: batch[name].to_numpy() for name in (*_INT_COLUMNS, *_BIGINT_COLUMNS)
        }
        ids, sizes, is_indexed, is_probe = to_numpy_arrays(
            batch, "line_id", "size", "resident", "visitor"
        )
        for later, earlier, _ in _generate_candidate_pairs(entries, tiles, threshold):
            is_candidate = (
                is_probe[later] & is_indexed[earlier] & (ids[later] != ids[earlier])
            )
            later = later[is_candidate]
            earlier = earlier[is_candidate]
            min_matches = (
                1 + np.minimum(sizes[later], sizes[earlier]) // _WORDS_PER_EXTRA_MATCH
            )
            min_matches = np.minimum(
                min_matches, sizes[later] * threshold.numerator // threshold.denominator
            )
            yield {
                "line_id": ids[later],
                "partner": ids[earlier],
                "needed": min_matches,
            }


def _verify_candidates(batches: RecordBatches, threshold: Fraction) -> Iterator[dict]:
    def is_similar(line: bytes, other: bytes) -> bool:
        left = set(line.lower().split())
        right = set(other.lower().split())
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    for batch in split_batches_by_bytes(batches, "line", _TEXT_BYTES_PER_BATCH):
        match_mask = list(map(is_similar, *to_numpy_arrays(batch, "line", "other")))
        yield {"line_id": batch["line_id"].filter(match_mask)}


def _verified(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``line_id`` of each candidate pair that meets the Jaccard threshold."""
    candidate_texts = texts.selectExpr("line_id AS partner", "line AS other")
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["line_id"], "inner"),
        candidate_texts,
        ["partner"],
        "inner",
    )
    return map_batches(text_pairs, "line_id bigint", _verify_candidates, threshold)


def _find_near_duplicate_lines(
    lines: DataFrame,
    threshold: Fraction,
    frequency_bits: int,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that is a near duplicate of an earlier one."""
    n_slots = 1 << frequency_bits
    counts = aggregate_slot_counts(lines.select("line"), n_slots, _count_words, n_slots)
    frequencies = lines.sparkSession.sparkContext.broadcast(
        counts.clip(0, _LOW_32_BITS_MASK).astype("u4")
    )
    # The total word count is an upper bound on the number of entries.
    n_buckets = estimate_bucket_count(lines.sparkSession, int(counts.sum()))
    packed_entries = map_batches(
        lines,
        PACKED_RECORDS_DDL,
        _bucket_prefix_entries,
        frequencies,
        threshold,
        tile_rows,
        n_buckets,
    )

    def shuffle_and_prune(packed_entries: DataFrame) -> DataFrame:
        ddl = f"{_ENTRY_DDL}, partner bigint, distance int"
        return map_batches(
            deliver(packed_entries), ddl, _prune_unmatched_entries, threshold
        )

    def verify_best_candidates(entries: DataFrame) -> DataFrame:
        best_candidates = aggregate_by(
            entries.dropna(), ["line_id"], partner="min_by(partner, distance)"
        )
        return workspace.keep(_verified(best_candidates, texts, threshold))

    entries = workspace.keep(shuffle_and_prune(packed_entries))
    frequencies.unpersist()
    candidate_lines = lines.join(
        entries.select("line_id").distinct(), "line_id", "left_semi"
    )
    texts = workspace.keep(
        candidate_lines.selectExpr("line_id", "CAST(line AS binary) AS line")
    )
    duplicates = new_duplicates = verify_best_candidates(entries)
    # A very large duplicate group leaves the first line of each slice unmatched. Reslice and repeat while many remain.
    while new_duplicates.count() > tile_rows:
        hot_entries = workspace.keep(
            _reslice_hot_tokens(
                entries.join(duplicates, "line_id", "left_anti"), tile_rows
            )
        )
        if hot_entries.isEmpty():
            break
        new_duplicates = verify_best_candidates(
            shuffle_and_prune(
                map_batches(
                    hot_entries, PACKED_RECORDS_DDL, _rebucket_entries, n_buckets
                )
            )
        )
        duplicates = union_by_name(duplicates, new_duplicates)

    flagged_entries = entries.drop("partner", "distance").join(
        with_columns(duplicates, visitor="false"), "line_id", "left"
    )
    flagged_entries = with_columns(
        flagged_entries, resident="true", visitor="visitor IS NULL"
    )
    prefix_matches = map_batches(
        partition_into_tiles(
            flagged_entries, ["token"], "line_id", tile_rows, workspace
        ),
        "line_id bigint, partner bigint, needed int",
        _generate_remaining_candidates,
        threshold,
    )
    pairs = aggregate_by(
        prefix_matches, ["line_id", "partner"], enough="count(*) >= min(needed)"
    )
    return union_by_name(duplicates, _verified(pairs.where("enough"), texts, threshold))


def dedup_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    frequency_bits: int = 22,
    tile_rows: int = 2048,
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Returns each document with its remaining ``text``, its original ``n_lines`` and the zero-based
    indices of its ``removed_lines``. Lines are split on line feeds and words on ASCII whitespace,
    with A to Z lowercased. Lines are ordered by ``doc_id``, then line number, and an earlier line
    counts as a match even if it is removed itself. Lines and texts are never truncated.

    Blank lines are always kept. A null text stays null and has no lines. Null ids sort last, and a
    duplicate row is treated as a later document, so its lines are removed. Other columns pass
    through unless an output column has the same name. Empty input produces empty output.

    The last two arguments only affect performance. Word frequencies are estimated with
    ``2 ** frequency_bits`` hashed four-byte counters, which are broadcast, and posting lists of
    more than ``tile_rows`` lines are split.
    """
    if not 0.001 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.001 to 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    df = add_surrogate_key(docs)
    nonblank_lines = df.selectExpr(
        "key", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    ).where(_HAS_WORD)
    distinct_lines = aggregate_by(
        nonblank_lines, ["xxhash64(line)", "line"], first="min(struct(key, line_no))"
    )
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.keep(
            distinct_lines.selectExpr(
                "monotonically_increasing_id() AS line_id", "first.*", "line"
            )
        )
        duplicates = _find_near_duplicate_lines(
            lines, exact_threshold, frequency_bits, tile_rows, workspace
        )
        retained_lines = lines.join(duplicates.distinct(), "line_id", "left_anti")
        retained_by_doc = stage(
            aggregate_by(retained_lines, ["key"], originals="collect_list(line_no)")
        )

    blank_indices_sql = (
        f"array_compact(transform(lines, (line, i) -> IF({_HAS_WORD}, NULL, i)))"
    )
    df = with_expensive_columns(
        df.join(retained_by_doc, "key", "left"),
        lines=f"coalesce({_SPLIT_LINES_SQL}, array())",
    )
    df = with_expensive_columns(
        df,
        kept=f"sort_array(concat(coalesce(originals, array()), {blank_indices_sql}))",
    )
    return restore_columns(
        df,
        text=r"IF(size(lines) = 0, NULL, array_join(transform(kept, i -> lines[i]), '\n'))",
        n_lines="size(lines)",
        removed_lines="array_except(transform(lines, (line, i) -> i), kept)",
    )
