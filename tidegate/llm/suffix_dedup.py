"""Exact substring deduplication with per-shard suffix arrays merged by binary search.

A window is a substring of the minimum match length. Its anchor (minimizer) is the minimum hash of
its n-grams, so equal windows have equal anchors. Anchors only select candidates; every removal is
verified by comparing bytes.

1. Filter out text whose anchors are unique, since it cannot match any other text.
2. Pack the remaining regions into shards, co-locating similar ones. Each shard's suffix array and
   LCP array identify the duplicate windows within it.
3. Partition the rest of each suffix array by anchor, as short sorted runs with their text, and
   merge the runs from all shards by binary search. This avoids comparing whole shards pairwise.
4. Remove the bytes covered by duplicate windows from their documents.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    build_binary_array,
    split_batches_by_bytes,
    read_uint64_windows,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    get_binary_buffers,
    find_runs,
)
from tidegate.llm.parcels import (
    PACKED_RECORDS_DDL,
    to_structured_array,
    estimate_bucket_count,
    deliver,
    pack_records,
    unpack_records_in_chunks,
)
from tidegate.llm.rows import add_surrogate_key
from tidegate.llm.staging import Workspace, get_shuffle_partitions, spread, stage
from tidegate.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    compute_lcp_array,
    invert_suffix_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by

# A run of ``n`` windows in one document, at consecutive byte offsets from ``start``.
_WINDOWS_DDL = "key bigint, start int, n int"
_DEDUP_RESULT_DDL = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
_ANCHOR_RUN_DTYPE = np.dtype(
    [("anchor", "<i8"), ("key", "<i8"), ("start", "<i4"), ("n", "<i4"), ("recurs", "?")]
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_ANCHORS_PER_WINDOW_LENGTH = 3
_CACHE_BLOCK_BYTES = 1 << 16
_SHARDS_PER_BATCH = 128
_ANCHOR_RUNS_PER_CHUNK = 1 << 19
_TEXT_BYTES_PER_BATCH = 4 << 20
_WINDOW_BYTES_PER_BATCH = 48 << 20


class Shard:
    """Document segments ``(key, start, bytes)``, concatenated in corpus order."""

    def __init__(self, segments: list[tuple[int, int, bytes]], length: int) -> None:
        keys, starts, texts = zip(*sorted(segments))
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self._keys = np.array(keys)
        self._starts = np.array(starts)
        self._offsets = counts_to_offsets(np.fromiter(map(len, texts), np.int64))
        self.windows = concat_ranges(
            self._offsets[:-1], np.diff(self._offsets) - length + 1
        )

    def locate(self, positions: np.ndarray) -> dict:
        """Map each shard position to its document ``key`` and ``start`` offset in that document."""
        segment_idx = np.searchsorted(self._offsets, positions, "right") - 1
        starts = self._starts[segment_idx] + positions - self._offsets[segment_idx]
        return {"key": self._keys[segment_idx], "start": starts}

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at each position and the position of each window's minimum hash."""
        ngram_size = 1 << (max(self.length // 3, 1).bit_length() - 1)
        width = min(ngram_size, 8)
        hashes = (
            read_uint64_windows(self.data) & ((1 << 8 * width) - 1)
        ) * _HASH_MULTIPLIER
        while width < ngram_size:
            hashes = (
                (hashes ^ hashes >> 29)[:-width] * 3 + hashes[width:]
            ) * _HASH_MULTIPLIER
            width *= 2
        minimizers = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, self.length - ngram_size + 1 - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        return hashes.view(np.int64), minimizers.view(np.int64) & ((1 << 24) - 1)


def _build_shards(
    batches: RecordBatches, length: int, shard_bytes: int
) -> Iterator[Shard]:
    """Pack rows into shards, splitting long rows so that each window is in exactly one segment."""
    segments, size = [], 0
    for batch in split_batches_by_bytes(batches, "data", _TEXT_BYTES_PER_BATCH):
        for key, start, data in zip(
            *(c.tolist() for c in to_numpy_arrays(batch, "key", "start", "data"))
        ):
            for offset in range(0, len(data) - length + 1, shard_bytes - length + 1):
                segment = data[offset : offset + shard_bytes]
                if size + len(segment) > shard_bytes:
                    yield Shard(segments, length)
                    segments, size = [], 0
                segments.append((key, start + offset, segment))
                size += len(segment)
    if segments:
        yield Shard(segments, length)


def _find_consecutive_runs(
    positions: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive positions with equal ``group_keys``."""
    return find_runs(positions - np.arange(len(positions)), *group_keys)


def _build_anchor_runs(shard: Shard) -> np.ndarray:
    """Group consecutive windows into runs by anchor. Set ``recurs`` if it repeats within the run."""
    hashes, anchor_positions = shard.anchors()
    anchor_positions = anchor_positions[shard.windows]
    starts, counts = _find_consecutive_runs(shard.windows, hashes[anchor_positions])
    return to_structured_array(
        _ANCHOR_RUN_DTYPE,
        **shard.locate(shard.windows[starts]),
        n=counts,
        anchor=hashes[anchor_positions[starts]],
        recurs=anchor_positions[starts] != anchor_positions[starts + counts - 1],
    )


def _mark_repeated_anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by anchor and flag shared anchors. Return the runs and each anchor's first index."""
    runs = runs.take(np.argsort(runs["anchor"]))
    first_idx, counts = find_runs(runs["anchor"])
    runs["recurs"] |= np.repeat(counts > 1, counts)
    return runs, first_idx


def _bucket_anchor_runs(
    batches: RecordBatches, length: int, shard_bytes: int, n_buckets: int
) -> Iterator[dict]:
    """Bucket runs by anchor, salting all but each anchor's first run in a batch of shards."""
    shard_runs = map(_build_anchor_runs, _build_shards(batches, length, shard_bytes))
    for shard_batch in batched(shard_runs, _SHARDS_PER_BATCH):
        runs, first_idx = _mark_repeated_anchors(np.concatenate(shard_batch))
        salt = np.arange(len(runs), dtype=np.uint64)
        salt[first_idx] = 0
        bucket_hashes = runs["anchor"].astype(np.uint64) * _HASH_MULTIPLIER >> 24
        yield pack_records(runs, bucket_hashes + salt, n_buckets)


def _find_candidate_windows(
    batches: RecordBatches, at_once: int = _ANCHOR_RUNS_PER_CHUNK
) -> Iterator[dict]:
    """Yield the runs whose anchor repeats, retaining only one run per anchor between chunks."""
    for chunks in unpack_records_in_chunks(batches, _ANCHOR_RUN_DTYPE, at_once):
        seen = np.zeros(0, _ANCHOR_RUN_DTYPE)
        for chunk in chunks:
            runs, first_idx = _mark_repeated_anchors(np.concatenate((seen, chunk)))
            candidates = runs.compress(runs["recurs"] & (runs["n"] > 0))
            yield {name: candidates[name] for name in ("key", "start", "n", "anchor")}
            # An emitted run is retained with zero windows, only to record that its anchor was seen.
            seen = runs.take(first_idx)
            seen["n"][seen["recurs"]] = 0


def _merge_window_spans(windows: pa.ListArray, length: int) -> tuple[np.ndarray, ...]:
    """Merge each row's sorted windows into maximal byte spans.

    Returns each span's row index, start, end and first entry index.
    """
    entries = windows.flatten()
    row_idx = np.repeat(
        np.arange(len(windows)), windows.value_lengths().fill_null(0).to_numpy()
    )
    starts = row_idx << 32 | entries.field("start").to_numpy()
    ends = np.maximum.accumulate(starts + entries.field("n").to_numpy() + length - 1)
    first_idx = np.flatnonzero(starts > np.concatenate(([-1], ends))[:-1])
    last_idx = np.append(first_idx, len(starts))[1:] - 1
    base = row_idx[first_idx] << 32
    return (
        row_idx[first_idx],
        starts[first_idx] - base,
        ends[last_idx] - base,
        first_idx,
    )


def _extract_regions(batches: RecordBatches, length: int) -> Iterator[dict]:
    for batch in split_batches_by_bytes(batches, "data", _TEXT_BYTES_PER_BATCH):
        keys, texts = to_numpy_arrays(batch, "key", "data")
        row_idx, starts, ends, first_idx = _merge_window_spans(batch["windows"], length)
        anchors = batch["windows"].flatten().field("anchor").to_numpy()
        yield {
            "key": keys[row_idx],
            "start": starts,
            "data": [
                text[start:end]
                for text, start, end in zip(texts[row_idx], starts, ends)
            ],
            "anchor": np.minimum.reduceat(anchors, first_idx),
        }


def _build_sorted_runs(
    shard: Shard, positions: np.ndarray, suffix_array: np.ndarray
) -> dict:
    """Group adjacent windows into runs by anchor, each with its text and offsets in suffix order."""
    hashes, anchor_positions = shard.anchors()
    starts, counts = _find_consecutive_runs(positions, anchor_positions[positions])
    run_positions = positions[starts]
    sizes = counts + shard.length - 1
    sort_keys = np.sort(
        np.repeat(run_positions, counts) << 32
        | invert_suffix_array(suffix_array)[positions]
    )
    suffixes = (suffix_array[sort_keys & 0xFFFFFFFF] - (sort_keys >> 32)).astype(
        np.int32
    )
    return {
        **shard.locate(run_positions),
        "n": counts,
        "anchor": hashes[anchor_positions[run_positions]],
        "data": build_binary_array(
            shard.data[concat_ranges(run_positions, sizes)], counts_to_offsets(sizes)
        ),
        "suffixes": pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), suffixes
        ),
    }


def _index_shards(
    batches: RecordBatches, length: int, shard_bytes: int
) -> Iterator[dict]:
    """Yield each shard's first occurrences as sorted runs, then its duplicates with a null anchor."""
    for shard in _build_shards(batches, length, shard_bytes):
        suffix_array = build_suffix_array(shard.data, length)
        group_starts = np.flatnonzero(
            compute_lcp_array(shard.data, suffix_array, length) < length
        )
        sentinel = len(shard.data)
        positions = np.full(sentinel, sentinel, np.int32)
        positions[shard.windows] = shard.windows
        is_first = np.zeros(sentinel + 1, bool)
        is_first[np.minimum.reduceat(positions[suffix_array], group_starts)] = True
        is_first = is_first[shard.windows]
        yield _build_sorted_runs(shard, shard.windows[is_first], suffix_array)
        duplicates = shard.windows[~is_first]
        starts, counts = _find_consecutive_runs(duplicates)
        null_columns = dict.fromkeys(
            ("anchor", "data", "suffixes"), [None] * len(starts)
        )
        yield {**shard.locate(duplicates[starts]), "n": counts, **null_columns}


def _merge_shards(batches: RecordBatches, length: int) -> Iterator[dict]:
    """Yield the windows that have an earlier occurrence in another shard.

    If a group spans batches, its merged run is carried over to the next batch.
    """
    windows = np.zeros((0, length), np.uint8)
    locations = np.zeros((0, 2), np.int64)
    last_group = None
    for batch in split_batches_by_bytes(
        batches, "data", _WINDOW_BYTES_PER_BATCH // length
    ):
        group_ids, keys, starts = to_numpy_arrays(batch, "meeting", "key", "start")
        data, offsets = get_binary_buffers(batch["data"])
        suffixes = batch["suffixes"].flatten().to_numpy()
        row_idx = np.repeat(
            np.arange(len(batch)), batch["suffixes"].value_lengths().to_numpy()
        )
        n_carried = len(windows) if group_ids[0] == last_group else 0
        new_windows = sliding_window_view(data, length)[offsets[row_idx] + suffixes]
        new_locations = np.column_stack((keys[row_idx], starts[row_idx] + suffixes))
        windows = np.concatenate((windows[:n_carried], new_windows))
        locations = np.concatenate((locations[:n_carried], new_locations))
        row_idx = np.concatenate((np.full(n_carried, -1), row_idx))
        duplicates, merged = merge_sorted_runs(
            windows, group_ids[row_idx.clip(0)], row_idx, locations
        )
        keys, starts = locations[duplicates][
            np.lexsort(locations[duplicates].T[::-1])
        ].T
        first_idx, counts = _find_consecutive_runs(starts, keys)
        yield {"key": keys[first_idx], "start": starts[first_idx], "n": counts}
        windows = windows[merged]
        locations = locations[merged]
        last_group = group_ids[-1]


def _partition_runs_for_merge(
    sorted_runs_df: DataFrame, runs_per_merge: int, workspace: Workspace
) -> DataFrame:
    """Partition runs by anchor, splitting skewed anchors by window hash."""
    part_counts_df = aggregate_by(
        sorted_runs_df, ["anchor"], n_parts=f"ceil(count(*) / {runs_per_merge})"
    )
    df = sorted_runs_df.join(
        workspace.keep(part_counts_df.where("n_parts > 1")), "anchor", "left"
    )
    window_expr = "substring(data, suffix + 1, length(data) - n + 1)"
    parts_expr = (
        f"transform(suffixes, suffix -> pmod(xxhash64({window_expr}), n_parts))"
    )
    df = with_columns(df, parts=f"IF(n_parts IS NULL, array(0L), {parts_expr})")
    df = df.selectExpr("*", "explode(array_distinct(parts)) AS part").selectExpr(
        "xxhash64(anchor, part) AS meeting",
        "key",
        "start",
        "data",
        "IF(n_parts IS NULL, suffixes, filter(suffixes, (_, i) -> parts[i] = part)) AS suffixes",
    )
    return spread(df, "meeting").sortWithinPartitions("meeting")


def _remove_duplicate_spans(batches: RecordBatches, length: int) -> Iterator[dict]:
    for batch in split_batches_by_bytes(batches, "data", _TEXT_BYTES_PER_BATCH):
        data, offsets = get_binary_buffers(batch["data"])
        row_idx, starts, ends, _ = _merge_window_spans(batch["windows"], length)
        boundaries = np.column_stack((starts, ends)) + offsets[row_idx, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": build_binary_array(
                data[keep_mask],
                offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }


def _find_candidate_regions(
    texts_df: DataFrame, length: int, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the text regions covered by windows whose anchor occurs more than once."""
    (n_bytes,) = texts_df.selectExpr("coalesce(sum(length(data)), 0)").first()
    n_buckets = estimate_bucket_count(
        texts_df.sparkSession, _ANCHORS_PER_WINDOW_LENGTH * n_bytes // length
    )
    # Sort so that a retried task builds the same shards and therefore the same salts.
    sorted_df = texts_df.selectExpr("key", "0 AS start", "data").sortWithinPartitions(
        "key"
    )
    shard_bytes = min(shard_bytes, max(_CACHE_BLOCK_BYTES, 2 * length))
    packed_df = map_batches(
        sorted_df,
        PACKED_RECORDS_DDL,
        _bucket_anchor_runs,
        length,
        shard_bytes,
        n_buckets,
    )
    windows_df = map_batches(
        deliver(packed_df), f"{_WINDOWS_DDL}, anchor bigint", _find_candidate_windows
    )
    windows_expr = "sort_array(collect_list(struct(start, n, anchor)))"
    candidates_df = workspace.keep(
        aggregate_by(windows_df, ["key"], windows=windows_expr)
    )
    ddl = "key bigint, start int, data binary, anchor bigint"
    return workspace.keep(
        map_batches(texts_df.join(candidates_df, "key"), ddl, _extract_regions, length)
    )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 19,
    runs_per_merge: int = 2048,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches are
    computed on the original input and may overlap, but never cross documents. Returns one row per
    document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)``, the
    ``kept`` bytes, and their decoded ``text``, where partially removed characters become U+FFFD.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last, and a
    duplicate row counts as a later document. Other columns are ignored. Empty input returns an
    empty DataFrame. ``shard_bytes`` and ``runs_per_merge`` bound task memory and do not affect
    the result.
    """
    if not 2 <= min_bytes <= shard_bytes // 2 or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(f"need 4 <= 2 * min_bytes <= shard_bytes <= {MAX_SHARD_BYTES}")
    spark = docs.sparkSession
    texts_df = add_surrogate_key(docs).selectExpr(
        "key",
        "CAST(row_doc_id AS bigint) AS doc_id",
        "binary(coalesce(row_text, '')) AS data",
    )
    with Workspace(spark) as workspace:
        regions_df = _find_candidate_regions(
            texts_df, min_bytes, shard_bytes, workspace
        )
        # Long regions have the smallest anchors. Rehash to avoid skewing them into one task.
        regions_df, sort_cols = with_columns(regions_df, anchor="xxhash64(anchor)"), (
            "anchor",
            "key",
            "start",
        )
        n_partitions = get_shuffle_partitions(spark)
        indexed_df = map_batches(
            regions_df.repartitionByRange(
                n_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols),
            f"{_WINDOWS_DDL}, anchor bigint, data binary, suffixes array<int>",
            _index_shards,
            min_bytes,
            shard_bytes,
        )
        indexed_df = workspace.keep(indexed_df)
        within_shard_df = indexed_df.where("anchor IS NULL").select("key", "start", "n")
        merge_groups_df = _partition_runs_for_merge(
            indexed_df.where("anchor IS NOT NULL"), runs_per_merge, workspace
        )
        cross_shard_df = map_batches(
            merge_groups_df, _WINDOWS_DDL, _merge_shards, min_bytes
        )
        windows_expr = "sort_array(collect_list(struct(start, n)))"
        duplicates_df = stage(
            aggregate_by(
                union_by_name(within_shard_df, cross_shard_df),
                ["key"],
                windows=windows_expr,
            )
        )
    deduped_df = map_batches(
        texts_df.join(duplicates_df, "key", "left"),
        _DEDUP_RESULT_DDL,
        _remove_duplicate_spans,
        min_bytes,
    )
    return with_columns(deduped_df, text="make_valid_utf8(string(kept))")
