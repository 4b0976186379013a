"""Near-duplicate detection with SimHash fingerprints and an anchor-point similarity join.

The anchors are the codewords of a covering code, so every bit string is within the covering radius
of a home anchor. Any string at Hamming distance at most ``threshold`` from it is then within radius
plus threshold of that anchor. Each fingerprint is replicated to all anchors in that range and
compared only with the fingerprints that have the anchor as their home (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Using all 64 bits at once would need about 130,000 replicas per fingerprint. The bits and the
threshold are therefore split across blocks: a matching pair is within at least one block's threshold.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    iter_index_pairs,
    map_batches,
    rebatch_by_group,
)
from tidegate.llm.components import EDGES_DDL, find_component_roots, build_star_edges
from tidegate.llm.rows import add_surrogate_key, restore_columns
from tidegate.llm.salting import salted_lookup
from tidegate.llm.screens import split_by_bloom_filter
from tidegate.llm.staging import Workspace, spread, stage
from tidegate.llm.tiles import partition_into_tiles
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by

COVERING_RADIUS = 1

_HASH_SEED = 42
# Approximate cost of shuffling one replica, measured in comparisons.
_COMPARISONS_PER_COPY = 200
_TEXT_BYTES_PER_CHUNK = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles in chunks. A non-blank text under ``width`` words yields one shingle."""
    words, start, is_short = [], 0, True
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + _TEXT_BYTES_PER_CHUNK)
        stop = whitespace.end() if whitespace else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
        start = stop
    if is_short and words:
        yield iter([b" ".join(words)])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _compute_fingerprints(batches: RecordBatches, shingle_words: int) -> Iterator[dict]:
    for batch in batches:
        texts = (text.as_py() or b"" for text in batch["text"].cast(pa.large_binary()))
        fingerprints = [fingerprint(text, shingle_words) for text in texts]
        yield {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "fingerprint": fingerprints,
        }


def _n_syndromes(width: int) -> int:
    return 1 << ((width + 1).bit_length() - 1)


class AnchorCode:
    """A lengthened Hamming code over ``width`` bits of a fingerprint, starting at bit ``shift``.

    Its codewords are the anchors. Every non-zero syndrome corresponds to a single-bit error, so
    the covering radius is 1.
    """

    def __init__(self, shift: int, width: int, threshold: int) -> None:
        self.shift, self.width = shift, width
        self._n_syndromes = _n_syndromes(width)
        weights = range(COVERING_RADIUS + threshold + 1)
        bit_combinations = (
            bits for weight in weights for bits in combinations(range(width), weight)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        syndromes = self._syndromes(flip_masks)
        order = np.argsort(syndromes, kind="stable")
        self._flips = flip_masks[order]
        self._offsets = np.searchsorted(
            syndromes[order], np.arange(self._n_syndromes + 1)
        )

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        syndromes = np.zeros_like(words)
        for bit in range(self.width):
            syndromes ^= (words >> bit & 1) * (1 + bit % (self._n_syndromes - 1))
        return syndromes.astype(np.int64)

    def anchors(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(row, anchor, is_home)`` arrays for anchors within radius + threshold of each row."""
        words = fingerprints.view(np.uint64) >> self.shift & ((1 << self.width) - 1)
        syndromes = self._syndromes(words)
        min_weight_idx = self._offsets[syndromes]
        for row_idx, flip_idx in iter_index_pairs(
            min_weight_idx, self._offsets[syndromes + 1]
        ):
            yield row_idx, (words[row_idx] ^ self._flips[flip_idx]).view(
                np.int64
            ), flip_idx == min_weight_idx[row_idx]


def _plan_blocks(max_distance: int, n_blocks: int) -> list[tuple[int, int, int]]:
    """Return ``(shift, width, threshold)`` for each block.

    Any pair within ``max_distance`` bits is within the threshold of at least one block.
    """
    blocks = np.array_split(np.arange(64), n_blocks)
    budgets = np.array_split(np.arange(max_distance + 1), n_blocks)
    return [
        (int(bits[0]), len(bits), len(budget) - 1)
        for bits, budget in zip(blocks, budgets)
    ]


def choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the block count with the lowest estimated cost.

    Fewer blocks mean more replicas but fewer comparisons. At distance 4, three blocks produce 32
    replicas and compare one pair in 2,700, while two produce 188 and compare one in 360,000.
    Every block except the last gets a threshold of at least 1.
    """

    def estimate_cost(n_blocks: int) -> float:
        total = 0.0
        for _, width, threshold in _plan_blocks(max_distance, n_blocks):
            ball_volume = sum(
                math.comb(width, n) for n in range(COVERING_RADIUS + threshold + 1)
            )
            replicas = ball_volume / _n_syndromes(width)
            comparisons = n_fingerprints * ball_volume / 2**width
            total += _COMPARISONS_PER_COPY * replicas + comparisons
        return total

    return min(range(1, max_distance // 2 + 2), key=estimate_cost)


def _replicate_to_anchors(
    batches: RecordBatches, codes: list[AnchorCode]
) -> Iterator[dict]:
    for batch in batches:
        (fingerprints,) = to_numpy_arrays(batch, "fingerprint")
        for block_idx, code in enumerate(codes):
            for row_idx, anchors, is_home in code.anchors(fingerprints):
                yield {
                    "anchor": anchors * len(codes) + block_idx,
                    "fingerprint": fingerprints[row_idx],
                    "resident": is_home,
                }


def _compare_fingerprints(batches: RecordBatches, max_distance: int) -> Iterator[dict]:
    for batch, tile_ids in rebatch_by_group(batches, ["anchor", "tile"]):
        fingerprints, is_build, is_probe = to_numpy_arrays(
            batch, "fingerprint", "resident", "visitor"
        )
        build_side = fingerprints[is_build]
        probe_side = fingerprints[is_probe]
        bounds = (
            np.searchsorted(tile_ids[is_build], tile_ids[is_probe], side)
            for side in ("left", "right")
        )
        for probe_idx, build_idx in iter_index_pairs(*bounds):
            left = probe_side[probe_idx]
            right = build_side[build_idx]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances <= max_distance) & (left > right)
            yield build_star_edges(left[is_match], right[is_match])


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    n_blocks: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group fingerprints into connected components, linking pairs within ``max_distance`` bits.

    Takes ``key``, ``doc_id`` and ``fingerprint``; returns ``key``, ``fingerprint``,
    ``component_id`` and ``kept``. All matches are found regardless of ``n_blocks`` and ``tile_rows``.
    """
    if not 1 <= (n_blocks or 1) <= max_distance + 1 <= 64:
        raise ValueError("need 1 <= n_blocks <= max_distance + 1 <= 64")
    with Workspace(fingerprints_df.sparkSession) as workspace:
        fingerprints_df, metrics = workspace.keep_measured(
            fingerprints_df, n="count(*)"
        )
        blocks = _plan_blocks(
            max_distance, n_blocks or choose_block_count(metrics["n"], max_distance)
        )
        codes = [AnchorCode(*block) for block in blocks]
        # Repartition on a new key; otherwise Spark would reuse the few partitions from ``distinct``.
        distinct_df = with_columns(
            fingerprints_df.select("fingerprint").distinct(),
            lot="xxhash64(fingerprint)",
        )
        distinct_df = spread(distinct_df, "lot")
        replicas_df = map_batches(
            distinct_df,
            "anchor bigint, fingerprint bigint, resident boolean",
            _replicate_to_anchors,
            codes,
        )
        tiles_df = partition_into_tiles(
            with_columns(replicas_df, visitor="true"),
            ["anchor"],
            "fingerprint",
            tile_rows,
            workspace,
        )
        roots_df = find_component_roots(
            map_batches(tiles_df, EDGES_DDL, _compare_fingerprints, max_distance),
            workspace,
        )
        members_df = salted_lookup(fingerprints_df, roots_df, {"node": "fingerprint"})
        members_df = workspace.keep(
            with_columns(members_df, root="coalesce(root, fingerprint)")
        )
        components_df = aggregate_by(
            members_df, ["root"], first="min(key)", component_id="min(doc_id)"
        )
        return stage(
            salted_lookup(members_df, components_df, ["root"]).selectExpr(
                "key", "fingerprint", "component_id", "key = first AS kept"
            )
        )


def _cluster_documents(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df = map_batches(
        keyed_df.selectExpr(
            "key", "CAST(row_doc_id AS bigint) AS doc_id", "row_text AS text"
        ),
        "key bigint, doc_id bigint, fingerprint bigint",
        _compute_fingerprints,
        shingle_words,
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def mark_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add a hexadecimal ``fingerprint``, a ``component_id`` and a ``kept`` flag to every document.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. Documents
    are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the minimum ``doc_id`` in the connected component. Exactly one row with that id is kept, even
    if the input has duplicate rows. Null ids sort last. Null, empty and blank texts have
    fingerprint zero and are matched normally. Other columns pass through unless an output column
    has the same name. Empty input returns an empty DataFrame.
    """
    keyed_df = add_surrogate_key(docs)
    return restore_columns(
        keyed_df.join(_cluster_documents(keyed_df, shingle_words, max_distance), "key"),
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="component_id",
        kept="kept",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` flags as kept, with their original columns."""
    keyed_df = add_surrogate_key(docs)
    duplicate_keys_df = stage(
        _cluster_documents(keyed_df, shingle_words, max_distance)
        .where("NOT kept")
        .select("key")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, duplicate_keys_df)
    return restore_columns(
        union_by_name(
            unmatched_df, candidates_df.join(duplicate_keys_df, "key", "left_anti")
        )
    )
