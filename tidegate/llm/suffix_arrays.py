"""NumPy kernels for suffix array deduplication: suffix sorting, LCP arrays and run merging."""

import numpy as np

from tidegate.llm.batches import read_uint64_windows, assign_run_ids, find_runs

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
MAX_SHARD_BYTES = _POSITION_MASK

_INITIAL_DEPTH = 4
# Avoid a power of two, which would map the lanes to the same few CPU cache sets.
_LANE_LENGTH = 67


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling: each pass sorts only the groups that are still tied, by the rank of the
    suffix following the sorted prefix (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    size = len(data)
    symbols = np.concatenate(
        (data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[shift : shift + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + depth, np.int32)
    slots = suffixes = np.arange(size)
    sorted_depth = _INITIAL_DEPTH
    while True:
        keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffix_array[slots] = suffixes = keys & _POSITION_MASK
        if sorted_depth >= depth or not len(slots):
            return suffix_array
        starts, sizes = find_runs(keys >> _POSITION_BITS)
        ranks[suffixes] = group_ranks = np.repeat(slots[starts] + 1, sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = group_ranks[is_tied] << _POSITION_BITS | ranks[suffixes + sorted_depth]
        sorted_depth *= 2


def invert_suffix_array(suffix_array: np.ndarray) -> np.ndarray:
    """Return the rank of each text position in the suffix array."""
    ranks = np.empty(len(suffix_array), np.int32)
    ranks[suffix_array] = np.arange(len(suffix_array), dtype=np.int32)
    return ranks


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``depth``.

    In text order the LCP decreases by at most one per step, so each comparison resumes from the
    previous one (Kasai et al., 2001). The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    words = read_uint64_windows(data, depth).copy()
    ranks = np.append(invert_suffix_array(suffix_array), -1)
    predecessors = np.concatenate(([size], suffix_array))[ranks[:size]]
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        positions = np.arange(step, size, _LANE_LENGTH)
        prev_positions = predecessors[step::_LANE_LENGTH].copy()
        limit = np.minimum(size - np.maximum(positions, prev_positions), depth)
        lane_lcp = lane_lcp[: len(positions)]
        lanes = np.flatnonzero(lane_lcp < limit)
        while len(lanes):
            n_matched = lane_lcp[lanes]
            diff_bits = (
                words[positions[lanes] + n_matched]
                ^ words[prev_positions[lanes] + n_matched]
            )
            lane_lcp[lanes] = n_matched = n_matched + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            lanes = lanes[(diff_bits == 0) & (n_matched < limit[lanes])]
        lcp[step::_LANE_LENGTH] = lane_lcp = np.minimum(lane_lcp, limit)
        # Suffixes tied at the sorted depth may swap order at the next byte, so reset those lanes.
        order_preserved = (
            ranks[np.minimum(prev_positions + 1, size)] < ranks[positions + 1]
        )
        lane_lcp = np.where(order_preserved, np.maximum(lane_lcp - 1, 0), 0)
    return lcp[suffix_array]


def merge_sorted_runs(
    windows: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs of ``windows`` pairwise using binary search.

    Rows must be sorted by group, run and window. Of two equal windows, the one with the smaller
    ``locations`` pair is kept. Returns the row indices of the duplicates and of the last group's
    merged run.
    """
    key_bytes = np.empty((len(windows), 4 + windows.shape[1]), np.uint8)
    key_bytes[:, 4:] = windows
    pair_ids = key_bytes[:, :4].view(">u4")[:, 0]
    sort_keys = key_bytes.view(f"S{key_bytes.shape[1]}")[:, 0]
    starts, sizes = find_runs(group_ids)
    run_idx = run_ids - np.repeat(run_ids[starts], sizes)
    max_run_idx = np.repeat(run_idx[starts + sizes - 1], sizes)
    active = np.arange(len(windows))
    duplicates = [np.zeros(0, np.int64)]
    level = 0
    while max_run_idx.max() >> level:
        active = active[
            (max_run_idx[active] >> level > 0) | (group_ids[active] == group_ids[-1])
        ]
        # Prefix each key with the id of its run pair so that one search handles all pairs.
        pair_ids[active] = assign_run_ids(
            group_ids[active], run_idx[active] >> (level + 1)
        )
        is_right = run_idx[active] >> level & 1 == 1
        left, right = active[~is_right], active[is_right]
        left_keys = sort_keys[left]
        right_keys = sort_keys[right]
        insert_idx = np.searchsorted(left_keys, right_keys)
        is_match = left_keys[np.minimum(insert_idx, len(left) - 1)] == right_keys
        left_match = left[insert_idx[is_match]]
        right_match = right[is_match]
        is_less = locations[right_match] < locations[left_match]
        is_equal = locations[right_match] == locations[left_match]
        right_is_earlier = is_less[:, 0] | (is_equal[:, 0] & is_less[:, 1])
        duplicates.append(np.where(right_is_earlier, left_match, right_match))
        left[insert_idx[is_match]] = np.where(right_is_earlier, right_match, left_match)
        active = np.insert(left, insert_idx[~is_match], right[~is_match])
        level = level + 1
    return np.concatenate(duplicates), active[group_ids[active] == group_ids[-1]]
