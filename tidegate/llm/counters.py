"""Aggregate hashed feature counts across a corpus into a fixed-size table."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidegate.llm.batches import RecordBatches, to_numpy_arrays, map_batches

_SLOTS_PER_STRIPE = 4096


def _compute_partial_counts(
    batches: RecordBatches, size: int, tally: Callable, *arguments
) -> Iterator[dict]:
    counts = np.zeros((-(-size // _SLOTS_PER_STRIPE), _SLOTS_PER_STRIPE), np.int64)
    for slots, increments in tally(batches, *arguments):
        np.add.at(counts.ravel(), slots, increments)
    stripes = np.flatnonzero(counts.any(axis=1))
    nonzero_slots = [
        np.flatnonzero(counts[stripe]).astype(np.uint16) for stripe in stripes
    ]
    yield {
        "stripe": stripes,
        "slots": [slots.tobytes() for slots in nonzero_slots],
        "counts": [
            counts[stripe, slots].tobytes()
            for stripe, slots in zip(stripes, nonzero_slots)
        ],
    }


def _merge_partial_counts(batches: RecordBatches) -> Iterator[dict]:
    totals = defaultdict(lambda: np.zeros(_SLOTS_PER_STRIPE, np.int64))
    for batch in batches:
        for stripe, slots, counts in zip(
            *to_numpy_arrays(batch, "stripe", "slots", "counts")
        ):
            totals[int(stripe)][np.frombuffer(slots, np.uint16)] += np.frombuffer(
                counts, np.int64
            )
    yield {
        "stripe": list(totals),
        "counts": [total.tobytes() for total in totals.values()],
    }


def aggregate_slot_counts(
    df: DataFrame, size: int, tally: Callable[..., Iterable[tuple]], *arguments: object
) -> np.ndarray:
    """Sum the ``(slots, increments)`` yielded by ``tally(batches, *arguments)`` across all tasks.

    Each task pre-aggregates locally and the partial counts are merged by stripe, so only the
    ``size`` totals are collected to the driver, regardless of input size.
    """
    partial_df = map_batches(
        df,
        "stripe int, slots binary, counts binary",
        _compute_partial_counts,
        size,
        tally,
        *arguments
    )
    merged_df = map_batches(
        partial_df.repartition("stripe"),
        "stripe int, counts binary",
        _merge_partial_counts,
    )
    totals = np.zeros((-(-size // _SLOTS_PER_STRIPE), _SLOTS_PER_STRIPE), np.int64)
    for stripe, counts in merged_df.collect():
        totals[stripe] = np.frombuffer(counts, np.int64)
    return totals.ravel()[:size]
