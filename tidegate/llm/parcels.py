"""Shuffling large numbers of small records as packed binary payloads.

Spark's per-row shuffle overhead exceeds the cost of processing a record in NumPy. Each task
therefore packs its records into one row per bucket, and the receiving task sorts them itself.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.batches import (
    RecordBatches,
    to_numpy_arrays,
    build_binary_array,
    split_batches_by_bytes,
    counts_to_offsets,
    find_runs,
)
from tidegate.llm.staging import get_shuffle_partitions, spread

PACKED_RECORDS_DDL = "bucket bigint, records binary"

_RECORDS_PER_BUCKET = 1 << 18
_BUCKETS_PER_PARTITION = 8
_BYTES_PER_BATCH = 4 << 20


def estimate_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count that keeps buckets small, given an approximate record count."""
    return max(
        n_records // _RECORDS_PER_BUCKET,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )


def pack_records(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> dict:
    """Bucket a structured array by hash and pack it into ``PACKED_RECORDS_DDL`` columns."""
    buckets = (hashes % n_buckets).astype(np.int64)
    order = np.argsort(buckets)
    starts, counts = find_runs(buckets[order])
    data = records.take(order).view(np.uint8)
    offsets = counts_to_offsets(counts) * records.itemsize
    return {
        "bucket": buckets[order[starts]],
        "records": build_binary_array(data, offsets),
    }


def deliver(packed_df: DataFrame) -> DataFrame:
    """Repartition and sort packed records by bucket, as required by ``unpack_records``."""
    return spread(packed_df, "bucket").sortWithinPartitions("bucket")


def _group_by_bucket(batches: RecordBatches) -> Iterator[Iterator[bytes]]:
    chunks = split_batches_by_bytes(batches, "records", _BYTES_PER_BATCH)
    rows = (
        row
        for chunk in chunks
        for row in zip(*to_numpy_arrays(chunk, "bucket", "records"))
    )
    return (
        map(itemgetter(1), bucket_rows)
        for _, bucket_rows in groupby(rows, itemgetter(0))
    )


def unpack_records(batches: RecordBatches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Yield one structured array per bucket, containing all of its records."""
    return (
        np.frombuffer(b"".join(payloads), dtype)
        for payloads in _group_by_bucket(batches)
    )


def unpack_records_in_chunks(
    batches: RecordBatches, dtype: np.dtype, n_records: int
) -> Iterator[Iterator[np.ndarray]]:
    """Stream each bucket in chunks of about ``n_records`` records, so buckets can be any size."""

    def iter_chunks(payloads: Iterator[bytes]) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for payload in payloads:
            if len(buffer) >= n_records * dtype.itemsize:
                yield np.frombuffer(buffer, dtype)
                buffer = bytearray()
            buffer += payload
        yield np.frombuffer(buffer, dtype)

    return map(iter_chunks, _group_by_bucket(batches))


def to_structured_array(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Combine column arrays into a structured array of the given dtype."""
    records = np.empty(len(columns[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = columns[name]
    return records
