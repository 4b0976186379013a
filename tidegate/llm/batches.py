"""NumPy helpers for processing a task's Arrow record batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RecordBatches = Iterable[pa.RecordBatch]

_MAX_PAIRS_PER_CHUNK = 1 << 18


def map_batches(
    df: DataFrame, ddl: str, func: Callable[..., Iterable[dict]], *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)``, which yields dicts of columns, using ``mapInArrow``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, *args):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and its value offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_uint64_windows(data: np.ndarray, extra_windows: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate((data, np.zeros(extra_windows + 8, np.uint8)))
    return np.ndarray(len(data) + extra_windows, "<u8", padded, strides=1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def assign_run_ids(*columns: np.ndarray) -> np.ndarray:
    """Return the index of each row's run, as defined by ``find_runs``."""
    _, lengths = find_runs(*columns)
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; a single item may exceed it."""
    prefix_sums, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: RecordBatches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``column``; a single row may exceed it."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in slice_by_weight(sizes, max_bytes):
            yield batch[chunk]


def iter_index_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``starts[i] <= j < stops[i]``, in bounded chunks."""
    counts = np.maximum(stops - starts, 0)
    for chunk in slice_by_weight(counts, _MAX_PAIRS_PER_CHUNK):
        left_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        yield left_indices, concat_ranges(starts[chunk], counts[chunk])


def _assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return assign_run_ids(*to_numpy_arrays(batch, *keys))


def rebatch_by_group(
    batches: RecordBatches, keys: Sequence[str], min_rows: int = 50_000
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no group spans batches; yield each batch with its group IDs."""
    buffered, n_new = [], 0
    for batch in batches:
        buffered.append(batch)
        n_new += len(batch)
        if n_new >= min_rows:
            combined = pa.concat_batches(buffered)
            group_ids = _assign_group_ids(combined, keys)
            n_complete = int(np.searchsorted(group_ids, group_ids[-1]))
            buffered, n_new = [combined[n_complete:]], 0
            if n_complete:
                yield combined[:n_complete], group_ids[:n_complete]
    if sum(map(len, buffered)):
        combined = pa.concat_batches(buffered)
        yield combined, _assign_group_ids(combined, keys)
