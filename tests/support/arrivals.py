"""Helpers for simulating incremental file arrival and injecting job failures between writes."""

import random
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.datasets import DataSet
from tidegate.schemas import INPUTS


class StreamSimulator(DataSet):
    """A copy of a dataset whose ``streamed`` tables are shuffled and delivered in batches."""

    def __init__(self, source: DataSet, folder, streamed=(), n_parts=2):
        super().__init__(folder)
        self._numbers = count()
        self._waiting = {}
        for name in INPUTS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            table = source.table(name)
            if name in streamed:
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                self._waiting[name] = [
                    table.take(shuffled_indices[n::n_parts]) for n in range(n_parts)
                ]
            else:
                self.put(name, table)

    def put(self, name, table, file_name="whole"):
        """Write one file of a table atomically, so a running stream never reads a partial file."""
        temp_path = self.folder / f"{name}.parquet" / ".incoming"
        pq.write_table(table, temp_path)
        temp_path.replace(temp_path.with_name(f"{file_name}.parquet"))

    def deliver(self):
        """Write the next batch of each streamed table."""
        for name, parts in self._waiting.items():
            self.put(name, parts.pop(), f"part-{next(self._numbers)}")


@contextmanager
def dying_after(n_writes, location):
    """Inject a failure after ``n_writes`` writes under ``location`` and assert that the job raises it."""
    original_save = DataFrameWriter.save
    write_counter = count(1)

    def failing_save(writer, path, *args, **kwargs):
        write_number = next(write_counter) if path.startswith(str(location)) else 0
        if write_number <= n_writes:
            original_save(writer, path, *args, **kwargs)
        if write_number >= n_writes:
            raise OSError("the job died here")

    with (
        patch.object(DataFrameWriter, "save", failing_save),
        pytest.raises(Exception, match="the job died here"),
    ):
        yield
