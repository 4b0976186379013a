"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. A query that wraps a job or stream runs it to completion,
writes to a scratch directory and returns the output table. A query may have a ``.sql`` file of the
same name next to it, containing a reference implementation in DuckDB SQL.
"""

from datetime import UTC, datetime

# Reference time for queries called without an explicit ``as_of``.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
