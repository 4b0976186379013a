"""Hash buckets as a partition column, so that looking up a few keys reads only a few files.

With ``n`` buckets (a power of two), a key's bucket id is ``n + hash(key) % n``. The id therefore
also encodes ``n``: writers can choose the bucket count freely, and readers need not know it.
"""

import zlib
from collections.abc import Collection

from pyspark.sql import DataFrame

from tidegate.functions.literals import literal

BUCKET_COLUMN = "_bucket"
BUCKET_BYTES_SETTING = "spark.tidegate.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 1024 * 1024
# Filtering on more keys than this would read nearly every file anyway, so a join is used instead.
MAX_LISTED_KEYS = 256

# Integer or string key values; None means there are too many to list.
Keys = Collection[int | str] | None

_BUCKET_COUNTS = [1 << bits for bits in range(13)]


def _largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def add_bucket_column(df: DataFrame, key: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and sort within partitions so each output file is ordered by ``key``.

    The bucket count scales with the input size, up to one per shuffle partition. A small table
    gets a single bucket and needs no shuffle.
    """
    conf = df.sparkSession.conf
    bucket_bytes = int(conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    target_buckets = 1 + _largest_input_bytes(df) // bucket_bytes
    max_buckets = min(target_buckets, int(conf.get("spark.sql.shuffle.partitions")))
    n_buckets = max(n for n in _BUCKET_COUNTS if n <= max_buckets)
    df = df.selectExpr(
        "*", f"int({n_buckets} + crc32(string({key})) % {n_buckets}) AS {BUCKET_COLUMN}"
    )
    return (
        df.hint("rebalance", BUCKET_COLUMN) if n_buckets > 1 else df
    ).sortWithinPartitions(BUCKET_COLUMN, key)


def collect_keys_if_small(df: DataFrame, column: str) -> Keys:
    """Return a column's distinct non-null values, or None above ``MAX_LISTED_KEYS`` rows."""
    rows = df.selectExpr(column).take(MAX_LISTED_KEYS + 1)
    return (
        {value for (value,) in rows} - {None} if len(rows) <= MAX_LISTED_KEYS else None
    )


def build_key_filter(column: str, keys: Keys) -> str:
    """Build a key predicate that can be pushed down to the scan; always true if keys is None."""
    if keys is None:
        return "true"
    return f"{column} IN ({', '.join(map(literal, sorted(keys)))})" if keys else "false"


def build_bucket_filter(keys: Collection[int | str]) -> str:
    """Build a partition filter for the keys that also matches rows written without a bucket."""
    hashes = [zlib.crc32(str(key).encode()) for key in keys]
    buckets = {
        n_buckets + key_hash % n_buckets
        for key_hash in hashes
        for n_buckets in _BUCKET_COUNTS
    }
    return f"{build_key_filter(BUCKET_COLUMN, buckets)} OR {BUCKET_COLUMN} IS NULL"
