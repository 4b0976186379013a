"""Bloom filter pre-filtering to avoid shuffling wide rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tidegate.llm.staging import stage
from tidegate.operators.frames import with_columns, aggregate_by

# Limits the size of the broadcast Bloom filter, which has one (word, bits) row per 64-bit word.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 2
_SATURATION_KEYS_PER_WORD = 64


def _add_bloom_positions(df: DataFrame, n_words: int) -> DataFrame:
    """Add the Bloom filter ``word`` index and two-bit ``mask`` for each ``key``."""
    bit_exprs = (f"shiftleft(1L, int(xxhash64(key, {seed}) & 63))" for seed in (1, 2))
    return with_columns(
        df, word=f"pmod(xxhash64(key), {n_words})", mask=" | ".join(bit_exprs)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into possible matches and definite non-matches of the materialised ``keys``.

    A Bloom filter splits the rows without shuffling them. The false positive rate is about 1 in
    200, and rises once the filter reaches ``MAX_WORDS``. If the keys would saturate the filter,
    it is skipped and all rows are returned as possible matches.
    """
    n_keys = keys.count()
    if n_keys > MAX_WORDS * _SATURATION_KEYS_PER_WORD:
        return df, df.where("false")
    n_words = min(1 + n_keys // _KEYS_PER_WORD, MAX_WORDS)
    bloom_filter = stage(
        aggregate_by(_add_bloom_positions(keys, n_words), ["word"], bits="bit_or(mask)")
    )
    joined = _add_bloom_positions(df, n_words).join(
        broadcast(bloom_filter), "word", "left"
    )
    might_contain = expr("(bits & mask) <=> mask")
    return (
        joined.where(might_contain)[df.columns],
        joined.where(~might_contain)[df.columns],
    )
