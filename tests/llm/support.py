"""Helpers for building small test corpora. All texts, URLs and vectors in this package are synthetic."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.rows import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "content",
    "data",
    "line",
    "n",
    "rank",
    "root",
    "_hash",
    "odd.name`",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(999)}"
        ] * rng.randrange(2)
    return " ".join(words)


def create_df_with_extra_columns(
    spark, schema: str, rows, *extra_names: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that could cause name collisions."""
    extra_columns = [
        lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    ]
    return create_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def brute_force_components(n_nodes: int, has_edge) -> list[int]:
    """Return the smallest node id in each node's connected component by checking every pair."""
    roots = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if roots[i] != roots[j] and has_edge(i, j):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots
