"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``.

Constants ending in ``_SQL`` are DuckDB reference queries for the columns that must match exactly.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm import warc
from tidegate.llm.embedding_dedup import mark_similar_vectors
from tidegate.llm.exact_dedup import mark_exact_duplicates, normalise_text_sql
from tidegate.llm.language_id import identify_languages, train_language_model
from tidegate.llm.line_dedup import dedup_lines
from tidegate.llm.mixing import mix_sources, compute_sampling_rates
from tidegate.llm.packing import get_default_tokenizer, pack_documents
from tidegate.llm.simhash import mark_near_duplicates
from tidegate.llm.staging import Workspace
from tidegate.llm.suffix_dedup import remove_repeated_passages
from tidegate.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_keywords,
    train_url_model,
)
from tidegate.operators.frames import with_columns

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY content)
"""


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    return dedup_lines(_read_table(spark, data_dir)).selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed", "removed_lines"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, then read and index them."""
    with Workspace(spark) as workspace:
        warc.write_warc(
            _read_table(spark, data_dir, "pages"), workspace.location, datetime.now(UTC)
        )
        return warc.index_records(warc.read_warc(spark, workspace.location)).drop(
            "record_id"
        )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a Hamming distance of up to 4."""
    marked = mark_near_duplicates(
        _read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return marked.select("doc_id", "fingerprint", "component_id", "kept")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    marked = mark_similar_vectors(
        _read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, weighting each source by the square root of its bytes."""
    docs = _read_table(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group case-insensitive exact duplicates, marking the largest id in each group as kept."""
    digest_sql = f"sha2({normalise_text_sql('text', fold_case=True)}, 256)"
    docs = _read_table(spark, data_dir).selectExpr(
        "doc_id", "text", f"{digest_sql} AS text_sha256"
    )
    marked = mark_exact_duplicates(docs, fold_case=True, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules or a tree model trained to detect low-quality sites."""
    pages = _read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, URL_RULES, train_url_model(label_by_keywords(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = with_columns(
        _read_table(spark, data_dir),
        held_out="coalesce(crc32(string(doc_id)) % 5 = 0, true)",
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 100-byte substrings that occur earlier."""
    return remove_repeated_passages(
        _read_table(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(
        _read_table(spark, data_dir), get_default_tokenizer(), capacity=1024, end_id=0
    )
    return with_columns(pieces, ids_crc32="crc32(ids)").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
