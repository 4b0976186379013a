"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet on shared storage
and read back as the next stage's input, so losing an executor never recomputes a whole stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.exact_dedup import drop_exact_duplicates
from tidegate.llm.language_id import filter_by_language_score, train_language_model
from tidegate.llm.mixing import mix_sources, compute_sampling_rates
from tidegate.llm.packing import get_default_tokenizer, pack_documents
from tidegate.llm.simhash import drop_near_duplicates
from tidegate.llm.staging import Workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop any with no letters or a low language score."""
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, fold_case=True, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same size, weighting each source by the square root of its byte count."""
    return mix_sources(docs, compute_sampling_rates(docs), number=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including resampled copies, into sequences of 1,024 tokens."""
    return pack_documents(docs, get_default_tokenizer())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    prev_workspace = None
    for _, stage_fn in STAGES:
        workspace = Workspace(spark)
        docs = workspace.keep(stage_fn(spark, docs, sf_dir))
        if prev_workspace is not None:
            prev_workspace.discard()
        prev_workspace = workspace
    return docs
