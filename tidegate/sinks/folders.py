"""Hadoop file system helpers and scratch directories shared across the cluster."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def create(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file. Return an empty string if it is missing or currently unreadable."""
    fs, path = _resolve_path(spark, location)
    try:
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode(errors="replace")
    except Py4JJavaError:
        return ""


def write_text_file(spark: SparkSession, location: str, content: str) -> None:
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(content.encode())


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of a file or folder."""
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_file_sizes(spark: SparkSession, location: str, up_to: int) -> list[int]:
    """Return the sizes of the first ``up_to`` non-empty files at or under a location."""
    fs, path = _resolve_path(spark, location)
    file_statuses = fs.listFiles(path, True)
    sizes = []
    while len(sizes) < up_to and file_statuses.hasNext():
        if file_size := file_statuses.next().getLen():
            sizes.append(file_size)
    return sizes


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidegate-"))
    return context.getCheckpointDir()


class ScratchDir:
    """A uniquely named temporary directory under the cluster's shared checkpoint directory.

    Tables written here survive executor loss. The directory is deleted when the application exits,
    or earlier by ``discard`` or at the end of a ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.location = f"{_get_checkpoint_dir(spark)}/tidegate-{uuid.uuid4().hex}"
        self._files, self._own_folder = _resolve_path(spark, self.location)
        self._files.mkdirs(self._own_folder)
        self._files.deleteOnExit(self._own_folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back to truncate lineage and give Spark size statistics."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_in_chunks(self, rows: DataFrame, size: int) -> Iterator[DataFrame]:
        """Write ``rows`` and read them back in chunks of at most ``size`` rows."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        rows.hint("rebalance").write.option("maxRecordsPerFile", size).parquet(path)
        reader = rows.sparkSession.read.schema(rows.schema)
        file_names = children(rows.sparkSession, path)
        return (
            reader.parquet(f"{path}/{name}")
            for name in file_names
            if name.startswith("part-")
        )

    def keep_measured(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also return aggregate metrics observed during the same write."""
        observation = Observation()
        columns = [
            expr(f"{expression} AS {name}") for name, expression in metrics.items()
        ]
        return self.keep(rows.observe(observation, *columns)), observation.get

    def discard(self) -> None:
        """Delete this scratch directory and all tables in it."""
        self._files.delete(self._own_folder, True)
        self._files.cancelDeleteOnExit(self._own_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage for reuse or to give Spark an accurate size estimate.

    Spark estimates a filtered table at its unfiltered size. Once materialized, a small result is
    broadcast, which avoids shuffling the large side of a join.
    """
    return ScratchDir(rows.sparkSession).keep(rows)
