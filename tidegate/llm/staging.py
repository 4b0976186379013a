"""Staging of an operator's intermediate tables in the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.sinks.folders import ScratchDir

_STAGING_WRITE_CONF = {
    # Later steps read the staged table, so shuffle cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(ScratchDir):
    """Scratch space for corpus-sized steps that retains only one step's shuffle files at a time."""

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        original_conf = {name: conf.get(name) for name in _STAGING_WRITE_CONF}
        try:
            for name, value in _STAGING_WRITE_CONF.items():
                conf.set(name, value)
            return super().keep(df)
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize data that an operator's result depends on, retaining it until the application ends."""
    return Workspace(df.sparkSession).keep(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, for steps that are expensive for their input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
