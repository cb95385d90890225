"""Partitioning helpers that keep all cores busy on small, compute-heavy inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_under_partitioned(df: DataFrame) -> bool:
    """Return whether a scan has at most one partition per core and fewer input files than cores.

    Spark does split such files, but each Parquet row group is read entirely by a single split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() <= num_cores and len(df.inputFiles()) < num_cores


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before parsing. Other scans and streams are unchanged."""
    if df.isStreaming or not is_under_partitioned(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
