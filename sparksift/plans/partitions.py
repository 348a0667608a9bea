"""Partitioning helpers for workloads that are far more expensive than their input size suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_TASK = 128 << 10
_FULL_SPLIT_BYTES = 64 << 20


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core.

    Spark's default of 200 is meant for clusters, so it is ignored in local mode unless set explicitly.
    """
    configured = (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get(SHUFFLE_PARTITIONS, None)
        or (1 if is_local_mode(spark) else spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(int(configured), spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. It is reliable for file scans but can be far too high otherwise."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def spread(df: DataFrame, key: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition `df` across cores if its source file `scan` (by default `df` itself) is too small to be split.

    Large tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(scan or df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > 1 and size_bytes < num_cores * _FULL_SPLIT_BYTES
        else df
    )


def repartition_before_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a fan-out, while the data is still small.

    A later grouping that includes `keys` then avoids shuffling the expanded rows. The partition count is
    explicit because adaptive query execution would size the partitions for the small input.
    """
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)
