"""Broadcast and partitioning decisions based on input size. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

# Inputs above this size already have enough file splits to keep executors busy.
_MAX_SPREAD_BYTES = 1 << 30

# Compressed text below this size does not justify a separate task.
_MIN_TASK_BYTES = 64 << 10


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files of ``df``. Sources of unknown size count as huge."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        not df.isStreaming
        and estimate_input_bytes(df) <= conf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(
    df: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files across cores before expensive per-row work.

    Other inputs are returned unchanged, so large tables are never shuffled. A streaming DataFrame
    has no size estimate, so the size of ``size_reference`` is used instead.
    """
    num_partitions = _target_partition_count(
        df if size_reference is None else size_reference
    )
    return df.repartition(num_partitions) if num_partitions else df


def repartition_small_input_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_small_input``, but partition by ``keys`` to avoid later shuffles.

    Applies only if the input is too small for skew to matter.
    """
    num_partitions = is_broadcastable(df) and _target_partition_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _target_partition_count(df: DataFrame) -> int | None:
    """Return the target partition count for a small input with fewer files than that, else None."""
    if df.isStreaming or (size := estimate_input_bytes(df)) > _MAX_SPREAD_BYTES:
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, math.ceil(size / _MIN_TASK_BYTES))
    return num_partitions if len(df.inputFiles()) < num_partitions else None
