"""Materialization helpers that avoid recomputing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.storage import folders

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write two files concurrently instead of sorting by output file.

    The setting is session-wide, so threads that use this context manager must be started inside
    an enclosing ``writing_unsorted`` block.
    """
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    # Spark falls back to sorting as soon as the limit is reached, so it must be greater than two.
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, max(int(previous_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_limit)


def materialize(
    df: DataFrame, folder: str | None = None, *, apart: Column | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to an empty ``folder`` (temporary by default) and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics and column
    pruning. Rows matching the ``apart`` predicate are written to separate files, so filtering for
    them skips all other files.
    """
    spark = df.sparkSession
    path = f"{folder or folders.create_temporary_folder(spark)}/rows"
    if apart is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    with writing_unsorted(spark):
        writer = df.withColumn("_apart", apart.eqNullSafe(True)).write.partitionBy(
            "_apart"
        )
        # Halve the row group size so that two concurrent writers use the same memory as one.
        writer.option("parquet.block.size", 64 << 20).parquet(path)
    return spark.read.schema(df.schema).parquet(path).drop("_apart")


def materialize_and_count(
    df: DataFrame, *counts: Column, apart: Column | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and collect the named ``counts`` as observed metrics in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, *counts), apart=apart)
    return materialized, observation.get


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown cannot duplicate their expressions."""
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))
