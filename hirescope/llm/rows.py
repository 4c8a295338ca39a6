"""Hash, number and checkpoint rows without relying on ids or collecting a group into one task."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from hirescope.operators.ordered import partition_by_range, with_running_total
from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import get_shuffle_partitions
from hirescope.storage import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEATS_PER_TASK = 10_000


def digest(*values: Column) -> Column:
    """Return a 32-character hex digest of the values. Nulls and their positions affect the hash."""
    inputs = [expr for value in values for expr in (value.isNull(), value)]
    return F.concat(
        *(F.lpad(F.hex(F.xxhash64(F.lit(salt), *inputs)), 16, "0") for salt in (1, 2))
    )


def row_digest(df: DataFrame) -> Column:
    """Return the ``digest`` of all columns, regardless of their names and types."""
    values = []
    for field in df.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        is_primitive = isinstance(field.dataType, StringType | NumericType | BinaryType)
        values.append(value if is_primitive else F.to_json(F.struct(value)))
    return digest(*values)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in this context as soon as the write completes.

    By default, Spark keeps shuffle files until the next garbage collection, so a multi-step job
    would need disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, delete its shuffle files, and read it back."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, folder)


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete any intermediate data it materialized."""
    folder = folders.create_temporary_folder(spark)
    with folders.temporary_scope(spark):
        return checkpoint(compute(), folder)


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive running total of ``amount`` per key, for any group size.

    ``keys`` must not be null, and ``order_by`` must be unique within each key. ``df`` is read twice.
    """
    totals = with_running_total(
        partition_by_range(df, keys, order_by), keys, order_by, amount, output_col
    )
    return totals.select(*df.columns, (F.col(output_col) - amount).alias(output_col))


def repeat_rows(df: DataFrame, key: str, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0. Large counts are split across tasks."""
    last_index = F.col(count_col).cast("long") - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_REPEATS_PER_TASK)
    )
    chunks = df.filter(last_index >= 0).withColumn(index_col, F.explode(chunk_starts))
    is_large = last_index >= _REPEATS_PER_TASK
    repartitioned = chunks.filter(is_large).repartition(
        get_shuffle_partitions(df.sparkSession), key, index_col
    )
    indices = F.sequence(
        index_col, F.least(F.col(index_col) + (_REPEATS_PER_TASK - 1), last_index)
    )
    return (
        chunks.filter(~is_large)
        .union(repartitioned)
        .withColumn(index_col, F.explode(indices))
    )
