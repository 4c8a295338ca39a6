"""Shared streaming helpers for processing a landing directory and upserting aggregates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hirescope.session import is_local
from hirescope.sources.warehouse import Warehouse

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Process all files that arrived since the last checkpoint of stream ``name``, then stop."""
    checkpoint_dir = f"{warehouse.root}/progress/stream_{name}"
    with _local_state_partitions(warehouse.spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``batch_fn`` on each available micro-batch. A restart may replay the last batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: batch_fn(batch)
    )
    run_available_now(writer, warehouse, name)


def upsert_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated groups into table ``name`` and return its contents."""
    table = warehouse.table(name, aggregate.schema, keys)
    run_foreach_batch(aggregate, warehouse, name, table.merge)
    return table.read()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state store partition per core in local mode, unless shuffle partitions are set.

    Spark cannot coalesce stateful partitions, so the default of 200 only adds overhead locally.
    """
    if not is_local(spark) or spark.conf.get(_PARTITIONS_SETTING, None):
        yield
        return
    spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_PARTITIONS_SETTING)
