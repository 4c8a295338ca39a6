"""Streaming jobs over statistics API responses in the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirescope.operators.keyed import latest_per_key, drop_stale_updates
from hirescope.plans.statistics import (
    ARRIVAL_ORDER,
    validate_statistics,
    get_rejected_statistics,
    get_valid_statistics,
)
from hirescope.schemas import STATISTIC_KEY, STATISTICS
from hirescope.sources.keyed_table import KeyedTable
from hirescope.sources.tables import open_keyed_table, stream_table
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming.runner import run_foreach_batch


def upsert_latest_statistics(
    warehouse: Warehouse, data_dir: str, name: str, also_into: KeyedTable | None = None
) -> DataFrame:
    """Upsert the latest record for each statistic into table ``name`` and return its contents.

    If given, ``also_into`` receives the same updates and does not need the arrival order columns.
    Rejected records go to a separate keyed table, so a replayed batch does not duplicate them.
    """
    schema = (
        StructType([*STATISTICS]).add("fetch_id", "long").add("position", "integer")
    )
    table = warehouse.table(name, schema, STATISTIC_KEY, version=ARRIVAL_ORDER)

    def upsert_batch(batch: DataFrame) -> None:
        validated = validate_statistics(batch).persist()
        try:
            rejected = get_rejected_statistics(validated)
            valid = get_valid_statistics(validated)
            warehouse.table(f"{name}_rejects", rejected.schema, ARRIVAL_ORDER).merge(
                rejected
            )
            if also_into:
                latest = latest_per_key(valid, STATISTIC_KEY, ARRIVAL_ORDER)
                also_into.merge(
                    drop_stale_updates(
                        latest, table.read(), STATISTIC_KEY, ARRIVAL_ORDER
                    )
                )
            table.merge(valid)
        finally:
            validated.unpersist()

    responses = stream_table(warehouse.spark, data_dir, "stat_responses")
    run_foreach_batch(responses, warehouse, name, upsert_batch)
    return table.read()


def stream_stat_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each statistic's value from the latest response that provides one."""
    warehouse = Warehouse(spark, output_dir)
    return upsert_latest_statistics(warehouse, data_dir, "live_statistics").drop(
        "position"
    )


def stream_stat_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming responses into the statistics table that the marts read.

    The result matches the weekly batch ingestion, regardless of how late a response arrives.
    """
    warehouse = Warehouse(spark, output_dir)
    target_table = open_keyed_table(warehouse, data_dir, "raw_stat_acces_emploi")
    upsert_latest_statistics(
        warehouse, data_dir, "ingested_statistics", also_into=target_table
    )
    return target_table.read()
