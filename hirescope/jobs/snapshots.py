"""Publish the latest table and model snapshots to stable paths for dashboards."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.jobs.concurrency import run_concurrently
from hirescope.jobs.models import MODELS
from hirescope.jobs.offers import offer_upsert
from hirescope.schemas import KEYS, TABLES
from hirescope.sources.snapshots import publish
from hirescope.sources.tables import MissingInputError, read_table, open_keyed_table
from hirescope.sources.warehouse import Warehouse

_OFFER_DATASETS = ("offres", "offres_tension")
DASHBOARD_DATASETS = (*_OFFER_DATASETS, "board_offres", "raw_stat_acces_emploi")


def dataset(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Return a model's current rows, or a table's declared columns excluding ``inserted_at``."""
    for model in MODELS:
        if model.name == name:
            return model.build(dataset(warehouse, data_dir, model.source))
    if name not in TABLES:
        raise MissingInputError(f"There is no table or model named {name}")
    if (
        name in KEYS
        and (table := open_keyed_table(warehouse, data_dir, name)).folder.latest()
    ):
        df = table.read()
    else:
        df = read_table(warehouse.spark, data_dir, name)
    return df.select(*TABLES[name].names).drop("inserted_at")


def export_snapshot(
    warehouse: Warehouse, data_dir: str, name: str, path: str
) -> DataFrame:
    """Publish a table or model to the exact ``path``, overwriting the previous snapshot."""
    return publish(dataset(warehouse, data_dir, name), path)


def snapshot_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish dashboard snapshots, upsert pending deliveries, and republish affected datasets.

    ``paths`` maps datasets to output paths; the default is ``published/<name>`` in the warehouse.
    Returns per-column size statistics for the final published snapshots.
    """
    warehouse = Warehouse(spark, output_dir)
    paths = paths or {
        name: f"{warehouse.root}/published/{name}" for name in DASHBOARD_DATASETS
    }
    export = partial(export_snapshot, warehouse, data_dir)
    steps = {name: partial(export, name, path) for name, path in paths.items()}
    snapshots = run_concurrently(spark, **steps)
    offer_upsert(spark, data_dir, warehouse.root)
    snapshots |= run_concurrently(
        spark, **{name: steps[name] for name in steps.keys() & _OFFER_DATASETS}
    )
    return reduce(DataFrame.union, (_column_sizes(*item) for item in snapshots.items()))


def _column_sizes(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("dataset"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count(column).alias("n_filled"),
            (
                F.zeroifnull(F.sum(F.octet_length(column)))
                if dtype == "string"
                else F.lit(None)
            )
            .cast("long")
            .alias("n_bytes"),
        )
        for column, dtype in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("sizes")).select(F.inline("sizes"))
