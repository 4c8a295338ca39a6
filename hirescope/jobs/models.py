"""Publish the data models as temporary views."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.jobs.concurrency import run_concurrently
from hirescope.plans.models import staged_statistics, tension_mart
from hirescope.sources.tables import MissingInputError, read_table_as_stored
from hirescope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A view defined by applying ``build`` to ``source``, a table or an upstream model.

    Pass-through views set ``exported=False`` to avoid duplicating their source table.
    """

    name: str
    layer: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    exported: bool = True


# In dependency order.
MODELS = (
    Model("stg_offres", "staging", "offres", lambda offers: offers, exported=False),
    Model(
        "stg_stat_acces_emploi", "staging", "raw_stat_acces_emploi", staged_statistics
    ),
    Model("offres_tension", "marts", "stg_offres", tension_mart),
)

SOURCE_TABLES = ("offres", "raw_stat_acces_emploi")


def publish_models(spark: SparkSession, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish every model downstream of the given tables, and return the views by name."""
    views = {}
    for model in MODELS:
        source = (tables | views).get(model.source)
        if source is None:
            continue
        try:
            model.build(source).createOrReplaceTempView(model.name)
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            column = error.getMessageParameters()["objectName"]
            message = f"Model {model.name} needs the column {column}, which {model.source} lacks"
            raise MissingInputError(message) from error
        views[model.name] = spark.table(model.name)
    return views


def publish_all_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Publish all models from the stored tables. Fails if a table or required column is missing."""
    tables = {
        name: read_table_as_stored(spark, data_dir, name) for name in SOURCE_TABLES
    }
    return publish_models(spark, **tables)


def export_models(
    warehouse: Warehouse, views: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Export published views for consumers outside this session, and read them back."""
    names = [model.name for model in MODELS if model.exported and model.name in views]
    steps = {name: partial(warehouse.export, name, views[name]) for name in names}
    return {
        name: export.rows
        for name, export in run_concurrently(warehouse.spark, **steps).items()
    }


def models_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and the tension mart, and return summary counts for each."""
    views = publish_all_models(spark, data_dir)
    model_counts = (
        views[model.name].agg(
            F.lit(model.name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit(len(views[model.name].columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.count_distinct("code_rome").alias("n_romes"),
        )
        for model in MODELS
    )
    return reduce(DataFrame.union, model_counts)
