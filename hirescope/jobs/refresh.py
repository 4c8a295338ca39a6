"""Daily refresh: ingest all three sources, build the models, and export the results.

Each source is loaded incrementally, so a daily run does not reparse the full history and a
restart does not reprocess sources that already completed.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.jobs.board import CrawlScope, extract_pages, load_lines
from hirescope.jobs.concurrency import try_run_concurrently
from hirescope.jobs.models import export_models, publish_models
from hirescope.jobs.offers import ingest_offers
from hirescope.jobs.statistics import ingest_statistics
from hirescope.operators.reuse import writing_unsorted
from hirescope.sources.backlog import Backlog
from hirescope.sources.tables import open_keyed_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage.commits import WriteResult

logger = logging.getLogger(__name__)

# Maps each exported dataset to the column its row counts are grouped by.
_SEGMENTS = {
    "offres": "code_departement",
    "board_offres": "code_departement",
    "raw_stat_acces_emploi": "code_departement",
    "stg_stat_acces_emploi": "code_departement",
    "offres_tension": "tension_segment",
}


class RefreshError(Exception):
    """Raised when one or more sources fail to refresh. The remaining sources still complete."""


def refresh(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """Refresh the three sources concurrently, and return all exports by name.

    A failed source does not stop the others; failures are listed in a final ``RefreshError``.
    """
    loaders = {
        "board_offres": _load_board,
        "offres": _load_offers,
        "raw_stat_acces_emploi": _load_statistics,
    }

    def refresh_source(table: str) -> dict[str, DataFrame]:
        # A loader returns its export result, or None if the source has no new data.
        export = loaders[table](warehouse, data_dir)
        if export is None:
            export = warehouse.export_table(
                table, open_keyed_table(warehouse, data_dir, table)
            )
        loaded = {table: export.rows}
        return loaded | export_models(
            warehouse, publish_models(warehouse.spark, **loaded)
        )

    steps = {table: partial(refresh_source, table) for table in loaders}
    with writing_unsorted(warehouse.spark):
        futures = try_run_concurrently(warehouse.spark, **steps)
    exports, errors = {}, {}
    for table, future in futures.items():
        if error := future.exception():
            logger.error("Refreshing %s failed", table, exc_info=error)
            errors[table] = error
        else:
            exports |= future.result()
    warehouse.report("daily_refresh", exported=sorted(exports), failed=sorted(errors))
    if errors:
        raise RefreshError(
            "; ".join(f"{table}: {error}" for table, error in errors.items())
        )
    return exports


def _load_offers(warehouse: Warehouse, data_dir: str) -> WriteResult | None:
    backlog = Backlog(warehouse, data_dir, "offer_pages", "run_id")
    if not backlog.has_work:
        return None
    export = ingest_offers(warehouse, data_dir, first_run=backlog.start)
    backlog.record_as_loaded()
    return export


def _load_statistics(warehouse: Warehouse, data_dir: str) -> WriteResult | None:
    backlog = Backlog(warehouse, data_dir, "stat_responses", "fetch_id")
    if not backlog.has_work:
        return None
    export = ingest_statistics(warehouse, data_dir, first_fetch=backlog.start)
    backlog.record_as_loaded()
    return export


def _load_board(warehouse: Warehouse, data_dir: str) -> WriteResult:
    extract_pages(warehouse, data_dir, CrawlScope(only_new=True))
    return load_lines(warehouse, data_dir)


def daily_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end refresh, and return row counts per exported dataset and segment."""
    segment_dfs = (
        export.select(
            F.lit(name).alias("dataset"), F.col(_SEGMENTS[name]).alias("segment")
        )
        for name, export in refresh(Warehouse(spark, output_dir), data_dir).items()
    )
    combined = reduce(DataFrame.union, segment_dfs)
    return combined.groupBy("dataset", "segment").agg(F.count("*").alias("n_rows"))
