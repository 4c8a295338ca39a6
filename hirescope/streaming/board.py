"""Streaming queries over the pages fetched by the job board crawler.

A duplicate fetch can arrive arbitrarily late, so both queries keep every processed fetch ID in
their deduplication state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.sizing import repartition_small_input
from hirescope.plans.board_crawls import NOT_FOUND_STATUSES, THROTTLED_STATUSES
from hirescope.plans.board_pages import SUCCESS_STATUSES, judge_pages, get_parsed_offers
from hirescope.sources.tables import read_table, stream_table
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming.runner import run_available_now, upsert_aggregate

HEALTH_PERIOD = "5 minutes"

_SUMMARY_COLUMNS = (
    "fetch_id",
    "run_id",
    "id",
    "titre",
    "description",
    "nom_acheteur",
    "type_contrat",
    "code_departement",
    "salaire_libelle",
    "date_publication",
)


def crawl_health(fetches: DataFrame, window_duration: str = HEALTH_PERIOD) -> DataFrame:
    """Count successful, not-found, throttled and failed fetches per tumbling window."""
    n_success, n_not_found, n_throttled = (
        F.count_if(F.col("status").isin(*statuses))
        for statuses in (SUCCESS_STATUSES, NOT_FOUND_STATUSES, THROTTLED_STATUSES)
    )
    counts = fetches.groupBy(F.window("fetched_at", window_duration)).agg(
        F.count("*").alias("n_fetches"),
        n_success.alias("n_answered"),
        n_not_found.alias("n_gone"),
        n_throttled.alias("n_throttled"),
        (F.count("*") - n_success - n_not_found - n_throttled).alias("n_failed"),
    )
    return counts.select(F.col("window.start").alias("period_start"), "*").drop(
        "window"
    )


def stream_board_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the full offer from each parsed fetch exactly once, and return the summary columns."""
    warehouse = Warehouse(spark, output_dir)
    pages = stream_table(spark, data_dir, "board_pages")
    classified_pages = judge_pages(
        repartition_small_input(pages, read_table(spark, data_dir, "board_pages"))
    )
    offers = get_parsed_offers(
        classified_pages, "fetch_id", "run_id", "fetched_at"
    ).dropDuplicates(["fetch_id"])
    path = f"{warehouse.root}/streams/board_offres"
    run_available_now(
        offers.writeStream.format("parquet").option("path", path),
        warehouse,
        "board_offres",
    )
    return spark.read.schema(offers.schema).parquet(path).select(*_SUMMARY_COLUMNS)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor crawl health in five-minute windows to detect throttling as it happens."""
    pages = stream_table(spark, data_dir, "board_pages").select(
        "fetch_id", "fetched_at", "status"
    )
    health_df = crawl_health(pages.dropDuplicates(["fetch_id"]))
    return upsert_aggregate(
        health_df, Warehouse(spark, output_dir), "crawl_health", ["period_start"]
    )
