"""Jobs that export data marts. Each run overwrites the previous export."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dates import run_timestamp
from hirescope.jobs.concurrency import run_concurrently
from hirescope.plans import board_charts
from hirescope.plans.copies import board_copies
from hirescope.plans.fusion import merge_offers, with_job_name
from hirescope.plans.lifecycle import build_version_history
from hirescope.plans.skill_mentions import extract_dictionary_links
from hirescope.plans.tension import compute_market_tension
from hirescope.plans.unified import union_offer_sources
from hirescope.sources.tables import list_available_tables, read_table
from hirescope.sources.warehouse import Warehouse

PREVIEW_ROWS = 5

_CHARTS = {
    "contract_share": board_charts.contract_mix,
    "qualification_by_experience": board_charts.required_profiles,
    "publication_timeline": board_charts.offers_per_day,
    "salary_histogram": board_charts.salary_bins,
}


def export_skill_links(
    warehouse: Warehouse,
    name: str,
    links: DataFrame,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Export ``links`` with an extraction timestamp, and read them back without that column."""
    timestamped_links = links.withColumn("date_extraction", run_timestamp(extracted_at))
    return warehouse.export(name, timestamped_links).rows.drop("date_extraction")


def board_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export job board chart data and a preview, and return row and offer counts per report."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.report(
        "board_report", available_tables=list_available_tables(spark, data_dir)
    )
    offers = read_table(spark, data_dir, "board_offres")
    reports = {name: build_chart(offers) for name, build_chart in _CHARTS.items()}
    reports["preview"] = offers.limit(PREVIEW_ROWS)
    steps = {name: partial(warehouse.export, name, df) for name, df in reports.items()}
    report_counts = (
        export.rows.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum("nb_offres" if name in _CHARTS else F.lit(1))).alias(
                "nb_offres"
            ),
        )
        for name, export in run_concurrently(spark, **steps).items()
    )
    return reduce(DataFrame.union, report_counts)


def export_fusion(
    warehouse: Warehouse, api_df: DataFrame, board_df: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Export the merged offers and the dropped duplicates, and read both back."""
    offers = union_offer_sources(api_df, board_df)
    duplicates, named_df = run_concurrently(
        warehouse.spark,
        copies=lambda: warehouse.export("board_copies", board_copies(offers)),
        named=lambda: with_job_name(board_df, api_df),
    ).values()
    merged = warehouse.export(
        "offres_fusionnees", merge_offers(offers, duplicates.rows, named_df, sites)
    )
    warehouse.report("offers_fusion", n_dropped=duplicates.count, n_offres=merged.count)
    return merged.rows, duplicates.rows


def offers_fusion_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export merged, coded offers from both sources and a duplicate-to-API-offer mapping."""
    table_names = ("offres", "board_offres", "etablissements")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    merged, _ = export_fusion(Warehouse(spark, output_dir), *tables)
    return merged


def tension_by_rome_dept(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labour market tension index per occupation and department."""
    statistics = read_table(spark, data_dir, "raw_stat_acces_emploi")
    mart = compute_market_tension(read_table(spark, data_dir, "offres"), statistics)
    return Warehouse(spark, output_dir).export("tension_by_rome_dept", mart).rows


def offer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each offer's version history, since the offer table only keeps the latest version."""
    history = build_version_history(read_table(spark, data_dir, "offer_deliveries"))
    return Warehouse(spark, output_dir).export("offer_history", history).rows


def skill_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a link for each dictionary skill mentioned in a stored offer's description."""
    dictionary = read_table(spark, data_dir, "competences_referentiel")
    links = extract_dictionary_links(read_table(spark, data_dir, "offres"), dictionary)
    return export_skill_links(
        Warehouse(spark, output_dir), "dictionary_skill_links", links
    )
