"""Jobs downstream of the merged offers: staging table, labour markets and company hiring rates."""

from pyspark.sql import DataFrame, SparkSession

from hirescope.jobs.marts import export_fusion, offers_fusion_job
from hirescope.jobs.refresh import refresh
from hirescope.plans.employers import compute_hiring_rates
from hirescope.plans.staging import labour_markets, stage_offers
from hirescope.plans.unified import union_offer_sources
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse


def export_staged(
    warehouse: Warehouse, data_dir: str, api_df: DataFrame, board_df: DataFrame
) -> DataFrame:
    """Merge and stage the API and job board offers, export the result, and read it back."""
    sites, dictionary = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("etablissements", "competences_referentiel")
    )
    merged, duplicates = export_fusion(warehouse, api_df, board_df, sites)
    staged = stage_offers(
        union_offer_sources(api_df, board_df), merged, duplicates, dictionary
    )
    return warehouse.export("offres_preparees", staged).rows


def offer_staging_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated offers from both sources, with plain text, codes and skills."""
    api_df, board_df = (
        read_table(spark, data_dir, name) for name in ("offres", "board_offres")
    )
    return export_staged(Warehouse(spark, output_dir), data_dir, api_df, board_df).drop(
        "skill_codes"
    )


def labour_market_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all sources and export tension and skill shortages per occupation and department."""
    warehouse = Warehouse(spark, output_dir)
    tables = refresh(warehouse, data_dir)
    staged = export_staged(
        warehouse, data_dir, tables["offres"], tables["board_offres"]
    )
    markets = labour_markets(staged, tables["raw_stat_acces_emploi"])
    return warehouse.export("labour_markets", markets).rows


def company_hiring_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of manufacturing companies that are hiring, per department and division."""
    merged = offers_fusion_job(spark, data_dir, output_dir)
    return compute_hiring_rates(merged, read_table(spark, data_dir, "etablissements"))
