"""Combine skill links from all extraction methods into the table used by the skill analyses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.jobs.concurrency import run_concurrently
from hirescope.jobs.marts import skill_extract
from hirescope.jobs.serving import backend_skill_links_load
from hirescope.learning.skill_cues import skill_tagger
from hirescope.plans.serving import combine_links
from hirescope.plans.skill_demand import (
    COMBINED_LINKS_TABLE,
    link_skills,
    rank_skill_shortages,
)
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse


def skill_links_build_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Combine delivered, dictionary and predicted skill links, and export the shortage ranking.

    If the warehouse root is ``data_dir``, all subsequent skill analyses read these links.
    """
    warehouse = Warehouse(spark, output_dir)
    extracted_at = extracted_at or datetime.now(UTC)
    job_args = spark, data_dir, warehouse.root
    sources = run_concurrently(
        spark,
        delivered=lambda: backend_skill_links_load(*job_args, extracted_at),
        in_text=lambda: skill_extract(*job_args),
        predicted=lambda: skill_tagger(*job_args).withColumn(
            "methode_extraction", F.lit("tagger")
        ),
    )
    links = warehouse.export(
        COMBINED_LINKS_TABLE, combine_links(sources, extracted_at)
    ).rows
    flagged = link_skills(
        links, read_table(spark, data_dir, "offres"), "offres_manque_candidats"
    )
    dictionary = read_table(spark, data_dir, "competences_referentiel")
    warehouse.export("skill_shortage", rank_skill_shortages(flagged, dictionary))
    return links
