"""The staging views and the tension mart that analysts query."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dates import from_utc, run_timestamp
from hirescope.functions.labels import tension_index, tension_segment
from hirescope.plans.statistics import access_duration_months
from hirescope.sources.tables import read_table


def tension_mart(offers: DataFrame) -> DataFrame:
    """Label each offer's tension: 'forte' if it has an applicant shortage, otherwise 'moderee'."""
    shortage_flag = F.col("offres_manque_candidats")
    return offers.select(
        "id",
        "titre",
        "code_rome",
        "code_naf",
        "secteur_activite",
        "secteur_libelle",
        shortage_flag,
        F.col("date_creation").alias("date_parution"),
        tension_index(shortage_flag).alias("tension_index"),
        tension_segment(shortage_flag).alias("tension_segment"),
    )


def staged_statistics(
    statistics: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Stage the statistics that have a non-null rate, occupation code and département code."""
    has_codes = F.isnotnull("code_rome") & F.isnotnull("code_departement")
    return statistics.filter(has_codes & F.isnotnull("taux_acces_emploi")).select(
        "code_rome",
        "libelle_rome",
        "code_departement",
        "libelle_departement",
        "annee",
        access_duration_months().alias("duree_acces_emploi_mois"),
        "taux_acces_emploi",
        "nb_demandeurs",
        "type_sortie",
        from_utc(run_timestamp(loaded_at)).alias("_loaded_at"),
    )


def offres_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tension mart, which flags the stored offers that are hard to fill."""
    return tension_mart(read_table(spark, data_dir, "offres"))


def stg_stat_acces_emploi(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Stage the valid stored statistics, timestamped with ``loaded_at`` or the current time."""
    return staged_statistics(
        read_table(spark, data_dir, "raw_stat_acces_emploi"), loaded_at
    )
