"""API and job board offers in a unified schema, keyed by ``source`` and ``id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.functions.territories import normalize_departement
from hirescope.operators.reuse import materialize
from hirescope.operators.skew import lookup_join
from hirescope.sources.tables import read_table

OFFER_KEY = ("source", "id")

_COLUMNS = (
    *OFFER_KEY,
    "titre",
    "nom_acheteur",
    "code_departement",
    "type_contrat",
    "code_rome",
    "code_naf",
    "nombre_postes",
    "offres_manque_candidats",
    "salaire_libelle",
    "date_publication",
    "description",
)


def union_offer_sources(api_offers: DataFrame, board_offers: DataFrame) -> DataFrame:
    """Union both sources and normalize department codes, filling missing columns with null."""
    departement_code = F.col("code_departement")
    api_df = api_offers.withColumns(
        {
            "source": F.lit(API_SOURCE),
            "code_departement": normalize_departement(departement_code),
        }
    )
    board_df = board_offers.withColumns(
        {
            "source": F.lit(BOARD_SOURCE),
            "code_departement": normalize_departement(
                departement_code, F.col("lieu_travail_libelle")
            ),
        }
    )
    return api_df.unionByName(board_df, allowMissingColumns=True).select(*_COLUMNS)


def label_clusters(members: DataFrame, cluster_col: str, prefix: str) -> DataFrame:
    """Label each offer with its cluster's canonical (minimum) offer key and size.

    The three added column names start with ``prefix``. API offers sort before board offers.
    """
    members = materialize(members.select(*OFFER_KEY, cluster_col))
    clusters = members.groupBy(cluster_col).agg(
        F.min(F.struct(*OFFER_KEY)).alias("first"), F.count("*").alias(f"{prefix}_size")
    )
    canonical_key = (
        F.col(f"first.{column}").alias(f"{prefix}_{column}") for column in OFFER_KEY
    )
    return lookup_join(members, clusters, [cluster_col], "inner").select(
        *OFFER_KEY, *canonical_key, f"{prefix}_size"
    )


def all_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers from both sources in the unified schema, including descriptions."""
    return union_offer_sources(
        read_table(spark, data_dir, "offres"),
        read_table(spark, data_dir, "board_offres"),
    )


def offers_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified offers without descriptions. Offers are not deduplicated."""
    return all_offers(spark, data_dir).drop("description")
