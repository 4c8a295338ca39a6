"""Group offers that advertise the same vacancy into match clusters and repost series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.labels import offer_counts
from hirescope.functions.text import normalize_text
from hirescope.operators.graphs import with_component
from hirescope.operators.reuse import compute_once
from hirescope.plans.postings import (
    POSTING_KEY,
    with_match_features,
    is_comparable,
    match_postings,
)
from hirescope.plans.unified import OFFER_KEY, all_offers, label_clusters
from hirescope.sources.tables import read_table

MAX_DAYS_BETWEEN_REPOSTS = 60


def cluster_vacancies(offers: DataFrame) -> DataFrame:
    """Label each offer with the first member and size of its vacancy cluster.

    A vacancy is a connected component of the match graph, within and across sources.
    """
    # Non-comparable offers get a node id from their own key, so they form singleton clusters.
    posting_key, offer_key = (
        F.to_json(F.struct(*columns)) for columns in (POSTING_KEY, OFFER_KEY)
    )
    node_id = F.sha1(F.when(is_comparable(), posting_key).otherwise(offer_key))
    offer_nodes = with_match_features(offers).withColumn("node", node_id)
    postings = (
        offer_nodes.filter(is_comparable()).select(*POSTING_KEY, "node").distinct()
    )
    members = with_component(
        offer_nodes, "node", match_postings(postings, postings).groups("node")
    )
    return label_clusters(members, "component", "cluster")


def find_repost_series(
    offers: DataFrame, max_gap_days: int = MAX_DAYS_BETWEEN_REPOSTS
) -> DataFrame:
    """Find series of two or more offers with the same employer, title and département.

    A gap longer than ``max_gap_days`` starts a new series. Offers are pre-aggregated by day, so a
    window partition holds at most one row per day.
    """
    vacancy_key = ("employer", "title", "code_departement")
    valid_offers = offers.filter(
        F.isnotnull("date_publication") & (F.col("code_departement") != "")
    )
    daily_counts = (
        compute_once(
            valid_offers,
            employer=normalize_text("nom_acheteur"),
            title=normalize_text("titre"),
        )
        .filter((F.col("employer") != "") & (F.col("title") != ""))
        .groupBy(*vacancy_key, "date_publication")
        .agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id"), *offer_counts()
        )
    )
    date_window = Window.partitionBy(*vacancy_key).orderBy("date_publication")
    gap_days = F.datediff(
        "date_publication", F.lag("date_publication").over(date_window)
    )
    return (
        daily_counts.withColumn("follows_gap", gap_days > max_gap_days)
        .withColumn("series", F.count_if("follows_gap").over(date_window))
        .groupBy(*vacancy_key, "series")
        .agg(
            F.min_by("first_id", "date_publication").alias("first_id"),
            F.max_by("last_id", "date_publication").alias("last_id"),
            F.min("date_publication").alias("first_published"),
            F.max("date_publication").alias("last_published"),
            F.sum("n_offres").alias("n_offres"),
            F.sum("n_forte").alias("n_forte"),
        )
        .filter(F.col("n_offres") > 1)
        .drop(*vacancy_key, "series")
    )


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the offers from both sources to vacancy clusters."""
    return cluster_vacancies(all_offers(spark, data_dir))


def offer_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that an employer reposts under new ids, a sign of hiring difficulty."""
    return find_repost_series(read_table(spark, data_dir, "offres"))
