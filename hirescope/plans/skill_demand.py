"""Skill demand, shortage and co-occurrence analyses.

In this module, ``links`` are the distinct (offer, skill) pairs returned by ``link_skills``.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.labels import offer_counts
from hirescope.operators.graphs import nearest_targets
from hirescope.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    explode_combinations,
)
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.reuse import materialize
from hirescope.operators.skew import lookup_join
from hirescope.schemas import LINK_KEY
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse

# Export table containing the links from all extraction methods.
COMBINED_LINKS_TABLE = "skill_links"

SKILLS_PER_PROFILE = 10
MIN_PAIR_OFFERS = 3

# Bundles are frequent itemsets of skills. Minimum support is the larger of MIN_BUNDLE_OFFERS and
# the number of linked offers divided by BUNDLE_SUPPORT_DIVISOR.
BUNDLE_SIZES = range(3, 6)
MIN_BUNDLE_OFFERS = 5
BUNDLE_SUPPORT_DIVISOR = 2000

# A retraining step connects occupations whose profiles share at least MIN_SHARED_SKILLS skills.
# The targets are the occupations with the most hard-to-fill offers.
MIN_SHARED_SKILLS = 4
NUM_TARGET_OCCUPATIONS = 5


def link_skills(raw_links: DataFrame, offers: DataFrame, *offer_cols: str) -> DataFrame:
    """Deduplicate (offer, skill) pairs and inner join them to ``offers`` to add ``offer_cols``.

    The result is materialized because every analysis reads it several times.
    """
    pairs = (
        raw_links.select(*LINK_KEY).filter(F.isnotnull("code_competence")).distinct()
    )
    offer_lookup = offers.select(F.col("id").alias("offre_id"), *offer_cols)
    return materialize(
        lookup_join(pairs, offer_lookup, ["offre_id"], "inner", skewed_like=raw_links)
    )


def rank_skill_shortages(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count total and hard-to-fill offers per skill, and rank skills by the latter (``place``).

    ``lift`` is the skill's hard-to-fill share divided by that of all linked offers.
    """
    skill_counts = links.groupBy("code_competence").agg(*offer_counts())
    offers = links.select("offre_id", "offres_manque_candidats").distinct()
    baseline_share = offers.agg(
        F.try_divide(F.count_if("offres_manque_candidats"), F.count("*"))
    )
    # Rank only the distinct counts to keep the unpartitioned window small: n links produce at most
    # sqrt(2n) + 1 of them.
    preceding_window = Window.orderBy(F.desc("n_forte")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(preceding_window)) + 1
    ranks = (
        skill_counts.groupBy("n_forte").count().select("n_forte", rank.alias("place"))
    )
    share = F.col("n_forte") / F.col("n_offres")
    return (
        skill_counts.join(F.broadcast(ranks), "n_forte")
        .join(dictionary, "code_competence", "left")
        .select(
            "code_competence",
            "libelle",
            "categorie",
            "n_offres",
            "n_forte",
            share.alias("share_forte"),
            F.try_divide(share, baseline_share.scalar()).alias("lift"),
            "place",
        )
    )


def build_skill_profiles(
    links: DataFrame, group_col: str, top_n: int = SKILLS_PER_PROFILE
) -> DataFrame:
    """Return the most frequent skills per ``group_col``, with their ``share`` of the group's offers.

    ``lift`` divides that share by the skill's share of all linked offers with a non-empty group.
    """
    valid_links = links.filter(F.col(group_col) != "")
    group_counts = valid_links.groupBy(group_col).agg(
        F.count_distinct("offre_id").alias("n_linked")
    )
    skill_counts = valid_links.groupBy("code_competence").agg(
        F.count("*").alias("n_with_skill")
    )
    share = F.col("n_offres") / F.col("n_linked")
    baseline_share = (
        F.col("n_with_skill") / group_counts.agg(F.sum("n_linked")).scalar()
    )
    return (
        _get_top_skills(valid_links, group_col, top_n)
        .join(group_counts, group_col)
        .join(skill_counts, "code_competence")
        .select(
            group_col,
            "place",
            "code_competence",
            "n_offres",
            share.alias("share"),
            (share / baseline_share).alias("lift"),
        )
    )


def compute_quarterly_demand(links: DataFrame) -> DataFrame:
    """Compute the offer count and ``share`` of linked offers per skill and quarter.

    ``share_previous`` is the previous quarter's share. It is 0 if only other skills had links in
    that quarter, and null if the quarter had no links at all.
    """
    dated_links = links.filter(F.isnotnull("date_publication"))
    dated_links = dated_links.withColumn(
        "trimestre", F.trunc("date_publication", "quarter")
    )
    quarter_totals = dated_links.groupBy("trimestre").agg(
        F.count_distinct("offre_id").alias("n_linked")
    )
    prev_quarter_totals = quarter_totals.select(
        F.add_months("trimestre", 3).alias("trimestre"),
        F.col("n_linked").alias("n_linked_before"),
    )
    quarter_number = F.year("trimestre") * 4 + F.quarter("trimestre")
    prev_quarter_window = (
        Window.partitionBy("code_competence")
        .orderBy(quarter_number)
        .rangeBetween(-1, -1)
    )
    prev_count = F.zeroifnull(F.sum("n_offres").over(prev_quarter_window))
    # The totals have one row per quarter, so they are small enough to broadcast.
    return (
        dated_links.groupBy("code_competence", "trimestre")
        .agg(F.count("*").alias("n_offres"))
        .join(F.broadcast(quarter_totals), "trimestre")
        .join(F.broadcast(prev_quarter_totals), "trimestre", "left")
        .select(
            "code_competence",
            "trimestre",
            "n_offres",
            (F.col("n_offres") / F.col("n_linked")).alias("share"),
            (prev_count / F.col("n_linked_before")).alias("share_previous"),
        )
    )


def find_cooccurring_skills(
    links: DataFrame, min_support: int = MIN_PAIR_OFFERS
) -> DataFrame:
    """Find frequent skill pairs; ``lift`` is the ratio of observed to expected co-occurrences."""
    baskets = _as_baskets(links)
    n_linked = baskets.agg(F.count_distinct("basket").cast("double")).scalar()
    support_product = F.col("n_a").cast("double") * F.col("n_b")
    return (
        find_frequent_pairs(baskets, min_support)
        .withColumnsRenamed({"item_a": "skill_a", "item_b": "skill_b"})
        .withColumn("lift", F.col("n_both") * n_linked / support_product)
    )


def find_skill_bundles(links: DataFrame) -> DataFrame:
    """Find frequent itemsets of three to five skills."""
    baskets = _as_baskets(links)
    n_linked = baskets.select("basket").distinct().count()
    min_support = max(MIN_BUNDLE_OFFERS, math.ceil(n_linked / BUNDLE_SUPPORT_DIVISOR))
    return (
        find_frequent_itemsets(baskets, min_support, max(BUNDLE_SIZES))
        .filter(F.size("items") >= min(BUNDLE_SIZES))
        .select(
            F.array_join("items", "|").alias("skills"),
            F.size("items").alias("n_skills"),
            F.col("support").alias("n_offres"),
        )
    )


def find_retraining_paths(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Find each occupation's nearest ``target_rome``, in ``hops`` between similar occupations.

    Two profiles share at least four skills exactly when they have a four-skill subset in common.
    Connecting occupations through these subsets in a bipartite graph avoids pairwise comparison.
    """
    occupations = (
        offers.filter(F.col("code_rome") != "")
        .groupBy("code_rome")
        .agg(*offer_counts())
    )
    targets = (
        occupations.filter(F.col("n_forte") > 0)
        .orderBy(F.desc("n_forte"), "code_rome")
        .limit(NUM_TARGET_OCCUPATIONS)
    )
    profiles = (
        _get_top_skills(
            links.filter(F.col("code_rome") != ""), "code_rome", SKILLS_PER_PROFILE
        )
        .groupBy("code_rome")
        .agg(F.sort_array(F.collect_list("code_competence")).alias("skills"))
    )
    # The prefix prevents occupation node IDs from colliding with subset IDs, which are JSON arrays.
    node_id = F.concat(F.lit("@"), "code_rome")
    edges = explode_combinations(profiles, "skills", MIN_SHARED_SKILLS).select(
        node_id, F.to_json("skills")
    )
    paths = nearest_targets(edges, targets.select(node_id))
    return occupations.join(paths, node_id == F.col("node"), "left").select(
        "code_rome",
        (F.col("distance") / 2).cast("int").alias("hops"),
        F.substr("target", F.lit(2)).alias("target_rome"),
    )


def _get_top_skills(links: DataFrame, group_col: str, top_n: int) -> DataFrame:
    counts = links.groupBy(group_col, "code_competence").agg(
        F.count("*").alias("n_offres")
    )
    order_by = [F.desc("n_offres"), "code_competence"]
    return top_n_per_key(counts, [group_col], order_by, top_n, "place")


def _as_baskets(links: DataFrame) -> DataFrame:
    return links.select(*LINK_KEY).toDF("basket", "item")


def load_skill_links(spark: SparkSession, data_dir: str, *offer_cols: str) -> DataFrame:
    """Run ``link_skills`` on the combined links export if it exists, otherwise on the raw links."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.folder("exports", COMBINED_LINKS_TABLE).latest():
        links = warehouse.read_export(COMBINED_LINKS_TABLE)
    else:
        links = read_table(spark, data_dir, "competences_extraites")
    return link_skills(links, read_table(spark, data_dir, "offres"), *offer_cols)


def skill_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by the number of hard-to-fill offers that require them."""
    dictionary = read_table(spark, data_dir, "competences_referentiel")
    return rank_skill_shortages(
        load_skill_links(spark, data_dir, "offres_manque_candidats"), dictionary
    )


def skill_profile_by_rome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills per occupation, with their lift."""
    return build_skill_profiles(
        load_skill_links(spark, data_dir, "code_rome"), "code_rome"
    )


def skill_shortage_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills in each department's hard-to-fill offers."""
    hard_to_fill = read_table(spark, data_dir, "offres").filter(
        "offres_manque_candidats"
    )
    raw_links = read_table(spark, data_dir, "competences_extraites")
    links = link_skills(raw_links, hard_to_fill, "code_departement")
    return build_skill_profiles(links, "code_departement")


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly demand per skill to show which skills are growing or declining."""
    return compute_quarterly_demand(
        load_skill_links(spark, data_dir, "date_publication")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill pairs that frequently co-occur in offers."""
    return find_cooccurring_skills(load_skill_links(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill combinations as candidates for training courses."""
    return find_skill_bundles(load_skill_links(spark, data_dir))


def occupation_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retraining steps from each occupation to the nearest shortage occupation."""
    links = load_skill_links(spark, data_dir, "code_rome")
    return find_retraining_paths(links, read_table(spark, data_dir, "offres"))
