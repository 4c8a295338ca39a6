"""Match employers to the company register, cluster name variants and count distinct employers.

Names are compared by their ``name_key``. Offers and sites are reduced to distinct keys before
matching, so an employer with a million offers or sites costs no more to match than a small one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.codes import MANUFACTURING_SECTORS
from hirescope.functions.labels import offer_counts
from hirescope.functions.text import normalize_text, name_key, null_if_empty
from hirescope.operators.graphs import with_component
from hirescope.operators.reuse import compute_once, materialize
from hirescope.operators.similarity import edit_distance_join
from hirescope.operators.skew import lookup_join
from hirescope.plans.unified import OFFER_KEY, all_offers
from hirescope.sources.tables import read_table

# Minimum length and maximum edit distance for two name keys to count as a fuzzy match.
MIN_FUZZY_LENGTH = 8
MAX_EDIT_DISTANCE = 2

# 2 ** 14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_PRECISION = 14

_LOCAL_NAME_KEY = ("name_key", "code_departement")


def with_company(
    offers: DataFrame, establishments: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``n_sirens``, the number of companies with the employer's name, and a unique match's codes.

    Establishments in the offer's département take precedence. Ambiguous names get null codes.
    ``company_naf`` is the first non-null industry code in siret order. If ``offers`` is expensive to
    compute, pass the stored offers as ``skewed_like`` to detect hot keys from those instead.
    """
    keyed_offers, skew_reference = (
        compute_once(df, name_key=name_key("nom_acheteur"))
        for df in (offers, offers if skewed_like is None else skewed_like)
    )
    matched = lookup_join(
        keyed_offers,
        _group_companies_by_name(establishments),
        ["name_key"],
        skewed_like=skew_reference,
    )
    candidates = F.coalesce(
        F.try_element_at("by_departement", "code_departement"), "anywhere"
    )
    company = F.when(candidates["n_sirens"] == 1, candidates)
    return matched.select(
        *offers.columns,
        F.zeroifnull(candidates["n_sirens"]).alias("n_sirens"),
        company["siren"].alias("siren"),
        company["code_naf"].alias("company_naf"),
    )


def suggest_companies(offers: DataFrame, establishments: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched employer name to the closest registered name in its département.

    Ties are broken by smallest siret. Names without a fuzzy match are kept, with null match columns.
    """
    registered_names = materialize(
        _with_name_key(establishments, "denomination")
        .groupBy(*_LOCAL_NAME_KEY)
        .agg(F.min("siret").alias("siret"), F.min_by("siren", "siret").alias("siren"))
    )
    names = _filter_fuzzy_candidates(_count_offers_per_local_name(offers))
    unmatched = materialize(names.join(registered_names, "name_key", "left_anti"))
    matches = edit_distance_join(
        unmatched.select(*_LOCAL_NAME_KEY),
        registered_names,
        "name_key",
        MAX_EDIT_DISTANCE,
        ["code_departement"],
    ).pairs()
    candidate = F.struct("distance", "right.siret", "right.siren", "right.name_key")
    best_matches = matches.groupBy("left.name_key", "left.code_departement").agg(
        F.min(candidate).alias("site")
    )
    return unmatched.join(best_matches, list(_LOCAL_NAME_KEY), "left").select(
        *unmatched.columns,
        "site.siren",
        F.col("site.name_key").alias("matched_key"),
        "site.distance",
    )


def cluster_employer_names(offers: DataFrame) -> DataFrame:
    """Label each name key with its cluster's most frequent key and number of keys.

    Clusters are connected components, where an edge is a fuzzy match within one département.
    """
    local_names = materialize(_count_offers_per_local_name(offers))
    candidates = _filter_fuzzy_candidates(local_names).select(*_LOCAL_NAME_KEY)
    matches = edit_distance_join(
        candidates, candidates, "name_key", MAX_EDIT_DISTANCE, ["code_departement"]
    )
    name_counts = local_names.groupBy("name_key").agg(
        F.sum("n_offres").alias("n_offres")
    )
    members = materialize(
        with_component(name_counts, "name_key", matches.groups("name_key"), unique=True)
    )
    clusters = members.groupBy("component").agg(
        F.min_by("name_key", F.struct(-F.col("n_offres"), "name_key")).alias(
            "canonical_key"
        ),
        F.count("*").alias("n_names"),
    )
    return lookup_join(members, clusters, ["component"], "inner").drop("component")


def compute_hiring_rates(offers: DataFrame, establishments: DataFrame) -> DataFrame:
    """Count active plants, companies and hiring companies per département and manufacturing division.

    Each offer is attributed to its company's plant with the smallest siret in the same département.
    ``n_short`` counts the companies with a hard-to-fill offer.
    """
    company_key = ["siren", "code_departement"]
    division = F.substring("code_naf", 1, 2)
    plants = (
        establishments.filter(F.col("actif") & (F.col("code_departement") != ""))
        .filter(division.isin(*MANUFACTURING_SECTORS))
        .groupBy(*company_key, division.alias("division"))
        .agg(F.count("*").alias("n_sites"), F.min("siret").alias("siret"))
    )
    offers_per_company = (
        offers.dropna(subset=company_key).groupBy(*company_key).agg(*offer_counts())
    )
    # Window partitions are small: one row per division, plus one for the company's offer counts.
    company_window = Window.partitionBy(*company_key)
    is_first = F.col("siret") == F.min("siret").over(company_window)
    count_columns = ("n_offres", "n_forte")
    return (
        plants.unionByName(offers_per_company, allowMissingColumns=True)
        .withColumns(
            {
                name: F.when(is_first, F.max(name).over(company_window))
                for name in count_columns
            }
        )
        .filter(F.isnotnull("division"))
        .groupBy("code_departement", "division")
        .agg(
            F.sum("n_sites").alias("n_sites"),
            F.count("*").alias("n_companies"),
            F.zeroifnull(F.sum("n_offres")).alias("n_offres"),
            F.count("n_offres").alias("n_recruiting"),
            F.count_if(F.col("n_forte") > 0).alias("n_short"),
        )
        .withColumn("share_recruiting", F.col("n_recruiting") / F.col("n_companies"))
    )


def count_employers_per_month(offers: DataFrame) -> DataFrame:
    """Count offers per month and estimate the monthly and cumulative distinct employers."""
    employer = null_if_empty(normalize_text("nom_acheteur"))
    sketch = F.hll_sketch_agg("employer", _SKETCH_PRECISION)
    monthly_sketches = (
        offers.filter(F.isnotnull("date_publication"))
        .select(
            F.trunc("date_publication", "month").alias("mois"),
            employer.alias("employer"),
        )
        .groupBy("mois")
        .agg(F.count("*").alias("n_offres"), sketch.alias("sketch"))
    )
    # An unpartitioned window is safe here: there is only one fixed-size sketch per month.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("mois"))
    return monthly_sketches.select(
        "mois",
        "n_offres",
        F.hll_sketch_estimate("sketch").alias("n_employers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_employers_to_date"),
    )


def _with_name_key(df: DataFrame, name_column: str) -> DataFrame:
    return compute_once(df, name_key=name_key(name_column)).filter(
        F.isnotnull("name_key")
    )


def _group_companies_by_name(establishments: DataFrame) -> DataFrame:
    """Summarize the companies for each name key, overall (``anywhere``) and ``by_departement``.

    The map has one entry per département, regardless of how many establishments share the name.
    """
    departement = F.col("code_departement")
    naf_entry = F.when(F.isnotnull("code_naf"), F.struct("siret", "code_naf"))
    # To avoid double-counting, a company adds to its name's total only in its first département.
    is_first = (
        F.row_number().over(
            Window.partitionBy("name_key", "siren").orderBy(departement)
        )
        == 1
    )
    local_companies = (
        _with_name_key(establishments, "denomination")
        .groupBy(*_LOCAL_NAME_KEY, "siren")
        .agg(F.min(naf_entry).alias("coded_site"))
        .withColumn("is_first", is_first & F.isnotnull("siren"))
        .groupBy(*_LOCAL_NAME_KEY)
        .agg(
            F.count("siren").alias("n_sirens"),
            F.count_if("is_first").alias("n_first"),
            F.min("siren").alias("siren"),
            F.min("coded_site").alias("coded_site"),
        )
    )
    local_summary = F.struct("n_sirens", "siren", "coded_site.code_naf")
    overall_summary = F.struct(
        F.sum("n_first").alias("n_sirens"),
        F.min("siren").alias("siren"),
        F.min("coded_site")["code_naf"].alias("code_naf"),
    )
    entries = F.collect_list(
        F.when(departement.isNotNull(), F.struct(departement, local_summary))
    )
    return local_companies.groupBy("name_key").agg(
        F.map_from_entries(entries).alias("by_departement"),
        overall_summary.alias("anywhere"),
    )


def _count_offers_per_local_name(offers: DataFrame) -> DataFrame:
    return (
        _with_name_key(offers, "nom_acheteur")
        .groupBy(*_LOCAL_NAME_KEY)
        .agg(F.count("*").alias("n_offres"))
    )


def _filter_fuzzy_candidates(names: DataFrame) -> DataFrame:
    return names.filter(
        F.isnotnull("code_departement") & (F.length("name_key") >= MIN_FUZZY_LENGTH)
    )


def employer_siren_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the company identifier and industry code of each offer with an unambiguous employer."""
    establishments = read_table(spark, data_dir, "etablissements")
    matched = with_company(all_offers(spark, data_dir), establishments)
    return matched.select(
        *OFFER_KEY, "n_sirens", "siren", F.col("company_naf").alias("code_naf")
    )


def employer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered company for each employer name that looks misspelled."""
    establishments = read_table(spark, data_dir, "etablissements")
    return suggest_companies(all_offers(spark, data_dir), establishments)


def employer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer's name variants across both sources to one canonical name."""
    return cluster_employer_names(all_offers(spark, data_dir))


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers hiring each month, across both sources."""
    return count_employers_per_month(all_offers(spark, data_dir))
