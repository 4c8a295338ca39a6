"""Merge both sources into one deduplicated table of offers with occupation and company codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.functions.text import normalize_text, null_if_empty, title_words
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.reuse import compute_once, materialize
from hirescope.operators.similarity import jaccard_join
from hirescope.operators.skew import lookup_join
from hirescope.plans.employers import with_company
from hirescope.plans.unified import OFFER_KEY
from hirescope.sources.tables import read_table

MIN_JOB_NAME_SIMILARITY = 0.5


def with_job_name(offers: DataFrame, api_offers: DataFrame) -> DataFrame:
    """Add a ``job_name`` struct with the standard job name most similar to the title, and its code.

    Job names and their occupation codes are derived from ``api_offers``. Ties are broken by highest
    offer count. Each distinct set of title words is matched only once.
    """
    job_name_key = ("code_rome", "appellation_libelle")
    job_name_stats = (
        api_offers.filter(
            (F.col("code_rome") != "") & (F.col("appellation_libelle") != "")
        )
        .groupBy(*job_name_key)
        .agg((-F.count("*")).alias("rarity"))
        .withColumn("words", title_words("appellation_libelle"))
    )
    job_names = top_n_per_key(
        job_name_stats, ["words"], ["rarity", *job_name_key], 1, "place"
    ).drop("place")
    tokenized = compute_once(offers, words=title_words("titre"))
    titles = tokenized.select("words").distinct()
    candidate = F.struct(*(f"right.{column}" for column in job_name_key), "similarity")
    sort_key = F.struct(-F.col("similarity"), "right.rarity", candidate)
    best_matches = (
        jaccard_join(titles, job_names, "words", MIN_JOB_NAME_SIMILARITY)
        .pairs()
        .groupBy("left.words")
        .agg(F.min_by(candidate, sort_key).alias("job_name"))
    )
    return lookup_join(tokenized, best_matches, ["words"]).drop("words")


def merge_offers(
    offers: DataFrame,
    duplicates: DataFrame,
    job_name_matches: DataFrame,
    establishments: DataFrame,
) -> DataFrame:
    """Drop the board ``duplicates`` from the unified ``offers`` and fill in missing codes.

    ``n_board_copies`` counts the duplicates dropped for each API offer. Board offers without an
    occupation code get one from ``job_name_matches``. Company and industry codes come from
    ``establishments``.
    """
    is_board = F.col("source").eqNullSafe(BOARD_SOURCE)
    api_source = F.lit(API_SOURCE).alias("source")
    duplicate_counts = duplicates.groupBy(
        api_source, F.col("api_id").alias("id")
    ).count()
    # Join each source only to the tables it needs, before the company columns widen its rows.
    api = offers.filter(~is_board).join(duplicate_counts, list(OFFER_KEY), "left")
    board = (
        offers.filter(is_board)
        .join(duplicates.select(F.col("board_id").alias("id")), "id", "left_anti")
        .join(
            job_name_matches.select(
                "id", F.col("job_name.code_rome").alias("named_rome")
            ),
            "id",
            "left",
        )
    )
    deduplicated = api.unionByName(board, allowMissingColumns=True).withColumn(
        "code_rome", F.coalesce(null_if_empty("code_rome"), "named_rome")
    )
    return with_company(deduplicated, establishments, skewed_like=offers).select(
        *OFFER_KEY,
        "titre",
        "nom_acheteur",
        "code_departement",
        "type_contrat",
        "code_rome",
        "siren",
        F.coalesce(null_if_empty("code_naf"), "company_naf").alias("code_naf"),
        "offres_manque_candidats",
        "date_publication",
        F.zeroifnull("count").alias("n_board_copies"),
    )


def find_occupation_code_mismatches(offers: DataFrame) -> DataFrame:
    """Return offers whose occupation code differs from the majority code for their job name.

    Job names are normalized before comparison. Names without a strict majority code are skipped.
    """
    coded_offers = offers.select("id", "appellation_libelle", "code_rome").filter(
        F.col("code_rome") != ""
    )
    normalized = compute_once(
        coded_offers, name=normalize_text("appellation_libelle")
    ).filter(F.col("name") != "")
    majority_codes = (
        normalized.groupBy("name", "code_rome")
        .count()
        .groupBy("name")
        .agg(
            F.max_by("code_rome", "count").alias("expected_rome"),
            F.sum("count").alias("n_name"),
            F.max("count").alias("n_expected"),
        )
        .filter(2 * F.col("n_expected") > F.col("n_name"))
    )
    joined = lookup_join(normalized, materialize(majority_codes), ["name"], "inner")
    return joined.filter(F.col("code_rome") != F.col("expected_rome")).drop("name")


def offer_rome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API offers whose occupation code is inconsistent with their job name."""
    return find_occupation_code_mismatches(read_table(spark, data_dir, "offres"))


def rome_match_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an occupation code for each board offer whose title is similar to a standard job name."""
    board = read_table(spark, data_dir, "board_offres")
    return with_job_name(board, read_table(spark, data_dir, "offres")).select(
        "id", "job_name.*"
    )
