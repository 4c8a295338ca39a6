"""Stage merged offers with cleaned text and skills, and aggregate them by labour market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.functions.labels import offer_counts
from hirescope.functions.text import clean_text, strip_tags
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.markup import decode_entities
from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import repartition_small_input
from hirescope.plans.skill_mentions import mentions
from hirescope.plans.tension import MARKET_KEY, compute_market_tension
from hirescope.plans.unified import OFFER_KEY

NUM_SHORTAGE_SKILLS = 5

_SEPARATOR = "|"


def stage_offers(
    offers: DataFrame,
    merged_offers: DataFrame,
    copies: DataFrame,
    dictionary: DataFrame,
) -> DataFrame:
    """Clean the text of ``merged_offers`` and add the skills they mention as ``skill_codes``.

    Job board descriptions have their HTML tags stripped and entities decoded. An API offer also
    inherits the skills of its dropped duplicates (``copies``). ``skills`` holds the same codes as a
    delimited string for consumers that do not support arrays.
    """
    descriptions = repartition_small_input(offers.select(*OFFER_KEY, "description"))
    is_board = F.col("source") == BOARD_SOURCE
    api_offer_key = F.struct(
        F.lit(API_SOURCE).alias("source"), F.col("api_id").alias("id")
    )
    offer_key = F.struct(*OFFER_KEY)
    board_descriptions = (
        descriptions.filter(is_board)
        .withColumn("description", decode_entities(strip_tags("description")))
        .join(copies, F.col("id") == F.col("board_id"), "left")
        .select(
            *descriptions.columns,
            F.nvl2("api_id", api_offer_key, offer_key).alias("kept"),
        )
    )
    # Materialize only the decoding step: skill matching does not depend on whitespace cleanup.
    decoded = materialize(board_descriptions).union(
        descriptions.filter(~is_board).withColumn("kept", offer_key)
    )
    cleaned = decoded.withColumn("description", clean_text("description"))
    labels = dictionary.select("code_competence", "libelle")
    # Each offer's collected set is bounded by the size of the dictionary.
    skills = (
        mentions(decoded.select("kept.*", "description"), labels)
        .groupBy(*OFFER_KEY)
        .agg(F.sort_array(F.collect_set("code_competence")).alias("skill_codes"))
    )
    skill_codes = F.coalesce("skill_codes", F.array())
    return (
        merged_offers.join(cleaned, list(OFFER_KEY))
        .join(skills, list(OFFER_KEY), "left")
        .select(
            *OFFER_KEY,
            clean_text("titre").alias("titre"),
            *("description", "code_departement", "code_rome", "siren"),
            *("offres_manque_candidats", "date_publication"),
            F.array_join(skill_codes, _SEPARATOR).alias("skills"),
            F.size(skill_codes).alias("n_skills"),
            skill_codes.alias("skill_codes"),
        )
    )


def labour_markets(staged_offers: DataFrame, statistics: DataFrame) -> DataFrame:
    """Run ``compute_market_tension`` and add the top skills of each market's hard-to-fill offers."""
    hard_to_fill_skills = F.coalesce(
        F.when(F.col("offres_manque_candidats"), F.col("skill_codes")), F.array()
    )
    # Prepend a null skill so each offer counts once in its market's total, then once per skill.
    entries = F.posexplode(
        F.array_prepend(hard_to_fill_skills, F.lit(None).cast("string"))
    )
    n_board = F.count_if(F.col("source") == BOARD_SOURCE).alias("n_board")
    demand = (
        staged_offers.select("*", entries.alias("entry", "skill"))
        .groupBy(*MARKET_KEY, (F.col("entry") == 0).alias("is_total"), "skill")
        .agg(*offer_counts(), n_board)
    )
    order_by = [F.desc("is_total"), F.desc("n_offres"), "skill"]
    top_rows = top_n_per_key(
        demand, MARKET_KEY, order_by, 1 + NUM_SHORTAGE_SKILLS, "place"
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct("place", "skill")))["skill"]
    scarce_skills = F.array_join(ranked_skills, _SEPARATOR).alias("scarce_skills")
    count_cols = ("n_offres", "n_board", "n_forte")
    totals = [F.min_by(name, "place").alias(name) for name in count_cols]
    markets = compute_market_tension(top_rows, statistics, scarce_skills, counts=totals)
    return markets.select(
        *MARKET_KEY, *count_cols, "annee", "taux", "tension_index", "scarce_skills"
    )
