"""Extract known skills and candidate new skills from offer descriptions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import normalize_text, normalized_words, distinct_ngrams
from hirescope.operators.itemsets import approx_element_counts
from hirescope.operators.phrases import find_phrases
from hirescope.operators.reuse import compute_once, materialize
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join
from hirescope.schemas import LINK_KEY
from hirescope.sources.tables import read_table

# Minimum share and number of offers that must contain a phrase for it to be frequent.
FREQUENT_SHARE = 0.005
FREQUENT_COUNT = 3

# Maximum undercount per phrase, as a fraction of the frequency threshold.
_COUNT_TOLERANCE = 0.2

_WORDS_PER_PHRASE = 3


def mentions(offers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per ``libelle`` match in a ``description``, with both inputs' other columns.

    A label matches when its words appear consecutively, ignoring case, accents and punctuation.
    ``offers`` may be a streaming DataFrame.
    """
    labels = compute_once(dictionary, phrase=normalize_text("libelle")).drop("libelle")
    tokenized = compute_once(
        repartition_small_input(offers), words=normalized_words("description")
    ).drop("description")
    return find_phrases(tokenized, labels).drop("phrase")


def extract_dictionary_links(offers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one link per offer and dictionary skill mentioned in its description."""
    descriptions = offers.select(F.col("id").alias("offre_id"), "description")
    links = mentions(
        descriptions, dictionary.select("code_competence", "libelle")
    ).distinct()
    return links.withColumns(
        {"score_confiance": F.lit(1.0), "methode_extraction": F.lit("regex")}
    )


def find_unlisted_phrases(offers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find frequent trigrams that appear in no skill label, with approximate offer counts.

    There are no false negatives, but phrases above 80% of the threshold may also be returned.
    """
    tokenized = compute_once(
        repartition_small_input(offers.select("description")),
        words=normalized_words("description"),
    )
    ngrams = distinct_ngrams("words", _WORDS_PER_PHRASE, partial(F.concat_ws, " "))
    counts = approx_element_counts(
        tokenized.select(ngrams.alias("phrases")),
        "phrases",
        _COUNT_TOLERANCE * FREQUENT_SHARE,
    ).toDF("phrase", "n_offres")
    threshold = offers.agg(
        F.greatest(F.count("*") * FREQUENT_SHARE, F.lit(FREQUENT_COUNT))
    )
    frequent = counts.filter(
        F.col("n_offres") > threshold.scalar() * (1 - _COUNT_TOLERANCE)
    )
    labels = compute_once(dictionary, words=normalized_words("libelle"))
    return frequent.join(
        labels.select(F.explode(ngrams).alias("phrase")), "phrase", "left_anti"
    )


def compute_method_agreement(
    raw_links: DataFrame, offers: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count, per extraction method, the links confirmed by a mention in the offer's description.

    Only links to an existing offer and dictionary skill are checked, each with its highest score.
    A reliable method scores confirmed links higher on average than unconfirmed ones.
    """
    score = F.col("score")
    is_confirmed = F.isnotnull("is_mentioned")
    links = raw_links.groupBy(*LINK_KEY, "methode_extraction").agg(
        F.max("score_confiance").alias("score")
    )
    valid_links = links
    for lookup, join_key in zip(
        (offers.withColumnRenamed("id", "offre_id"), dictionary), LINK_KEY
    ):
        valid_links = lookup_join(
            valid_links,
            lookup.select(join_key),
            [join_key],
            "left_semi",
            skewed_like=raw_links,
        )
    dictionary_links = materialize(
        extract_dictionary_links(offers, dictionary).select(*LINK_KEY)
    )
    return (
        valid_links.join(
            dictionary_links.withColumn("is_mentioned", F.lit(True)),
            list(LINK_KEY),
            "left",
        )
        .groupBy("methode_extraction")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(is_confirmed).alias("n_confirmed"),
            F.avg(F.when(is_confirmed, score)).alias("score_confirmed"),
            F.avg(F.when(~is_confirmed, score)).alias("score_unconfirmed"),
        )
    )


def skill_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the external skill extraction models against dictionary matches."""
    table_names = ("competences_extraites", "offres", "competences_referentiel")
    return compute_method_agreement(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def frequent_unlisted_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate skills: phrases frequent in hard-to-fill offers but not in the dictionary."""
    hard_to_fill = read_table(spark, data_dir, "offres").filter(
        "offres_manque_candidats"
    )
    return find_unlisted_phrases(
        hard_to_fill, read_table(spark, data_dir, "competences_referentiel")
    )
