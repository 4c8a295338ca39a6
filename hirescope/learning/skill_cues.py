"""Dictionary-free skill tagging, trained on the links produced by external models.

Each skill is represented by a *cue*: the phrase whose presence in a description best predicts the
link. Cues can be reviewed and edited by hand, and are matched in the same way as dictionary labels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import normalized_words
from hirescope.jobs.marts import export_skill_links
from hirescope.learning.features import published_before
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.phrases import find_phrases
from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join
from hirescope.plans.skill_demand import link_skills
from hirescope.plans.skill_mentions import mentions
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse

DEFAULT_TRAINING_END = date(2026, 1, 1)

# Minimum number of links required to learn a cue for a skill.
MIN_LINKS = 20
MAX_CUE_WORDS = 5


def learn_cues(
    offers: DataFrame, external_links: DataFrame, min_links: int = MIN_LINKS
) -> DataFrame:
    """Return each skill's cue as ``libelle`` and the cue's precision as ``score_confiance``.

    Counting every (phrase, skill) pair would be too expensive. Instead, the best single word is
    selected as an anchor, and only phrases containing it are evaluated.
    """
    links = link_skills(external_links, offers)
    tokenized = repartition_small_input(offers).select(
        F.col("id").alias("offre_id"), normalized_words("description").alias("words")
    )
    texts = materialize(
        tokenized.join(links.select("offre_id").distinct(), "offre_id", "left_semi")
    )
    skill_counts = links.groupBy("code_competence").agg(F.count("*").alias("n_links"))
    eligible_skills = skill_counts.filter(F.col("n_links") >= min_links)

    def get_examples(skills: DataFrame) -> DataFrame:
        matched_links = lookup_join(links, skills, ["code_competence"], "inner")
        return lookup_join(
            repartition_small_input(matched_links),
            texts,
            ["offre_id"],
            "inner",
            skewed_like=links,
        )

    unigrams = F.explode(F.array_distinct("words")).alias("phrase")
    unigram_hits = _count_hits(get_examples(eligible_skills).select("*", unigrams))
    anchors = _best_phrases(unigram_hits, texts.select(unigrams))

    # A phrase with fewer hits than this cannot beat the anchor's F1, even with perfect precision.
    min_hits = F.floor(F.col("f1") * F.col("n_links") / (2 - F.col("f1"))).alias(
        "min_hits"
    )
    anchors = anchors.select(
        *skill_counts.columns, F.col("phrase").alias("anchor"), min_hits
    )
    hits = _count_hits(
        _extract_anchor_phrases(get_examples(anchors)), F.max("min_hits")
    )
    occurrences = find_phrases(texts, hits.select("phrase").distinct()).distinct()
    return _best_phrases(hits, occurrences).select(
        "code_competence",
        F.col("phrase").alias("libelle"),
        (F.col("n_hits") / F.col("n_offers")).alias("score_confiance"),
    )


def tag_offers(offers: DataFrame, cues: DataFrame) -> DataFrame:
    """Return one link per offer and skill whose cue appears in the offer's description."""
    return mentions(
        offers.select(F.col("id").alias("offre_id"), "description"), cues
    ).distinct()


def _extract_anchor_phrases(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per distinct ``phrase`` containing the anchor word."""
    windows = [
        F.struct(F.lit(offset).alias("before"), F.lit(length).alias("length"))
        for length in range(1, MAX_CUE_WORDS + 1)
        for offset in range(length)
    ]
    positions = F.transform(
        "words", lambda word, i: F.when(word == F.col("anchor"), i + 1)
    )

    def extract_phrases_at(position: Column) -> Column:
        def extract_phrase(window: Column) -> Column:
            start = F.greatest(position - window["before"], F.lit(1))
            return F.array_join(F.slice("words", start, window["length"]), " ")

        return F.transform(F.array(*windows), extract_phrase)

    phrases = F.array_distinct(
        F.flatten(F.transform(F.array_compact(positions), extract_phrases_at))
    )
    return examples.withColumn("phrase", F.explode(phrases))


def _count_hits(examples: DataFrame, min_hits: Column | int = 2) -> DataFrame:
    """Count offers per (skill, phrase) pair, keeping pairs with at least ``min_hits``."""
    n_hits = F.count("*")
    hits = examples.groupBy("code_competence", "n_links", "phrase").agg(
        n_hits.alias("n_hits"), (n_hits >= min_hits).alias("is_candidate")
    )
    return materialize(hits.filter("is_candidate").drop("is_candidate"))


def _best_phrases(hits: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each skill's top phrase by ``f1``. ``occurrences`` has one row per offer and phrase.

    Ties go to the shortest phrase, since any extra words are only incidental context.
    """
    offer_counts = occurrences.groupBy("phrase").agg(F.count("*").alias("n_offers"))
    f1 = 2 * F.col("n_hits") / (F.col("n_links") + F.col("n_offers"))
    scored = lookup_join(hits, offer_counts, ["phrase"], "inner").withColumn("f1", f1)
    order_by = [F.desc("f1"), F.length("phrase"), "phrase"]
    return materialize(top_n_per_key(scored, ["code_competence"], order_by, 1, "place"))


def skill_tagger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on linked offers before ``training_end`` and export links for all later offers."""
    offers = read_table(spark, data_dir, "offres")
    external_links = read_table(spark, data_dir, "competences_extraites")
    cues = learn_cues(offers.filter(published_before(training_end)), external_links)
    tagged = tag_offers(offers.filter(~published_before(training_end)), cues)
    links = tagged.withColumn("methode_extraction", F.lit("learnt_cue"))
    exported = export_skill_links(
        Warehouse(spark, output_dir), "learnt_skill_links", links
    )
    return exported.drop("methode_extraction")
