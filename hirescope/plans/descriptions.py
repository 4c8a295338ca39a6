"""Detect offers with near-duplicate descriptions, regardless of title or employer.

Descriptions are compared as sets of three-word shingles. Identical descriptions are deduplicated
first, so the cost of the search does not depend on the number of exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import normalized_words, strip_tags, distinct_ngrams
from hirescope.operators.candidates import CandidatePairs
from hirescope.operators.graphs import with_component
from hirescope.operators.minhash import add_minhash_bands, find_similar_minhash_pairs
from hirescope.operators.reuse import compute_once, materialize
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import tiled_join, lookup_join
from hirescope.plans.unified import OFFER_KEY, all_offers, label_clusters

MIN_SIMILARITY = 0.8

# Shorter descriptions are skipped because they are too likely to match by chance.
MIN_WORDS = 30

_SHINGLE_SIZE = 3


def find_near_duplicate_pairs(
    offers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return near-duplicate offer pairs with their exact description similarity, smaller key first.

    Identical descriptions are always found, and other pairs with probability above 99.5%. The output
    is quadratic in the size of a duplicate group; use ``cluster_near_duplicates`` to get one row per
    offer instead.
    """
    offer_text_ids, candidates = _find_candidate_pairs(offers, min_similarity)
    similar_pairs = candidates.pairs().select(
        "left.number", "right.number", "similarity"
    )
    duplicate_texts = (
        offer_text_ids.groupBy("number").count().filter(F.col("count") > 1)
    )
    text_pairs = similar_pairs.union(
        duplicate_texts.select("number", "number", F.lit(1.0))
    )
    pairs = materialize(text_pairs.toDF("text_a", "text_b", "similarity"))
    for side in "ab":
        offer_keys = offer_text_ids.select("number", F.struct(*OFFER_KEY)).toDF(
            f"text_{side}", side
        )
        pairs = tiled_join(pairs, offer_keys, [f"text_{side}"])
    min_key = F.least("a", "b")
    max_key = F.greatest("a", "b")
    return pairs.filter(
        (F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b"))
    ).select(
        *(min_key[column].alias(f"{column}_a") for column in OFFER_KEY),
        *(max_key[column].alias(f"{column}_b") for column in OFFER_KEY),
        "similarity",
    )


def cluster_near_duplicates(
    offers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each offer that has a near-duplicate, with its cluster's first member and size.

    A cluster (``family``) is a connected component of the near-duplicate graph.
    """
    members, candidates = _find_candidate_pairs(offers, min_similarity)
    members = with_component(members, "number", candidates.groups("number"))
    return label_clusters(members, "component", "family").filter(
        F.col("family_size") > 1
    )


def _find_candidate_pairs(
    offers: DataFrame, min_similarity: float
) -> tuple[DataFrame, CandidatePairs]:
    """Return each offer's text id (``number``) and the MinHash candidate pairs of texts.

    Descriptions shorter than ``MIN_WORDS`` are excluded.
    """
    descriptions = repartition_small_input(
        offers.select(*OFFER_KEY, "description").filter(F.isnotnull("description"))
    )
    tokenized = compute_once(
        descriptions, words=normalized_words(strip_tags("description"))
    )
    shingled = materialize(
        tokenized.filter(F.size("words") >= MIN_WORDS).select(
            *OFFER_KEY,
            F.sha1(F.array_join("words", " ")).alias("digest"),
            distinct_ngrams("words", _SHINGLE_SIZE, F.xxhash64).alias("runs"),
        )
    )
    distinct_texts = shingled.select("digest", "runs").dropDuplicates(["digest"])
    banded_texts = add_minhash_bands(distinct_texts, "runs", min_similarity)
    offer_text_ids = lookup_join(
        shingled, banded_texts.select("digest", "number"), ["digest"], "inner"
    )
    offer_text_ids = materialize(offer_text_ids.select(*OFFER_KEY, "number"))
    return offer_text_ids, find_similar_minhash_pairs(
        banded_texts, "runs", min_similarity
    )


def near_duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of offers with near-duplicate descriptions, within or across sources."""
    return find_near_duplicate_pairs(all_offers(spark, data_dir))


def description_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers whose descriptions were written from the same template."""
    return cluster_near_duplicates(all_offers(spark, data_dir))
