"""Detect job board offers that duplicate an API offer.

For employers with few offers in a département, board and API offers are compared pairwise, which
shuffles each title once instead of once per word.

An agency may post one title thousands of times, each with its own serial number. Those postings are
all distinct, yet all match. To deduplicate them, words that the employer rarely uses are masked,
and only the few pairs that share a rare word are compared individually. A mask token counts as a
word that no other title has, so combining the two sets of matches gives the exact result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.operators.layout import find_invalid_keys
from hirescope.operators.reuse import materialize
from hirescope.operators.similarity import filter_by_jaccard
from hirescope.operators.skew import lookup_join
from hirescope.plans.postings import (
    MIN_TITLE_SIMILARITY,
    POSTING_KEY,
    close_in_time,
    with_match_features,
    is_comparable,
    match_postings,
)
from hirescope.plans.unified import OFFER_KEY, all_offers

# A word is rare if it appears in at most this many postings per employer and département.
_RARE_WORD_MAX_POSTINGS = 50

_LOCAL_EMPLOYER_KEY = ("code_departement", "employer")
_LOCAL_WORD_KEY = (*_LOCAL_EMPLOYER_KEY, "word")


def board_copies(offers: DataFrame) -> DataFrame:
    """Return the best API match and the match count for each board offer that has a match.

    Matches are ranked by highest title similarity, then closest date, then smallest id.
    """
    features = with_match_features(offers).filter(is_comparable())
    if find_invalid_keys(features, OFFER_KEY).isEmpty():
        small_groups, large_groups = _split_by_employer_size(features)
        matches = _match_pairwise(small_groups).unionByName(
            _match_by_word_index(large_groups)
        )
    else:
        # Rare words are grouped by offer key, so the two strategies agree only if it is unique.
        matches = _match_by_word_index(features)
    similarity = (-F.col("best.unlike")).alias("similarity")
    return matches.select(
        "board_id", "best.api_id", similarity, "best.days_apart", "n_matches"
    )


def _split_by_employer_size(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into those in small and large (département, employer) groups.

    A small group has so few offers that all of its words are necessarily rare.
    """
    group_sizes = features.groupBy(*_LOCAL_EMPLOYER_KEY).count()
    large_keys = materialize(
        group_sizes.filter(F.col("count") > _RARE_WORD_MAX_POSTINGS).drop("count")
    )
    small_groups, large_groups = (
        lookup_join(features, large_keys, _LOCAL_EMPLOYER_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return small_groups, materialize(large_groups)


def _match_pairwise(features: DataFrame) -> DataFrame:
    """Find each board offer's ``best`` API match and match count by pairwise comparison."""
    # Shuffle each title as a single string, which is smaller than an array of words.
    title = F.array_join("words", " ").alias("title")
    board, api = (
        features.filter(F.col("source") == source).select(
            *_LOCAL_EMPLOYER_KEY, F.struct("id", title, "day").alias(side)
        )
        for source, side in ((BOARD_SOURCE, "left"), (API_SOURCE, "right"))
    )
    word_columns = {
        f"{side}_words": F.split(f"{side}.title", " ") for side in ("left", "right")
    }
    pairs = close_in_time(board.join(api, list(_LOCAL_EMPLOYER_KEY))).withColumns(
        word_columns
    )
    return (
        filter_by_jaccard(pairs, "left_words", "right_words", MIN_TITLE_SIMILARITY)
        .groupBy(F.col("left.id").alias("board_id"))
        .agg(_best_match(), F.count("*").alias("n_matches"))
    )


def _match_by_word_index(features: DataFrame) -> DataFrame:
    """Return the same result as ``_match_pairwise`` for employers with too many pairs to compare."""
    annotated = _with_rare_words(features)
    matches = _find_best_matches(
        annotated.filter(F.size("rare") > 0), _find_rare_word_matches
    )
    common_words = F.array_except("words", "rare")
    mask_tokens = F.transform(
        "rare", lambda _, index: F.concat_ws("#", "source", index)
    )
    masked = annotated.filter(
        F.size(common_words) / F.size("words") >= MIN_TITLE_SIMILARITY
    )
    if not masked.isEmpty():
        masked = masked.withColumn("words", F.concat(common_words, mask_tokens)).drop(
            "rare"
        )
        matches = (
            matches.union(_find_best_matches(masked, _find_all_matches))
            .groupBy("board_id")
            .agg(F.min("best").alias("best"), F.sum("n_matches").alias("n_matches"))
        )
    return matches


def _best_match() -> Column:
    neg_similarity = (-F.col("similarity")).alias("unlike")
    api_id = F.col("right.id").alias("api_id")
    return F.min(F.struct(neg_similarity, "days_apart", api_id)).alias("best")


def _find_best_matches(
    features: DataFrame, match_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Find each board offer's ``best`` API match and match count using ``match_fn``."""
    posting_columns = features.drop(*OFFER_KEY).columns
    board = features.filter(F.col("source") == BOARD_SOURCE)
    api_postings = (
        features.filter(F.col("source") == API_SOURCE)
        .groupBy(*posting_columns)
        .agg(F.min("id").alias("id"), F.count("*").alias("n_offers"))
    )
    best_matches = (
        match_fn(board.select(*posting_columns).distinct(), api_postings)
        .groupBy(*(f"left.{column}" for column in POSTING_KEY))
        .agg(_best_match(), F.sum("n_matches").alias("n_matches"))
    )
    matched = lookup_join(board, best_matches, POSTING_KEY, "inner")
    return matched.select(F.col("id").alias("board_id"), "best", "n_matches")


def _find_all_matches(board: DataFrame, api: DataFrame) -> DataFrame:
    return (
        match_postings(board, api)
        .pairs()
        .withColumn("n_matches", F.col("right.n_offers"))
    )


def _find_rare_word_matches(board: DataFrame, api: DataFrame) -> DataFrame:
    """Return the matching pairs that share a rare word.

    Pairs that still match after masking get ``n_matches`` = 0, since the masked pass counts them.
    """
    left, right = (
        df.select(
            *_LOCAL_EMPLOYER_KEY,
            F.struct("*").alias(side),
            F.explode("rare").alias("word"),
        )
        for df, side in ((board, "left"), (api, "right"))
    )
    shared_rare = F.array_intersect("left.rare", "right.rare")
    pairs = left.join(right, list(_LOCAL_WORD_KEY)).filter(
        F.col("word") == F.array_min(shared_rare)
    )
    masked_overlap = F.size(F.array_intersect("left.words", "right.words")) - F.size(
        shared_rare
    )
    masked_similarity = masked_overlap / (
        F.size("left.words") + F.size("right.words") - masked_overlap
    )
    match_count = F.when(
        masked_similarity < MIN_TITLE_SIMILARITY, F.col("right.n_offers")
    ).otherwise(0)
    matches = filter_by_jaccard(
        close_in_time(pairs), "left.words", "right.words", MIN_TITLE_SIMILARITY
    )
    return matches.withColumn("n_matches", match_count)


def _with_rare_words(features: DataFrame) -> DataFrame:
    """Add a ``rare`` array column containing the title's rare words."""
    words = features.withColumn("word", F.explode("words"))
    word_counts = (
        features.select(*POSTING_KEY)
        .distinct()
        .select(*_LOCAL_EMPLOYER_KEY, F.explode("words").alias("word"))
        .groupBy(*_LOCAL_WORD_KEY)
        .agg(F.count("*").alias("n_postings"))
    )
    rare_words = (
        lookup_join(
            words,
            word_counts.filter(F.col("n_postings") <= _RARE_WORD_MAX_POSTINGS),
            _LOCAL_WORD_KEY,
            "left_semi",
        )
        .groupBy(*OFFER_KEY)
        .agg(F.sort_array(F.collect_list("word")).alias("rare"))
    )
    annotated = features.join(rare_words, list(OFFER_KEY), "left")
    return materialize(annotated.withColumn("rare", F.coalesce("rare", F.array())))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find board offers that duplicate an API offer, to avoid double-counting vacancies."""
    return board_copies(all_offers(spark, data_dir))
