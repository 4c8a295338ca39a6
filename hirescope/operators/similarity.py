"""Exact similarity joins: candidate generation with no false negatives, then full verification.

Set joins use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Under a global token
order, two similar sets must share a token in their prefixes. Sorting rare tokens first keeps the
buckets small. String joins use deletion neighborhoods: the variants of a string produced by
deleting a few characters (Mor and Fraenkel, 1982).

Only rows with equal blocking keys (``block``) are compared, and each match is returned once.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.candidates import BUCKET, CandidatePairs
from hirescope.operators.reuse import compute_once, materialize

# Only this many of the most frequent tokens are ranked and broadcast. All others tie as rarest.
_MAX_RANKED_TOKENS = 200_000

# Sets with sizes within about this factor share buckets. Each small size gets its own class.
_SIZE_CLASS_FACTOR = 1.1

# Prefix and suffix length used to bucket strings. Bounds the variant count without missing pairs.
_AFFIX_LENGTH = 20


def filter_by_jaccard(
    pairs: DataFrame, left_col: str, right_col: str, threshold: float
) -> DataFrame:
    """Return the rows whose two sets have a Jaccard ``similarity`` of at least ``threshold``."""
    with_overlap = compute_once(
        pairs, _shared=F.size(F.array_intersect(left_col, right_col))
    )
    union_size = F.size(left_col) + F.size(right_col) - F.col("_shared")
    scored = with_overlap.withColumn("similarity", F.try_divide("_shared", union_size))
    return scored.where(F.col("similarity") >= threshold).drop("_shared")


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    tokens_col: str,
    threshold: float,
    block: Sequence[str] = (),
) -> CandidatePairs:
    """Find pairs whose token sets have a Jaccard ``similarity`` of at least ``threshold``.

    The bucket key includes both size classes, so each prefix is only as long as those sizes need.
    """
    hashes = F.transform(tokens_col, lambda token: F.xxhash64(token)).alias("_tokens")
    sets = left.select(F.struct("*").alias("left"), hashes).unionByName(
        right.select(F.struct("*").alias("right"), hashes), allowMissingColumns=True
    )
    size = F.size("_tokens")
    other_size = F.col("_partner")
    sets = materialize(sets.where(size > 0))
    sorted_sets = materialize(
        sets.withColumn("_tokens", sort_tokens_by_frequency(sets, "_tokens"))
    )

    def to_size_class(set_size: Column) -> Column:
        return F.floor(F.log(_SIZE_CLASS_FACTOR, set_size))

    min_size_per_class = F.filter(
        F.sequence(F.ceil(size * threshold - 1e-9), F.floor(size / threshold + 1e-9)),
        lambda set_size, i: (i == 0)
        | (to_size_class(set_size) > to_size_class(set_size - 1)),
    )

    def bucket_by_token(side: str, *sizes: Column) -> DataFrame:
        keys = (
            *(f"{side}.{column}" for column in block),
            *map(to_size_class, sizes),
            "_token",
        )
        return (
            sorted_sets.where(F.isnotnull(side))
            .select(side, "_tokens", F.explode(min_size_per_class).alias("_partner"))
            .select(
                "*",
                F.posexplode(
                    prefix_filter_tokens("_tokens", other_size, threshold)
                ).alias("_at", "_token"),
            )
            .select(
                side,
                F.xxhash64(*keys).alias(BUCKET),
                F.slice("_tokens", 1, "_at").alias(f"_{side}_rarer"),
            )
        )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        # Deduplicate without a shuffle by keeping each pair only for its rarest shared token.
        distinct_pairs = _filter_same_block(
            candidates.where(~F.arrays_overlap("_left_rarer", "_right_rarer")), block
        )
        return filter_by_jaccard(
            distinct_pairs, f"left.{tokens_col}", f"right.{tokens_col}", threshold
        )

    return CandidatePairs(
        bucket_by_token("left", size, other_size),
        bucket_by_token("right", other_size, size),
        verify_pairs,
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    max_distance: int,
    block: Sequence[str] = (),
) -> CandidatePairs:
    """Find distinct row pairs whose Levenshtein ``distance`` is at most ``max_distance``."""
    affixes = F.concat(
        F.left(text_col, F.lit(_AFFIX_LENGTH)), F.right(text_col, F.lit(_AFFIX_LENGTH))
    )
    truncated = F.when(F.length(text_col) > 2 * _AFFIX_LENGTH, affixes).otherwise(
        F.col(text_col)
    )

    def bucket_by_variant(df: DataFrame, side: str) -> DataFrame:
        df = df.select(F.struct("*"), truncated, F.lit(1)).toDF(side, "_rest", "_at")
        # Delete characters from left to right. Deleting past the end of the string is a no-op.
        for _ in range(max_distance):
            df = df.withColumn(
                "_at", F.explode(F.sequence("_at", F.length("_rest") + 1))
            )
            df = df.withColumn("_rest", F.overlay("_rest", F.lit(""), "_at", 1))
        blocking_keys = (f"{side}.{column}" for column in block)
        return df.select(side, F.xxhash64(*blocking_keys, "_rest").alias(BUCKET))

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        distance = F.levenshtein(f"left.{text_col}", f"right.{text_col}", max_distance)
        scored = compute_once(
            _filter_same_block(candidates, block).distinct(), distance=distance
        )
        return scored.where(F.col("distance") >= 0)

    return CandidatePairs(
        bucket_by_variant(left, "left"), bucket_by_variant(right, "right"), verify_pairs
    )


def prefix_filter_tokens(
    tokens_col: str, other_size: Column, threshold: float
) -> Column:
    """Return the prefix that any similar set with at least ``other_size`` tokens must overlap."""
    size = F.size(tokens_col)
    min_overlap = F.ceil(
        (size + other_size) * (threshold / (1 + threshold)) - 1e-9
    ).cast("int")
    return F.slice(tokens_col, 1, size - min_overlap + 1)


def sort_tokens_by_frequency(df: DataFrame, tokens_col: str) -> Column:
    """Sort each row's token hashes by ascending document frequency in ``df``."""
    top_tokens = (
        df.select(F.explode(tokens_col).alias("token"))
        .groupBy("token")
        .count()
        .orderBy(F.desc("count"))
        .limit(_MAX_RANKED_TOKENS)
        .toArrow()
    )
    ranking = df.sparkSession.sparkContext.broadcast(
        top_tokens["token"].to_numpy()[::-1]
    )

    @F.arrow_udf("array<bigint>")
    def sort_tokens(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy()
        sizes = sets.value_lengths().fill_null(0).to_numpy()
        ranks = pd.Index(ranking.value).get_indexer(hashes)
        order = np.lexsort((hashes, ranks, np.repeat(np.arange(len(sets)), sizes)))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *sizes], dtype=np.int32), hashes[order]
        )

    return sort_tokens(tokens_col)


def _filter_same_block(pairs: DataFrame, block: Sequence[str]) -> DataFrame:
    for column in block:
        pairs = pairs.where(F.col(f"left.{column}") == F.col(f"right.{column}"))
    return pairs.select("left", "right")
