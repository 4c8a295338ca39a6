"""MinHash LSH similarity search for large sets (Broder, 1997; Indyk and Motwani, 1998)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.candidates import BUCKET, CandidatePairs, prune_connected_pairs
from hirescope.operators.reuse import materialize
from hirescope.operators.similarity import (
    filter_by_jaccard,
    prefix_filter_tokens,
    sort_tokens_by_frequency,
)
from hirescope.operators.skew import lookup_join

_HASHES_PER_BAND = 7

# False negative rate for a pair at the threshold. It drops quickly above it, to 0 at similarity 1.
_MISS_RATE = 0.004

# Band buckets with more sets than this fall back to prefix filtering on the rarest elements.
_MAX_BAND_SETS = 50


def add_minhash_bands(sets: DataFrame, hashes_col: str, threshold: float) -> DataFrame:
    """Add a unique ID (``number``) and LSH ``bands`` to rows with non-empty 64-bit hash sets."""
    signature_columns = {
        "number": F.monotonically_increasing_id(),
        "bands": _band_keys(hashes_col, threshold),
    }
    return materialize(sets.withColumns(signature_columns))


def find_similar_minhash_pairs(
    signatures: DataFrame, hashes_col: str, threshold: float
) -> CandidatePairs:
    """Find pairs of sets whose exact Jaccard ``similarity`` is at least ``threshold``.

    ``signatures`` is the output of ``add_minhash_bands``. A pair contains only the two IDs, the
    smaller on the left. Only IDs are shuffled in the band join; the sets are looked up once per
    candidate pair. Boilerplate can put any number of dissimilar sets in one bucket, so sets in
    oversized buckets go through an exact prefix filter, which ignores the elements they all share.
    """

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        ordered_ids = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        pairs = distinct_pairs = materialize(
            candidates.filter("left != right").select(*ordered_ids).distinct()
        )
        for side in ("left", "right"):
            sets = signatures.select(
                F.struct("number").alias(side), F.col(hashes_col).alias(f"{side}_set")
            )
            pairs = lookup_join(
                pairs, sets, [side], "inner", skewed_like=distinct_pairs
            )
        return filter_by_jaccard(pairs, "left_set", "right_set", threshold).drop(
            "left_set", "right_set"
        )

    banded = signatures.select("number", F.explode("bands").alias(BUCKET))
    hot_buckets = materialize(
        banded.groupBy(BUCKET).count().filter(F.col("count") > _MAX_BAND_SETS)
    )
    left = right = banded
    if not hot_buckets.isEmpty():
        regular_rows = lookup_join(banded, hot_buckets, [BUCKET], "left_anti")
        hot_rows = lookup_join(banded, hot_buckets, [BUCKET], "left_semi")
        prefix_sides = _bucket_by_rare_element(
            signatures.join(hot_rows, "number", "left_semi"), hashes_col, threshold
        )
        left, right = (regular_rows.union(side) for side in prefix_sides)
    return CandidatePairs(
        left.select(F.struct("number").alias("left"), BUCKET),
        right.select(F.struct("number").alias("right"), BUCKET),
        verify_pairs,
    )


def _bucket_by_rare_element(
    sets: DataFrame, hashes_col: str, threshold: float
) -> list[DataFrame]:
    """Return each set ID's prefix buckets, first as the smaller set of a pair, then the larger."""
    sets = materialize(sets.select("number", hashes_col))
    sorted_sets = materialize(
        sets.withColumn(hashes_col, sort_tokens_by_frequency(sets, hashes_col))
    )
    # Sets that share the preceding element are already paired in that element's bucket.
    previous = F.coalesce(F.get(hashes_col, F.col("place") - 1), "number").alias(
        "component"
    )
    prefixes = (
        prefix_filter_tokens(hashes_col, F.size(hashes_col) * ratio, threshold)
        for ratio in (1, threshold)
    )
    exploded = (
        sorted_sets.select("*", F.posexplode(prefix).alias("place", BUCKET))
        for prefix in prefixes
    )
    return prune_connected_pairs(
        *(side.select("number", BUCKET, previous) for side in exploded)
    )


def _band_keys(hashes_col: str, threshold: float) -> Column:
    """Compute one key per LSH band. Sets share a key if all MinHash values in that band match."""
    band_miss_rate = 1 - threshold**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(_MISS_RATE) / math.log(band_miss_rate))
        if band_miss_rate
        else 1
    )
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        0, 2**64, (num_bands, _HASHES_PER_BAND), np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((num_bands, len(sets)), np.uint64)
        for band, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                band += np.minimum.reduceat(values * multiplier, starts)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys(hashes_col)
