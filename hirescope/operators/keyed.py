"""Key-based ranking, deduplication and upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.sizing import estimate_input_bytes
from hirescope.operators.skew import key_hash, lookup_join

# Above this size, scanning a table twice is worth the reduction in shuffled data.
_MIN_FILTERED_BYTES = 1 << 30

# A 32 MB Bloom filter. With ten million keys, the false positive rate is about 1 in 27.
_FILTER_BITS = 1 << 28


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in the column ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most
    ``count`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).filter(
        F.col(place) <= count
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Keys are null-safe; null ``order_by`` values rank oldest."""
    return top_n_per_key(
        rows, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def drop_stale_updates(
    updates: DataFrame, target: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Drop ``updates`` (one per key) whose ``version`` is older than the matching target row's."""
    target_versions = target.select(*keys, F.struct(*version).alias("_stored_version"))
    is_stale = F.struct(*version) < F.col("_stored_version")
    return lookup_join(
        updates,
        target_versions,
        keys,
        "left_anti",
        condition=is_stale,
        null_safe=True,
        unique=True,
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Upsert ``updates``, which must be unique by key, into ``target``, replacing whole rows.

    Key comparison is null-safe. Unmatched target rows are retained, including duplicates. If
    ``version`` columns are given, updates older than the target row are ignored. For a large table
    with relatively few updates, only the rows that might be replaced are shuffled. Set ``unique``
    to skip hot key detection when ``target`` is unique by key.
    """
    parts = []
    if estimate_input_bytes(target) > max(
        _MIN_FILTERED_BYTES, 4 * estimate_input_bytes(updates)
    ):
        unaffected, target = split_by_bloom_filter(target, updates.select(*keys))
        parts.append(unaffected)
    if version:
        updates = drop_stale_updates(updates, target, keys, version)
    unmatched = lookup_join(
        target, updates.select(*keys), keys, "left_anti", null_safe=True, unique=unique
    )
    parts += [unmatched, updates]
    return reduce(
        lambda rows, part: rows.unionByName(part, allowMissingColumns=True), parts
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into non-matches and possible matches of ``keys``.

    Each key sets one bit in a fixed-size Bloom filter, so the filter can be broadcast regardless
    of the number of keys.
    """
    bit_index = F.pmod(key_hash(rows, keys.columns), F.lit(_FILTER_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(bloom_filter, is_set, "left_anti"), rows.join(
        bloom_filter, is_set, "left_semi"
    )
