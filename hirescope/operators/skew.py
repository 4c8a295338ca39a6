"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.sizing import is_broadcastable, get_shuffle_partitions

# Keys with at most this many rows are never split.
ROWS_PER_TILE = 1000
_SAMPLES_PER_TILE = 20

# Limits on how many keys are salted or tiled. The remaining, smaller keys are joined unsplit.
_MAX_HOT_KEYS = 1000
_MAX_TILED_KEYS = 100_000


def key_hash(reference: DataFrame, keys: Sequence[str]) -> Column:
    """Hash join keys as their types in ``reference``, so hashes match even if one side is wider."""
    return F.xxhash64(
        *(F.col(key).try_cast(reference.schema[key].dataType) for key in keys)
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that have more rows than an average shuffle partition.

    Scans the key columns once with a fixed-size sketch. Small inputs are skipped without a scan.
    """
    if is_broadcastable(rows):
        return []
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    k = min(num_partitions, _MAX_HOT_KEYS)
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(k), F.lit(100 * k)
    )
    total, top_keys = rows.agg(F.count("*"), top_keys).first()
    return [
        key
        for key, count in top_keys
        if count > max(total / num_partitions, ROWS_PER_TILE)
    ]


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The dimension is broadcast if its files
    are within the broadcast threshold. Otherwise a shuffle join is used and hot keys are salted.

    Hot key detection scans the join keys of ``facts``. If they are expensive to compute, pass a
    materialized table with the same keys as ``skewed_like``. Set ``unique`` to skip the scan when
    the keys are nearly unique.
    """
    skew_source = facts if skewed_like is None else skewed_like
    if is_broadcastable(dimension):
        dimension = F.broadcast(dimension)
    elif not (unique or skew_source.isStreaming) and (
        hot_key_hashes := hot_keys(skew_source, keys)
    ):
        facts, dimension = _salt_hot_keys(
            facts, dimension, key_hash(skew_source, keys).isin(hot_key_hashes)
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_{key}_of_dimension" for key in keys}
    join_conditions = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop("_salt", *key_aliases.values())


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join two inputs that may both have many rows per key. Both are scanned twice.

    The cross product of each hot key is split into a grid of tiles with about ``rows_per_tile``
    rows from each side, and the tiles are distributed across all partitions.
    """
    spark = left.sparkSession
    hashed_key = key_hash(left, keys).alias("_key_hash")
    tagged_keys = left.select(hashed_key, F.lit(True).alias("is_left")).union(
        right.select(hashed_key, F.lit(False))
    )
    # Set the partition count explicitly because AQE sizes partitions by input, not by join output.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(tagged_keys)
        else get_shuffle_partitions(spark)
    )
    grids = _estimate_tile_grids(tagged_keys, rows_per_tile)
    if grids is not None:
        left = _assign_tiles(left, hashed_key, grids, "_row", "_column")
        right = _assign_tiles(right, hashed_key, grids, "_column", "_row")
        keys = [*keys, "_row", "_column"]
    # Size estimates ignore exploded rows, so force a sort-merge join to prevent a broadcast.
    right = right.repartition(num_partitions, *keys).hint("merge")
    return (
        left.repartition(num_partitions, *keys)
        .join(right, list(keys))
        .drop("_row", "_column")
    )


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to facts with hot keys, and replicate their dimension rows for every salt.

    The salt is derived from the fact's source partition ID. Unlike a hash, it also splits identical
    rows, and unlike a random number, it is deterministic across task retries.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    fact_salt = F.when(
        is_hot, F.pmod(F.spark_partition_id(), F.lit(num_salts))
    ).otherwise(0)
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return facts.withColumn("_salt", fact_salt), dimension.withColumn(
        "_salt", dimension_salts
    )


def _estimate_tile_grids(
    tagged_keys: DataFrame, rows_per_tile: int
) -> DataFrame | None:
    """Return the grid's ``_rows`` and ``_columns`` per multi-tile key, or None if there are none.

    Sizes are estimated by sampling a few rows per tile. They affect only partitioning, not results.
    """
    samples_per_tile = min(_SAMPLES_PER_TILE, rows_per_tile)
    grid_rows, grid_columns = (
        F.greatest(F.ceil(F.count_if(side_filter) / samples_per_tile), F.lit(1))
        for side_filter in (F.col("is_left"), ~F.col("is_left"))
    )
    num_tiles = F.col("_rows") * F.col("_columns")
    grids = (
        tagged_keys.sample(samples_per_tile / rows_per_tile, seed=0)
        .groupBy("_key_hash")
        .agg(grid_rows.alias("_rows"), grid_columns.alias("_columns"))
        .filter(num_tiles > 1)
        .orderBy(num_tiles.desc())
        .limit(_MAX_TILED_KEYS)
        .toArrow()
    )
    return tagged_keys.sparkSession.createDataFrame(grids) if grids.num_rows else None


def _assign_tiles(
    side: DataFrame,
    hashed_key: Column,
    grids: DataFrame,
    split_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Hash each row to one bucket along ``split_axis`` and replicate it along ``replica_axis``."""
    bucket = F.zeroifnull(F.pmod(F.xxhash64(*side.columns), f"{split_axis}s"))
    replica_index = F.explode(
        F.sequence(F.lit(0), F.zeroifnull(F.col(f"{replica_axis}s") - 1))
    )
    return (
        side.select("*", hashed_key)
        .join(F.broadcast(grids), "_key_hash", "left")
        .select(
            *side.columns, bucket.alias(split_axis), replica_index.alias(replica_axis)
        )
    )
