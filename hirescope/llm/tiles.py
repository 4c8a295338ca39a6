"""Comparing the rows of groups of any size inside tasks, without making a row of any pair.

A large group is cut into blocks. A *tile* is one block, or two different ones, so it fits a task.
The functions here take stored rows with a ``group``, a ``node`` that is unique in it, an integer
``weight``, and the number of ``blocks`` that the group's weight fills. They give rows sorted by
``tile`` and ``side``, which is 0 in a single block, else -1 or 1.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.rows import checkpoint
from hirescope.llm.words import chunk_bounds, concat_ranges
from hirescope.operators.graphs import find_components
from hirescope.operators.sizing import get_shuffle_partitions
from hirescope.operators.skew import lookup_join

_PAIR_BATCH_SIZE = 1 << 16


def partition_into_blocks(rows: DataFrame) -> DataFrame:
    """One tile per block. A group of several blocks is dealt twice, so that its blocks overlap."""
    deals = F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    block = F.pmod(F.xxhash64("node", "group", "deal"), "blocks")
    return _partition_and_sort(
        rows.withColumn("deal", deals), F.xxhash64("group", "deal", block), F.lit(0)
    )


def partition_into_tiles(rows: DataFrame, block_weight: int) -> DataFrame:
    """Tiles that hold each pair of a group once, unless both its rows are marked ``is_settled``."""
    is_settled = F.col("is_settled")
    other = F.col("other")
    n_open, n_settled = (
        F.ceil(F.sum(F.when(kind, F.col("weight")).otherwise(0)) / block_weight)
        for kind in (~is_settled, is_settled)
    )
    counts = rows.groupBy("group").agg(n_open.alias("open"), n_settled.alias("settled"))
    n_open = F.col("open")
    n_settled = F.col("settled")
    draw = F.xxhash64("node")
    own = F.when(is_settled, n_open + F.pmod(draw, n_settled)).otherwise(
        F.pmod(draw, n_open)
    )
    partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    repeated = lookup_join(
        rows, counts.filter(n_open > 0), ["group"], "inner"
    ).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)))
    tile = F.xxhash64("group", F.least(own, other), F.greatest(own, other))
    return _partition_and_sort(repeated, tile, F.signum(own - other))


def connect_within_groups(
    rows: DataFrame, block_weight: int, links_in: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The ``connected`` nodes under all the links that ``links_in`` would find within groups.

    A first pass looks only within blocks, which is linear and connects nearly all of a group of
    near copies. The second compares the rest of a large group, but not the members of its largest
    component with each other, since that could connect nothing new.
    """
    known = connected_components(
        checkpoint(
            links_in(partition_into_blocks(rows)).select("node", "root").distinct()
        )
    )
    large = rows.filter("blocks > 1")
    if large.isEmpty():
        return known
    labelled = large.join(known, "node", "left")
    sizes = labelled.dropna(subset="root").groupBy("group", "root").count()
    largest = checkpoint(
        sizes.groupBy("group").agg(F.max_by("root", "count").alias("largest"))
    )
    is_settled = (
        (F.col("root") == F.col("largest")).eqNullSafe(True).alias("is_settled")
    )
    compared = lookup_join(labelled, largest, ["group"], skewed_like=large)
    marked = compared.select(*rows.columns, is_settled)
    further = checkpoint(
        links_in(partition_into_tiles(checkpoint(marked), block_weight)).select(
            known.columns
        )
    )
    return known if further.isEmpty() else connected_components(known.union(further))


def connected_components(links: DataFrame) -> DataFrame:
    """Each ``node`` that is linked to a ``root``, now with one root for its whole component.

    ``links`` should be stored, or each task would need a second Python worker to make them.
    """
    labels = find_components(links.select("node", "root"))
    return checkpoint(
        labels.selectExpr("bigint(member) as node", "bigint(component) as root")
    )


def align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a tile ends."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        tiles = batch["tile"].to_numpy()
        if last_start := np.searchsorted(tiles, tiles[-1]):
            yield batch[:last_start]
        rest = batch[last_start:]
    if rest is not None:
        yield rest


def pairs_in_tiles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The pairs of row numbers that the tiles of a batch stand for, a bounded number at a time."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    ends = np.searchsorted(tiles, tiles, "right")
    places = 3 * ends + sides
    second_side = np.searchsorted(places, 3 * ends + 1)
    starts = np.select(
        [sides < 0, sides == 0], [second_side, np.arange(len(tiles)) + 1], ends
    )
    counts = ends - starts
    for first, end in chunk_bounds(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(first, end), counts[first:end])
        yield np.column_stack(
            [left, concat_ranges(starts[first:end], counts[first:end])]
        )


def merge_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The lowest row that each row is connected to, once these pairs are connected as well."""
    while len(pairs := (pairs := roots[pairs])[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots != (further := roots[roots])).any():
            roots = further
    return roots


def _partition_and_sort(rows: DataFrame, tile: Column, side: Column) -> DataFrame:
    placed = rows.withColumns({"tile": tile, "side": side.cast("byte")})
    # The number is explicit because adaptive execution sizes tasks by bytes, not by pairs.
    dealt = placed.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return dealt.sortWithinPartitions("tile", "side", "node")
