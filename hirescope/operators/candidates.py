"""Resolve match candidates into verified pairs, or into the connected components of those pairs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.graphs import find_components, with_component
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.reuse import materialize
from hirescope.operators.skew import ROWS_PER_TILE, tiled_join, lookup_join

BUCKET = "_bucket"

# Rows in a bucket larger than a tile are first compared against this many pivot rows from it.
_PIVOTS = 20


@dataclass(frozen=True)
class CandidatePairs:
    """Two join sides with ``BUCKET`` as the blocking key, and a ``check`` that verifies pairs.

    Each side holds its row in a struct named ``left`` or ``right``.
    """

    left: DataFrame
    right: DataFrame
    check: Callable[[DataFrame], DataFrame]

    def checked_by(self, extra_check: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy that applies ``extra_check`` after the existing check."""
        return replace(self, check=lambda pairs: extra_check(self.check(pairs)))

    def pairs(self) -> DataFrame:
        """Return every pair that passes the check."""
        return self.check(tiled_join(self.left, self.right, [BUCKET]))

    def groups(self, id_field: str) -> DataFrame:
        """Return the connected components of matching pairs, identifying rows by ``id_field``.

        Near-duplicates form large buckets in which all rows match, but a few pivots are enough to
        connect them. Pairs that the pivots place in a bucket's largest component are then skipped,
        since they are already connected. All other pairs are compared.
        """

        def to_edges(pairs: DataFrame) -> DataFrame:
            edges = pairs.select(
                F.col(f"left.{id_field}").alias("a"),
                F.col(f"right.{id_field}").alias("b"),
            )
            return edges.filter(F.col("a") != F.col("b"))

        pivots = materialize(self._pivots())
        if pivots.isEmpty():
            return find_components(to_edges(self.pairs()))
        components = find_components(
            to_edges(self.check(lookup_join(self.left, pivots, [BUCKET], "inner")))
        )
        sides = ((self.left, f"left.{id_field}"), (self.right, f"right.{id_field}"))
        labelled = (
            materialize(with_component(*side, components, unique=True))
            for side in sides
        )
        new_edges = to_edges(
            CandidatePairs(*prune_connected_pairs(*labelled), self.check).pairs()
        )
        return find_components(
            components.union(new_edges.selectExpr("string(a)", "string(b)"))
        )

    def _pivots(self) -> DataFrame:
        sampled = self.right.sample(_PIVOTS / ROWS_PER_TILE, seed=0)
        ranked = top_n_per_key(
            sampled, [BUCKET], [F.xxhash64("right")], _PIVOTS, "_place"
        )
        with_counts = ranked.withColumn(
            "_place", F.max("_place").over(Window.partitionBy(BUCKET))
        )
        return with_counts.filter(F.col("_place") == _PIVOTS).drop("_place")


def prune_connected_pairs(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Rebucket both sides so the join skips pairs within each bucket's largest ``component``.

    Left rows in that component move to a separate bucket, and right rows outside the component are
    replicated into it.
    """
    component_sizes = (
        left.groupBy(BUCKET, "component").count().filter(F.col("count") > _PIVOTS)
    )
    largest_components = materialize(
        component_sizes.groupBy(BUCKET).agg(
            F.max_by("component", "count").alias("main")
        )
    )
    is_in_largest = F.col("component") == F.col("main")
    old_bucket = F.col(BUCKET)
    new_bucket = F.xxhash64(BUCKET)
    left_bucket = F.when(is_in_largest, new_bucket).otherwise(old_bucket)
    right_buckets = F.explode(
        F.when(~is_in_largest, F.array(old_bucket, new_bucket)).otherwise(
            F.array(old_bucket)
        )
    )
    return [
        lookup_join(side, largest_components, [BUCKET])
        .withColumn(BUCKET, bucket)
        .drop("component", "main")
        for side, bucket in ((left, left_bucket), (right, right_buckets))
    ]
