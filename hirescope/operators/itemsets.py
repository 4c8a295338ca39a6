"""Frequent itemset mining. ``basket_items`` holds distinct rows of ``basket`` and ``item``."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.reuse import materialize
from hirescope.operators.skew import tiled_join, lookup_join


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that co-occur in ``n_both`` >= ``min_support`` baskets.

    ``n_a`` and ``n_b`` are each item's basket count. Infrequent items are pruned first. The
    ``min_support - 1`` largest baskets are also excluded from the self-join: every frequent pair
    must occur in some other basket too, so the largest baskets only need to be checked for pairs
    found elsewhere, regardless of their size.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    is_large = F.col("basket").isin(
        [row.basket for row in basket_sizes.take(min_support - 1)]
    )
    large_baskets = F.collect_set(F.when(is_large, F.col("basket")))
    items = basket_items.groupBy("item").agg(
        F.count("*").alias("n"), large_baskets.alias("large")
    )
    items = materialize(items.filter(F.col("n") >= min_support))
    pruned = lookup_join(basket_items.filter(~is_large), items, ["item"], "left_semi")
    left, right = (pruned.withColumnRenamed("item", f"item_{side}") for side in "ab")
    cooccurrences = tiled_join(left, right, ["basket"]).filter(
        F.col("item_a") < F.col("item_b")
    )
    pairs = pair_counts = materialize(cooccurrences.groupBy("item_a", "item_b").count())
    for side in "ab":
        renamed = items.toDF(*(f"{column}_{side}" for column in items.columns))
        pairs = lookup_join(
            pairs, renamed, [f"item_{side}"], "inner", skewed_like=pair_counts
        )
    n_both = F.col("count") + F.size(F.array_intersect("large_a", "large_b"))
    pair_supports = pairs.select(
        "item_a", "item_b", n_both.alias("n_both"), "n_a", "n_b"
    )
    return pair_supports.filter(F.col("n_both") >= min_support)


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find sorted sets of 2 to ``max_size`` ``items`` with exact ``support`` >= ``min_support``.

    Itemsets grow by one item per iteration (Zaki, 2000). Each basket keeps only the items that are
    frequent extensions of the current prefix, so even a huge basket yields few candidates. Items
    are ordered by ascending support, so the most common ones do not prefix most itemsets. Setting
    ``min_support`` in proportion to the basket count bounds the number of frequent items, and
    therefore the size of every intermediate array.
    """
    supports = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    candidates = (
        lookup_join(basket_items, supports, ["item"], "inner")
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "rest"
            )
        )
        .select(
            F.slice("rest", 1, 0).alias("chosen"), "rest", F.lit(1).alias("baskets")
        )
    )
    results = []
    for size in range(2, max_size + 1):
        grouped = (
            _extend_combinations(candidates)
            .filter(F.size("rest") > 0)
            .groupBy("chosen", "rest")
        )
        candidates = materialize(grouped.agg(F.sum("baskets").alias("baskets")))
        frequent = (
            candidates.select("chosen", F.explode("rest").alias("item"), "baskets")
            .groupBy("chosen", "item")
            .agg(F.sum("baskets").alias("support"))
            .filter(F.col("support") >= min_support)
        )
        itemset = F.sort_array(F.array_append("chosen", F.col("item")))
        results.append(frequent.select(itemset.alias("items"), "support"))
        if size < max_size:
            extensions = frequent.groupBy("chosen").agg(
                F.collect_list("item").alias("proven")
            )
            pruned = lookup_join(
                candidates, extensions.filter(F.size("proven") > 1), ["chosen"], "inner"
            )
            candidates = pruned.withColumn(
                "rest", F.array_intersect("rest", "proven")
            ).drop("proven")
    return reduce(DataFrame.union, results)


def explode_combinations(df: DataFrame, array_col: str, size: int) -> DataFrame:
    """Explode the short array ``array_col`` into order-preserving combinations of length ``size``."""
    combinations = df.withColumns(
        {"chosen": F.slice(array_col, 1, 0), "rest": F.col(array_col)}
    )
    for _ in range(size):
        combinations = _extend_combinations(combinations)
    return combinations.withColumn(array_col, F.col("chosen")).drop("chosen", "rest")


def approx_element_counts(df: DataFrame, array_col: str, epsilon: float) -> DataFrame:
    """Count rows per string ``element``, undercounting by less than ``epsilon`` of all rows.

    Uses lossy counting (Manku and Motwani, 2002): each batch emits only the elements found in at
    least that fraction of its rows, so the long tail of rare elements is never shuffled.
    """

    def count_frequent_elements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(pc.list_flatten(batch[array_col]))
            is_frequent = pc.greater_equal(
                counts.field("counts"), epsilon * batch.num_rows
            )
            yield pa.record_batch(
                counts.filter(is_frequent).flatten(), names=["element", "count"]
            )

    partial_counts = df.select(array_col).mapInArrow(
        count_frequent_elements, "element string, count bigint"
    )
    return partial_counts.groupBy("element").agg(F.sum("count").alias("count"))


def _extend_combinations(combinations: DataFrame) -> DataFrame:
    """Explode ``rest``, appending each element to ``chosen`` and keeping only later ones in ``rest``."""
    updated_columns = {
        "chosen": F.array_append("chosen", F.col("_next")),
        "rest": F.slice("rest", F.col("_place") + 2, F.size("rest")),
    }
    exploded = combinations.select("*", F.posexplode("rest").alias("_place", "_next"))
    return exploded.withColumns(updated_columns).drop("_place", "_next")
