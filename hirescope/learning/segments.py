"""Clustering of offers into job families by required skills, regardless of occupation code.

Implements Lloyd's k-means on DataFrames. Centroids are stored with one row per skill, so the number
of skills is unbounded. Coordinates are fixed-point integers, which makes sums independent of task
order: offers with the same skills are therefore always assigned to the same segment.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.reuse import materialize
from hirescope.operators.skew import lookup_join
from hirescope.plans.skill_demand import load_skill_links

DEFAULT_SEGMENTS = 20

# L2 norm of each offer vector.
_FIXED_POINT_SCALE = 1 << 24

# Stop iterating once at most this fraction of the offers would be reassigned.
_CONVERGENCE_THRESHOLD = 0.05
_MAX_ITERATIONS = 50


def segment_offers(links: DataFrame, n_segments: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Return each linked offer with its skill count and k-means ``segment``.

    Offer vectors weight all skills equally and are L2-normalized, so that long and short skill
    lists are comparable. The initial centroids are offers with distinct skill sets, chosen by hash.
    """
    offers = links.groupBy("offre_id").agg(
        F.count("*").cast("int").alias("n_skills"),
        F.bit_xor(F.xxhash64("code_competence")).alias("draw"),
    )
    offers = materialize(offers)
    candidates = offers.groupBy("draw").agg(F.min("offre_id").alias("offre_id"))
    seeds = top_n_per_key(
        candidates.orderBy("draw").limit(n_segments), [], ["draw"], n_segments, "place"
    )
    seeds = F.broadcast(seeds.select("offre_id", (F.col("place") - 1).alias("segment")))
    size_exprs = [
        F.count_if(F.col("segment") == segment_id) for segment_id in range(n_segments)
    ]
    assignments, sizes = _materialize_with_metrics(
        offers.join(seeds, "offre_id", "left"), size_exprs
    )
    for iteration in range(_MAX_ITERATIONS if any(sizes) else 0):
        n_reassigned_expr = F.count_if(~F.equal_null("segment", "before"))
        new_assignments, (n_reassigned, *sizes) = _materialize_with_metrics(
            _assign_nearest_centroid(links, assignments, sizes),
            [n_reassigned_expr, *size_exprs],
        )
        if iteration and n_reassigned <= _CONVERGENCE_THRESHOLD * sum(sizes):
            break
        assignments = new_assignments
    return assignments.select("offre_id", "n_skills", "segment")


def _assign_nearest_centroid(
    links: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Assign each offer to the nearest centroid's ``segment``, keeping the old one as ``before``."""
    centroid_cols = {
        segment_id: f"centre_{segment_id}"
        for segment_id, size in enumerate(sizes)
        if size
    }
    weight = F.round(_FIXED_POINT_SCALE / F.sqrt("n_skills")).cast("long")
    assigned_links = lookup_join(links, assignments, ["offre_id"], "inner")
    mean_exprs = (
        F.round(
            F.sum(weight * (F.col("segment") == segment_id).cast("int"))
            / sizes[segment_id]
        )
        .cast("long")
        .alias(col_name)
        for segment_id, col_name in centroid_cols.items()
    )
    centroids = (
        assigned_links.filter(F.isnotnull("segment"))
        .groupBy("code_competence")
        .agg(*mean_exprs)
    )
    centroids, squared_norms = _materialize_with_metrics(
        centroids, [F.sum(F.pow(col_name, 2)) for col_name in centroid_cols.values()]
    )
    distances = (
        F.struct(
            (squared_norm - 2.0 * weight * F.zeroifnull(F.sum(col_name))).alias(
                "distance"
            ),
            F.lit(segment_id).alias("segment"),
        )
        for (segment_id, col_name), squared_norm in zip(
            centroid_cols.items(), squared_norms
        )
    )
    return (
        lookup_join(assigned_links, centroids, ["code_competence"], skewed_like=links)
        .groupBy("offre_id", "n_skills", F.col("segment").alias("before"))
        .agg(F.array_min(F.array(*distances))["segment"].alias("segment"))
    )


def _materialize_with_metrics(
    df: DataFrame, aggregates: list[Column]
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the ``aggregates`` observed during the write."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(aggregates))]
    metric_exprs = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    materialized = materialize(df.observe(observation, *metric_exprs))
    return materialized, list(map(observation.get.get, names))


def offer_skill_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job family of every offer that has a skill link."""
    return segment_offers(load_skill_links(spark, data_dir))
