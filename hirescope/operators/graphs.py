"""Connected components and shortest paths. Each iteration is materialized to shared storage."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.reuse import materialize
from hirescope.operators.skew import lookup_join
from hirescope.storage import folders
from hirescope.storage.commits import CommitFolder

# A task processes this many Arrow batches of edges at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 100

# Target edges per task in later iterations, since tasks with few edges achieve little contraction.
_EDGES_PER_TASK = 200_000


def find_components(edges: DataFrame) -> DataFrame:
    """Label each ``member`` of the two-column ``edges`` with a representative node, ``component``.

    Each task contracts its local edges into stars. A node that appears in several stars links
    their centres, and those links form the smaller graph for the next iteration. Centres are chosen
    by hash, so long chains shrink as fast as any other graph. Nodes are returned as strings.
    """
    iterations = []
    while True:
        stars = materialize(
            _contract_to_stars(_contract_to_stars(edges).hint("rebalance", "centre"))
        )
        labels = stars.groupBy("member").agg(
            F.min(F.struct("priority", "centre"))["centre"].alias("component")
        )
        iterations.append((labels, stars.select(F.col("centre").alias("_member"))))
        centre_edges = stars.join(labels, "member").where(
            F.col("centre") != F.col("component")
        )
        edges = materialize(centre_edges.select("centre", "component"))
        if not (n_edges := edges.count()):
            break
        edges = edges.coalesce(math.ceil(n_edges / _EDGES_PER_TASK))
    labels, _ = iterations.pop()
    for previous_labels, centres in reversed(iterations):
        labels = materialize(
            with_component(previous_labels, "component", labels, skewed_like=centres)
        )
    return labels


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, **skew_hints
) -> DataFrame:
    """Set ``component`` from ``find_components`` labels. An isolated node is its own component.

    ``skew_hints`` describe the node frequencies and are passed to ``lookup_join``.
    """
    keyed = df.withColumn("_member", F.col(node_col).cast("string"))
    joined = lookup_join(
        keyed, labels.toDF("_member", "_label"), ["_member"], **skew_hints
    )
    return joined.withColumn("component", F.coalesce("_label", "_member")).drop(
        "_member", "_label"
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest ``target`` and its ``distance`` for each ``node`` that can reach one.

    ``edges`` has two string columns, and ``targets`` has one. Ties go to the smallest target. In
    each iteration, every task relaxes its local edges until convergence and emits the improved
    paths. The search stops when an iteration improves nothing.
    """
    spark = edges.sparkSession
    commit_folder = CommitFolder(spark, folders.create_temporary_folder(spark))
    edges = materialize(edges.toDF("a", "b"))
    paths = materialize(targets.toDF("node")).select(
        "node", F.lit(0).alias("distance"), F.col("node").alias("target")
    )
    while True:
        best = paths.groupBy("node").agg(
            F.min(F.struct("distance", "target")).alias("best")
        )
        shortest_paths = best.select("node", "best.*")
        joined = edges
        for endpoint in "ab":
            endpoint_paths = shortest_paths.toDF(
                endpoint, f"distance_{endpoint}", f"target_{endpoint}"
            )
            joined = lookup_join(joined, endpoint_paths, [endpoint], skewed_like=edges)
        relaxed = joined.hint("rebalance", "b").mapInPandas(
            _relax_edges, shortest_paths.schema
        )
        improved = commit_folder.write(relaxed, "improved")
        if not improved.count:
            return shortest_paths
        paths = paths.union(improved.rows)


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        *(F.col(column).cast("string") for column in edges.columns[:2])
    )
    # Sort so that a retried task splits its edges into the same chunks.
    sorted_edges = endpoints.sortWithinPartitions(*endpoints.columns)
    return sorted_edges.mapInPandas(
        _contract_components, "member string, centre string, priority bigint"
    )


def _iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield pd.concat(chunk)


def _contract_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node to the lowest-hash node of its connected component within the chunk."""
    for edges in _iter_chunks(batches):
        endpoints, nodes = pd.factorize(edges.to_numpy().ravel())
        priorities = pd.util.hash_array(nodes, categorize=False).view(np.int64)
        members = np.argsort(priorities)
        endpoints = np.argsort(members)[endpoints].reshape(-1, 2)
        roots = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots != (next_roots := roots[roots])).any():
                roots = next_roots
            endpoints = roots[endpoints]
        centres = members[roots]
        yield pd.DataFrame(
            {
                "member": nodes[members],
                "centre": nodes[centres],
                "priority": priorities[centres],
            }
        )


def _relax_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Relax the edges in each chunk and yield the nodes whose ``(distance, target)`` improved."""
    for edges in _iter_chunks(batches):
        endpoints, nodes = pd.factorize(edges[["a", "b"]].to_numpy().ravel())
        ranks, targets = pd.factorize(
            edges[["target_a", "target_b"]].to_numpy().ravel(), sort=True
        )
        distances = (
            edges[["distance_a", "distance_b"]].to_numpy(float, na_value=np.inf).ravel()
        )
        # Encode each path as a single cost that sorts by distance and then by target.
        hop_cost = len(targets) + 1
        initial_costs = np.full(len(nodes), np.inf)
        initial_costs[endpoints] = distances * hop_cost + ranks
        costs = initial_costs.copy()
        neighbours = endpoints.reshape(-1, 2)[:, ::-1].ravel()
        while (is_better := costs[neighbours] + hop_cost < costs[endpoints]).any():
            np.minimum.at(
                costs, endpoints[is_better], costs[neighbours[is_better]] + hop_cost
            )
        distance, rank = np.divmod(
            costs[costs < initial_costs].astype(np.int64), hop_cost
        )
        yield pd.DataFrame(
            {
                "node": nodes[costs < initial_costs],
                "distance": distance,
                "target": targets[rank],
            }
        )
