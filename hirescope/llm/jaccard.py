"""Find near-duplicate documents with a self-join on the Jaccard similarity of word n-grams.

1. Identical texts are deduplicated into one *node*, which gets a MinHash signature.
2. Nodes that share an LSH band are candidate pairs. Their signatures are compared incrementally,
   and a pair is pruned as soon as it is unlikely to reach the threshold. The connected components
   of the remaining pairs form *candidate groups*.
3. Texts are co-located only for candidate groups. Pairs within a group are pruned the same way,
   and the rest are verified with exact Jaccard similarity on their full shingle sets.

Pairs are materialized only inside tasks, which emit one row per node. In groups too large for one
task, pairs whose outcome is already known or cannot affect the result are skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.rows import digest, row_digest, checkpoint, checkpoint_and_clean_up
from hirescope.llm.signatures import (
    HASHES,
    SimilarityConfig,
    distinct,
    exact_jaccard,
    prune_candidates,
)
from hirescope.llm.tables import read_corpus
from hirescope.llm.tiles import (
    connect_within_groups,
    connected_components,
    partition_into_blocks,
    partition_into_tiles,
    merge_roots,
    pairs_in_tiles,
    align_batches_to_tiles,
)
from hirescope.llm.words import chunk_bounds, row_slices, text_or_empty, utf8_bytes
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join

# Block sizes: signature blocks are sized by row count, text blocks by row and shingle count.
_BLOCK_SIGNATURES = 1024
_BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 1 << 19

# Sample size for a large group's centre, the set of shingles found in most of the sampled texts.
_CENTRE_TEXTS = 15

# Approximate size of a tile verification batch, measured as text bytes plus pair count.
_VERIFY_BATCH_SIZE = 1 << 20


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return each document's ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other rows the document matches, including exact duplicates. A
    cluster is a connected component of these links, and ``class_id`` is its smallest ``doc_id``.
    There are no false positives, and false negatives stay within the configured tolerance. Nearly
    identical texts take linear time however many there are, but group members near the threshold
    must each be compared with the whole group.

    Null, empty and blank texts are duplicates of each other, as are repeated rows. Rows with a null
    id are included, and a cluster of only such rows has a null ``class_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    clusters = checkpoint_and_clean_up(
        docs.sparkSession, partial(_cluster_texts, docs, similarity)
    )
    return lookup_join(
        checkpoint(docs.select("doc_id", _text_key())), clusters, ["key"]
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` cluster, unchanged.

    Null ids sort last, and a row hash breaks ties. Links are not counted, so texts already known
    to be in the same cluster are not compared, and large clusters take linear time.
    """
    keys_to_keep = checkpoint_and_clean_up(
        docs.sparkSession, partial(_representative_keys, docs, similarity)
    )
    first_row = F.min_by(F.struct("*"), _id_sort_key(row_digest(docs))).alias(
        "document"
    )
    distinct_docs = docs.groupBy(_text_key()).agg(first_row)
    return distinct_docs.join(keys_to_keep, "key", "left_semi").select("document.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 0.8 threshold on five-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir))


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``key``, ``class_id`` and ``n_links`` of each distinct text."""
    nodes = checkpoint(_nodes_with_signatures(docs, similarity))
    verified_links = checkpoint(
        _verify_all_pairs(_candidate_group_members(docs, nodes, similarity), similarity)
    )
    clustered = checkpoint(
        _with_class(nodes, connected_components(verified_links))
        .join(
            verified_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
    )
    class_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(clustered, class_ids, ["root"]).select(
        "key", "class_id", "n_links"
    )


def _representative_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``key`` of the text with the smallest id in each cluster."""
    nodes = checkpoint(_nodes_with_signatures(docs, similarity))
    members = _candidate_group_members(docs, nodes, similarity)
    clusters = connect_within_groups(
        members, _BLOCK_SHINGLES, partial(_verified_links, similarity)
    )
    first_key = F.min_by("key", _id_sort_key(F.col("key"))).alias("key")
    return _with_class(nodes, clusters).groupBy("root").agg(first_key).drop("root")


def _id_sort_key(tie_breaker: Column) -> Column:
    return F.struct(F.isnull("doc_id"), "doc_id", tie_breaker)


def _text_key() -> Column:
    return digest(text_or_empty()).alias("key")


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return utf8_bytes(batch["signature"]).values.reshape(-1, HASHES)


def _with_class(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = nodes.select("node", "key", "doc_id", "copies").join(
        clusters, "node", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "node"))


def _nodes_with_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``key``, smallest ``doc_id``, ``copies`` count and signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            shingles = similarity.shingles(batch["text"])
            signatures, bands = similarity.sign(shingles)
            signature_struct = pa.StructArray.from_arrays(
                [
                    pa.array(shingles.sizes),
                    pa.array(map(bytes, signatures)),
                    pa.array(list(bands)),
                ],
                ["shingles", "signature", "bands"],
            )
            yield batch.drop_columns("text").append_column("signed", signature_struct)

    signature_ddl = "signed struct<shingles long, signature binary, bands array<long>>"
    node_id = F.monotonically_increasing_id().alias("node")
    return (
        repartition_small_input(
            docs.select(_text_key(), F.col("doc_id").cast("long"), "text")
        )
        .mapInArrow(compute_signatures, f"key string, doc_id long, {signature_ddl}")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("signed").alias("signed"),
        )
        .select(node_id, "key", "doc_id", "copies", "signed.*")
    )


def _candidate_group_members(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes in unpruned candidate pairs, with their candidate ``group`` and text."""
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    n_blocks = F.ceil(F.col("count") / _BLOCK_SIGNATURES).alias("blocks")
    shared_bands = checkpoint(
        node_bands.groupBy("group")
        .count()
        .filter("count > 1")
        .select("group", n_blocks)
    )
    candidates = checkpoint(
        lookup_join(node_bands, shared_bands, ["group"], "inner")
        .groupBy("node")
        .agg(F.collect_set(F.struct("group", "blocks")).alias("buckets"))
        .join(nodes, "node")
        .select("node", "signature", F.lit(1).alias("weight"), F.inline("buckets"))
    )
    groups = connect_within_groups(
        candidates, _BLOCK_SIGNATURES, partial(_candidate_links, similarity)
    )
    weight = F.greatest("shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_TEXTS))
    members = checkpoint(
        groups.withColumnRenamed("root", "group")
        .join(nodes, "node")
        .withColumn("weight", F.least(weight, F.lit(_BLOCK_SHINGLES)))
        .select("group", "node", "key", "copies", "signature", "weight")
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("blocks")
    )
    texts = docs.groupBy(_text_key()).agg(F.first(text_or_empty()).alias("text"))
    return checkpoint(
        texts.join(lookup_join(members, block_counts, ["group"]), "key").drop("key")
    )


def _candidate_links(similarity: SimilarityConfig, tiled: DataFrame) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as the unpruned candidate pairs."""
    min_matches = similarity.least_matches()

    def link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_tiles(batches):
            signatures = _signatures(batch)
            roots = np.arange(len(batch))
            for pairs in pairs_in_tiles(batch):
                unmerged_pairs = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
                roots = merge_roots(
                    roots, prune_candidates(unmerged_pairs, signatures, min_matches)
                )
            links = pa.record_batch(
                [batch["node"], batch["node"].take(roots)], ["node", "root"]
            )
            yield links.filter(roots != np.arange(len(batch)))

    projected = tiled.select("tile", "side", "node", "signature")
    return projected.mapInArrow(link_candidates, "node long, root long")


def _verified_links(similarity: SimilarityConfig, tiled: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and component ``root``, per tile."""
    min_matches = similarity.least_matches()

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_tiles(batches):
            bounds = np.append(
                np.unique(batch["tile"], return_index=True)[1], len(batch)
            )
            tile_costs = (
                np.diff(utf8_bytes(batch["text"]).bounds[bounds]) + np.diff(bounds) ** 2
            )
            for start, end in chunk_bounds(tile_costs, _VERIFY_BATCH_SIZE):
                yield _verify_tiles(
                    batch[bounds[start] : bounds[end]], similarity, min_matches
                )

    projected = tiled.select("tile", "side", "node", "signature", "copies", "text")
    return projected.mapInArrow(verify_batches, "node long, root long, links long")


def _verify_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig, min_matches: list[int]
) -> pa.RecordBatch:
    signatures = _signatures(batch)
    shingles = similarity.shingles(batch["text"])
    pairs = np.vstack(
        [
            prune_candidates(chunk, signatures, min_matches)
            for chunk in pairs_in_tiles(batch)
        ]
    )
    is_link = np.zeros(len(pairs), bool)
    _, tile_starts = np.unique(batch["tile"], return_index=True)
    for start, end in pairwise([*tile_starts, len(batch)]):
        tile_slice = slice(*np.searchsorted(pairs[:, 0], [start, end]))
        shingle_sets = [distinct(shingles.run(row)) for row in range(start, end)]
        is_link[tile_slice] = (
            exact_jaccard(pairs[tile_slice] - start, shingle_sets)
            >= similarity.threshold
        )
    pairs = pairs[is_link]
    link_counts = np.zeros(len(batch), np.int64)
    np.add.at(
        link_counts, pairs.ravel(), batch["copies"].to_numpy()[pairs[:, ::-1].ravel()]
    )
    roots = batch["node"].take(merge_roots(np.arange(len(batch)), pairs))
    result = pa.record_batch(
        [batch["node"], roots, link_counts], ["node", "root", "links"]
    )
    return result.filter(link_counts > 0)


def _verify_all_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``_verified_links`` for all pairs in each candidate group, counting each pair once."""
    small_group_links = _verified_links(
        similarity, partition_into_blocks(members.filter("blocks = 1"))
    )
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return small_group_links
    flagged = checkpoint(_mark_core_members(large_groups, similarity))
    core = flagged.filter("is_settled")
    totals = core.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    link_count = F.col("total") - F.col("copies")
    core_links = lookup_join(core, totals, ["group"]).select("node", "root", link_count)
    non_core_links = _verified_links(
        similarity, partition_into_tiles(flagged, _BLOCK_SHINGLES)
    )
    return small_group_links.union(core_links).union(non_core_links)


def _mark_core_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag members within half the distance threshold of their group's centre as ``is_settled``.

    Jaccard distance satisfies the triangle inequality, so these members all match each other. This
    holds for any centre; a better one only makes the core larger.
    """

    @F.arrow_udf("binary")
    def compute_centre(samples: pa.Array) -> pa.Array:
        centres = []
        for sample in samples:
            shingles = similarity.shingles(sample.values)
            shingle_sets = [distinct(shingles.run(row)) for row in range(len(sample))]
            values, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
            centres.append(values[2 * counts > len(shingle_sets)].tobytes())
        return pa.array(centres, pa.binary())

    @F.arrow_udf("double")
    def similarity_to_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        scores = []
        for batch in row_slices(
            [pa.record_batch([texts, centres], ["text", "centre"])]
        ):
            shingles = similarity.shingles(batch["text"])
            for row, centre in enumerate(batch["centre"]):
                shingle_sets = [
                    distinct(shingles.run(row)),
                    np.frombuffer(centre.as_py(), np.uint64),
                ]
                scores.extend(exact_jaccard(np.array([[0, 1]]), shingle_sets))
        return pa.array(scores, pa.float64())

    sampled = top_n_per_key(
        members, ["group"], [F.xxhash64("node")], _CENTRE_TEXTS, "place"
    )
    centres = checkpoint(
        sampled.groupBy("group").agg(
            compute_centre(F.collect_list("text")).alias("centre")
        )
    )
    is_core = (
        similarity_to_centre("text", "centre") > (1 + similarity.threshold) / 2 + 1e-9
    )
    return lookup_join(members, centres, ["group"]).select(
        *members.columns, is_core.alias("is_settled")
    )
