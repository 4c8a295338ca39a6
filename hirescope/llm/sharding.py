"""Shuffle a corpus of any size into shards in two passes.

The first pass partitions records into buckets by a seeded hash. The second loads each bucket,
shuffles it with Fisher-Yates and writes it. The concatenated buckets form a uniform random
permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into shards of equal length.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope.llm.rows import repeat_rows, row_digest, checkpoint, with_offset
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import text_or_empty
from hirescope.storage import folders

_RECORD_OVERHEAD_BYTES = 16

# Rows are hashed into this many classes, which bounds the broadcast list of classes with duplicates.
_ROW_CLASSES = 1 << 16


def record_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus 16 bytes for its id and length."""
    return F.octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the documents in random order to ``shard=N`` partitions under the new folder ``path``.

    Returns the written rows, each with its ``shard`` and zero-based ``slot`` within that shard.
    Existing columns with those names are overwritten. Shard row counts differ by at most one. The
    order depends on the rows and the arguments, but not on how the input is sorted or partitioned.

    A task holds one bucket of about ``bucket_bytes`` at a time. Duplicate rows are bucketed
    independently, so even a row whose copies make up a third of the corpus causes no skew. Nulls
    are preserved, and empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("shard", "slot")
    key = row_digest(docs).alias("key")
    key_counts = checkpoint(docs.groupBy(key, record_size().alias("size")).count())
    totals = key_counts.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("size"))
    ).first()
    num_rows, total_bytes = (value or 0 for value in totals)
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key", "copy"), F.lit(num_buckets)).alias(
        "bucket"
    )
    bucket_counts = checkpoint(
        repeat_rows(key_counts, "key", "count", "copy").groupBy(bucket).count()
    )
    bucket_offsets = with_offset(bucket_counts, [], ["bucket"], F.col("count"), "base")
    shard_starts = np.array(
        [-(-num_rows * shard // num_shards) for shard in range(num_shards)]
    )

    def shuffle_bucket(records: pa.Table, bucket_info: pa.Table) -> pa.Table:
        (bucket_info,) = bucket_info.to_pylist() or [{"count": 0}]
        if bucket_info["count"] != len(records):
            raise RuntimeError("The documents changed between the two passes")
        # Sort because arrival order varies. RandomState's Fisher-Yates is stable across NumPy versions.
        order = pc.sort_indices(records, [("key", "ascending"), ("copy", "ascending")])
        order = np.random.RandomState([seed, bucket_info["bucket"]]).permutation(
            order.to_numpy()
        )
        positions = bucket_info["base"] + np.arange(len(records))
        shard = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        columns = records["record"].take(order), shard, positions - shard_starts[shard]
        return pa.table(columns, ["record", "shard", "slot"])

    records = _with_copy_numbers(
        docs.select(key, F.struct("*").alias("record")), key_counts
    )
    schema = (
        StructType([records.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    shuffled = (
        records.select("*", bucket)
        .groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
        .select("record.*", "shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    shuffled.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffled_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts and return each document's position."""
    path = f"{folders.create_temporary_folder(spark)}/shards"
    return write_shards(read_corpus(spark, data_dir), path, num_shards).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _with_copy_numbers(records: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Number identical records from 0. Only hash classes that contain duplicates are shuffled."""
    row_class = F.pmod(F.xxhash64("key"), F.lit(_ROW_CLASSES))
    dup_classes = checkpoint(
        key_counts.filter("count > 1").select(row_class.alias("class")).distinct()
    )
    first_copies = records.withColumn("copy", F.lit(0).cast("long"))
    if dup_classes.isEmpty():
        return first_copies
    join_args = F.broadcast(dup_classes), row_class == F.col("class")
    deduplicated = (
        records.join(*join_args, "left_semi")
        .groupBy("key")
        .agg(F.first("record").alias("record"), F.count("*").alias("count"))
    )
    numbered = repeat_rows(deduplicated, "key", "count", "copy").drop("count")
    return first_copies.join(*join_args, "left_anti").union(numbered)
