"""Run corpus pipeline stages with checkpoints, so that an interrupted run can resume."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.rows import releasing_shuffles
from hirescope.storage.commits import CommitFolder

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def fingerprint(*tables: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the tables' files. No data column is read."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    checksums = [
        table.select(file_hash).distinct().agg(F.bit_xor("file")).first()[0]
        for table in tables
    ]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's output under ``output_dir``; return the last result.

    Completed stages are read back instead of rerun. An interrupted stage is rewritten alongside its
    partial output, and every downstream stage is rerun too. Nothing is deleted.
    """
    spark, is_resuming = docs.sparkSession, True
    for stage_number, (name, stage) in enumerate(stages, 1):
        commits = CommitFolder(spark, f"{output_dir}/{stage_number}-{name}")
        if is_resuming and (latest_commit := commits.latest()):
            logger.info("%s: already complete in %s", name, latest_commit.path)
            docs = spark.read.parquet(latest_commit.path)
            continue
        output_df = stage(spark, docs, data_dir)
        is_resuming = False
        with releasing_shuffles(spark):
            written = commits.write(output_df, "documents")
        logger.info("%s: %d documents in %s", name, written.count, written.path)
        docs = written.rows
    return docs
