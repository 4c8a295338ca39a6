"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves the documents schema.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.decontamination import drop_contaminated
from hirescope.llm.jaccard import drop_near_duplicates
from hirescope.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from hirescope.llm.quality import filter_by_quality
from hirescope.llm.sharding import write_shards
from hirescope.llm.stages import fingerprint, run_stages
from hirescope.llm.tables import read_corpus
from hirescope.operators.sizing import repartition_small_input
from hirescope.session import build_session
from hirescope.storage import folders

SHARDS = 40


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, and recompute ``n_chars``."""
    filtered_docs = filter_by_quality(repartition_small_input(docs))
    return filtered_docs.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated documents keep their id."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards and read them back with ``shard`` and ``slot``."""
    return write_shards(
        docs, path or f"{folders.create_temporary_folder(spark)}/shards", SHARDS
    )


STAGES = [
    ("quality_rules", clean),
    ("jaccard_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents table, checkpointing the output of each stage.

    Shards are written to the new directory ``path``, or by default to a temporary directory that
    lasts for the session. If ``work_dir`` is set, checkpoints are kept there and a rerun on the
    same input files skips completed stages. Use a new ``work_dir`` after changing a stage's logic.
    """
    docs = read_corpus(spark, sf_dir)
    input_fingerprint = fingerprint(docs, read_corpus(spark, sf_dir, "benchmark"))
    *prep_stages, (_, final_stage) = STAGES
    checkpoint_dir = (
        f"{work_dir or folders.create_temporary_folder(spark)}/{input_fingerprint}"
    )
    return final_stage(
        spark, run_stages(prep_stages, docs, sf_dir, checkpoint_dir), sf_dir, path
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work", help="folder that keeps finished stages, to resume after a stop"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hirescope").setLevel(logging.INFO)
    run(build_session(), options.data, options.output, options.work)
