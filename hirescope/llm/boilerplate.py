"""Removal of boilerplate lines shared across many sites.

A line repeated many times on one site may be real content, whereas a line found on many sites is a
licence, banner or template. Lines are therefore classified by distinct site count, not frequency.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.rows import digest, checkpoint
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import WORD_PATTERN, text_or_empty
from hirescope.operators.reuse import compute_once
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERROR_MARGIN = 6


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the ``line`` values that occur with at least ``min_sites`` distinct ``site`` values.

    Each task aggregates a line into one HyperLogLog sketch of at most ``2 ** sketch_bits``
    registers, so even a very frequent line shuffles one row per task. Only lines whose merged
    estimate is near the threshold are counted exactly; ``is_exact`` flags those ``n_sites`` values.
    """
    margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    candidates = checkpoint(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        lookup_join(
            occurrences, candidates.filter(~is_above_margin), ["line"], "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .union(exact_counts)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``.

    ``site`` is a column or an expression, such as the host of a URL. Lines are split on line feeds
    and compared by 64-bit hash after trimming whitespace. Blank lines are always kept.
    Adds ``n_lines`` and ``n_removed_lines``, overwriting existing columns with those names.

    Every row is returned, even if all its lines are removed. Null text is treated as one empty
    line. Rows with a null site count as one site, and duplicate rows do not affect site counts.
    """
    text = text_or_empty()
    doc_key = digest(F.col("doc_id"), text).alias("key")
    occurrences = checkpoint(
        docs.select(
            doc_key, F.xxhash64(site).alias("site"), F.split(text, "\n").alias("lines")
        )
        .select("key", "site", F.posexplode("lines").alias("place", "line"))
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("line", F.xxhash64(F.btrim("line", F.lit(" \t\v\f\r"))))
    )
    boilerplate = checkpoint(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    boilerplate_positions = checkpoint(
        lookup_join(occurrences, boilerplate, ["line"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("place").alias("unwanted"))
    )
    keyed_docs = docs.select(doc_key, F.struct("*").alias("document"))
    annotated_docs = compute_once(
        lookup_join(
            keyed_docs, boilerplate_positions, ["key"], skewed_like=occurrences
        ),
        lines=F.split(text_or_empty("document.text"), "\n"),
        removed=F.coalesce("unwanted", F.array()),
    )
    content_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    document = (
        F.col("document")
        .withField(
            "text",
            F.concat_ws(
                "\n", F.transform(content_positions, lambda pos: F.col("lines")[pos])
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_removed_lines", F.size("removed").cast("long"))
    )
    return annotated_docs.select(document.alias("document")).select("document.*")


def cross_site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines shared by five or more sources."""
    docs = repartition_small_input(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )
    return remove_boilerplate(docs).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )
