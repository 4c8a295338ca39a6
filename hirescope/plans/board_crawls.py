"""Compute job board crawl metrics and the id ranges that still need to be fetched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.ranges import within
from hirescope.operators.ordered import partition_by_range, with_running_total
from hirescope.plans.board_pages import (
    BODY_CLASSES,
    OUTCOME_PARTS,
    judge_pages,
    get_final_attempts,
    page_type,
    extract_from_fetches,
)
from hirescope.sources.tables import read_table

# HTTP statuses for offers that no longer exist and for rate-limited requests.
NOT_FOUND_STATUSES = (404, 410)
THROTTLED_STATUSES = (429, 503)


def outcome_counts() -> list[Column]:
    """Return count aggregations for final attempts. Each id is parsed, not found or an error."""
    return [
        F.count("outcome").alias("n_ids"),
        F.count("page_type").alias("fetched"),
        F.count_if(F.col("outcome") == "parsed").alias("parsed"),
        F.count_if(F.col("outcome") == "not_found").alias("not_found"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("page_type") == "waf").alias("blocked"),
    ]


def summarize_crawls(pages: DataFrame) -> DataFrame:
    """Return the ``outcome_counts`` and the number of ``throttled`` attempts for each run."""
    final_attempts = get_final_attempts(judge_pages(pages, OUTCOME_PARTS)).select(
        "run_id", "page_type", "outcome"
    )
    throttled = pages.filter(F.col("status").isin(*THROTTLED_STATUSES)).select(
        "run_id", "fetch_id"
    )
    return (
        final_attempts.unionByName(throttled.distinct(), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*outcome_counts(), F.count("fetch_id").alias("throttled"))
    )


def find_pending_ranges(
    pages: DataFrame, first_id: int | None = None, last_id: int | None = None
) -> DataFrame:
    """Find ranges of consecutive ids for which no fetch returned an offer or a 'not found'.

    The bounds default to the lowest and highest ids seen. ``n_tried`` counts the ids in a range
    that were attempted without success. Ranges are computed as gaps between finished ids, so the
    full id range is never enumerated.
    """
    is_terminal = F.col("status").isin(*NOT_FOUND_STATUSES) | page_type().isin(
        "offer", "404"
    )
    pages_in_range = pages.filter(within("offer_id", first_id, last_id))
    attempted_ids = (
        extract_from_fetches(pages_in_range, body_classes=BODY_CLASSES)
        .groupBy("offer_id")
        .agg((F.count_if(is_terminal) > 0).alias("finished"))
    )
    offer_id = F.col("offer_id")
    finished = F.col("finished")
    n_finished = F.col("n_finished")
    partitioned = partition_by_range(attempted_ids, [], ["offer_id"])
    running_totals = with_running_total(
        partitioned, [], ["offer_id"], finished.cast("int"), "n_finished"
    )
    # A finished id is the boundary between two gaps, so emit a row for each of them.
    gap_ids = F.explode(F.sequence(n_finished - finished.cast("int"), n_finished))
    boundaries = running_totals.withColumn("stretch", gap_ids).select(
        "stretch",
        F.when(finished & (F.col("stretch") == n_finished), offer_id + 1).alias(
            "first_id"
        ),
        F.when(F.col("stretch") < n_finished, offer_id - 1).alias("last_id"),
        (~finished).alias("is_tried"),
    )
    start = F.coalesce(F.lit(first_id), F.min(offer_id)).alias("first_id")
    end = F.coalesce(F.lit(last_id), F.max(offer_id)).alias("last_id")
    for gap_id, bound in ((F.lit(0), start), (F.count_if(finished), end)):
        outer_boundary = partitioned.agg(gap_id.alias("stretch"), bound)
        boundaries = boundaries.unionByName(outer_boundary, allowMissingColumns=True)
    gaps = boundaries.groupBy("stretch").agg(
        F.max("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        (F.max("last_id") - F.max("first_id") + 1).alias("n_ids"),
        F.count_if("is_tried").alias("n_tried"),
    )
    return gaps.filter(F.col("n_ids") > 0).drop("stretch")


def board_crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per crawl to monitor blocking and throttling by the job board."""
    return summarize_crawls(read_table(spark, data_dir, "board_pages"))


def board_pending_ranges(
    spark: SparkSession,
    data_dir: str,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Return the ranges of unattempted, failed or blocked ids for the next crawl to fetch."""
    return find_pending_ranges(
        read_table(spark, data_dir, "board_pages"), first_id, last_id
    )
