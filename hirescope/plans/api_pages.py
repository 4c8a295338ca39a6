"""Read the offer API's landed, paginated search results for each sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.codes import MANUFACTURING_SECTORS
from hirescope.functions.json_values import (
    as_array,
    as_text,
    as_written,
    may_exceed_parser,
    member,
    parse_document,
    split_json_array,
)
from hirescope.operators.keyed import latest_per_key
from hirescope.operators.reuse import compute_once
from hirescope.operators.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    repartition_small_input_by_keys,
)
from hirescope.operators.skew import hot_keys
from hirescope.sources.tables import read_table

# API pagination limits: offers per page and maximum start index.
PAGE_SIZE = 150
LAST_START_INDEX = 3000

# HTTP statuses for the last page, a page with more results to follow, and a sector with no offers.
LAST_PAGE = 200
PARTIAL_CONTENT = 206
NO_CONTENT = 204

# Columns that locate an offer in the landed responses. They also define its arrival order.
ARRIVAL_ORDER = ("run_id", "sector", "start_index", "position")
_PAGE_KEY = ARRIVAL_ORDER[:-1]
_SECTOR_KEY = _PAGE_KEY[:-1]


def extract_raw_offers(
    pages: DataFrame,
    sectors: Sequence[str] = MANUFACTURING_SECTORS,
    last_start_index: int = LAST_START_INDEX,
) -> DataFrame:
    """Explode reachable pages into one row per offer, with its ``payload`` and parsed ``record``.

    Response bodies are shuffled once, by run and sector, and only the latest attempt per page is
    parsed. If a sector is skewed by a large number of retries, attempts are deduplicated first.
    """
    requested = _filter_requested_pages(pages, sectors, last_start_index)
    if hot_keys(requested, _SECTOR_KEY):
        requested = latest_per_key(requested, _PAGE_KEY, ["fetch_id"])
    if not is_broadcastable(requested):
        requested = requested.repartition(
            get_shuffle_partitions(pages.sparkSession), *_SECTOR_KEY
        )
    reachable = _filter_reachable_pages(
        _with_elements(latest_per_key(requested, _PAGE_KEY, ["fetch_id"]))
    )
    elements = F.posexplode(F.arrays_zip("payload", "record")).alias(
        "position", "element"
    )
    return reachable.select(*_PAGE_KEY, elements).select(*ARRIVAL_ORDER, "element.*")


def summarize_pagination(
    pages: DataFrame,
    sectors: Sequence[str] = MANUFACTURING_SECTORS,
    last_start_index: int = LAST_START_INDEX,
) -> DataFrame:
    """Count the pages and offers read per run and sector, and report why pagination stopped.

    ``ending`` is 'complete', 'capped' if the API limit was reached with results remaining,
    'failed' if a response was unusable, or 'missing' if the next page was never fetched.
    """
    is_usable = F.isnotnull("n_elements")
    is_at_limit = F.col("start_index") + PAGE_SIZE > last_start_index
    stop_reason = (
        F.when(F.col("has_more"), F.when(is_at_limit, "capped"))
        .when(is_usable | (F.col("status") == NO_CONTENT), "complete")
        .otherwise("failed")
    )
    parsed = _with_elements(_filter_requested_pages(pages, sectors, last_start_index))
    reachable = _filter_reachable_pages(latest_per_key(parsed, _PAGE_KEY, ["fetch_id"]))
    runs = pages.select("run_id").distinct()
    expected_sectors = runs.withColumn("sector", F.explode(F.lit(list(sectors))))
    return (
        reachable.select("run_id", "sector", "n_elements", stop_reason.alias("ending"))
        .unionByName(expected_sectors, allowMissingColumns=True)
        .groupBy("run_id", "sector")
        .agg(
            F.count("n_elements").cast("int").alias("n_pages"),
            F.zeroifnull(F.sum("n_elements")).alias("n_offers"),
            F.coalesce(F.max("ending"), F.lit("missing")).alias("ending"),
        )
    )


def _filter_requested_pages(
    pages: DataFrame, sectors: Sequence[str], last_start_index: int
) -> DataFrame:
    start_indices = list(range(0, last_start_index + 1, PAGE_SIZE))
    requested = pages.filter(
        F.col("sector").isin(*sectors) & F.col("start_index").isin(start_indices)
    )
    return repartition_small_input_by_keys(requested, *_SECTOR_KEY)


def _filter_reachable_pages(final_attempts: DataFrame) -> DataFrame:
    """Keep a page only if all preceding pages were full and indicated more results.

    Each run and sector has at most one final attempt per start index, so the window is small.
    """
    has_more = (F.col("status") == PARTIAL_CONTENT) & (F.col("n_elements") >= PAGE_SIZE)
    sector_window = Window.partitionBy(*_SECTOR_KEY).orderBy("start_index")
    preceding_window = sector_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        final_attempts.withColumn("has_more", has_more)
        .withColumn("n_announcing", F.count_if("has_more").over(preceding_window))
        .filter(F.col("n_announcing") * PAGE_SIZE == F.col("start_index"))
    )


def _with_elements(pages: DataFrame) -> DataFrame:
    """Add the ``payload`` and ``record`` arrays and ``n_elements`` (null for unusable pages).

    An offer that exceeds the parser's limits must not invalidate the whole page. Such pages are
    split into elements before parsing, so only that offer's record is null.
    """
    body = F.when(F.col("status").isin(LAST_PAGE, PARTIAL_CONTENT), F.col("body"))
    with_envelope = compute_once(
        pages, envelope=parse_document(body, "struct<resultats: variant>")
    )
    raw_elements = F.when(
        F.isnull("envelope") & may_exceed_parser(body),
        split_json_array(body, "resultats"),
    )
    with_results = compute_once(
        with_envelope,
        whole=as_array(F.col("envelope.resultats")),
        apart=F.transform(
            raw_elements,
            lambda text: F.struct(
                text.alias("text"), parse_document(text).alias("record")
            ),
        ),
    )
    is_json = F.forall(
        "apart", lambda item: item.record.isNotNull() | may_exceed_parser(item.text)
    )
    fallback_elements = F.when(is_json, F.col("apart"))
    records = F.coalesce("whole", fallback_elements["record"])
    has_no_results = F.isnotnull("envelope") & F.isnull("envelope.resultats")
    json_strings = F.from_json(body, "resultats array<string>")["resultats"]
    return with_results.withColumns(
        {
            "n_elements": F.when(has_no_results, 0).otherwise(F.array_size(records)),
            "payload": F.coalesce(
                fallback_elements["text"], F.zip_with("whole", json_strings, as_written)
            ),
            "record": records,
        }
    ).drop("body", "envelope", "whole", "apart")


def offer_paged_read(
    spark: SparkSession,
    data_dir: str,
    sectors: Sequence[str] = MANUFACTURING_SECTORS,
    last_start_index: int = LAST_START_INDEX,
) -> DataFrame:
    """Return the raw offers for all runs and sectors, with their position in the responses."""
    offers = extract_raw_offers(
        read_table(spark, data_dir, "offer_pages"), sectors, last_start_index
    )
    return offers.select(
        *ARRIVAL_ORDER, as_text(member("record", "id")).alias("id"), "payload"
    )


def sector_read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination status per run and sector to detect silent gaps in collection."""
    return summarize_pagination(read_table(spark, data_dir, "offer_pages"))
