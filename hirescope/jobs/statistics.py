"""Jobs that maintain the table of access-to-employment statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.ranges import within
from hirescope.jobs.concurrency import run_concurrently
from hirescope.operators.reuse import materialize, materialize_and_count
from hirescope.plans.statistics import (
    ARRIVAL_ORDER,
    validate_statistics,
    get_failed_requests,
    get_rejected_statistics,
    get_valid_statistics,
)
from hirescope.sources.tables import read_table, open_keyed_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage.commits import WriteResult

_TABLE = "raw_stat_acces_emploi"


def ingest_statistics(
    warehouse: Warehouse, data_dir: str, first_fetch: int | None = None
) -> WriteResult:
    """Upsert the valid landed statistics into their table and export it.

    The last record received for a key replaces all stored rows with that key. Failed requests and
    invalid records are quarantined, not merged. Fetches before ``first_fetch`` are not read.
    """
    responses = read_table(warehouse.spark, data_dir, "stat_responses")
    pending = responses.filter(within("fetch_id", first_fetch))
    validated, counts = materialize_and_count(
        validate_statistics(pending),
        F.count_if(F.isnull("bad_keys")).alias("n_valid"),
        apart=F.isnotnull("bad_keys"),
    )
    table = open_keyed_table(warehouse, data_dir, _TABLE)
    results = run_concurrently(
        warehouse.spark,
        failures=lambda: warehouse.keep_rejects(
            "stat_responses", get_failed_requests(validated)
        ),
        rejects=lambda: warehouse.keep_rejects(
            _TABLE, get_rejected_statistics(validated)
        ),
        merge=lambda: table.merge(get_valid_statistics(validated), ARRIVAL_ORDER),
    )
    export = warehouse.export_table(_TABLE, table)
    warehouse.report(
        "stat_ingest",
        n_failed_requests=results["failures"].count,
        n_valid=counts["n_valid"],
        n_rejected=results["rejects"].count,
        n_stored=export.count,
    )
    return export


def stat_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly statistics ingestion, from landed responses to the exported table."""
    return ingest_statistics(Warehouse(spark, output_dir), data_dir).rows


def stat_response_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid landed statistics without loading them, and quarantine invalid records."""
    validated = materialize(
        validate_statistics(read_table(spark, data_dir, "stat_responses"))
    )
    Warehouse(spark, output_dir).keep_rejects(
        _TABLE, get_rejected_statistics(validated)
    )
    return get_valid_statistics(validated)
