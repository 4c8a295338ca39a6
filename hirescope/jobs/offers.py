"""Jobs that maintain the table of API offers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope.jobs.concurrency import run_concurrently
from hirescope.operators.reuse import materialize, materialize_and_count
from hirescope.operators.sizing import repartition_small_input
from hirescope.plans.api_offers import (
    checked_landed_offers,
    get_rejected_offers,
    get_valid_offers,
    with_backfilled_fields,
)
from hirescope.plans.api_pages import ARRIVAL_ORDER
from hirescope.schemas import BACKFILL_SCHEMA, CORE_OFFERS, OFFERS
from hirescope.sources.keyed_table import KeyedTable
from hirescope.sources.tables import read_table, open_keyed_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage.commits import WriteResult


def merge_offers(
    table: KeyedTable, offers: DataFrame, order_by: Sequence[str] = ()
) -> None:
    """Upsert offers, deriving the backfill columns from their payloads if the table has them."""
    if table.folder.latest() and set(BACKFILL_SCHEMA.names) <= set(table.columns()):
        table = replace(table, layout=StructType([*table.layout, *BACKFILL_SCHEMA]))
        offers = with_backfilled_fields(offers)
    table.merge(offers, order_by)


def ingest_offers(
    warehouse: Warehouse, data_dir: str, first_run: int | None = None
) -> WriteResult:
    """Upsert the valid landed offers, quarantine the invalid ones, and export the table.

    The last record received for an id replaces the whole row, regardless of its date fields. Runs
    before ``first_run`` are not read.
    """
    validated, counts = materialize_and_count(
        checked_landed_offers(warehouse.spark, data_dir, first_run),
        F.count("*").alias("n_raw"),
        apart=F.isnotnull("bad_keys"),
    )
    table = open_keyed_table(warehouse, data_dir, "offres")
    results = run_concurrently(
        warehouse.spark,
        rejects=lambda: warehouse.keep_rejects(
            "offres", get_rejected_offers(validated)
        ),
        merge=lambda: merge_offers(table, get_valid_offers(validated), ARRIVAL_ORDER),
    )
    export = warehouse.export_table("offres", table)
    n_rejected = results["rejects"].count
    warehouse.report(
        "offer_ingest",
        n_raw=counts["n_raw"],
        n_valid=counts["n_raw"] - n_rejected,
        n_rejected=n_rejected,
        n_stored=export.count,
    )
    return export


def migrate_offers(
    warehouse: Warehouse,
    old_table: DataFrame | None,
    new_offers: DataFrame | None = None,
) -> DataFrame:
    """Migrate a legacy offer table by adding missing columns, then upsert ``new_offers``.

    Added columns are null for existing rows, and columns outside the schema are preserved.
    Without ``old_table``, an empty table is created. The migration is idempotent.
    """
    table = warehouse.table("offres", CORE_OFFERS, ["id"], initial=old_table)
    warehouse.report("offer_migration", added_columns=table.migrate())
    if new_offers is not None:
        merge_offers(table, new_offers)
    return table.read()


def offer_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily API ingestion, from landed responses to the exported offer table."""
    return ingest_offers(Warehouse(spark, output_dir), data_dir).rows.select(
        *OFFERS.names
    )


def offer_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate landed offers without loading them, and return each one's status and bad keys."""
    validated = checked_landed_offers(spark, data_dir)
    rejected_payload = F.when(F.isnotnull("bad_keys"), F.col("raw_data")).alias(
        "raw_data"
    )
    results = materialize(
        validated.select(*ARRIVAL_ORDER, "id", "bad_keys", rejected_payload)
    )
    Warehouse(spark, output_dir).keep_rejects("offres", get_rejected_offers(results))
    return results.select(
        *ARRIVAL_ORDER, "id", F.isnull("bad_keys").alias("valid"), "bad_keys"
    )


def offer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert flattened offer deliveries, keeping the last record received for each id."""
    table = open_keyed_table(Warehouse(spark, output_dir), data_dir, "offres")
    merge_offers(table, read_table(spark, data_dir, "offer_deliveries"), ["seq"])
    return table.read().select(*OFFERS.names)


def payload_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the offer table's work-study, travel and qualification columns from raw payloads."""
    table = open_keyed_table(Warehouse(spark, output_dir), data_dir, "offres")
    backfilled = table.replace(
        with_backfilled_fields(repartition_small_input(table.read()))
    )
    return backfilled.rows.select("id", *BACKFILL_SCHEMA.names)
