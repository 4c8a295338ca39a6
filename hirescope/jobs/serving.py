"""Jobs that publish offers and skill links to the serving layer and purge stale records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.jobs.concurrency import run_concurrently
from hirescope.operators.reuse import materialize
from hirescope.plans import serving
from hirescope.sources.remote import (
    DEFAULT_BATCH_SIZE,
    FolderTarget,
    Target,
    send_in_batches,
)
from hirescope.sources.tables import read_table, read_table_as_stored, open_keyed_table
from hirescope.sources.warehouse import Warehouse

DEFAULT_PURGE_CUTOFF = datetime(2025, 4, 1)


def backend_offers_conform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Export offers in the serving schema, and quarantine those that violate its constraints."""
    offers = read_table_as_stored(spark, data_dir, "offres")
    validated = serving.validate_serving_offers(offers, extracted_at)
    accepted = serving.accepted(validated)
    rejected = serving.refused(validated)
    return _publish(Warehouse(spark, output_dir), "serving_offres", accepted, rejected)


def backend_skill_links_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Export delivered links deduplicated by stored offer and skill, and quarantine rejects."""
    delivered = read_table(spark, data_dir, "competences_extraites")
    validated = serving.validate_skill_links(
        delivered, read_table(spark, data_dir, "offres")
    )
    validated = materialize(validated)
    links = serving.deduplicate_links(serving.accepted(validated), extracted_at)
    warehouse = Warehouse(spark, output_dir)
    return _publish(warehouse, "serving_competences", links, serving.refused(validated))


def backend_remote_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Target | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Send every offer to ``target`` in batches, and return whether each one was acknowledged.

    Without a target, this is a dry run that writes to the warehouse and rejects untitled offers.
    """
    warehouse = Warehouse(spark, output_dir)
    target = target or FolderTarget(
        f"{warehouse.root}/dry_run/offres", "id", required=["titre"]
    )
    offers = read_table(spark, data_dir, "offres")
    send_results = send_in_batches(offers, target, ["id", "titre"], batch_size)
    receipts = warehouse.export("remote_receipts", send_results).rows
    failures = receipts.filter(F.isnotnull("error")).select(
        "batch", "batch_size", "error"
    )
    results = run_concurrently(
        spark,
        failures=lambda: warehouse.keep_rejects("remote_batches", failures.distinct()),
        n_acknowledged=receipts.filter(F.isnull("error")).count,
    )
    warehouse.report(
        "remote_upsert",
        n_acknowledged=results["n_acknowledged"],
        n_failed_batches=results["failures"].count,
    )
    return receipts.select(
        "id",
        F.isnotnull("titre").alias("has_titre"),
        "batch",
        "batch_size",
        F.isnull("error").alias("acknowledged"),
    )


def offer_purge_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_PURGE_CUTOFF,
) -> DataFrame:
    """Delete offers inactive since ``cutoff`` and their links, and return the remaining links.

    Links are deleted first, so a failure between the two writes leaves no orphaned links.
    """
    warehouse = Warehouse(spark, output_dir)
    offer_table = open_keyed_table(warehouse, data_dir, "offres")
    link_table = open_keyed_table(warehouse, data_dir, "competences_extraites")
    offers = offer_table.read()
    links = link_table.read()
    active_offers = serving.filter_active_since(offers, cutoff)
    results = run_concurrently(
        spark,
        n_offers=offers.count,
        n_links=links.count,
        links=lambda: link_table.replace(
            serving.filter_links_by_offers(links, active_offers)
        ),
    )
    remaining_offers = offer_table.replace(active_offers)
    warehouse.report(
        "offer_purge",
        n_deleted_offers=results["n_offers"] - remaining_offers.count,
        n_deleted_links=results["n_links"] - results["links"].count,
    )
    return results["links"].rows


def _publish(
    warehouse: Warehouse, name: str, df: DataFrame, rejected: DataFrame
) -> DataFrame:
    results = run_concurrently(
        warehouse.spark,
        rejects=lambda: warehouse.keep_rejects(name, rejected),
        export=lambda: warehouse.export(name, df),
    )
    warehouse.report(
        name, n_stored=results["export"].count, n_rejected=results["rejects"].count
    )
    return results["export"].rows
