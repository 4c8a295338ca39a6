"""Derive the lifecycle of each offer from the snapshots delivered by the daily runs.

Snapshots are ordered by fetch time, not arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.labels import tension_segment
from hirescope.operators.ordered import (
    partition_by_range_if_skewed,
    with_previous_row,
    with_running_total,
)
from hirescope.sources.tables import read_table

DELIVERY_ORDER = ("fetched_at", "seq")

# A change in any of these columns creates a new version of an offer.
TRACKED_COLUMNS = (
    "titre",
    "type_contrat",
    "code_departement",
    "nombre_postes",
    "offres_manque_candidats",
)

# An offer seen within this many days of the latest run counts as still open.
STILL_OPEN_DAYS = 7


def build_version_history(
    deliveries: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per offer version and its validity period.

    Reverting to earlier values creates a new version. The latest version has a null ``valid_to``.
    """
    snapshots = deliveries.select("id", *DELIVERY_ORDER, *tracked_columns).distinct()
    partitioned = partition_by_range_if_skewed(
        snapshots, ["id"], DELIVERY_ORDER, skewed_like=deliveries
    )
    lagged = with_previous_row(
        partitioned, ["id"], DELIVERY_ORDER, tracked_columns, "before"
    )
    change_flag = (~F.struct(*tracked_columns).eqNullSafe(F.col("before"))).cast("int")
    versioned = with_running_total(
        lagged, ["id"], DELIVERY_ORDER, change_flag, "own_version"
    )
    # A snapshot that starts a version also ends the previous one, so emit a row for each.
    own_version = F.col("own_version").cast("int")
    affected_versions = F.sequence(
        F.greatest(own_version - change_flag, F.lit(1)), own_version
    )
    is_own_version = F.col("version") == own_version
    return (
        versioned.withColumn("version", F.explode(affected_versions))
        .groupBy("id", "version")
        .agg(
            *(
                F.max(F.when(is_own_version, F.col(column))).alias(column)
                for column in tracked_columns
            ),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("n_sightings"),
        )
    )


def compute_lifespans(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return each offer's ``first_day`` and ``last_day`` online and latest values of ``columns``."""
    fetch_date = F.col("fetched_at").cast("date")
    lifespans = deliveries.groupBy("id").agg(
        F.min(fetch_date).alias("first_day"),
        F.max(fetch_date).alias("last_day"),
        F.max_by(F.struct(*columns), F.struct(*DELIVERY_ORDER)).alias("latest"),
    )
    return lifespans.select("id", "first_day", "last_day", "latest.*")


def summarize_time_online(deliveries: DataFrame) -> DataFrame:
    """Compute total and open offers and mean and median days online per occupation and tension segment.

    The median is exact. Its aggregation buffer holds one count per distinct duration, so it stays small.
    """
    latest_day = deliveries.agg(F.max("fetched_at").cast("date")).scalar()
    offers = compute_lifespans(
        deliveries, "code_rome", "offres_manque_candidats"
    ).select(
        "code_rome",
        tension_segment(F.col("offres_manque_candidats")).alias("tension_segment"),
        (F.datediff("last_day", "first_day") + 1).alias("days"),
        (F.datediff(latest_day, "last_day") <= STILL_OPEN_DAYS).alias("is_open"),
    )
    return offers.groupBy("code_rome", "tension_segment").agg(
        F.count("*").alias("n_offres"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
        F.count_if("is_open").alias("n_still_open"),
    )


def count_daily_open_offers(deliveries: DataFrame) -> DataFrame:
    """Count open offers, and those on their first or last day, per day and département.

    The open count is a running total of open and close events, so each offer produces two rows
    regardless of how long it stays online.
    """
    event_day = F.col("event_day")
    is_close_event = F.col("end") == 1
    endpoints = F.posexplode(F.array("first_day", "last_day")).alias("end", "event_day")
    events = (
        compute_lifespans(deliveries, "code_departement")
        .select("code_departement", endpoints)
        .groupBy("code_departement", "event_day")
        .agg(
            F.count_if(~is_close_event).alias("opened"),
            F.count_if(is_close_event).alias("closed"),
        )
    )
    date_window = Window.partitionBy("code_departement").orderBy("event_day")
    running_totals = events.withColumns(
        {
            "left_open": F.sum(F.col("opened") - F.col("closed")).over(date_window),
            "next_event_day": F.lead(event_day).over(date_window),
        }
    )
    fill_until = F.when(
        F.col("left_open") > 0, F.date_sub("next_event_day", 1)
    ).otherwise(event_day)
    n_opened, n_closed = (
        F.when(F.col("jour") == event_day, F.col(column)).otherwise(0)
        for column in ("opened", "closed")
    )
    return running_totals.withColumn(
        "jour", F.explode(F.sequence(event_day, fill_until))
    ).select(
        "jour",
        "code_departement",
        (F.col("left_open") + n_closed).alias("n_open"),
        n_opened.alias("n_opened"),
        n_closed.alias("n_closed"),
    )


def offer_time_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long offers stay online, to check whether hard-to-fill offers last longer."""
    return summarize_time_online(read_table(spark, data_dir, "offer_deliveries"))


def open_offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of open offers in each département."""
    return count_daily_open_offers(read_table(spark, data_dir, "offer_deliveries"))
