"""Streaming jobs over deliveries of flattened API offers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope.functions.labels import offer_counts, tension_segment
from hirescope.jobs.offers import merge_offers
from hirescope.operators.keyed import latest_per_key, drop_stale_updates
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join
from hirescope.plans.lifecycle import DELIVERY_ORDER
from hirescope.plans.skill_mentions import mentions
from hirescope.schemas import OFFERS
from hirescope.sources.tables import read_table, read_table_or_empty, stream_table
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming.runner import run_foreach_batch, upsert_aggregate


def weekly_skill_demand(deliveries: DataFrame, skills: DataFrame) -> DataFrame:
    """Count the distinct offers, total and hard-to-fill, that mention each skill per week.

    Structured Streaming does not support distinct aggregations. Instead, each mention emits one
    row, plus a flagged row if the offer is hard to fill. These are deduplicated and counted by flag.
    """
    offers = deliveries.select(
        F.trunc(F.col("fetched_at").cast("date"), "week").alias("semaine"),
        "id",
        F.col("offres_manque_candidats").eqNullSafe(True).alias("is_hard"),
        "description",
    )
    hard_flags = F.explode(F.array_distinct(F.array(F.lit(False), "is_hard"))).alias(
        "as_hard"
    )
    skill_mentions = mentions(offers, skills.select("code_competence", "libelle"))
    flagged_mentions = skill_mentions.select(
        "semaine", "code_competence", "id", hard_flags
    )
    as_hard = F.col("as_hard")
    return (
        flagged_mentions.distinct()
        .groupBy("semaine", "code_competence")
        .agg(
            F.count_if(~as_hard).alias("n_offres"), F.count_if(as_hard).alias("n_forte")
        )
    )


def monthly_alerts(deliveries: DataFrame) -> DataFrame:
    """Return each offer's ``first`` and ``last`` observation per month and the ``alerts`` between.

    Streaming state is keyed by offer and month, so a micro-batch reads only the months it
    updates, and late-arriving observations are still ordered correctly.
    """
    segment = tension_segment(F.col("offres_manque_candidats")).alias("tension_segment")
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("mois")
    by_offer_month = deliveries.groupBy("id", month)
    observations = F.sort_array(
        F.collect_set(F.struct(*DELIVERY_ORDER, segment))
    ).alias("seen")
    alerts = F.transform(
        "seen", lambda current, i: _build_alert(F.get("seen", i - 1), current)
    )
    return by_offer_month.agg(observations).select(
        "id",
        "mois",
        F.element_at("seen", 1).alias("first"),
        F.element_at("seen", -1).alias("last"),
        F.array_compact(alerts).alias("alerts"),
    )


def _build_alert(previous: Column, current: Column) -> Column:
    segment_changed = previous["tension_segment"] != current["tension_segment"]
    return F.when(
        segment_changed, current.withField("previous_at", previous["fetched_at"])
    )


def stream_offer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "offres",
) -> DataFrame:
    """Upsert deliveries into the offer table, keeping the highest ``last_seq`` for each id.

    Pass a different ``table_name`` to write to a copy that the marts do not read.
    """
    warehouse = Warehouse(spark, output_dir)
    schema = StructType([*OFFERS]).add("last_seq", "long")
    existing_offers = read_table_or_empty(spark, data_dir, "offres")
    table = warehouse.table(table_name, schema, ["id"], initial=existing_offers)
    if table.folder.latest():
        table.migrate()

    def upsert_batch(batch: DataFrame) -> None:
        # Drop stale rows before writing so that other jobs can ignore sequence numbers.
        latest = latest_per_key(batch, ["id"], ["last_seq"])
        newer = table.read().filter(
            F.col("last_seq") > batch.agg(F.min("last_seq")).first()[0]
        )
        merge_offers(table, drop_stale_updates(latest, newer, ["id"], ["last_seq"]))

    deliveries = stream_table(spark, data_dir, "offer_deliveries")
    run_foreach_batch(
        deliveries.withColumnRenamed("seq", "last_seq"),
        warehouse,
        table_name,
        upsert_batch,
    )
    return table.read().select(*schema.names)


def stream_new_offers_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count offers missing from the offer table by the day and sector of their first observation.

    A late delivery can move an offer to an earlier day, so the stream stores first observations
    and the counts are derived from them. Existing offers never enter the streaming state.
    """
    deliveries = stream_table(spark, data_dir, "offer_deliveries")
    earliest = F.min(
        F.struct(*DELIVERY_ORDER, "secteur_activite", "offres_manque_candidats")
    )
    existing_ids = read_table_or_empty(spark, data_dir, "offres").select("id")
    new_offers = lookup_join(deliveries, existing_ids, ["id"], "left_anti")
    updates = (
        new_offers.groupBy("id").agg(earliest.alias("first")).select("id", "first.*")
    )
    first_seen = upsert_aggregate(
        updates, Warehouse(spark, output_dir), "first_sightings", ["id"]
    )
    day = F.col("fetched_at").cast("date").alias("jour")
    return first_seen.groupBy(day, "secteur_activite").agg(*offer_counts())


def stream_tension_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each observation where an offer's hard-to-fill status changes."""
    monthly = monthly_alerts(stream_table(spark, data_dir, "offer_deliveries"))
    monthly = upsert_aggregate(
        monthly, Warehouse(spark, output_dir), "tension_alerts", ["id", "mois"]
    )
    previous = F.lag("last").over(Window.partitionBy("id").orderBy("mois"))
    with_opening = monthly.withColumn("opening", _build_alert(previous, F.col("first")))
    alerts = with_opening.select(
        "id", F.inline(F.array_compact(F.concat("alerts", F.array("opening"))))
    )
    return alerts.select("seq", "id", "fetched_at", "tension_segment", "previous_at")


def stream_skill_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the weekly demand for each skill in the reference table."""
    skills = read_table(spark, data_dir, "competences_referentiel")
    deliveries = stream_table(spark, data_dir, "offer_deliveries")
    deliveries = repartition_small_input(
        deliveries, read_table(spark, data_dir, "offer_deliveries")
    )
    demand = weekly_skill_demand(deliveries, skills)
    warehouse = Warehouse(spark, output_dir)
    return upsert_aggregate(
        demand, warehouse, "skill_demand", ["semaine", "code_competence"]
    )
