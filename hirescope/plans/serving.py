"""Serving database constraints: NOT NULL columns, defaults, keys and cascading deletes."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE
from hirescope.functions.dates import from_utc, run_timestamp
from hirescope.operators.keyed import top_n_per_key
from hirescope.operators.layout import add_missing_columns, first_not_null_violation
from hirescope.operators.skew import lookup_join
from hirescope.schemas import LINK_KEY, SERVING_OFFERS

_OFFER_DEFAULTS = {"source": API_SOURCE, "offres_manque_candidats": False}
_DEFAULT_CONFIDENCE = 1.0


def validate_serving_offers(
    offers: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Conform offers to the serving schema and record any constraint violation in ``broken_rule``.

    Defaults apply only to columns missing from ``offers``. They do not replace nulls.
    """
    renamed = offers.withColumnRenamed("type_contrat", "type_contract")
    if "date_creation" in offers.columns:
        renamed = renamed.withColumn("date_parution", from_utc(F.col("date_creation")))
    timestamped = renamed.withColumn(
        "date_extraction", from_utc(run_timestamp(extracted_at))
    )
    conformed = add_missing_columns(timestamped, SERVING_OFFERS, _OFFER_DEFAULTS)
    violation = first_not_null_violation(["id", "source", "titre"])
    return conformed.select(*SERVING_OFFERS.names, violation.alias("broken_rule"))


def validate_skill_links(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Set ``broken_rule`` for links that violate a NOT NULL constraint or the offer foreign key."""
    known_offer_ids = _offer_ids(offers).withColumn("is_known", F.lit(True))
    violation = F.coalesce(
        first_not_null_violation([*LINK_KEY, "methode_extraction"]),
        F.when(F.isnull("is_known"), "offre_id is no stored offer"),
    )
    return lookup_join(links, known_offer_ids, ["offre_id"]).select(
        *links.columns, violation.alias("broken_rule")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.isnull("broken_rule")).drop("broken_rule")


def refused(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(F.isnotnull("broken_rule"))


def deduplicate_links(
    links: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Keep the latest link per offer and skill, breaking ties by confidence, and fill defaults."""
    confidence = F.coalesce("score_confiance", F.lit(_DEFAULT_CONFIDENCE))
    order_by = [
        F.desc("date_extraction"),
        F.desc("score_confiance"),
        "methode_extraction",
    ]
    scored = links.withColumn("score_confiance", confidence)
    deduplicated = top_n_per_key(scored, LINK_KEY, order_by, 1, "place").drop("place")
    extraction_ts = F.coalesce("date_extraction", run_timestamp(extracted_at))
    return deduplicated.withColumn("date_extraction", from_utc(extraction_ts))


def combine_links(
    sources: Mapping[str, DataFrame], extracted_at: datetime | None
) -> DataFrame:
    """Merge ``sources`` into one link per offer and skill, with a presence flag for each source.

    Earlier sources take precedence. A null ``date_extraction`` defaults to ``extracted_at``.
    """
    ranked = (
        links.withColumn("rank", F.lit(rank))
        for rank, links in enumerate(sources.values())
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ranked)
    extraction_ts = F.coalesce(
        "date_extraction", from_utc(run_timestamp(extracted_at))
    ).alias("date_extraction")
    details = F.struct("score_confiance", "methode_extraction", extraction_ts)
    preferred = F.min_by(details, "rank").alias("first")
    flags = (
        F.bool_or(F.col("rank") == rank).alias(name)
        for rank, name in enumerate(sources)
    )
    return (
        unioned.groupBy(*LINK_KEY)
        .agg(preferred, *flags)
        .select(*LINK_KEY, "first.*", *sources)
    )


def filter_active_since(offers: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep offers last modified (or created) at or after ``cutoff``, or with neither timestamp."""
    last_activity = F.coalesce("date_modification", "date_creation")
    return offers.filter(
        last_activity.isNull() | (last_activity >= run_timestamp(cutoff))
    )


def filter_links_by_offers(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Keep the links whose ``offre_id`` exists in ``offers``."""
    return lookup_join(links, _offer_ids(offers), ["offre_id"], "left_semi")


def find_orphan_links(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the links whose non-null ``offre_id`` has no match in ``offers``."""
    non_null_links = links.filter(F.isnotnull("offre_id"))
    return lookup_join(non_null_links, _offer_ids(offers), ["offre_id"], "left_anti")


def _offer_ids(offers: DataFrame) -> DataFrame:
    return offers.select(F.col("id").alias("offre_id"))
