"""Matching rules for offers that advertise the same vacancy.

Two offers match if they have the same employer and département, were published within two weeks of
each other, and share most of their title words. Offers identical on all four features are first
deduplicated into one *posting*, so exact duplicates add no comparison cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import normalize_text, title_words
from hirescope.operators.candidates import CandidatePairs
from hirescope.operators.reuse import materialize
from hirescope.operators.similarity import jaccard_join
from hirescope.plans.unified import OFFER_KEY

MAX_DAYS_APART = 14
MIN_TITLE_SIMILARITY = 0.6

POSTING_KEY = ("code_departement", "employer", "words", "day")


def with_match_features(offers: DataFrame) -> DataFrame:
    """Return the key and match features of each unified offer."""
    features = offers.select(
        *OFFER_KEY,
        "code_departement",
        normalize_text("nom_acheteur").alias("employer"),
        title_words("titre").alias("words"),
        F.unix_date("date_publication").alias("day"),
    )
    return materialize(features)


def is_comparable() -> Column:
    """Check that an offer has all four match features. Offers missing any of them never match."""
    has_location_and_date = F.isnotnull("code_departement") & F.isnotnull("day")
    return has_location_and_date & (F.col("employer") != "") & (F.size("words") > 0)


def match_postings(left: DataFrame, right: DataFrame) -> CandidatePairs:
    """Find matching pairs of postings, with their ``similarity`` and ``days_apart``.

    Dates are bucketed into periods as wide as the match window. A left posting goes to its own bucket
    and a right posting to the one or two that its window overlaps, so no pair is generated twice.
    """

    def date_bucket(offset_days: int) -> Column:
        return F.floor((F.col("day") + offset_days) / (2 * MAX_DAYS_APART + 1))

    overlapping_buckets = F.explode(
        F.sequence(date_bucket(-MAX_DAYS_APART), date_bucket(MAX_DAYS_APART))
    )
    return jaccard_join(
        left.withColumn("period", date_bucket(0)),
        right.withColumn("period", overlapping_buckets),
        "words",
        MIN_TITLE_SIMILARITY,
        block=["code_departement", "employer", "period"],
    ).checked_by(close_in_time)


def close_in_time(pairs: DataFrame) -> DataFrame:
    """Add ``days_apart`` and keep the pairs published at most ``MAX_DAYS_APART`` days apart."""
    pairs_with_gap = pairs.withColumn(
        "days_apart", F.abs(F.col("left.day") - F.col("right.day"))
    )
    return pairs_with_gap.filter(F.col("days_apart") <= MAX_DAYS_APART)
