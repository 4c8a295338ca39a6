"""Aggregations for the four job board offer charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.salary import extract_first_number
from hirescope.sources.tables import read_table

SALARY_BINS = 10


def contract_mix(offers: DataFrame) -> DataFrame:
    """Return the count and share of offers per contract label. Null labels form their own group."""
    counts = _count_offers(offers, "type_contrat_libelle")
    return counts.withColumn(
        "share", F.col("nb_offres") / offers.agg(F.count("*")).scalar()
    )


def required_profiles(offers: DataFrame) -> DataFrame:
    """Count offers by qualification and experience, excluding rows where either is null."""
    with_profile = offers.filter(
        F.isnotnull("qualification_libelle") & F.isnotnull("experience_libelle")
    )
    return _count_offers(with_profile, "qualification_libelle", "experience_libelle")


def offers_per_day(offers: DataFrame) -> DataFrame:
    """Count offers per publication date, sorted by date. Days without offers are omitted."""
    with_date = offers.filter(F.isnotnull("date_publication"))
    return _count_offers(with_date, "date_publication").orderBy("date_publication")


def salary_bins(offers: DataFrame, bins: int = SALARY_BINS) -> DataFrame:
    """Count offers by contract label and equal-width salary bin.

    The amount is the first number in each salary label. All contract labels share the same bins.
    """
    # Use a wide decimal to keep the bin calculation exact for 64-bit values.
    amount = (
        extract_first_number("salaire_libelle").cast("decimal(20, 0)").alias("figure")
    )
    salaries = offers.select("type_contrat_libelle", amount).filter(
        F.isnotnull("figure")
    )
    bounds = salaries.agg(
        F.struct(F.min("figure").alias("low"), F.max("figure").alias("high"))
    )
    low = F.col("limits.low")
    span = F.col("limits.high") - F.col("limits.low")
    bin_index = F.call_function(
        "div", (F.col("figure") - low) * bins, F.greatest(span, F.lit(1))
    )
    binned = salaries.withColumn("limits", bounds.scalar()).withColumn(
        "bin", F.least(bin_index + 1, F.lit(bins)).cast("int")
    )
    edges = {
        name: low.cast("double") + edge * span.cast("double") / bins
        for name, edge in (("bin_low", F.col("bin") - 1), ("bin_high", F.col("bin")))
    }
    return _count_offers(
        binned.withColumns(edges), "type_contrat_libelle", "bin", *edges
    )


def _count_offers(offers: DataFrame, *group_columns: str) -> DataFrame:
    return offers.groupBy(*group_columns).agg(F.count("*").alias("nb_offres"))


def contract_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of job board offers by contract type."""
    return contract_mix(read_table(spark, data_dir, "board_offres"))


def qualification_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job board offers by required qualification and experience."""
    return required_profiles(read_table(spark, data_dir, "board_offres"))


def publication_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job board offers published each day."""
    return offers_per_day(read_table(spark, data_dir, "board_offres"))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of job board salary amounts, without normalising their units."""
    return salary_bins(read_table(spark, data_dir, "board_offres"))
