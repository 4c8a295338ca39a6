"""Normalize free-text job board salaries to comparable annual amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.labels import tension_segment
from hirescope.functions.salary import pay_period, normalize_salary_text, yearly_amounts
from hirescope.operators.reuse import compute_once
from hirescope.plans.copies import board_copies
from hirescope.plans.unified import union_offer_sources
from hirescope.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_yearly_pay(offers: DataFrame) -> DataFrame:
    """Add the pay period (``periode``) and the annualized ``salaire_min`` and ``salaire_max``."""
    salary_text = F.col("_wording")
    normalized = compute_once(offers, _wording=normalize_salary_text("salaire_libelle"))
    first_amount, second_amount = yearly_amounts(salary_text, F.col("periode"))
    with_period = normalized.withColumn("periode", pay_period(salary_text))
    return compute_once(with_period, _first=first_amount, _second=second_amount).select(
        *offers.columns,
        "periode",
        F.least("_first", "_second").alias("salaire_min"),
        F.greatest("_first", "_second").alias("salaire_max"),
    )


def compute_pay_quantiles(offers: DataFrame, *group_cols: str) -> DataFrame:
    """Count offers with a salary and approximate p10, p50 and p90 of ``salaire_min`` per group."""
    quantiles = F.percentile_approx(
        "salaire_min", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    offers_with_salary = with_yearly_pay(offers).filter(F.isnotnull("salaire_min"))
    return offers_with_salary.groupBy(*group_cols).agg(
        F.count("*").alias("n_offres"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def compute_pay_by_tension(api_offers: DataFrame, board_offers: DataFrame) -> DataFrame:
    """Count API offers with a known salary and average it per occupation and tension segment.

    Only API offers have the hard-to-fill flag, and only job board offers have a salary. Each API
    offer is assigned the lowest salary among its job board duplicates.
    """
    salaries = with_yearly_pay(board_offers).select(
        F.col("id").alias("board_id"), "salaire_min"
    )
    segment = tension_segment(F.col("offres_manque_candidats")).alias("tension_segment")
    return (
        board_copies(union_offer_sources(api_offers, board_offers))
        .join(salaries.filter(F.isnotnull("salaire_min")), "board_id")
        .groupBy(F.col("api_id").alias("id"))
        .agg(F.min("salaire_min").alias("salaire_min"))
        .join(api_offers, "id")
        .groupBy("code_rome", segment)
        .agg(
            F.count("*").alias("n_offres"),
            F.avg("salaire_min").alias("mean_salaire_min"),
        )
    )


def salary_by_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the salaries of hard-to-fill offers with other offers in the same occupation."""
    board_offers = read_table(spark, data_dir, "board_offres")
    return compute_pay_by_tension(read_table(spark, data_dir, "offres"), board_offers)


def salary_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary range of each job board offer in euros per year."""
    offers = with_yearly_pay(read_table(spark, data_dir, "board_offres"))
    return offers.select("id", "periode", "salaire_min", "salaire_max")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate job board salary quantiles per qualification and contract type."""
    offers = read_table(spark, data_dir, "board_offres")
    return compute_pay_quantiles(offers, "qualification_libelle", "type_contrat")
