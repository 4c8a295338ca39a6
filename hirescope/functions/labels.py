"""Sector, contract and labor market tension labels for job offers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import null_if_empty

# Maps the job board's lowercase contract labels to offer API codes.
CONTRACT_CODES = {
    "cdi": "CDI",
    "cdd": "CDD",
    "alternance": "ALT",
    "apprentissage": "ALT",
    "stage": "STG",
    "interim": "MIS",
    "intérim": "MIS",
    "freelance": "LIB",
}

# Tension index for offers with and without an applicant shortage, respectively.
HIGH_TENSION = 100
MODERATE_TENSION = 30


def sector_label(
    label: Column | str, sector: Column | str, naf_code: Column | str
) -> Column:
    """Return an offer's sector label, falling back to its division and then its NAF code."""
    return F.coalesce(null_if_empty(label), null_if_empty(sector), naf_code)


def contract_code(label: Column | str) -> Column:
    """Look up the code for a contract label (case-insensitive); null if unknown."""
    code_map = F.create_map(
        *(F.lit(text) for entry in CONTRACT_CODES.items() for text in entry)
    )
    return F.try_element_at(code_map, F.lower(label))


def is_work_study(label: Column | str) -> Column:
    """Check whether a label denotes a work-study contract; never null."""
    return contract_code(label).eqNullSafe(CONTRACT_CODES["alternance"])


def tension_index(has_applicant_shortage: Column) -> Column:
    """Return an offer's numeric tension index. A null flag is treated as false."""
    return F.when(has_applicant_shortage, HIGH_TENSION).otherwise(MODERATE_TENSION)


def tension_segment(has_applicant_shortage: Column) -> Column:
    """Classify an offer's tension as 'forte' or 'moderee'. A null flag is treated as false."""
    return F.when(has_applicant_shortage, "forte").otherwise("moderee")


def offer_counts() -> tuple[Column, Column]:
    """Return the aggregates ``n_offres`` (all offers) and ``n_forte`` (hard-to-fill offers)."""
    return F.count("*").alias("n_offres"), F.count_if("offres_manque_candidats").alias(
        "n_forte"
    )
