"""Extraction and normalization of département codes from each source's format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import null_if_empty, strip

# 01 to 95 with Corsica as 2A and 2B in place of 20, and 971 to 976 overseas.
_DEPARTEMENT = r"\A(?:0[1-9]|[13-8]\d|2[1-9AB]|9[0-5]|97[1-6])\z"

# Corsican postcodes at or above this value belong to Haute-Corse (2B).
_FIRST_HAUTE_CORSE_POSTCODE = "20200"


def extract_api_departement(label: Column) -> Column:
    """Extract the leading code from a label such as "44 - Nantes", without validating it."""
    return F.when(label.contains(" - "), strip(F.substring_index(label, " - ", 1)))


def extract_board_departement(label: Column) -> Column:
    """Extract the code from a label like "Nantes (44000)" or, as a fallback, "Guadeloupe (971)"."""
    return F.coalesce(
        null_if_empty(F.regexp_extract(label, r"\((\d{2,3})\d{3}\)", 1)),
        null_if_empty(F.regexp_extract(label, r"\((\d{2,3})\)", 1)),
    )


def normalize_departement(code: Column, location: Column | None = None) -> Column:
    """Normalize a département code to its official form; null if invalid.

    The job board uses the first two digits of the postcode as its code, which is ambiguous for
    Corsica (20) and overseas départements (97). The postcode in ``location`` disambiguates them.
    """
    code = F.regexp_replace(F.upper(F.trim(code)), r"\A(\d)\z", "0$1")
    official_code = null_if_empty(F.regexp_extract(code, _DEPARTEMENT, 0))
    if location is None:
        return official_code
    postcode = F.regexp_extract(location, r"\((\d{5})\)", 1)
    corsica_code = F.when(postcode < _FIRST_HAUTE_CORSE_POSTCODE, "2A").otherwise("2B")
    overseas_code = null_if_empty(
        F.regexp_extract(F.substring(postcode, 1, 3), _DEPARTEMENT, 0)
    )
    resolved_code = F.when(code == "20", corsica_code).when(code == "97", overseas_code)
    return F.coalesce(official_code, F.when(postcode.startswith(code), resolved_code))


def territory_type(code: Column, override: str | None = None) -> Column:
    """Return the statistics API territory type: by default 'DEP' for two digits, else 'REG'."""
    if override is not None:
        return F.lit(override)
    return F.when(code.rlike(r"\A\d\d\z"), "DEP").otherwise("REG")
