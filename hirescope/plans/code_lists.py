"""Parse the occupation, territory and period code lists from the statistics API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.json_values import parse_document
from hirescope.operators.validation import Field, validate
from hirescope.sources.tables import read_table

OCCUPATIONS = "activites"
TERRITORIES = "territoires"
PERIODS = "periodes"

_ENTRY_FIELDS = (
    Field("code", "code", lenient=True),
    Field("libelle", "libelle", lenient=True),
    Field("codeParent", "code_parent", lenient=True),
)


def parse_code_lists(code_lists: DataFrame) -> DataFrame:
    """Explode each ``body`` that is a JSON array into one row per element. Codes remain strings."""
    elements = F.posexplode(parse_document("body", "array<variant>")).alias(
        "position", "element"
    )
    typed = validate(code_lists.select("list_name", elements), "element", _ENTRY_FIELDS)
    return typed.drop("element", "bad_keys")


def get_distinct_codes(entries: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct non-null ``code`` values in the given list."""
    return (
        entries.filter(F.col("list_name") == list_name)
        .select("code")
        .dropna()
        .distinct()
    )


def map_departements_to_regions(entries: DataFrame) -> DataFrame:
    """Map each ``code_departement`` to its ``code_region``, using the minimum if it has several."""
    territories = entries.filter(F.col("list_name") == TERRITORIES)
    by_code = territories.groupBy(F.col("code").alias("code_departement"))
    return by_code.agg(F.min("code_parent").alias("code_region"))


def code_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all code lists as a single dimension table."""
    return parse_code_lists(read_table(spark, data_dir, "code_lists"))
