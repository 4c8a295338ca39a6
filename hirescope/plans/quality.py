"""Data quality checks: key violations, orphan links, completeness, schema drift and rejects."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.functions.json_values import json_type, parse_document
from hirescope.functions.text import is_blank
from hirescope.operators.layout import find_invalid_keys
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.validation import NOT_AN_OBJECT
from hirescope.plans.api_offers import OFFER_FIELDS, validate_offers
from hirescope.plans.api_pages import extract_raw_offers
from hirescope.plans.board_lines import get_rejected_lines, check_lines
from hirescope.plans.board_pages import (
    OUTCOME_PARTS,
    get_error_pages,
    judge_pages,
    get_final_attempts,
)
from hirescope.plans.serving import find_orphan_links
from hirescope.plans.statistics import validate_statistics
from hirescope.schemas import LINK_KEY
from hirescope.sources.tables import read_table

DECLARED_KEYS = {
    "offres": ("id",),
    "board_offres": ("id",),
    "competences_referentiel": ("code_competence",),
    "competences_extraites": LINK_KEY,
}

# Fields required to merge the sources and measure tension.
COMPLETENESS_FIELDS = (
    "titre",
    "description",
    "type_contrat",
    "experience_libelle",
    "nom_acheteur",
    "code_departement",
    "code_rome",
    "code_naf",
)

_DIGEST_LENGTH = 64


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate values of each table's declared key, as ``key_1`` and ``key_2``."""

    def find_table_violations(table_name: str) -> DataFrame:
        first_key, *other_keys = DECLARED_KEYS[table_name]
        second_key = F.col(other_keys[0]) if other_keys else F.lit(None).cast("string")
        return find_invalid_keys(tables[table_name], DECLARED_KEYS[table_name]).select(
            F.lit(table_name).alias("table_name"),
            F.col(first_key).alias("key_1"),
            second_key.alias("key_2"),
            "n_rows",
            "problem",
        )

    return reduce(DataFrame.union, map(find_table_violations, tables))


def profile_completeness(
    df: DataFrame, fields: Sequence[str] = COMPLETENESS_FIELDS
) -> DataFrame:
    """Count the rows, nulls, blanks and distinct non-blank values for each text field."""

    def profile_field(field: str) -> Column:
        # Hash long values with SHA-256 to avoid shuffling full descriptions.
        is_short = F.octet_length(field) < _DIGEST_LENGTH
        value_or_hash = F.when(is_short, F.col(field)).otherwise(F.sha2(field, 256))
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field)).alias("n_null"),
            F.count_if(is_blank(field)).alias("n_blank"),
            F.count_distinct(F.when(~is_blank(field), value_or_hash)).alias(
                "n_distinct"
            ),
        )

    return df.agg(F.array(*map(profile_field, fields)).alias("profiles")).select(
        F.inline("profiles")
    )


def profile_payload_keys(offers: DataFrame) -> DataFrame:
    """Count offers per top-level key and JSON type in ``raw_data``, with the publication date range."""
    payload = parse_document("raw_data", "map<string, variant>")
    is_known_key = F.col("json_key").isin([field.key for field in OFFER_FIELDS])
    return (
        repartition_small_input(offers.select("raw_data", "date_publication"))
        .select(F.explode(payload).alias("json_key", "value"), "date_publication")
        .groupBy("json_key", json_type("value").alias("json_type"))
        .agg(
            is_known_key.alias("known"),
            F.count("*").alias("n_offres"),
            F.min("date_publication").alias("first_published"),
            F.max("date_publication").alias("last_published"),
        )
    )


def count_rejections(
    offer_pages: DataFrame,
    board_pages: DataFrame,
    board_lines: DataFrame,
    stat_responses: DataFrame,
) -> DataFrame:
    """Count rejected records per landing table and ``reason``.

    A JSON record is counted once for each key that fails validation.
    """
    bad_key = F.explode(F.split("bad_keys", ",")).alias("key")
    reject_reason = F.when(F.col("key") == NOT_AN_OBJECT, "no object").otherwise(
        F.concat(F.lit("bad "), "key")
    )
    offer_errors = validate_offers(extract_raw_offers(offer_pages)).select(bad_key)
    stat_errors = validate_statistics(stat_responses).select("position", bad_key)
    page_outcomes = judge_pages(board_pages, OUTCOME_PARTS)
    reasons_by_table = {
        "offer_pages": offer_errors.select(reject_reason),
        "board_pages": get_error_pages(get_final_attempts(page_outcomes)).select(
            "reason"
        ),
        "board_lines": get_rejected_lines(check_lines(board_lines)).select("verdict"),
        "stat_responses": stat_errors.select(
            F.nvl2("position", reject_reason, F.lit("request failed"))
        ),
    }
    counts = (
        df.toDF("reason")
        .groupBy(F.lit(table_name).alias("table_name"), "reason")
        .agg(F.count("*").alias("n_records"))
        for table_name, df in reasons_by_table.items()
    )
    return reduce(DataFrame.union, counts)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingestion rejects by reason, to show which fix would recover the most records."""
    landing_tables = ("offer_pages", "board_pages", "board_lines", "stat_responses")
    return count_rejections(
        *(read_table(spark, data_dir, name) for name in landing_tables)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all key values that violate the declared primary key constraints."""
    return find_key_violations(
        {name: read_table(spark, data_dir, name) for name in DECLARED_KEYS}
    )


def skill_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered skill links that do not reference a stored offer."""
    links = read_table(spark, data_dir, "competences_extraites")
    return find_orphan_links(links, read_table(spark, data_dir, "offres"))


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each offer source's completeness on the fields that the analyses need."""
    api, board = (
        profile_completeness(read_table(spark, data_dir, table)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, table in ((API_SOURCE, "offres"), (BOARD_SOURCE, "board_offres"))
    )
    return api.union(board)


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in API payloads to detect new or changed fields."""
    return profile_payload_keys(read_table(spark, data_dir, "offres"))
