"""Extract values from offer pages and other web pages by meta tag name or CSS selector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import clean_text
from hirescope.operators.markup import ExtractionRule, extract_elements
from hirescope.operators.sizing import repartition_small_input
from hirescope.plans.board_pages import get_successful_fetches, extract_from_fetches
from hirescope.sources.tables import read_table

_META_NAMES = {"description": "description", "og_title": "og:title"}

_ARTICLE_PICKS = {
    "title": ExtractionRule("title"),
    "heading": ExtractionRule("article h1"),
    "advert": ExtractionRule("div.ad"),
    "first_link": ExtractionRule("nav a", "href"),
}


def extract_meta_tags(pages: DataFrame, meta_names: Mapping[str, str]) -> DataFrame:
    """Extract meta tag content per fetched page. ``meta_names`` maps output columns to tag names.

    Falls back to the ``property`` attribute only if no tag matches on ``name``.
    """
    rules = {
        f"{column}_by_{attribute}": ExtractionRule(
            f"meta[{attribute}={name}]", "content"
        )
        for column, name in meta_names.items()
        for attribute in ("name", "property")
    }
    content_cols = (
        clean_text(F.coalesce(f"{column}_by_name", f"{column}_by_property")).alias(
            column
        )
        for column in meta_names
    )
    extracted_df = extract_from_fetches(get_successful_fetches(pages), **rules)
    return extracted_df.select("fetch_id", "offer_id", *content_cols).distinct()


def extract_texts(pages: DataFrame, rules: Mapping[str, ExtractionRule]) -> DataFrame:
    """Replace the ``html`` column with one cleaned text column per extraction rule."""
    extracted_df = extract_elements(repartition_small_input(pages), "html", **rules)
    return extracted_df.withColumns({column: clean_text(column) for column in rules})


def page_meta(
    spark: SparkSession, data_dir: str, meta_names: Mapping[str, str] = _META_NAMES
) -> DataFrame:
    """Extract meta tags from fetched board pages (default: description and Open Graph title)."""
    return extract_meta_tags(read_table(spark, data_dir, "board_pages"), meta_names)


def page_select_text(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, ExtractionRule] = _ARTICLE_PICKS,
) -> DataFrame:
    """Extract values from raw web pages (default: title, heading, advert and first link)."""
    return extract_texts(
        read_table(spark, data_dir, "pages").select("page_id", "html"), rules
    )
