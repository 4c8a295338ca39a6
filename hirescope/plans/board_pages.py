"""Parse job board HTML pages into normalised offers.

Each page describes its offer in both the markup and a JSON-LD ``JobPosting``. Either may be
missing or incomplete, so each field has its own source precedence. Pages are parsed and
classified map-side, and only the extracted values are shuffled.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import BOARD_SOURCE
from hirescope.functions.arrays import first_where, last_where
from hirescope.functions.json_values import (
    as_array,
    as_text,
    is_object,
    member,
    parse_document,
)
from hirescope.functions.labels import contract_code, is_work_study
from hirescope.functions.territories import extract_board_departement
from hirescope.functions.text import clean_text, null_if_empty
from hirescope.operators.keyed import latest_per_key
from hirescope.operators.layout import add_missing_columns
from hirescope.operators.markup import ExtractionRule, extract_elements
from hirescope.operators.reuse import compute_once
from hirescope.operators.sizing import repartition_small_input
from hirescope.schemas import BOARD_OFFERS
from hirescope.sources.tables import read_table

# HTTP statuses for responses that include a page.
SUCCESS_STATUSES = (200, 202)

BODY_CLASSES = ExtractionRule("body", "class")

# CSS selectors for each part of an offer in the job board's page template.
_OFFER_PAGE_RULES = {
    "body_classes": BODY_CLASSES,
    "scripts": ExtractionRule("script[type=application/ld+json]", every=True),
    "heading": ExtractionRule("h1.offer-details__title"),
    "any_heading": ExtractionRule("h1"),
    "content": ExtractionRule(".offer-detail_content"),
    "where": ExtractionRule(".offer-details__where"),
    "company": ExtractionRule(".offer-details__where .company"),
    "ref": ExtractionRule(".offer-details__metas .ref"),
    "term_blocks": ExtractionRule(".offer-datas", "class", every=True),
    "term_icons": ExtractionRule(".offer-datas .uimm-icon", "class", every=True),
    "term_texts": ExtractionRule(".offer-datas div", every=True),
    "card_items": ExtractionRule(".offer-card__datas-item", every=True),
    "pay_icons": ExtractionRule(
        ".offer-card__datas-item .uimm-icon.salaire", "class", every=True
    ),
}
_HEADINGS = ("heading", "any_heading")
_TERMS = ("term_blocks", "term_icons", "term_texts")

# Template parts needed to determine a page's outcome.
OUTCOME_PARTS = (*_HEADINGS, "ref", *_TERMS)

# Icon classes that identify the type of an employment term block, in order of precedence.
_TERM_KINDS = ("contrat", "experience", "etudes", "time")

# JSON-LD types for a job posting, and the placeholder text for a negotiable salary.
_POSTING_TYPES = ("JobPosting", "jobPosting")
_NEGOTIABLE_SALARY_TEXT = "selon profil"

_FETCH_COLUMNS = ("fetch_id", "run_id", "offer_id", "fetched_at", "status")


def get_successful_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches with a success status and non-null HTML."""
    return pages.filter(F.col("status").isin(*SUCCESS_STATUSES) & F.isnotnull("html"))


def extract_from_fetches(pages: DataFrame, **rules: ExtractionRule) -> DataFrame:
    """Apply extraction ``rules`` to every fetch. ``has_page`` flags those that returned a page."""
    html = F.when(F.col("status").isin(*SUCCESS_STATUSES), F.col("html"))
    fetches = pages.select(
        *_FETCH_COLUMNS, html.isNotNull().alias("has_page"), html.alias("html")
    )
    return extract_elements(repartition_small_input(fetches), "html", **rules)


def page_type() -> Column:
    """Classify a page as 'offer', '404' or 'waf' (blocked or unknown) from its ``body_classes``.

    The result is null if the fetch returned no page.
    """
    classes = F.col("body_classes")
    detected_type = (
        F.when(classes.rlike(r"(?<!\S)paged-"), "offer")
        .when(classes.rlike(r"(?<!\S)error404(?!\S)"), "404")
        .otherwise("waf")
    )
    return F.when(F.col("has_page"), detected_type)


def judge_pages(
    pages: DataFrame, parts: Collection[str] = tuple(_OFFER_PAGE_RULES)
) -> DataFrame:
    """Classify each fetch, returning one row with its ``page_type``, ``outcome`` and offer fields.

    The outcome is 'error', with a ``reason``, for blocked pages or unusable structured data,
    'parsed' for any other offer page with a title, and 'not_found' otherwise. Only the template
    sections listed in ``parts`` are extracted from the markup; the rest are treated as missing.
    """
    rules = {
        name: _OFFER_PAGE_RULES[name] for name in ("body_classes", "scripts", *parts)
    }
    skipped_parts = (name for name in _OFFER_PAGE_RULES if name not in rules)
    null_columns = {
        name: F.lit(None).cast(_OFFER_PAGE_RULES[name].data_type)
        for name in skipped_parts
    }
    extracted = extract_from_fetches(pages, **rules).withColumns(
        null_columns | {"page_type": page_type()}
    )
    headings = clean_text("heading"), clean_text("any_heading")
    title = F.coalesce(
        _posting_field_text("title"), _posting_field_text("name"), *headings
    )
    parsed = _with_posting(_with_markup_values(extracted))
    outcome = (
        F.when(F.isnotnull("reason"), "error")
        .when((F.col("page_type") == "offer") & F.isnotnull("titre"), "parsed")
        .otherwise("not_found")
    )
    classified = compute_once(parsed, titre=title, reason=_error_reason()).select(
        *_FETCH_COLUMNS,
        "page_type",
        outcome.alias("outcome"),
        "reason",
        F.size("scripts").alias("n_blocks"),
        F.col("block.index").alias("block_index"),
        _posting_json().alias("posting"),
        "titre",
        *(value.alias(name) for name, value in _offer_fields().items()),
    )
    contract_label = F.col("type_contrat_libelle")
    return classified.withColumns(
        {
            "type_contrat": contract_code(contract_label),
            "alternance": is_work_study(contract_label),
        }
    )


def get_final_attempts(classified: DataFrame) -> DataFrame:
    """Return the latest fetch for each run and offer id."""
    return latest_per_key(classified, ["run_id", "offer_id"], ["fetch_id"])


def get_error_pages(classified: DataFrame) -> DataFrame:
    """Return the fetches that ``judge_pages`` classified as errors, with their ``reason``."""
    return classified.filter(F.col("outcome") == "error").select(
        *_FETCH_COLUMNS, "page_type", "reason"
    )


def get_parsed_offers(classified: DataFrame, *lineage_columns: str) -> DataFrame:
    """Map parsed rows from ``judge_pages`` to board offers. Dates remain unvalidated strings."""
    offers = classified.filter(F.col("outcome") == "parsed").withColumns(
        {
            "id": F.col("offer_id").cast("string"),
            "date_creation": F.col("date_publication"),
            "date_modification": F.col("date_publication"),
            "raw_data": F.coalesce("posting", F.lit("{}")),
        }
    )
    defaults = {"source": BOARD_SOURCE, "accessible_th": False}
    conformed = add_missing_columns(offers, BOARD_OFFERS, defaults)
    return conformed.select(*lineage_columns, *BOARD_OFFERS.names)


def _first_inside(elements: str, parent: Column) -> Column:
    """Return the value of the first item in ``elements`` nested within ``parent``, or null."""

    def is_descendant(element: Column) -> Column:
        return (element["start"] > parent["start"]) & (element["start"] < parent["end"])

    return first_where(elements, is_descendant)["value"]


def _with_markup_values(pages: DataFrame) -> DataFrame:
    """Add the columns derived only from the markup: ``terms``, ``place`` and ``markup_ref``."""

    def parse_term(block: Column) -> Column:
        icon_classes = F.split(_first_inside("term_icons", block), r"\s+")
        kind = F.get(F.array_intersect(F.lit(list(_TERM_KINDS)), icon_classes), 0)
        return F.struct(
            kind.alias("kind"), _first_inside("term_texts", block).alias("text")
        )

    return compute_once(
        pages,
        terms=F.filter(
            F.transform("term_blocks", parse_term), lambda term: term.text.isNotNull()
        ),
        place=F.try_element_at(F.split(clean_text("where"), " - ", 2), F.lit(-1)),
        markup_ref=null_if_empty(
            F.regexp_extract(clean_text("ref"), "(?i)ref *: *(.*)", 1)
        ),
    )


def _extract_term(kind: str) -> Column:
    """Return the text of the last term block of this kind, even if an earlier one has more."""
    return clean_text(last_where("terms", lambda term: term.kind == kind)["text"])


def _with_posting(pages: DataFrame) -> DataFrame:
    """Add the parsed JSON-LD ``blocks``, and the first containing a job posting as ``block``."""

    def parse_block(document: Column, index: Column) -> Column:
        return F.struct(
            index.alias("index"),
            F.array_size(as_array(document)).alias("array_size"),
            F.coalesce(F.try_variant_get(document, "$[0]", "variant"), document).alias(
                "value"
            ),
        )

    def is_posting(block: Column) -> Column:
        return as_text(member(block["value"], "@type")).isin(*_POSTING_TYPES)

    documents = F.transform("scripts", lambda script: parse_document(script["value"]))
    with_blocks = compute_once(pages, blocks=F.transform(documents, parse_block))
    return compute_once(with_blocks, block=first_where("blocks", is_posting))


def _posting_json() -> Column:
    """Return the posting as single-line JSON, preserving its original keys and numbers."""
    script = F.get("scripts", F.col("block.index"))["value"]
    first_element, root = (F.get_json_object(script, path) for path in ("$[0]", "$"))
    return F.nvl2("block.array_size", first_element, root)


def _posting_field(*keys: str) -> Column:
    return member("block.value", *keys)


def _posting_field_text(*keys: str) -> Column:
    return clean_text(as_text(_posting_field(*keys)))


def _offer_fields() -> dict[str, Column]:
    """Build an expression per offer field that coalesces its sources in order of precedence."""
    address_path = ("jobLocation", "address")
    postcode = null_if_empty(as_text(_posting_field(*address_path, "postalCode")))
    town = as_text(_posting_field(*address_path, "addressLocality"))
    posting_location = clean_text(
        F.concat_ws(" ", town, F.concat(F.lit("("), postcode, F.lit(")")))
    )
    salary_items = F.filter(
        "card_items", lambda item: _first_inside("pay_icons", item).isNotNull()
    )
    salaries = F.transform(salary_items, lambda item: clean_text(item["value"]))
    markup_location = F.col("place")
    sources = {
        "description": [_posting_field_text("description"), clean_text("content")],
        "nom_acheteur": [
            _posting_field_text("hiringOrganization", "name"),
            clean_text("company"),
        ],
        "reference_interne": [
            F.col("markup_ref"),
            _posting_field_text("identifier", "name"),
        ],
        "date_publication": [
            null_if_empty(F.substring(as_text(_posting_field("datePosted")), 1, 10))
        ],
        "lieu_travail_libelle": [markup_location, posting_location],
        "code_departement": [
            extract_board_departement(markup_location),
            F.substring(postcode, 1, 2),
        ],
        "region": [_posting_field_text(*address_path, "addressRegion")],
        "type_contrat_libelle": [
            _extract_term("contrat"),
            _posting_field_text("employmentType"),
        ],
        "nature_contrat": [_extract_term("time")],
        "experience_libelle": [
            _extract_term("experience"),
            _posting_field_text("experienceRequirements"),
        ],
        "qualification_libelle": [
            _extract_term("etudes"),
            _posting_field_text("educationRequirements"),
        ],
        "salaire_libelle": [
            first_where(salaries, lambda text: F.lower(text) != _NEGOTIABLE_SALARY_TEXT)
        ],
    }
    return {name: F.coalesce(*values) for name, values in sources.items()}


def _error_reason() -> Column:
    """Return a page's error reason, or null. JSON-LD errors with a markup fallback are ignored."""

    def is_nonempty_array(key: str) -> Column:
        return F.array_size(as_array(_posting_field(key))) > 0

    first_empty_index = first_where("blocks", lambda block: block.array_size == 0)[
        "index"
    ]
    employer = _posting_field("hiringOrganization")
    has_string_identifier = as_text(_posting_field("identifier")) != ""
    json_ld_error = (
        F.when(
            first_empty_index < F.coalesce("block.index", F.size("blocks")),
            "empty JSON-LD block",
        )
        .when(
            employer.isNotNull() & ~is_object(employer),
            "hiringOrganization is no object",
        )
        .when(is_nonempty_array("jobLocation"), "jobLocation is a list")
        .when(
            is_nonempty_array("employmentType") & _extract_term("contrat").isNull(),
            "employmentType is a list",
        )
        .when(has_string_identifier & F.isnull("markup_ref"), "identifier is no object")
    )
    return F.when(F.col("page_type") == "waf", "blocked").when(
        F.col("page_type") == "offer", json_ld_error
    )


def _offer_pages(
    spark: SparkSession, data_dir: str, *columns: str, parts: Collection[str] = ()
) -> DataFrame:
    classified = judge_pages(
        get_successful_fetches(read_table(spark, data_dir, "board_pages")), parts
    )
    offers = classified.filter(F.col("page_type") == "offer")
    return offers.select("fetch_id", "offer_id", *columns).distinct()


def page_json_ld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer page's JSON-LD job posting and the index of the block containing it."""
    return _offer_pages(spark, data_dir, "n_blocks", "block_index", "posting")


def page_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, description, employer, internal reference and date of each offer page."""
    columns = (
        "titre",
        "description",
        "nom_acheteur",
        "reference_interne",
        "date_publication",
    )
    return _offer_pages(
        spark, data_dir, *columns, parts=(*_HEADINGS, "content", "company", "ref")
    )


def page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, department code and region of each offer page."""
    columns = ("lieu_travail_libelle", "code_departement", "region")
    return _offer_pages(spark, data_dir, *columns, parts=["where"])


def page_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract, working hours, experience, education and salary of each offer page."""
    contract_columns = ("type_contrat", "type_contrat_libelle", "nature_contrat")
    profile_columns = ("experience_libelle", "qualification_libelle")
    columns = (*contract_columns, *profile_columns, "alternance", "salaire_libelle")
    return _offer_pages(
        spark, data_dir, *columns, parts=(*_TERMS, "card_items", "pay_icons")
    )


def page_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final attempt's outcome for each run and offer id: parsed, not found or error."""
    final_attempts = get_final_attempts(
        judge_pages(read_table(spark, data_dir, "board_pages"), OUTCOME_PARTS)
    )
    return final_attempts.select(
        "run_id", "offer_id", "fetch_id", "status", "page_type", "outcome"
    )
