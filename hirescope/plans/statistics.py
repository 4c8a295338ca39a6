"""Access-to-employment statistics: the share of job seekers who found work within N months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.codes import ACCESS_MONTHS
from hirescope.functions.json_values import (
    as_array,
    as_integer,
    as_number,
    as_object,
    as_text,
    parse_document,
)
from hirescope.operators.reuse import compute_once
from hirescope.operators.sizing import repartition_small_input_by_keys
from hirescope.operators.validation import Field, validate
from hirescope.schemas import STATISTIC_KEY, STATISTICS
from hirescope.sources.tables import read_table

# Columns that locate a record in the raw responses and define its arrival order.
ARRIVAL_ORDER = ("fetch_id", "position")

# Field mappings as (JSON key, target column, type converter).
_DATA_KEYS = (
    ("codeRome", "code_rome", as_text),
    ("libelleRome", "libelle_rome", as_text),
    ("codeDepartement", "code_departement", as_text),
    ("libelleDepartement", "libelle_departement", as_text),
    ("annee", "annee", as_integer),
    ("dureeAccesEmploi", "duree_acces_emploi", as_integer),
    ("tauxAccesEmploi", "taux_acces_emploi", as_number),
    ("nbDemandeurs", "nb_demandeurs", as_integer),
    ("typeSortie", "type_sortie", as_text),
)


def with_elements(responses: DataFrame) -> DataFrame:
    """Add the ``elements`` of each response, which are null if the request failed.

    The API answers with an array, with an object that lists ``resultats``, or with one statistic.
    """
    body = F.when(F.col("status").between(200, 299), F.col("body"))
    document = F.col("document")
    results = F.col("envelope.resultats")
    parsed = compute_once(responses, document=parse_document(body))
    with_envelope = compute_once(parsed, envelope=as_object(document, ["resultats"]))
    object_elements = F.nvl2(
        results, F.coalesce(as_array(results), F.array()), F.array(document)
    )
    elements = F.nvl2("envelope", object_elements, as_array(document))
    return compute_once(with_envelope, elements=elements).drop("document", "envelope")


def validate_statistics(
    responses: DataFrame, access_months: int = ACCESS_MONTHS
) -> DataFrame:
    """Deduplicate responses and explode them into typed rows; ``bad_keys`` is null for valid rows.

    A field's column name is accepted as an alias for its JSON key. Request metadata missing from an
    element defaults to the requested occupation and territory and to ``access_months``. Invalid
    elements keep their ``payload``. A failed request yields one invalid row with a null position.
    """
    fields = [
        *(
            Field(key, column, converter, other_key=column)
            for key, column, converter in _DATA_KEYS
        ),
        Field("_rome_query", "rome_query", default=F.col("rome_query")),
        Field("_dept_query", "dept_query", default=F.col("dept_query")),
        Field("_duree_mois", "duree_mois", as_integer, default=access_months),
    ]
    request_cols = ("fetch_id", "rome_query", "dept_query", "status")
    parsed = with_elements(
        repartition_small_input_by_keys(responses, "fetch_id")
        .select(*request_cols, "body")
        .distinct()
    )
    is_failed = F.isnull("elements")
    elements = parsed.filter(is_failed | (F.size("elements") > 0)).select(
        *request_cols,
        F.when(is_failed, F.col("body")).alias("body"),
        F.posexplode_outer("elements").alias("position", "element"),
    )
    payload = F.when(F.isnotnull("bad_keys"), F.coalesce(F.to_json("element"), "body"))
    validated = validate(elements, "element", fields)
    return validated.select(
        *ARRIVAL_ORDER,
        *STATISTICS.names,
        "status",
        "bad_keys",
        payload.alias("payload"),
    )


def get_valid_statistics(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_statistics``."""
    return validated.filter(F.isnull("bad_keys")).select(
        *ARRIVAL_ORDER, *STATISTICS.names
    )


def get_rejected_statistics(validated: DataFrame) -> DataFrame:
    """Return the location, invalid keys and payload of elements ``validate_statistics`` rejected."""
    rejected = validated.filter(F.isnotnull("bad_keys") & F.isnotnull("position"))
    return rejected.select(*ARRIVAL_ORDER, "bad_keys", "payload")


def get_failed_requests(validated: DataFrame) -> DataFrame:
    """Return requests from ``validate_statistics`` with an error, timeout or unparseable body."""
    body = F.col("payload").alias("body")
    failed = validated.filter(F.isnull("position"))
    return failed.select("fetch_id", "rome_query", "dept_query", "status", body)


def access_duration_months() -> Column:
    """Return a statistic's observation period in months, falling back to the requested duration."""
    return F.coalesce("duree_acces_emploi", "duree_mois")


def get_usable_statistics(statistics: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null occupation, territory, year and rate."""
    for column in ("code_rome", "code_departement", "annee", "taux_acces_emploi"):
        statistics = statistics.filter(F.isnotnull(column))
    return statistics.distinct()


def compute_national_rates(statistics: DataFrame) -> DataFrame:
    """Average the rate per occupation, duration, exit type and year, weighted by job seeker count.

    ``taux_previous`` is the previous year's rate for the same series, or null if there is none.
    """
    series_keys = ("code_rome", "duree_mois", "type_sortie")
    n_job_seekers = F.col("nb_demandeurs")
    yearly_rates = (
        get_usable_statistics(statistics.filter(n_job_seekers > 0))
        .withColumn("duree_mois", access_duration_months())
        .groupBy(*series_keys, "annee")
        .agg(
            F.count_distinct("code_departement").alias("n_departements"),
            (
                F.sum(F.col("taux_acces_emploi") * n_job_seekers) / F.sum(n_job_seekers)
            ).alias("taux"),
        )
    )
    year_window = Window.partitionBy(*series_keys).orderBy(
        F.col("annee").cast("bigint")
    )
    return yearly_rates.withColumn(
        "taux_previous", F.max("taux").over(year_window.rangeBetween(-1, -1))
    )


def find_revised_rates(history: DataFrame) -> DataFrame:
    """Find the statistics received with more than one rate, and return their first and last rates."""
    rate = F.col("taux_acces_emploi")
    return (
        history.filter(rate.isNotNull())
        .groupBy(*STATISTIC_KEY)
        .agg(
            F.count("*").alias("n_arrivals"),
            F.min_by(rate, F.struct(*ARRIVAL_ORDER)).alias("first_taux"),
            F.max_by(rate, F.struct(*ARRIVAL_ORDER)).alias("last_taux"),
            (F.max(rate) - F.min(rate)).alias("taux_range"),
        )
        .filter(F.col("taux_range") > 0)
    )


def stat_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rates revised by the API, which the statistics table silently overwrites."""
    responses = read_table(spark, data_dir, "stat_responses")
    return find_revised_rates(get_valid_statistics(validate_statistics(responses)))


def access_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year trend in each occupation's national access-to-employment rate."""
    return compute_national_rates(read_table(spark, data_dir, "raw_stat_acces_emploi"))
