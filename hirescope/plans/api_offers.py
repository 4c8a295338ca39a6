"""Validate nested JSON offers from the API and flatten them to the offer table schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirescope.codes import API_SOURCE, MANUFACTURING_SECTORS
from hirescope.functions.dates import parse_utc_timestamp, parse_local_date
from hirescope.functions.json_values import (
    as_boolean,
    as_flag,
    as_integer,
    as_object,
    as_text,
    as_whole_number,
    parse_document,
)
from hirescope.functions.labels import sector_label
from hirescope.functions.ranges import within
from hirescope.functions.territories import extract_api_departement
from hirescope.operators.ordered import partition_by_range, with_running_total
from hirescope.operators.reuse import materialize
from hirescope.operators.validation import NOT_AN_OBJECT, Field, validate
from hirescope.plans.api_pages import ARRIVAL_ORDER, extract_raw_offers
from hirescope.plans.board_lines import parse_json_lines
from hirescope.schemas import BACKFILL_SCHEMA, CORE_OFFERS, OFFERS
from hirescope.sources.tables import read_table

# Maps each JSON key of an API offer to its target column and validation rules.
OFFER_FIELDS = (
    Field("id", "id", required=True),
    Field("intitule", "titre", required=True),
    Field("description", "description"),
    Field("romeCode", "code_rome"),
    Field("romeLibelle", "rome_libelle"),
    Field("appellationLibelle", "appellation_libelle"),
    Field("codeNAF", "code_naf"),
    Field("secteurActivite", "secteur_activite"),
    Field("secteurActiviteLibelle", "secteur_libelle"),
    Field("typeContrat", "type_contrat"),
    Field("typeContratLibelle", "type_contrat_libelle"),
    Field("natureContrat", "nature_contrat"),
    Field("experienceExige", "experience_exige"),
    Field("experienceLibelle", "experience_libelle"),
    Field("dateCreation", "created"),
    Field("dateActualisation", "updated"),
    Field("deplacementCode", "deplacement_code"),
    Field("deplacementLibelle", "deplacement_libelle"),
    Field("qualificationCode", "qualification_code"),
    Field("qualificationLibelle", "qualification_libelle"),
    Field("offresManqueCandidats", "offres_manque_candidats", as_flag, default=False),
    Field("accessibleTH", "accessible_th", as_flag, default=False),
    Field("alternance", "alternance", as_flag, default=False),
    Field("nombrePostes", "nombre_postes", as_integer),
    Field("lieuTravail", "place", partial(as_object, keys=["libelle"])),
    Field("entreprise", "employer", partial(as_object, keys=["nom"])),
)


def validate_offers(offers: DataFrame) -> DataFrame:
    """Validate and flatten the JSON offers in the ``payload`` column.

    Returns every input row with its other columns, the offer table columns and ``bad_keys``, which
    is null for valid offers. The payload is preserved as ``raw_data``. Parsing is skipped if the
    input already has a ``record`` variant column.
    """
    if "record" not in offers.columns:
        offers = offers.withColumn("record", F.try_parse_json("payload"))
    typed = validate(offers, "record", OFFER_FIELDS)
    flattened = typed.withColumn(
        "date_creation", parse_utc_timestamp("created")
    ).withColumns(
        {
            "source": F.lit(API_SOURCE),
            "secteur": sector_label("secteur_libelle", "secteur_activite", "code_naf"),
            "nom_acheteur": as_text(F.col("employer.nom")),
            "code_departement": extract_api_departement(
                as_text(F.col("place.libelle"))
            ),
            "date_publication": parse_local_date("created"),
            "date_modification": F.coalesce(
                parse_utc_timestamp("updated"), "date_creation"
            ),
            "raw_data": F.col("payload"),
        }
    )
    return flattened.select(
        *offers.drop("payload", "record").columns, *OFFERS.names, "bad_keys"
    )


def get_valid_offers(validated: DataFrame) -> DataFrame:
    """Return the rows from ``validate_offers`` that passed validation."""
    return validated.filter(F.isnull("bad_keys")).drop("bad_keys")


def get_rejected_offers(validated: DataFrame) -> DataFrame:
    """Return rows rejected by ``validate_offers`` with their position, invalid keys and payload."""
    rejected = validated.filter(F.isnotnull("bad_keys"))
    return rejected.select(
        *ARRIVAL_ORDER, "id", "bad_keys", F.col("raw_data").alias("payload")
    )


def parse_flat_offers(lines: DataFrame) -> DataFrame:
    """Parse JSON lines whose keys already match the column names into the offer schema.

    Missing keys get the loader's defaults: the API for the source, '' for other strings and false
    for flags. Explicit nulls and values of the wrong type yield null. If a record has no payload,
    the entire line is stored as ``raw_data`` and ``payload_is_record`` is true. Lines that are not
    JSON objects are skipped.
    """
    string_columns = [
        field.name for field in CORE_OFFERS if field.dataType == StringType()
    ]
    defaults = dict.fromkeys(string_columns, "") | {"source": API_SOURCE}
    converters = {"nombre_postes": as_whole_number}
    for flag in ("accessible_th", "offres_manque_candidats"):
        converters[flag], defaults[flag] = as_boolean, False
    fields = [
        Field(
            name,
            name,
            converters.get(name, as_text),
            lenient=True,
            default=defaults.get(name),
        )
        for name in CORE_OFFERS.names
        if name != "raw_data"
    ]
    records = parse_json_lines(lines, fields).filter(F.isnull("bad_keys"))
    typed = records.withColumns(
        {
            "date_publication": parse_local_date("date_publication"),
            "date_creation": parse_utc_timestamp("date_creation"),
            "date_modification": parse_utc_timestamp("date_modification"),
            "payload_is_record": F.isnull("raw_data"),
            "raw_data": F.coalesce("raw_data", "line"),
        }
    )
    return typed.select(
        *lines.drop("line").columns, *CORE_OFFERS.names, "payload_is_record"
    )


def with_backfilled_fields(offers: DataFrame) -> DataFrame:
    """Backfill the work-study, travel and qualification fields from each offer's ``raw_data``."""
    fields = [field for field in OFFER_FIELDS if field.column in BACKFILL_SCHEMA.names]
    typed = validate(
        offers.withColumn("record", parse_document("raw_data")), "record", fields
    )
    has_payload = ~F.col("bad_keys").eqNullSafe(NOT_AN_OBJECT)
    backfilled = typed.withColumn(
        "alternance", F.when(has_payload, F.col("alternance"))
    )
    return backfilled.drop("record", "bad_keys")


def reconcile_runs(pages: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Compute reconciliation counts for each run.

    Counts raw, valid and rejected offers, distinct and new ids, and table rows after the run.
    """
    validated = validate_offers(extract_raw_offers(pages))
    valid_id = F.when(F.isnull("bad_keys"), F.col("id")).alias("id")
    id_counts = materialize(validated.groupBy("run_id", valid_id).count())
    new_offers = (
        id_counts.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min("run_id").alias("run_id"))
        .join(stored_offers, "id", "left_anti")
        .select("run_id", F.lit(True).alias("is_new"))
    )
    run_counts = (
        id_counts.unionByName(new_offers, allowMissingColumns=True)
        .unionByName(pages.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.zeroifnull(F.sum("count")).alias("n_raw"),
            F.zeroifnull(F.sum(F.when(F.isnotnull("id"), F.col("count")))).alias(
                "n_valid"
            ),
            F.zeroifnull(F.sum(F.when(F.isnull("id"), F.col("count")))).alias(
                "n_rejected"
            ),
            F.count("id").alias("n_ids"),
            F.count("is_new").alias("n_new"),
        )
    )
    partitioned = partition_by_range(run_counts, [], ["run_id"])
    n_stored = stored_offers.agg(F.count("*")).scalar() + F.col("n_added")
    running_totals = with_running_total(
        partitioned, [], ["run_id"], F.col("n_new"), "n_added"
    )
    return running_totals.select(*run_counts.columns, n_stored.alias("n_stored"))


def filter_by_sectors(
    offers: DataFrame, sectors: Sequence[str] = MANUFACTURING_SECTORS
) -> DataFrame:
    """Return offers whose sector exactly matches one of ``sectors``."""
    return offers.filter(F.col("secteur_activite").isin(*sectors))


def checked_landed_offers(
    spark: SparkSession, data_dir: str, first_run: int | None = None
) -> DataFrame:
    """Validate landed offers and return both valid and rejected rows in the offer table schema."""
    pages = read_table(spark, data_dir, "offer_pages").filter(
        within("run_id", first_run)
    )
    return validate_offers(extract_raw_offers(pages))


def offer_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid landed offers as offer table rows, with their position in the responses."""
    return get_valid_offers(checked_landed_offers(spark, data_dir))


def offer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid landed offer's publication date and UTC creation and update timestamps."""
    date_columns = ("date_publication", "date_creation", "date_modification")
    return offer_flatten(spark, data_dir).select(*ARRIVAL_ORDER, "id", *date_columns)


def offer_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job board's JSON lines into the API offer schema, applying the loader's defaults."""
    return parse_flat_offers(read_table(spark, data_dir, "board_lines"))


def offer_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per API run to reconcile collected offers with stored offers."""
    pages = read_table(spark, data_dir, "offer_pages")
    return reconcile_runs(pages, read_table(spark, data_dir, "offres"))


def manufacturing_scope(
    spark: SparkSession, data_dir: str, sectors: Sequence[str] = MANUFACTURING_SECTORS
) -> DataFrame:
    """Return the stored offers in the manufacturing sectors."""
    return filter_by_sectors(read_table(spark, data_dir, "offres"), sectors).select(
        "id",
        "secteur_activite",
        "secteur_libelle",
        "code_naf",
        "titre",
        "code_rome",
        "code_departement",
        "date_publication",
    )
