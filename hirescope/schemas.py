"""Explicit schemas for the landing and warehouse tables. Readers never infer types from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated ``names``. Columns not in ``types`` are strings."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


OFFERS = _build_schema(
    """
    id source titre secteur code_naf code_rome rome_libelle appellation_libelle type_contrat
    type_contrat_libelle nature_contrat experience_exige experience_libelle nom_acheteur
    code_departement nombre_postes accessible_th offres_manque_candidats description
    date_publication date_creation date_modification raw_data secteur_activite secteur_libelle
    """,
    nombre_postes=IntegerType(),
    accessible_th=BooleanType(),
    offres_manque_candidats=BooleanType(),
    date_publication=DateType(),
    date_creation=TimestampNTZType(),
    date_modification=TimestampNTZType(),
)

# The offer schema without the two sector columns that only the tension mart needs.
CORE_OFFERS = StructType(
    [
        field
        for field in OFFERS
        if field.name not in ("secteur_activite", "secteur_libelle")
    ]
)

OFFER_DELIVERIES = StructType(
    [
        StructField("seq", LongType()),
        StructField("run_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        *OFFERS,
    ]
)

OFFER_PAGES = _build_schema(
    "fetch_id run_id sector start_index fetched_at status body",
    fetch_id=LongType(),
    run_id=LongType(),
    start_index=IntegerType(),
    fetched_at=TimestampNTZType(),
    status=IntegerType(),
)

BOARD_OFFERS = _build_schema(
    """
    id source titre description type_contrat type_contrat_libelle nature_contrat experience_exige
    experience_libelle qualification_libelle code_departement lieu_travail_libelle region
    nom_acheteur secteur code_naf code_rome rome_libelle appellation_libelle nombre_postes
    alternance accessible_th salaire_libelle date_publication date_creation date_modification
    reference_interne raw_data
    """,
    nombre_postes=IntegerType(),
    alternance=BooleanType(),
    accessible_th=BooleanType(),
    date_publication=DateType(),
    date_creation=DateType(),
    date_modification=DateType(),
)

# JSON Lines records appended by an extraction run. Dates are still unvalidated strings.
APPENDED_LINES = _build_schema(
    " ".join(["run_id", *BOARD_OFFERS.names]),
    run_id=LongType(),
    **{
        field.name: field.dataType
        for field in BOARD_OFFERS
        if field.dataType != DateType()
    },
)

STORED_BOARD_OFFERS = StructType(
    [*BOARD_OFFERS, StructField("inserted_at", TimestampNTZType())]
)

BOARD_PAGES = _build_schema(
    "fetch_id run_id offer_id attempt fetched_at status html",
    fetch_id=LongType(),
    run_id=LongType(),
    offer_id=LongType(),
    attempt=IntegerType(),
    fetched_at=TimestampNTZType(),
    status=IntegerType(),
)

STAT_RESPONSES = _build_schema(
    "fetch_id run_id rome_query dept_query fetched_at status body",
    fetch_id=LongType(),
    run_id=LongType(),
    fetched_at=TimestampNTZType(),
    status=IntegerType(),
)

STATISTICS = _build_schema(
    """
    code_rome libelle_rome code_departement libelle_departement annee duree_acces_emploi
    taux_acces_emploi nb_demandeurs type_sortie rome_query dept_query duree_mois
    """,
    annee=IntegerType(),
    duree_acces_emploi=IntegerType(),
    taux_acces_emploi=DoubleType(),
    nb_demandeurs=IntegerType(),
    duree_mois=IntegerType(),
)

SKILL_LINKS = _build_schema(
    "offre_id code_competence score_confiance methode_extraction date_extraction",
    score_confiance=DoubleType(),
    date_extraction=TimestampNTZType(),
)

COMPANY_SITES = _build_schema(
    "siret siren denomination code_naf code_departement actif date_creation",
    actif=BooleanType(),
    date_creation=DateType(),
)

SERVING_OFFERS = _build_schema(
    """
    id source titre description code_rome rome_libelle code_naf secteur_activite secteur_libelle
    nom_acheteur type_contract type_contrat_libelle experience_exige code_departement
    offres_manque_candidats date_parution date_extraction
    """,
    offres_manque_candidats=BooleanType(),
    date_parution=TimestampType(),
    date_extraction=TimestampType(),
)

# Schemas of the tables in a data directory, by table name.
TABLES = {
    "offer_pages": OFFER_PAGES,
    "offres": OFFERS,
    "offer_deliveries": OFFER_DELIVERIES,
    "board_pages": BOARD_PAGES,
    "board_lines": _build_schema("line_no line", line_no=LongType()),
    "board_offres": STORED_BOARD_OFFERS,
    "stat_responses": STAT_RESPONSES,
    "raw_stat_acces_emploi": STATISTICS,
    "code_lists": _build_schema("list_name body"),
    "competences_referentiel": _build_schema("code_competence libelle categorie"),
    "competences_extraites": SKILL_LINKS,
    "etablissements": COMPANY_SITES,
    "pages": _build_schema("page_id url html", page_id=LongType()),
}

# Primary keys of the tables that jobs write to. A statistic's key combines its request
# parameters and its dimensions.
LINK_KEY = ("offre_id", "code_competence")
STATISTIC_KEY = (
    "rome_query",
    "dept_query",
    "code_rome",
    "code_departement",
    "annee",
    "duree_acces_emploi",
    "type_sortie",
)
KEYS = {
    "offres": ("id",),
    "board_offres": ("id",),
    "raw_stat_acces_emploi": STATISTIC_KEY,
    "competences_extraites": LINK_KEY,
}

# Sort order within each table's files, so filters on these columns skip most Parquet pages.
SORT_ORDERS = {
    "offres": ("date_publication", "secteur_activite"),
    "board_offres": ("date_publication",),
    "raw_stat_acces_emploi": ("code_rome", "code_departement"),
}

# Tables originally loaded without a primary key, which may contain duplicate keys.
INITIALLY_UNKEYED_TABLES = ("raw_stat_acces_emploi", "competences_extraites")

# API offer fields that are only present in the offer table after a backfill.
BACKFILL_SCHEMA = _build_schema(
    "alternance deplacement_code deplacement_libelle qualification_code qualification_libelle",
    alternance=BooleanType(),
)
