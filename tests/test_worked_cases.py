"""Tests of reports against hand-computed results on small inputs with ties, nulls and empty strings."""

import json
from datetime import date, datetime

import pytest

from hirescope.jobs import marts, staging
from hirescope.plans import (
    api_offers,
    board_charts,
    employers,
    fusion,
    lifecycle,
    quality,
    salaries,
    skill_demand,
    skill_mentions,
    statistics,
    tension,
)
from hirescope.schemas import TABLES
from tests.support import assert_same_rows, land_rows, collect_sorted_tuples

API = "france_travail"
BOARD = "lindustrie_recrute"
HARD_TO_FILL_COLUMN = "offres_manque_candidats"
JANUARY, MARCH, APRIL, OCTOBER = (date(2025, month, 1) for month in (1, 3, 4, 10))


@pytest.fixture
def given(tmp_path):
    """Create all input tables empty and return a helper that writes rows for the given columns."""
    for table_name in TABLES:
        land_rows(tmp_path, table_name)

    def add_rows(table_name, columns, *rows):
        return land_rows(
            tmp_path, table_name, *(dict(zip(columns.split(), row)) for row in rows)
        )

    return add_rows


def check(df, expected_schema, *expected_rows):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    assert_same_rows(
        df, [dict(zip(df.columns, row, strict=True)) for row in expected_rows]
    )


def test_board_charts(spark, given):
    folder = given(
        "board_offres",
        "id type_contrat_libelle qualification_libelle experience_libelle date_publication",
        ("1", "CDI", "Bac", "", OCTOBER),
        ("2", "CDI", "Bac", "", JANUARY),
        ("3", "cdi", "Bac", None, OCTOBER),
        ("4", "", None, "1 an", None),
        ("5", None, "", "1 an", MARCH),
    )
    check(
        board_charts.contract_share(spark, folder),
        "type_contrat_libelle string, nb_offres bigint, share double",
        *[("CDI", 2, 0.4), ("cdi", 1, 0.2), ("", 1, 0.2), (None, 1, 0.2)],
    )
    check(
        board_charts.qualification_by_experience(spark, folder),
        "qualification_libelle string, experience_libelle string, nb_offres bigint",
        *[("Bac", "", 2), ("", "1 an", 1)],
    )
    timeline_df = board_charts.publication_timeline(spark, folder)
    assert timeline_df.dtypes == [("date_publication", "date"), ("nb_offres", "bigint")]
    assert timeline_df.collect() == [(JANUARY, 1), (MARCH, 1), (OCTOBER, 2)]


def test_key_violations_and_skill_orphans(spark, given):
    given("offres", "id", ("a",), ("A",), ("",))
    offer_skills = [
        ("a", "x"),
        ("a", "x"),
        ("A", "x"),
        ("", None),
        (None, "x"),
        (None, "x"),
    ]
    folder = given(
        "competences_extraites",
        "offre_id code_competence",
        *offer_skills,
        *[("a ", "y")] * 2,
    )
    check(
        quality.key_violations(spark, folder),
        "table_name string, key_1 string, key_2 string, n_rows bigint, problem string",
        ("competences_extraites", "a", "x", 2, "repeated"),
        ("competences_extraites", "a ", "y", 2, "repeated"),
        ("competences_extraites", "", None, 1, "null_key"),
        ("competences_extraites", None, "x", 2, "null_key"),
    )
    assert (
        collect_sorted_tuples(quality.skill_orphans(spark, folder))
        == [("a ", "y", None, None, None)] * 2
    )


def test_source_completeness_and_payload_key_drift(spark, given):
    folder = given(
        "offres",
        "id titre raw_data date_publication",
        ("1", "a", '{"id": "1", "ID": null, "x": []}', MARCH),
        ("2", "a", '{"id": "2", "x": 1.5}', JANUARY),
        ("3", "A", '{"id": 3}', None),
        ("4", "", '[{"id": "4"}]', APRIL),
        ("5", " \t", '{"id": ', APRIL),
        ("6", None, None, APRIL),
    )
    check(
        quality.source_completeness(spark, folder).filter("field = 'titre'"),
        "source string, field string, n_rows bigint, n_null bigint, n_blank bigint, "
        "n_distinct bigint",
        *[(API, "titre", 6, 1, 2, 2), (BOARD, "titre", 0, 0, 0, 0)],
    )
    check(
        quality.payload_key_drift(spark, folder),
        "json_key string, json_type string, known boolean, n_offres bigint, first_published date, "
        "last_published date",
        ("id", "string", True, 2, JANUARY, MARCH),
        ("id", "number", True, 1, None, None),
        ("ID", "null", False, 1, MARCH, MARCH),
        ("x", "array", False, 1, MARCH, MARCH),
        ("x", "number", False, 1, JANUARY, JANUARY),
    )


def test_tension_by_location_and_month(spark, given):
    regions = [{"code": "59", "codeParent": parent} for parent in ("32", "31", None)]
    given("code_lists", "list_name body", ("territoires", json.dumps(regions)))
    folder = given(
        "offres",
        f"code_departement code_rome {HARD_TO_FILL_COLUMN} nombre_postes date_publication",
        ("59", "B", True, None, JANUARY),
        ("59", "B", True, 1, date(2026, 1, 31)),
        ("59", "B", None, 9, MARCH),
        ("59", "B", False, 9, APRIL),
        ("59", "C", True, 2, None),
        ("59", "A", True, 2, None),
        ("", "A", True, 5, None),
        (None, "", False, 5, JANUARY),
    )
    check(
        tension.tension_top_occupations(spark, folder),
        "code_departement string, place int, code_rome string, postes_forte bigint, "
        "n_forte bigint, n_offres bigint",
        *[("59", 1, "B", 2, 2, 4), ("59", 2, "A", 2, 1, 1), ("59", 3, "C", 2, 1, 1)],
    )
    check(
        tension.tension_monthly_trend(spark, folder),
        "code_rome string, mois date, n_offres bigint, n_forte bigint, share_3m double, "
        "n_offres_year_before bigint",
        ("B", JANUARY, 1, 1, 1.0, 0),
        ("B", MARCH, 1, 0, 0.5, 0),
        ("B", APRIL, 1, 0, 0.0, 0),
        ("B", date(2026, 1, 1), 1, 1, 1.0, 1),
    )
    check(
        tension.tension_rollup(spark, folder).filter("level not like '%\\\\_sector'"),
        "level string, code_region string, code_departement string, secteur_activite string, "
        "n_offres bigint, n_forte bigint, mean_index double",
        ("dept", "31", "59", None, 6, 4, 460 / 6),
        ("dept", None, "", None, 1, 1, 100.0),
        ("dept", None, None, None, 1, 0, 30.0),
        ("region", "31", None, None, 6, 4, 460 / 6),
        ("region", None, None, None, 2, 1, 65.0),
        ("sector", None, None, None, 8, 5, 590 / 8),
        ("all", None, None, None, 8, 5, 590 / 8),
    )


def test_skill_demand(spark, given):
    given(
        "competences_referentiel",
        "code_competence libelle categorie",
        ("x", "TIG", "soudure"),
    )
    given(
        "offres",
        f"id code_rome code_departement {HARD_TO_FILL_COLUMN} date_publication description",
        ("1", "A", "59", True, JANUARY, "Soudage (tig)"),
        ("2", "A", "59", None, APRIL, "Tige"),
        ("3", "B", "", True, OCTOBER, None),
        ("4", "", None, False, None, None),
        ("unlinked", "A", "59", True, JANUARY, None),
    )
    folder = given(
        "competences_extraites",
        "offre_id code_competence score_confiance methode_extraction",
        *[("1", "x", 0.9, "m"), ("1", "x", 0.5, "m"), ("2", "x", 0.4, "m"), ("2", "")],
        *[("3", "y"), ("4", "y"), ("4", None), ("unknown", "x", 1.0, "m")],
    )
    check(
        skill_demand.skill_shortage(spark, folder),
        "code_competence string, libelle string, categorie string, n_offres bigint, "
        "n_forte bigint, share_forte double, lift double, place bigint",
        ("x", "TIG", "soudure", 2, 1, 0.5, 1.0, 1),
        ("y", None, None, 2, 1, 0.5, 1.0, 1),
        ("", None, None, 1, 0, 0.0, 0.0, 3),
    )
    check(
        skill_demand.skill_profile_by_rome(spark, folder),
        "code_rome string, place int, code_competence string, n_offres bigint, share double, "
        "lift double",
        *[
            ("A", 1, "x", 2, 1.0, 1.5),
            ("A", 2, "", 1, 0.5, 1.5),
            ("B", 1, "y", 1, 1.0, 3.0),
        ],
    )
    check(
        skill_demand.skill_trend(spark, folder),
        "code_competence string, trimestre date, n_offres bigint, share double, "
        "share_previous double",
        *[("x", JANUARY, 1, 1.0, None), ("x", APRIL, 1, 1.0, 1.0)],
        *[("", APRIL, 1, 1.0, 0.0), ("y", OCTOBER, 1, 1.0, None)],
    )
    shortage_by_dept_df = skill_demand.skill_shortage_by_dept(spark, folder)
    assert collect_sorted_tuples(shortage_by_dept_df) == [("59", 1, "x", 1, 1.0, 1.0)]
    assert collect_sorted_tuples(
        skill_mentions.skill_method_agreement(spark, folder)
    ) == [("m", 2, 1, 0.9, 0.4)]


def test_offer_time_online(spark, given):
    def make_timestamp(day):
        return datetime(2026, 4, day, 12)

    folder = given(
        "offer_deliveries",
        f"seq id fetched_at code_rome {HARD_TO_FILL_COLUMN}",
        *[
            (1, "a", make_timestamp(1), "old", True),
            (2, "a", make_timestamp(12), "tied", True),
        ],
        *[(3, "a", make_timestamp(12), None, None)] * 2,
        *[
            (4, "b", make_timestamp(13), None, False),
            (5, "c", make_timestamp(20), "", True),
        ],
    )
    check(
        lifecycle.offer_time_online(spark, folder),
        "code_rome string, tension_segment string, n_offres bigint, mean_days double, "
        "median_days double, n_still_open bigint",
        *[(None, "moderee", 2, 6.5, 6.5, 1), ("", "forte", 1, 1.0, 1.0, 1)],
    )


def test_access_rate_trend_and_revisions(spark, given):
    given(
        "raw_stat_acces_emploi",
        "code_rome code_departement annee taux_acces_emploi nb_demandeurs duree_mois",
        *[("A", "59", 2022, 10.0, 1, None)] * 2,
        *[("A", "59", 2022, 50.0, 3, None), ("A", "", 2023, 20.0, 5, None)],
        *[("A", "59", 2025, 30.0, 5, None), ("A", "59", 2024, 99.0, 0, None)],
        *[("A", "59", 2024, 60.0, 5, 6), ("A", None, 2024, 99.0, 5, 6)],
    )
    rates = [("A", 30), ("A", 50), ("A", None), ("A", 40), ("B", 10), ("B", 10)]
    bodies = (
        json.dumps({"codeRome": code, "tauxAccesEmploi": rate}) for code, rate in rates
    )
    responses = ((fetch_id, body, 200) for fetch_id, body in enumerate(bodies))
    folder = given("stat_responses", "fetch_id body status", *responses)
    check(
        statistics.access_rate_trend(spark, folder),
        "code_rome string, duree_mois int, type_sortie string, annee int, n_departements bigint, "
        "taux double, taux_previous double",
        *[
            ("A", None, None, 2022, 1, 40.0, None),
            ("A", None, None, 2023, 1, 20.0, 40.0),
        ],
        *[("A", None, None, 2025, 1, 30.0, None), ("A", 6, None, 2024, 1, 60.0, None)],
    )
    columns = ("code_rome", "n_arrivals", "first_taux", "last_taux", "taux_range")
    assert collect_sorted_tuples(
        statistics.stat_revisions(spark, folder), *columns
    ) == [("A", 3, 30, 40, 20)]


def test_offer_run_counts(spark, given):
    def make_body(*offer_ids):
        return json.dumps(
            {"resultats": [{"id": offer_id, "intitule": ""} for offer_id in offer_ids]}
        )

    given("offres", "id", ("a",))
    folder = given(
        "offer_pages",
        "fetch_id run_id sector start_index status body",
        (1, 1, "10", 0, 200, make_body("a", "", "", None)),
        (2, 2, "10", 0, None, None),
        (3, 3, "10", 0, 200, make_body("", "A")),
    )
    check(
        api_offers.offer_run_counts(spark, folder),
        "run_id bigint, n_raw bigint, n_valid bigint, n_rejected bigint, n_ids bigint, "
        "n_new bigint, n_stored bigint",
        *[(1, 4, 3, 1, 2, 1, 2), (2, 0, 0, 0, 0, 0, 2), (3, 2, 2, 0, 2, 1, 3)],
    )


def test_clusters_similar_employer_names(spark, given):
    folder = given(
        "offres",
        "nom_acheteur code_departement",
        *[("Fonderie ab", "59"), ("FONDERIE ABCD SA", "59"), ("Fonderie abcd", "62")],
        *[("Fonderie abcdef", "62")] * 2,
        *[
            ("Fonderie ac", None),
            ("Forge a", "59"),
            ("Forge b", "59"),
            ("", "59"),
            (None, "59"),
        ],
    )
    check(
        employers.employer_name_clusters(spark, folder),
        "name_key string, n_offres bigint, canonical_key string, n_names bigint",
        ("fonderie ab", 1, "fonderie abcd", 3),
        ("fonderie abcd", 2, "fonderie abcd", 3),
        ("fonderie abcdef", 2, "fonderie abcd", 3),
        *((name, 1, name, 1) for name in ("fonderie ac", "forge a", "forge b")),
    )


def test_rome_audit_flags_inconsistent_occupation_codes(spark, given):
    names = ["Tôlier", "TOLIER", "tolier!", "Tôlier", "Tied", "Tied", "?", "?", "?"]
    codes = ["A", "A", "a", "", "A", "B", "A", "A", "B"]
    folder = given(
        "offres", "id appellation_libelle code_rome", *zip("123456789", names, codes)
    )
    check(
        fusion.offer_rome_audit(spark, folder),
        "id string, appellation_libelle string, code_rome string, expected_rome string, "
        "n_name bigint, n_expected bigint",
        ("3", "tolier!", "a", "A", 3, 2),
    )


def test_offer_fusion_and_downstream_outputs(spark, given):
    given(
        "competences_referentiel",
        "code_competence libelle",
        ("b", "TIG"),
        ("a", "Tôle fine"),
    )
    given(
        "etablissements",
        "siret siren denomination code_departement code_naf actif",
        *[
            ("12", "1", "FORGES", "59", "2550A", True),
            ("11", "1", "FORGES", "59", "2410Z", True),
        ],
        *[
            ("21", "2", "AUTRE", "59", "2420Z", True),
            ("31", "3", "CLOS", "59", "2410Z", None),
        ],
    )
    common_columns = (
        "id titre nom_acheteur code_departement date_publication description"
    )
    given(
        "offres",
        f"{common_columns} code_rome appellation_libelle code_naf {HARD_TO_FILL_COLUMN}",
        (
            "a",
            " Soudeur  TIG",
            "Forges",
            "59",
            MARCH,
            "<b>&amp;",
            "H2",
            "Soudeur TIG",
            "",
            True,
        ),
        (
            "b",
            "Soudeur TIG",
            "Forges",
            "59",
            MARCH,
            " ",
            "H1",
            "TIG soudeur",
            "9999Z",
            None,
        ),
    )
    folder = given(
        "board_offres",
        f"{common_columns} salaire_libelle",
        (
            "a",
            "SOUDEUR TIG (H/F)",
            "Forges",
            "59",
            MARCH,
            "T&ocirc;le<br>fine",
            "30000",
        ),
        ("c", "Soudeur TIG", "Forges", "59", MARCH, "tig", "26000"),
        ("d", "Soudeur", None, "", None, "<p>&lt;i&gt; &amp;amp;&nbsp;tôle</p>", "1"),
        ("e", "", "Autre", "62", MARCH, None, None),
    )
    assert collect_sorted_tuples(fusion.rome_match_by_title(spark, folder))[1:] == [
        *[
            ("c", "H1", "TIG soudeur", 1.0),
            ("d", "H1", "TIG soudeur", 0.5),
            ("e", None, None, None),
        ]
    ]
    assert collect_sorted_tuples(salaries.salary_by_tension(spark, folder)) == [
        ("H2", "forte", 1, 26000.0)
    ]
    fusion_columns = (
        "source",
        "id",
        "code_rome",
        "siren",
        "code_naf",
        "n_board_copies",
    )
    assert collect_sorted_tuples(
        marts.offers_fusion_job(spark, folder, folder), *fusion_columns
    ) == [
        *[(API, "a", "H2", "1", "2410Z", 2), (API, "b", "H1", "1", "9999Z", 0)],
        *[(BOARD, "d", "H1", None, None, 0), (BOARD, "e", None, "2", "2420Z", 0)],
    ]
    check(
        staging.offer_staging_job(spark, folder, folder),
        "source string, id string, titre string, description string, code_departement string, "
        f"code_rome string, siren string, {HARD_TO_FILL_COLUMN} boolean, date_publication date, skills string, "
        "n_skills int",
        (API, "a", "Soudeur TIG", "<b>&amp;", "59", "H2", "1", True, MARCH, "a|b", 2),
        (API, "b", "Soudeur TIG", None, "59", "H1", "1", None, MARCH, "", 0),
        (BOARD, "d", "Soudeur", "<i> &amp; tôle", None, "H1", None, None, None, "", 0),
        (BOARD, "e", None, None, "62", None, "2", None, MARCH, "", 0),
    )
    check(
        staging.company_hiring_rate(spark, folder, folder),
        "code_departement string, division string, n_sites bigint, n_companies bigint, "
        "n_offres bigint, n_recruiting bigint, n_short bigint, share_recruiting double",
        *[("59", "24", 2, 2, 2, 1, 1, 0.5), ("59", "25", 1, 1, 0, 0, 0, 0.0)],
    )
