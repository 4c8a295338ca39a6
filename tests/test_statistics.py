"""Tests for requesting, flattening and storing statistics, using synthetic API responses."""

import json

from hirescope.jobs.statistics import stat_ingest_job
from hirescope.plans import stat_requests, statistics
from hirescope.plans.code_lists import parse_code_lists
from hirescope.plans.models import staged_statistics
from tests.support import land_rows, read_last_report, table, collect_sorted_tuples

REQUEST = {"rome_query": "H2101", "dept_query": "01"}


def response(fetch_id, body, status=200, **overrides):
    text = body if isinstance(body, str | None) else json.dumps(body)
    return (
        REQUEST
        | overrides
        | {"fetch_id": fetch_id, "run_id": 1, "status": status, "body": text}
    )


def test_parses_array_wrapped_and_single_object_responses(spark):
    record = {"annee": 2025}
    bodies = [[record], {"resultats": [7, record]}, record, {"other": 1}]
    bodies += [{"resultats": None}, [], "[{", "7"]
    failures = [response(8, record, 500), response(9, None, None)]
    responses = [
        response(fetch_id, body) for fetch_id, body in enumerate(bodies)
    ] + failures
    validated_df = statistics.validate_statistics(
        table(spark, "stat_responses", *responses, *responses)
    )
    valid_rows = collect_sorted_tuples(
        statistics.get_valid_statistics(validated_df), "fetch_id", "position", "annee"
    )
    assert valid_rows == [(0, 0, 2025), (1, 1, 2025), (2, 0, 2025), (3, 0, None)]
    assert collect_sorted_tuples(statistics.get_rejected_statistics(validated_df)) == [
        (1, 0, "$", "7")
    ]
    assert collect_sorted_tuples(
        statistics.get_failed_requests(validated_df), "fetch_id"
    ) == [(6,), (7,), (8,), (9,)]


def test_resolves_fields_from_api_keys_column_names_and_request_context(spark):
    records = [
        {"codeRome": "key", "code_rome": "name", "tauxAccesEmploi": "41.5"},
        {"code_rome": "name", "_rome_query": None, "_duree_mois": "12"},
        {"codeRome": None, "code_rome": "name", "rome_query": "ignored"},
        {"tauxAccesEmploi": "41,5", "codeDepartement": 44},
    ]
    validated_df = statistics.validate_statistics(
        table(spark, "stat_responses", response(1, records))
    )
    columns = (
        "position",
        "code_rome",
        "taux_acces_emploi",
        "rome_query",
        "duree_mois",
        "bad_keys",
    )
    assert collect_sorted_tuples(validated_df, *columns) == [
        (0, "key", 41.5, "H2101", 6, None),
        (1, "name", None, None, 12, None),
        (2, None, None, "H2101", 6, None),
        (3, None, None, "H2101", 6, "codeDepartement,tauxAccesEmploi"),
    ]


def test_ingest_replaces_all_stored_rows_with_matching_key(spark, tmp_path):
    stored_rows = [
        REQUEST | {"annee": year, "nb_demandeurs": 1}
        for year in (2024, 2024, 2025, 2025)
    ]
    data_dir = land_rows(tmp_path / "data", "raw_stat_acces_emploi", *stored_rows)
    updates = [
        {"annee": 2025, "nbDemandeurs": seeker_count} for seeker_count in (3, None, "?")
    ]
    responses = response(2, updates), response(1, updates[0]), response(3, None, 503)
    land_rows(data_dir, "stat_responses", *responses)
    for _ in range(2):
        merged_df = stat_ingest_job(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_tuples(merged_df, "annee", "nb_demandeurs") == [
            (2024, 1),
            (2024, 1),
            (2025, None),
        ]
    expected_counts = {
        "n_failed_requests": 1,
        "n_valid": 3,
        "n_rejected": 1,
        "n_stored": 3,
    }
    assert read_last_report(tmp_path / "out", "stat_ingest") == expected_counts


def test_staging_does_not_fall_back_to_request_parameters(spark):
    row = REQUEST | {
        "taux_acces_emploi": 40.0,
        "code_departement": "01",
        "duree_mois": 6,
    }
    raw_df = table(spark, "raw_stat_acces_emploi", row, row | {"code_rome": ""})
    staged_df = staged_statistics(raw_df)
    assert collect_sorted_tuples(staged_df, "code_rome", "duree_acces_emploi_mois") == [
        ("", 6)
    ]


def test_builds_request_bodies_with_default_and_custom_options(spark):
    grid_df = stat_requests.build_request_grid(spark, ['H"é'], ["2A"])
    common_fields = (
        '"codeTerritoire":"2A","codeTypeActivite":"ROME","codeActivite":"H\\"é",'
        '"codeTypePeriode":"TRIMESTRE","codeTypeNomenclature":"DUREEEMP"'
    )
    default_df = stat_requests.with_request_body(
        grid_df, stat_requests.RequestOptions()
    )
    assert default_df.first().body == f'{{"codeTypeTerritoire":"REG",{common_fields}}}'
    options = stat_requests.RequestOptions(
        "DEP", last_period_only=False, nomenclatures=["A"]
    )
    optional_fields = '"dernierePeriode":false,"listeCodeNomenclature":["A"]'
    custom_df = stat_requests.with_request_body(grid_df, options)
    assert (
        custom_df.first().body
        == f'{{"codeTypeTerritoire":"DEP",{common_fields},{optional_fields}}}'
    )


def test_coverage_counts_a_retried_request_as_answered(spark):
    responses_df = table(
        spark,
        "stat_responses",
        response(1, None, 503),
        response(2, []),
        response(3, "broken", dept_query="971"),
        response(4, [], dept_query="2A"),
    )
    coverage_df = stat_requests.compute_request_coverage(
        responses_df, ["971", "01", "02"]
    )
    assert collect_sorted_tuples(coverage_df) == [(1, "H2101", 1, 1, 1, "02,971")]


def test_code_lists_keep_only_string_values(spark):
    body = '[\n {"code": "01", "codeParent": "R1", "other": 1},\n {"code": 2, "libelle": "x"}, 3\n]'
    bodies = {"good": body, "cut": body[:-2], "object": "{}", "none": None}
    rows = ({"list_name": name, "body": text} for name, text in bodies.items())
    assert collect_sorted_tuples(
        parse_code_lists(table(spark, "code_lists", *rows))
    ) == [
        ("good", 0, "01", None, "R1"),
        ("good", 1, None, "x", None),
        ("good", 2, None, None, None),
    ]
