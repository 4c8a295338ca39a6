"""Tests for offer staging and labour market aggregation. All offers are synthetic."""

from hirescope.codes import API_SOURCE, BOARD_SOURCE
from hirescope.operators.reuse import materialize
from hirescope.plans import staging
from hirescope.plans.unified import union_offer_sources
from tests.support import table, collect_sorted_tuples

STAGED_SCHEMA = (
    "code_rome string, code_departement string, source string,"
    " offres_manque_candidats boolean, skill_codes array<string>"
)


def build_labour_markets(spark, *offers):
    staged_df = materialize(spark.createDataFrame(list(offers), STAGED_SCHEMA))
    return staging.labour_markets(staged_df, table(spark, "raw_stat_acces_emploi"))


def stage(spark, api_rows, board_rows):
    source_dfs = (
        table(
            spark,
            name,
            *({"id": offer_id, "description": text} for offer_id, text in rows),
        )
        for name, rows in (("offres", api_rows), ("board_offres", board_rows))
    )
    offers_df = union_offer_sources(*source_dfs)
    merged_df = (
        offers_df.filter("id <> 'copy'")
        .drop("description")
        .selectExpr("*", "'1' AS siren")
    )
    duplicates_df = spark.sql("SELECT 'copy' AS board_id, 'a' AS api_id")
    labels = {"S1": "soudure TIG", "S2": "ébavurage"}
    skills = (
        {"code_competence": code, "libelle": label} for code, label in labels.items()
    )
    dictionary_df = table(spark, "competences_referentiel", *skills)
    return staging.stage_offers(offers_df, merged_df, duplicates_df, dictionary_df)


def test_labour_markets_scan_staged_offers_once(spark, capsys):
    build_labour_markets(spark, ("H1", "59", API_SOURCE, True, ["S1"])).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_labour_markets_handle_duplicate_and_incomplete_offers(spark):
    markets_df = build_labour_markets(
        spark,
        *[("H1", "59", API_SOURCE, True, ["g"])] * 2,
        ("H1", "59", API_SOURCE, True, list("abcdefg")),
        ("H1", "59", API_SOURCE, False, ["f"]),
        ("H1", "59", BOARD_SOURCE, None, ["f"]),
        ("H2", "59", API_SOURCE, True, None),
        ("H2", "59", None, True, []),
        ("H3", "59", API_SOURCE, True, ["b", "b", None, "a"]),
        ("", "", BOARD_SOURCE, None, ["a"]),
        (None, "59", API_SOURCE, True, ["a"]),
        ("H1", None, API_SOURCE, True, ["a"]),
    )
    assert collect_sorted_tuples(
        markets_df, "code_rome", "n_offres", "n_board", "n_forte", "scarce_skills"
    ) == [
        ("H1", 5, 1, 3, "g|a|b|c|d"),
        ("H2", 2, 0, 2, ""),
        ("H3", 1, 0, 1, "b|a"),
    ]
    assert collect_sorted_tuples(build_labour_markets(spark)) == []


def test_staging_materializes_only_html_decoded_descriptions(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        staging, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    stage(spark, [("a", "soudure TIG")], [("b", "<p>soudure TIG")])
    assert [collect_sorted_tuples(df, "id") for df in materialized_dfs] == [[("b",)]]


def test_staging_handles_duplicate_ids_and_normalizes_descriptions(spark):
    api_rows = [
        *[("a", " soudure\u00a0\n TIG\x1f")] * 2,
        ("b", None),
        ("c", " \t"),
        (None, "ébavurage"),
    ]
    board_rows = [
        ("copy", "&eacute;bavurage"),
        ("d", "<b>soudure</b>&nbsp;TIG"),
        ("e", "<br>"),
    ]
    assert collect_sorted_tuples(
        stage(spark, api_rows, board_rows), "id", "description", "skills"
    ) == [
        *[("a", "soudure TIG", "S1|S2")] * 4,
        ("b", None, ""),
        ("c", None, ""),
        ("d", "soudure TIG", "S1"),
        ("e", None, ""),
    ]
