"""Integration tests for dependent jobs and exports to fixed paths. All offers are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hirescope import cli
from hirescope.jobs.offers import migrate_offers, offer_upsert, payload_backfill
from hirescope.jobs.skills import skill_links_build_job
from hirescope.jobs.snapshots import snapshot_export_job
from hirescope.jobs.staging import labour_market_job
from hirescope.plans.models import offres_tension
from hirescope.plans.skill_demand import skill_shortage
from hirescope.schemas import CORE_OFFERS
from hirescope.sources.snapshots import publish
from hirescope.sources.tables import read_table, open_keyed_table
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming.deliveries import stream_offer_upsert
from tests.support import land_rows, read_last_report, table, collect_sorted_tuples

HARD_TO_FILL = {"offres_manque_candidats": True}


def test_upserts_preserve_backfilled_columns_and_streaming_updates_mart(
    spark, tmp_path
):
    def make_offer(offer_id, code, **extra_fields):
        return {
            "id": offer_id,
            "raw_data": json.dumps({"qualificationCode": code}),
        } | extra_fields

    data_dir = land_rows(
        tmp_path, "offres", *(make_offer(str(n), "stored") for n in range(9000))
    )
    payload_backfill(spark, data_dir, data_dir)
    offer_upsert(
        spark,
        land_rows(data_dir, "offer_deliveries", make_offer("1", "batch", seq=5)),
        data_dir,
    )
    changed_filter = "qualification_code is distinct from 'stored'"
    changed_df = read_table(spark, data_dir, "offres").filter(changed_filter)
    assert collect_sorted_tuples(
        changed_df, "id", "qualification_code", "alternance"
    ) == [("1", "batch", False)]

    for delivery in (
        make_offer("2", "streamed", seq=7, **HARD_TO_FILL),
        make_offer("2", "stale", seq=6),
    ):
        stream_offer_upsert(
            spark, land_rows(data_dir, "offer_deliveries", delivery), data_dir
        )
    changed_df = read_table(spark, data_dir, "offres").filter(changed_filter)
    assert collect_sorted_tuples(changed_df, "id", "qualification_code") == [
        ("1", "batch"),
        ("2", "streamed"),
    ]
    assert (
        offres_tension(spark, data_dir).filter("tension_segment = 'forte'").count() == 1
    )


def test_offer_schema_migration_is_idempotent(spark, tmp_path):
    legacy_df = spark.createDataFrame(
        [("a", "Soudeur", "note")], ["id", "titre", "remark"]
    )
    updates_df = table(spark, "offres", {"id": "b", "source": "x"})
    warehouse = Warehouse(spark, str(tmp_path))
    for n_added_columns in (21, 0):
        migrated_df = migrate_offers(warehouse, legacy_df, updates_df)
        assert migrated_df.columns == [*CORE_OFFERS.names, "remark"]
        assert collect_sorted_tuples(migrated_df, "id", "source", "remark") == [
            ("a", None, "note"),
            ("b", "x", None),
        ]
        assert (
            len(read_last_report(tmp_path, "offer_migration")["added_columns"])
            == n_added_columns
        )


def test_skill_shortage_includes_links_from_all_extraction_methods(spark, tmp_path):
    old_date = date(2025, 6, 1)
    new_date = date(2026, 2, 1)
    run_time = datetime(2026, 7, 1)
    training_offers = [
        {"id": str(n), "description": f"Réglage de presse {n}"} for n in range(30)
    ]
    new_offer = {
        "id": "new",
        "description": "Réglage de presse, soudage TIG",
        "date_publication": new_date,
    }
    dated_offers = (offer | {"date_publication": old_date} for offer in training_offers)
    data_dir = land_rows(tmp_path, "offres", new_offer | HARD_TO_FILL, *dated_offers)
    land_rows(
        data_dir,
        "competences_referentiel",
        {"code_competence": "tig", "libelle": "TIG"},
    )
    land_rows(
        data_dir,
        "competences_referentiel",
        {"code_competence": "weld", "libelle": "Soudage"},
    )
    pairs = [
        *((offer["id"], "press") for offer in training_offers),
        ("new", "tig"),
        ("gone", "tig"),
    ]
    ner_fields = {"score_confiance": 0.5, "methode_extraction": "ner"}
    ner_links = (
        {"offre_id": offer_id, "code_competence": skill} | ner_fields
        for offer_id, skill in pairs
    )
    links_df = skill_links_build_job(
        spark,
        land_rows(data_dir, "competences_extraites", *ner_links),
        data_dir,
        run_time,
    )
    assert collect_sorted_tuples(
        links_df.filter("offre_id = 'new'").drop("offre_id", "date_extraction")
    ) == [
        ("press", 1.0, "tagger", False, False, True),
        ("tig", 0.5, "ner", True, True, False),
        ("weld", 1.0, "regex", False, True, False),
    ]
    assert set(
        collect_sorted_tuples(
            links_df.selectExpr("cast(date_extraction as timestamp_ntz)")
        )
    ) == {(run_time,)}
    shortage = collect_sorted_tuples(
        skill_shortage(spark, data_dir), "code_competence", "n_offres", "n_forte"
    )
    assert shortage == [("press", 31, 1), ("tig", 1, 1), ("weld", 1, 1)]


def test_labour_market_job_end_to_end(spark, tmp_path):
    def make_offer(offer_id, description, is_hard_to_fill):
        job_fields = {
            "intitule": "x",
            "romeCode": "H2",
            "appellationLibelle": "Soudeur",
        }
        offer_fields = {
            "id": offer_id,
            "description": description,
            "offresManqueCandidats": is_hard_to_fill,
        }
        return job_fields | offer_fields | {"lieuTravail": {"libelle": "59 - Lille"}}

    offers = [
        make_offer("1", "a b c d e g", True),
        make_offer("2", "g", True),
        make_offer("3", "e", False),
    ]
    fetch = {"fetch_id": 1, "run_id": 1, "status": 200}
    api_page = {
        "sector": "25",
        "start_index": 0,
        "body": json.dumps({"resultats": offers}),
    }
    html = '<body class="paged-1"><h1>Soudeur</h1><p class="offer-details__where">Lille (59000)'
    access_rate = {
        "codeRome": "H2",
        "codeDepartement": "59",
        "annee": 2025,
        "tauxAccesEmploi": 40,
    }
    data_dir = land_rows(
        land_rows(tmp_path, "etablissements"), "offer_pages", fetch | api_page
    )
    land_rows(data_dir, "board_pages", fetch | {"offer_id": 1, "html": html})
    land_rows(data_dir, "stat_responses", fetch | {"body": json.dumps(access_rate)})
    skills = ({"code_competence": label, "libelle": label} for label in "abcdeg")
    land_rows(data_dir, "competences_referentiel", *skills)
    markets_df = labour_market_job(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_tuples(markets_df.drop("tension_index")) == [
        ("H2", "59", 4, 1, 2, 2025, 40.0, "g|a|b|c|d")
    ]


def test_publish_replaces_snapshot_and_rejects_unmanaged_files(spark, tmp_path):
    path = tmp_path / "tableau de bord" / "numéros"
    for n_rows, n_partitions in ((10, 4), (3, 1), (0, 1), (5, 2)):
        publish(spark.range(0, n_rows, 1, n_partitions), f"file:{path}")
        assert sorted(pq.read_table(path)["id"].to_pylist()) == list(range(n_rows))
    (path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(path))


def test_snapshot_export_includes_upserted_offers(spark, tmp_path):
    data_dir = land_rows(
        land_rows(tmp_path, "board_offres"), "raw_stat_acces_emploi", {}, {}
    )
    land_rows(
        data_dir, "offres", {"id": "a", "titre": "old title"}, {"id": "b", "titre": ""}
    )
    land_rows(
        data_dir,
        "offer_deliveries",
        {"seq": 1, "id": "a", "titre": "é"},
        {"seq": 2, "id": "c"},
    )
    column_stats = {
        row[:2]: row[2:]
        for row in snapshot_export_job(spark, data_dir, data_dir).collect()
    }
    assert len(column_stats) == 25 + 28 + 12 + 10
    assert column_stats["offres", "titre"] == (3, 2, 2)
    assert column_stats["offres_tension", "tension_index"] == (3, 3, None)
    assert column_stats["board_offres", "id"] == (0, 0, 0)
    assert column_stats["raw_stat_acces_emploi", "annee"] == (2, 0, None)


@pytest.mark.usefixtures("spark")
def test_cli_ingests_jsonl_and_exports_table(tmp_path):
    jsonl_dir = tmp_path / "crawl"
    export_dir = tmp_path / "site" / "offers"
    jsonl_dir.mkdir()
    (jsonl_dir / "b.jsonl").write_text(
        '{"id": "1"}\n{"id\n\n{"id": "1", "titre": "last"}'
    )
    (jsonl_dir / "a.jsonl").write_text(
        '{"id": "2"}\r\n' * 9 + '{"id": "1", "titre": "first"}\n'
    )
    data_args = ["--data", str(tmp_path)]
    ingest_args = ["ingest-board", *data_args, "--output", str(tmp_path), "--lines"]
    assert cli.main([*ingest_args, str(tmp_path / "missing.jsonl")]) == 2
    assert cli.main([*ingest_args, str(jsonl_dir)]) == 0
    assert read_last_report(tmp_path, "board_load") == {"n_bad_lines": 1, "n_stored": 2}
    assert cli.main(["export", "board_offres", str(export_dir), *data_args]) == 0
    assert {row["titre"] for row in pq.read_table(export_dir).to_pylist()} == {
        "last",
        None,
    }
    assert cli.main(["export", "unknown", str(export_dir), *data_args]) == 2
    assert (
        cli.main(
            ["export", "board_offres", str(jsonl_dir / "a.jsonl" / "below"), *data_args]
        )
        == 1
    )


def test_export_supports_data_skipping_on_date_filter(spark, tmp_path):
    date_expr = "date_add(date '2025-01-01', int(id % 400)) as date_publication"
    offers_df = spark.range(0, 400_000, 1, 1).selectExpr(date_expr, "string(id) as id")
    warehouse = Warehouse(spark, str(tmp_path))
    offers_table = open_keyed_table(warehouse, str(tmp_path), "offres")
    offers_table.merge(
        offers_df.unionByName(offers_table.read(), allowMissingColumns=True)
    )
    filtered_df = warehouse.export_table("offres", offers_table).rows.filter(
        "date_publication = '2025-06-01'"
    )
    assert len(filtered_df.collect()) == 1000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1000 <= scan.longMetric("numOutputRows").value() <= 40_000
