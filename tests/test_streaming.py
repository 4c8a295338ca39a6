"""Streams give the batch answer when rows land late, out of order and twice, across restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hirescope.plans.board_pages import judge_pages, get_parsed_offers
from hirescope.sources.keyed_table import KeyedTable
from hirescope.sources.tables import read_table
from hirescope.statements import load_statement
from hirescope.streaming import board, deliveries, expiry, statistics
from tests.support import assert_same_rows, land_rows, collect_sorted_tuples

STREAMS = [
    (deliveries.stream_offer_upsert, "offer_deliveries"),
    (deliveries.stream_new_offers_daily, "offer_deliveries"),
    (deliveries.stream_tension_alerts, "offer_deliveries"),
    (deliveries.stream_skill_demand, "offer_deliveries"),
    (expiry.stream_offer_expiry, "offer_deliveries"),
    (statistics.stream_stat_upsert, "stat_responses"),
    (statistics.stream_stat_ingest, "stat_responses"),
    (board.stream_crawl_health, "board_pages"),
]


@pytest.fixture
def data_dir(duck, tmp_path):
    for name in ("offres", "competences_referentiel", "raw_stat_acces_emploi"):
        land_rows(tmp_path / "data", name, *duck(f"FROM {name}"))
    return str(tmp_path / "data")


def split_overlapping_batches(rows):
    random.Random(3).shuffle(rows)
    return rows[0::3], rows[1::3] + rows[0::9], rows[2::3] + rows[1::9]


@pytest.mark.parametrize(("stream", "source"), STREAMS)
def test_a_stop_after_writing_loses_and_repeats_nothing(
    spark, duck, data_dir, tmp_path, monkeypatch, stream, source
):
    merge = KeyedTable.merge

    def merge_then_stop(table, updates):
        merge(table, updates)
        raise ConnectionError("stopped before the batch was recorded as done")

    first, second, third = split_overlapping_batches(duck(f"FROM {source}"))
    output = str(tmp_path / "out")
    stream(spark, land_rows(data_dir, source, *first), output)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_stop)
        stream(spark, land_rows(data_dir, source, *second), output)
    result = stream(spark, land_rows(data_dir, source, *third), output)
    assert_same_rows(result, duck(load_statement(stream.__name__)))


def test_each_page_is_extracted_once(spark, duck, sample_dir, data_dir, tmp_path):
    for batch in split_overlapping_batches(duck("FROM board_pages")):
        land_rows(data_dir, "board_pages", *batch)
        result = board.stream_board_pages(spark, data_dir, str(tmp_path))
    judged = judge_pages(read_table(spark, sample_dir, "board_pages"))
    expected = (
        get_parsed_offers(judged, "fetch_id", "run_id")
        .select(result.columns)
        .distinct()
    )
    assert_same_rows(result, expected)


def make_observation(seq, offer_id, day, **more):
    return {"seq": seq, "id": offer_id, "fetched_at": datetime(2026, 4, day, 12)} | more


def test_a_batch_of_alerts_touches_only_its_own_offers(spark, tmp_path, monkeypatch):
    folder = land_rows(
        tmp_path,
        "offer_deliveries",
        *(make_observation(n, str(n), 2) for n in range(500)),
    )
    deliveries.stream_tension_alerts(spark, folder, folder)
    merged = []
    monkeypatch.setattr(
        KeyedTable, "merge", lambda _, rows: merged.extend(rows.collect())
    )
    land_rows(
        folder,
        "offer_deliveries",
        make_observation(900, "7", 1, offres_manque_candidats=True),
    )
    deliveries.stream_tension_alerts(spark, folder, folder)
    assert [(row.id, [alert.seq for alert in row.alerts]) for row in merged] == [
        ("7", [7])
    ]


def test_stored_offers_never_enter_the_state_of_new_ones(spark, tmp_path):
    folder = land_rows(
        tmp_path,
        "offer_deliveries",
        make_observation(1, "stored", 1),
        make_observation(2, "new", 1),
    )
    deliveries.stream_new_offers_daily(
        spark, land_rows(folder, "offres", {"id": "stored"}), folder
    )
    state = spark.read.format("statestore").load(
        f"{folder}/progress/stream_first_sightings"
    )
    assert collect_sorted_tuples(state, "key.id") == [("new",)]


def test_a_silent_offer_expires_and_a_late_row_withdraws_that(spark, tmp_path):
    def signals_after(*sightings):
        folder = land_rows(tmp_path, "offer_deliveries", *sightings)
        days = ("day(last_seen_at)", "day(expired_on)", "day(returned_at)")
        signals = expiry.stream_offer_expiry(spark, folder, folder)
        return collect_sorted_tuples(
            signals.selectExpr("id", "code_departement", *days)
        )

    tied = make_observation(2, "a", 1, code_departement="59"), make_observation(
        1, "a", 1, code_departement="62"
    )
    assert signals_after(*tied, make_observation(3, "b", 8)) == []
    assert signals_after(make_observation(4, "b", 9)) == [("a", "59", 1, 9, None)]
    assert signals_after(make_observation(5, "a", 12)) == [("a", "59", 1, 9, 12)]
    assert signals_after(make_observation(6, "a", 5), make_observation(7, "a", 17)) == [
        ("b", None, 9, 17, None)
    ]


def test_refused_statistics_are_kept_once(spark, tmp_path):
    response = {"fetch_id": 1, "status": 200, "body": '[{"annee": "?"}]'}
    for _ in range(2):
        folder = land_rows(tmp_path, "stat_responses", response)
        statistics.stream_stat_upsert(spark, folder, folder)
    latest = max(Path(tmp_path, "tables", "live_statistics_rejects").iterdir())
    assert collect_sorted_tuples(spark.read.parquet(str(latest))) == [
        (1, 0, "annee", '{"annee":"?"}')
    ]


def test_streamed_statistics_reach_the_stored_table_unless_they_are_stale(
    spark, tmp_path
):
    stored = [{"annee": year, "taux_acces_emploi": 1.0} for year in (2023, 2024, 2024)]
    folder = land_rows(tmp_path, "raw_stat_acces_emploi", *stored)
    for fetch_id in (9, 5):
        body = f'[{{"annee": 2024, "tauxAccesEmploi": {fetch_id}}}]'
        land_rows(
            folder,
            "stat_responses",
            {"fetch_id": fetch_id, "status": 200, "body": body},
        )
        statistics.stream_stat_ingest(spark, folder, folder)
        rows = read_table(spark, folder, "raw_stat_acces_emploi")
        assert collect_sorted_tuples(rows, "annee", "taux_acces_emploi") == [
            (2023, 1.0),
            (2024, 9.0),
        ]
