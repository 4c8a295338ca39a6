"""End-to-end tests for data collection, daily refresh and the CLI. All responses are synthetic."""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from hirescope import cli
from hirescope.jobs import board, collect
from hirescope.jobs.models import models_build_job
from hirescope.jobs.offers import offer_upsert
from hirescope.jobs.refresh import RefreshError, daily_refresh_job
from hirescope.operators.reuse import materialize
from hirescope.plans.api_pages import sector_read_status
from hirescope.plans.board_crawls import board_pending_ranges
from hirescope.plans.stat_requests import (
    RequestOptions,
    build_request_grid,
    with_request_body,
)
from hirescope.sources.tables import MissingInputError, read_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage.commits import CommitFolder
from tests.support import land_rows, read_last_report, table, collect_sorted_tuples

OFFER_PAGE = '<body class="paged-offer"><h1>Soudeur</h1>'


def land_offers(data_dir, run_id, *offer_ids):
    hard_to_fill = {"intitule": f"run {run_id}", "offresManqueCandidats": True}
    offers = [hard_to_fill | {"id": offer_id} for offer_id in offer_ids]
    request = {"fetch_id": run_id, "run_id": run_id, "sector": "25", "start_index": 0}
    response = {"status": 200, "body": json.dumps({"resultats": offers})}
    return land_rows(data_dir, "offer_pages", request | response)


def land_board(data_dir, *offer_ids, run_id=1):
    response = {"run_id": run_id, "status": 200, "html": OFFER_PAGE}
    fetches = (
        response | {"fetch_id": offer_id, "offer_id": offer_id}
        for offer_id in offer_ids
    )
    return land_rows(data_dir, "board_pages", *fetches)


def land_statistics(data_dir):
    body = json.dumps(
        {"codeRome": "H2101", "codeDepartement": "44", "tauxAccesEmploi": 40}
    )
    return land_rows(
        data_dir, "stat_responses", {"fetch_id": 1, "status": 200, "body": body}
    )


def count_table_writes(output_dir):
    return Counter(
        marker.parts[-3] for marker in Path(output_dir).glob("tables/*/*/_SUCCESS")
    )


def test_refresh_isolates_source_failure_and_loads_each_source_once(spark, tmp_path):
    data_dir = land_statistics(land_offers(tmp_path, 1, "a"))
    with pytest.raises(RefreshError, match="board_pages is missing"):
        daily_refresh_job(spark, data_dir, data_dir)
    assert Warehouse(spark, data_dir).read_export("offres_tension").count() == 1

    counts_df = daily_refresh_job(spark, land_board(data_dir, 1), data_dir)
    assert count_table_writes(data_dir) == {
        "offres": 1,
        "board_offres": 1,
        "raw_stat_acces_emploi": 1,
    }
    assert collect_sorted_tuples(counts_df) == [
        ("board_offres", None, 1),
        ("offres", None, 1),
        ("offres_tension", "forte", 1),
        ("raw_stat_acces_emploi", "44", 1),
        ("stg_stat_acces_emploi", "44", 1),
    ]


def test_refresh_reports_row_counts_without_count_or_collect(
    spark, tmp_path, monkeypatch
):
    data_dir = land_statistics(land_board(land_offers(tmp_path, 1, "a"), 1))
    action_spies = []
    with monkeypatch.context() as patch:
        for name in ("count", "collect"):
            action_spies.append(
                create_autospec(action := getattr(DataFrame, name), side_effect=action)
            )
            patch.setattr(DataFrame, name, action_spies[-1])
        counts_df = daily_refresh_job(spark, data_dir, data_dir)
    assert [spy.call_count for spy in action_spies] == [0, 0]
    assert collect_sorted_tuples(counts_df, "n_rows") == [(1,)] * 5


def test_refresh_reports_duplicate_empty_and_rejected_rows(spark, tmp_path):
    data_dir = land_board(land_offers(tmp_path, 1, "a", "a", None), 1, 1)
    blocked_page = {
        "fetch_id": 2,
        "run_id": 1,
        "offer_id": 2,
        "status": 200,
        "html": "",
    }
    land_rows(data_dir, "board_pages", blocked_page, {"fetch_id": 3})
    response = {
        "fetch_id": 1,
        "status": 200,
        "body": json.dumps([{}, {}, {"annee": "never"}]),
    }
    land_rows(data_dir, "stat_responses", response, response, {"fetch_id": 2})
    expected = {
        "offer_ingest": {"n_raw": 3, "n_valid": 2, "n_rejected": 1, "n_stored": 1},
        "stat_ingest": {
            "n_failed_requests": 1,
            "n_valid": 2,
            "n_rejected": 1,
            "n_stored": 1,
        },
        "board_extract": {"n_ids": 3, "fetched": 2}
        | dict.fromkeys(("parsed", "not_found", "errors", "blocked", "appended"), 1),
    }
    counts = collect_sorted_tuples(daily_refresh_job(spark, data_dir, data_dir))
    assert {job: read_last_report(data_dir, job) for job in expected} == expected
    assert collect_sorted_tuples(daily_refresh_job(spark, data_dir, data_dir)) == counts


def test_rejects_are_saved_without_scanning_valid_rows(spark, tmp_path, monkeypatch):
    data_dir = land_statistics(
        land_board(land_offers(tmp_path, 1, "a", "a", None), 1, 1)
    )
    blocked_page = {
        "fetch_id": 2,
        "run_id": 1,
        "offer_id": 2,
        "status": 200,
        "html": "",
    }
    land_rows(data_dir, "board_pages", blocked_page)
    land_rows(
        data_dir,
        "board_lines",
        {"line_no": 1, "line": '{"id": "7"}'},
        {"line_no": 2, "line": "{"},
    )
    response = {
        "fetch_id": 2,
        "status": 200,
        "body": json.dumps([{}, {"annee": "never"}]),
    }
    land_rows(data_dir, "stat_responses", response, {"fetch_id": 3})
    original_keep_rejects = Warehouse.keep_rejects
    reject_metrics = {}

    def spy_keep_rejects(warehouse, name, rejects_df):
        n_rejected = len(rejects_df.collect())
        scan = rejects_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        reject_metrics[name] = n_rejected, scan.metrics().apply("numOutputRows").value()
        return original_keep_rejects(warehouse, name, rejects_df)

    monkeypatch.setattr(Warehouse, "keep_rejects", spy_keep_rejects)
    daily_refresh_job(spark, data_dir, data_dir)
    assert reject_metrics == {
        **dict.fromkeys(("offres", "board_pages", "board_lines"), (1, 1)),
        **dict.fromkeys(("stat_responses", "raw_stat_acces_emploi"), (1, 2)),
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("values", [[], [None], [None, 1, 1, 2, 2]])
def test_materialize_partitioned_by_predicate_preserves_all_rows(spark, values):
    df = spark.range(1).select(F.explode(F.lit(values).cast("array<int>")).alias("x"))
    assert collect_sorted_tuples(
        materialize(df, apart=F.col("x") > 1)
    ) == collect_sorted_tuples(df)


def test_refresh_reports_zero_counts_for_empty_tables(spark, tmp_path):
    for name in ("offer_pages", "board_pages", "stat_responses"):
        data_dir = land_rows(tmp_path, name)
    assert collect_sorted_tuples(daily_refresh_job(spark, data_dir, data_dir)) == []
    for job in ("offer_ingest", "stat_ingest", "board_extract"):
        assert set(read_last_report(data_dir, job).values()) == {0}


def test_refresh_reads_incrementally_from_earliest_new_row(spark, tmp_path):
    data_dir = land_statistics(land_board(tmp_path, 1, 2))
    land_offers(data_dir, 1, "a", "b")
    land_offers(data_dir, 3, "b")
    daily_refresh_job(spark, data_dir, data_dir)

    land_offers(data_dir, 2, "b", "c")
    land_board(data_dir, 3, run_id=2)
    daily_refresh_job(spark, data_dir, data_dir)
    offers = collect_sorted_tuples(read_table(spark, data_dir, "offres"), "id", "titre")
    assert offers == [("a", "run 1"), ("b", "run 3"), ("c", "run 2")]
    assert read_last_report(data_dir, "offer_ingest")["n_raw"] == 3
    assert read_last_report(data_dir, "board_extract")["n_ids"] == 1
    assert read_last_report(data_dir, "board_load")["n_stored"] == 3
    assert count_table_writes(data_dir)["raw_stat_acces_emploi"] == 1

    offer_upsert(
        spark, land_rows(data_dir, "offer_deliveries", {"seq": 1, "id": "d"}), data_dir
    )
    assert ("offres", None, 4) in collect_sorted_tuples(
        daily_refresh_job(spark, data_dir, data_dir)
    )


@pytest.mark.parametrize(
    "stage",
    ["progress/board_pages", "lines/", "tables/", "exports/", "progress/board_lines"],
)
def test_crash_recovery_appends_each_line_exactly_once(
    spark, tmp_path, monkeypatch, stage
):
    original_write = CommitFolder.write

    def write_then_fail(commit_folder, *args, **kwargs):
        result = original_write(commit_folder, *args, **kwargs)
        if commit_folder.path.startswith(f"{tmp_path}/{stage}"):
            raise ConnectionError
        return result

    data_dir = land_board(tmp_path, 1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitFolder, "write", write_then_fail)
        board.board_ingest_job(spark, data_dir, data_dir)
    with pytest.raises(RefreshError, match="^offres"):
        daily_refresh_job(spark, land_board(data_dir, 3, run_id=2), data_dir)
    lines_df = board.read_lines(Warehouse(spark, data_dir), data_dir)
    records = (json.loads(row.line) for row in lines_df.collect())
    assert sorted((record["run_id"], record["id"]) for record in records) == [
        *zip((1, 1, 1, 2), "1233")
    ]
    assert Warehouse(spark, data_dir).read_export("board_offres").count() == 3


def test_board_ingest_rerun_skips_processed_pages_and_parts(
    spark, tmp_path, monkeypatch
):
    data_dir = land_board(tmp_path, 1, 2)
    line_counts = []
    original_check_lines = board.check_lines

    def spy_check_lines(lines_df):
        line_counts.append(lines_df.count())
        return original_check_lines(lines_df)

    monkeypatch.setattr(board, "check_lines", spy_check_lines)
    for _ in range(2):
        board.board_ingest_job(spark, data_dir, data_dir)
    assert (
        board.board_ingest_job(
            spark, land_board(data_dir, 3, run_id=2), data_dir
        ).count()
        == 3
    )
    assert line_counts == [2, 1]


def test_models_build_reports_missing_tables_and_columns(spark, tmp_path):
    data_dir = land_rows(tmp_path, "raw_stat_acces_emploi")
    with pytest.raises(MissingInputError, match="offres is missing"):
        models_build_job(spark, data_dir)
    table(spark, "offres", {"id": "a"}).drop("code_naf").write.parquet(
        f"{data_dir}/offres.parquet"
    )
    with pytest.raises(
        MissingInputError, match="offres_tension needs the column `code_naf`"
    ):
        models_build_job(spark, data_dir)


def test_offer_collection_paginates_and_retries_timeouts(spark, tmp_path):
    attempts = Counter()

    def transport(sector, start_index, end_index):
        attempts[sector, start_index] += 1
        if sector == "11" or attempts[sector, start_index] == 1:
            raise TimeoutError
        offers = [{}] * (min(end_index + 1, 320) - start_index)
        return 206 if end_index < 319 else 200, json.dumps({"resultats": offers})

    collect.collect_offer_pages(
        spark, str(tmp_path), 4, transport, ["10", "11", "12"], tasks=2
    )
    statuses = collect_sorted_tuples(
        sector_read_status(spark, str(tmp_path)), "sector", "n_offers", "ending"
    )
    assert statuses[:3] == [
        ("10", 320, "complete"),
        ("11", 0, "failed"),
        ("12", 320, "complete"),
    ]


def test_pagination_stops_on_short_or_invalid_page(spark, tmp_path):
    bodies = {"10": '{"resultats": [{}]}', "11": "<html>", "12": "{}"}

    def transport(sector, start_index, end_index):
        return 206, bodies[sector]

    collect.collect_offer_pages(spark, str(tmp_path), 1, transport, list(bodies))
    assert read_table(spark, str(tmp_path), "offer_pages").count() == 3


def test_board_collection_leaves_only_failed_ids_pending(spark, tmp_path):
    def transport(offer_id):
        return 503 if offer_id == 1002 else 404, None

    data_dir = land_board(tmp_path, 1, 2500)
    collect.collect_board_pages(
        board_pending_ranges(spark, data_dir), data_dir, 2, transport, 3
    )
    assert collect_sorted_tuples(board_pending_ranges(spark, data_dir)) == [
        (1002, 1002, 1, 1)
    ]
    fetch_ids = collect_sorted_tuples(
        read_table(spark, data_dir, "board_pages"), "fetch_id"
    )
    assert len(set(fetch_ids)) == len(fetch_ids) == 2500 + collect.MAX_TRIES - 1


def test_statistics_responses_include_request_parameters(spark, tmp_path):
    requests_df = with_request_body(
        build_request_grid(spark, ["H2101"], ["01", "971"]), RequestOptions()
    )
    collect.collect_statistics(
        requests_df,
        str(tmp_path),
        1,
        lambda body: (200, json.loads(body)["codeTypeTerritoire"]),
    )
    responses_df = read_table(spark, str(tmp_path), "stat_responses")
    assert collect_sorted_tuples(responses_df, "dept_query", "body") == [
        ("01", "DEP"),
        ("971", "REG"),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_board_extract_and_load_separately(tmp_path, capsys):
    data_args = ["--data", land_board(tmp_path, 7001, 7002, 7003)]
    path_args = [*data_args, "--output", str(tmp_path)]
    assert (
        cli.main(["ingest-board", *path_args, "--extract-only", "--start", "7002"]) == 0
    )
    assert not count_table_writes(tmp_path)
    assert cli.main(["ingest-board", *path_args, "--load-only"]) == 0
    assert cli.main(["run", "contract_share", "--export", *path_args]) == 0
    assert list(tmp_path.glob("exports/contract_share/*/_SUCCESS"))
    assert (
        cli.main(
            ["sql", "SELECT sort_array(collect_list(id)) FROM board_offres", *data_args]
        )
        == 0
    )
    assert "[7002, 7003]" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_exits_non_zero_on_failure(tmp_path):
    output_args = ["--output", str(tmp_path / "out")]
    assert (
        cli.main(["ingest-offers", "--data", str(tmp_path / "nowhere"), *output_args])
        == 2
    )
    assert cli.main(["ingest-statistics", "--data", str(tmp_path), *output_args]) == 2
    assert cli.main(["refresh", "--data", str(tmp_path), *output_args]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "ingest-board",
                "--start",
                "9",
                "--end",
                "3",
                "--data",
                str(tmp_path),
                *output_args,
            ]
        )
