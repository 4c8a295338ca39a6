"""Compare board queries and jobs with a per-page reference implementation on the sample tables."""

import json
from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from hirescope.jobs import board as board_jobs
from hirescope.jobs.refresh import daily_refresh_job
from hirescope.plans import board_crawls, board_pages, web_pages
from hirescope.plans.board_lines import DATE_COLUMNS
from hirescope.plans.quality import reject_reasons
from hirescope.schemas import BOARD_OFFERS
from hirescope.statements import load_statement
from hirescope.streaming.board import stream_board_pages
from tests import page_model
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def fetches(duck):
    raw_fetches = duck("SELECT DISTINCT * FROM board_pages ORDER BY run_id, fetch_id")
    return [page_model.parse_page(fetch) for fetch in raw_fetches]


@pytest.fixture(scope="module")
def settled(fetches):
    return list({(page["run_id"], page["offer_id"]): page for page in fetches}.values())


@pytest.fixture(scope="module")
def extracted(settled):
    return [
        page_model.to_offer_json(page)
        for page in settled
        if page["outcome"] == "parsed"
    ]


@pytest.fixture(scope="module")
def line_offers(duck):
    validated_sql = (
        f"({load_statement('board_lines_scan')}) JOIN board_lines USING (line_no)"
    )
    offers = []
    for typed_row in duck(
        f"FROM {validated_sql} WHERE verdict = 'ok' ORDER BY line_no"
    ):
        record = json.loads(typed_row["line"])
        string_fields = {
            key: value for key, value in record.items() if isinstance(value, str)
        }
        payload = (
            None if record.get("raw_data") is None else json.dumps(record["raw_data"])
        )
        offers.append(string_fields | typed_row | {"raw_data": payload})
    return offers


@pytest.fixture(scope="module")
def ingested(duck, line_offers, extracted):
    page_offers = [
        offer | {column: parse_iso_date(offer[column]) for column in DATE_COLUMNS}
        for offer in extracted
    ]
    return deduplicate_offers(duck("FROM board_offres") + line_offers + page_offers)


def parse_iso_date(text):
    try:
        parsed_date = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def deduplicate_offers(offers):
    return select_columns(
        {offer["id"]: offer for offer in offers}.values(), BOARD_OFFERS.names
    )


def select_columns(records, columns):
    return [{column: record.get(column) for column in columns} for record in records]


@pytest.mark.parametrize(
    "query",
    [
        board_pages.page_json_ld,
        board_pages.page_headline,
        board_pages.page_location,
        board_pages.page_terms,
    ],
)
def test_offer_page_fields(spark, sample_dir, fetches, query):
    result_df = query(spark, sample_dir)
    offer_pages = [page for page in fetches if page["page_type"] == "offer"]
    assert_same_rows(result_df, select_columns(offer_pages, result_df.columns))


def test_page_outcome_uses_latest_attempt(spark, sample_dir, settled):
    result_df = board_pages.page_outcome(spark, sample_dir)
    assert_same_rows(result_df, select_columns(settled, result_df.columns))


def test_meta_tags(spark, sample_dir, fetches):
    result_df = web_pages.page_meta(spark, sample_dir)
    fetched_pages = (page for page in fetches if page["page_type"])
    expected = (
        page | {"description": page["meta_description"]} for page in fetched_pages
    )
    assert_same_rows(result_df, select_columns(expected, result_df.columns))


def test_css_selectors_on_generic_web_pages(spark, sample_dir, duck):
    selectors = {"title": "title", "heading": "article h1", "advert": "div.ad"}
    expected = []
    for page in duck("FROM pages"):
        root = page_model.parse_html(page["html"])
        matches = {
            name: page_model.below(root, selector)
            for name, selector in selectors.items()
        }
        links = [link.get("href") for link in page_model.below(root, "nav a")]
        expected.append(
            {name: page_model.extract_text(nodes) for name, nodes in matches.items()}
            | {
                "page_id": page["page_id"],
                "first_link": page_model.first_nonblank_text(*links[:1]),
            }
        )
    assert_same_rows(web_pages.page_select_text(spark, sample_dir), expected)


def test_crawl_counts(spark, sample_dir, fetches, settled):
    throttled_by_run = Counter(
        page["run_id"] for page in fetches if page["status"] in (429, 503)
    )
    expected = []
    for run_id, pages in groupby(settled, lambda page: page["run_id"]):
        counts = Counter(
            key for page in pages for key in (page["outcome"], page["page_type"], "id")
        )
        expected.append(
            {
                "run_id": run_id,
                "n_ids": counts["id"],
                "fetched": counts["id"] - counts[None],
                "parsed": counts["parsed"],
                "not_found": counts["not_found"],
                "errors": counts["error"],
                "blocked": counts["waf"],
                "throttled": throttled_by_run[run_id],
            }
        )
    assert_same_rows(board_crawls.board_crawl_counts(spark, sample_dir), expected)


def test_pending_ranges(spark, sample_dir, fetches):
    attempted_ids = {page["offer_id"] for page in fetches}
    completed_ids = {
        page["offer_id"]
        for page in fetches
        if page["status"] in (404, 410) or page["page_type"] in ("offer", "404")
    }
    id_groups = groupby(
        range(min(attempted_ids), max(attempted_ids) + 1), completed_ids.__contains__
    )
    pending_ranges = [set(ids) for is_completed, ids in id_groups if not is_completed]
    expected = [
        {
            "first_id": min(ids),
            "last_id": max(ids),
            "n_ids": len(ids),
            "n_tried": len(ids & attempted_ids),
        }
        for ids in pending_ranges
    ]
    assert_same_rows(board_crawls.board_pending_ranges(spark, sample_dir), expected)


def test_reject_reason_counts(spark, sample_dir, duck, settled):
    counts = {
        source: {}
        for source in ("offer_pages", "board_pages", "board_lines", "stat_responses")
    }
    for source, reason, n_records in reject_reasons(spark, sample_dir).collect():
        counts[source][reason] = n_records
    bad_keys_per_offer = [
        row["bad_keys"]
        for row in duck(load_statement("offer_validate"))
        if not row["valid"]
    ]
    invalid_keys = (
        key for bad_keys in bad_keys_per_offer for key in bad_keys.split(",")
    )
    verdicts = (row["verdict"] for row in duck(load_statement("board_lines_scan")))
    errors_by_page_type = Counter(
        page["page_type"] for page in settled if page["outcome"] == "error"
    )
    failed_requests = duck(
        "SELECT DISTINCT fetch_id FROM stat_responses WHERE (status BETWEEN 200 AND 299"
        " AND json_type(try_cast(body AS JSON)) IN ('ARRAY', 'OBJECT')) IS NOT TRUE"
    )
    offer_reasons = (
        "no object" if key == "$" else f"bad {key}" for key in invalid_keys
    )
    assert counts["offer_pages"] == Counter(offer_reasons)
    assert counts["board_lines"] == Counter(
        verdict for verdict in verdicts if verdict != "ok"
    )
    assert counts["board_pages"].pop("blocked", 0) == errors_by_page_type["waf"]
    assert sum(counts["board_pages"].values()) == errors_by_page_type["offer"]
    assert counts["stat_responses"].get("request failed", 0) == len(failed_requests)


def test_crawl_job_extracts_parsed_offers(spark, sample_dir, extracted, tmp_path):
    assert_same_rows(
        board_jobs.board_crawl_job(spark, sample_dir, str(tmp_path)), extracted
    )


def test_crawl_resume_skips_written_offers(
    spark, sample_dir, extracted, line_offers, tmp_path
):
    written_ids = {offer["id"] for offer in line_offers}
    expected = {
        offer["id"]: offer for offer in extracted if offer["id"] not in written_ids
    }
    result_df = board_jobs.board_crawl_resume(spark, sample_dir, str(tmp_path))
    assert_same_rows(result_df, expected.values())


def test_load_job_upserts_json_lines(spark, sample_dir, duck, line_offers, tmp_path):
    result_df = board_jobs.board_load_job(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result_df, deduplicate_offers(duck("FROM board_offres") + line_offers)
    )


def test_ingest_job_end_to_end(spark, sample_dir, ingested, tmp_path):
    assert_same_rows(
        board_jobs.board_ingest_job(spark, sample_dir, str(tmp_path)), ingested
    )


def test_stream_board_pages(spark, sample_dir, fetches, tmp_path):
    result_df = stream_board_pages(spark, sample_dir, str(tmp_path))
    parsed_pages = (
        page | page_model.to_offer_json(page)
        for page in fetches
        if page["outcome"] == "parsed"
    )
    assert_same_rows(result_df, select_columns(parsed_pages, result_df.columns))


def test_daily_refresh(spark, sample_dir, duck, ingested, tmp_path):
    offers = duck(load_statement("offer_ingest_job"))
    statistics = duck(load_statement("stat_ingest_job"))
    required_columns = ("code_rome", "code_departement", "taux_acces_emploi")
    datasets = {
        "offres": offers,
        "board_offres": ingested,
        "raw_stat_acces_emploi": statistics,
        "stg_stat_acces_emploi": [
            row for row in statistics if None not in map(row.get, required_columns)
        ],
    }
    expected_counts = Counter(
        (name, row["code_departement"]) for name in datasets for row in datasets[name]
    )
    segments = (
        "forte" if offer["offres_manque_candidats"] else "moderee" for offer in offers
    )
    expected_counts.update(("offres_tension", segment) for segment in segments)
    result_rows = daily_refresh_job(spark, sample_dir, str(tmp_path)).collect()
    assert {
        (row.dataset, row.segment): row.n_rows for row in result_rows
    } == expected_counts
