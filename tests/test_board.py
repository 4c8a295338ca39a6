"""Tests for extracting and loading board offers. All pages and JSON lines are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirescope.jobs import board as board_jobs
from hirescope.plans.board_crawls import find_pending_ranges
from hirescope.plans.board_lines import check_lines
from hirescope.plans.board_pages import judge_pages
from hirescope.plans.web_pages import extract_meta_tags
from hirescope.sources.tables import open_keyed_table
from hirescope.sources.warehouse import Warehouse
from tests.support import land_rows, read_last_report, table, collect_sorted_tuples

POSTING = {
    "@type": "JobPosting",
    "title": " Chaudronnier  H/F ",
    "description": "<p>Tôles &amp; tubes</p>",
    "datePosted": "2026-04-01T23:30:00-02:00",
    "employmentType": "CDD",
    "identifier": {"name": "LD-1"},
    "hiringOrganization": {"name": "Tôlerie du Port"},
    "jobLocation": {
        "address": {
            "addressLocality": "Brest",
            "postalCode": "29200",
            "addressRegion": "Bretagne",
        }
    },
}

MARKUP = """
<h1>Annonces</h1><h1 class="offer-details__title">Monteur&nbsp;c&acirc;bleur</h1>
<div class="offer-details__where">971 - Baie - Mahault (97122)
  <span class="company">Câbles Caraïbes</span></div>
<div class="offer-details__metas"><span class="ref">Notre REF : A-7</span></div>
<div class="offer-datas"><i class="uimm-icon contrat"></i><div>CDI</div></div>
<div class="offer-datas"><i class="uimm-icon time contrat"></i><div>Apprentissage</div></div>
<div class="offer-datas"><i class="uimm-icon etudes"></i><div>Bac</div><div>ignored</div></div>
<div class="offer-datas"><i class="uimm-icon etudes"></i>no inner block</div>
<div class="offer-datas"><i class="uimm-icon time"></i><div>Nuit</div></div>
<div class="offer-datas"><i class="uimm-icon time"></i><div> </div></div>
<div class="offer-detail_content"><p>Armoires <p>et coffrets</div>
<div class="offer-card__datas-item"><i class="uimm-icon lieu"></i>Baie-Mahault</div>
<div class="offer-card__datas-item"><i class="uimm-icon salaire"></i>SELON  Profil</div>
<div class="offer-card__datas-item"><i class="uimm-icon salaire"></i> 26 000 €</div>
"""


def make_offer_page(*blocks, markup=""):
    payloads = (
        block if isinstance(block, str) else json.dumps(block, indent=1)
        for block in blocks
    )
    scripts = "".join(
        f'<script type="application/ld+json">{text}</script>' for text in payloads
    )
    return f'<html><body class="site paged-offer">{markup}{scripts}</body></html>'


def make_fetch(fetch_id, html, offer_id=None, status=200, run_id=1):
    ids = {"fetch_id": fetch_id, "run_id": run_id, "offer_id": offer_id or fetch_id}
    return ids | {"status": status, "html": html}


def make_fetch_with_title(fetch_id, title, offer_id, run_id=1):
    return make_fetch(
        fetch_id, make_offer_page(POSTING | {"title": title}), offer_id, run_id=run_id
    )


def collect_classified_pages(spark, *pages):
    fetches_df = table(
        spark, "board_pages", *(make_fetch(n, html) for n, html in enumerate(pages, 1))
    )
    return [
        row.asDict() for row in judge_pages(fetches_df).orderBy("fetch_id").collect()
    ]


def number_lines(*lines):
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def test_field_precedence_between_json_ld_and_markup(spark):
    json_ld_row, markup_row, combined_row = collect_classified_pages(
        spark,
        make_offer_page(POSTING),
        make_offer_page(markup=MARKUP),
        make_offer_page(POSTING, markup=MARKUP),
    )
    json_ld_preferred = {
        "titre": ("Chaudronnier H/F", "Monteur câbleur"),
        "description": ("<p>Tôles &amp; tubes</p>", "Armoires et coffrets"),
        "nom_acheteur": ("Tôlerie du Port", "Câbles Caraïbes"),
        "date_publication": ("2026-04-01", None),
        "region": ("Bretagne", None),
    }
    markup_preferred = {
        "reference_interne": ("LD-1", "A-7"),
        "lieu_travail_libelle": (
            "Brest (29200)",
            "Baie - Mahault (97122) Câbles Caraïbes",
        ),
        "code_departement": ("29", "97"),
        "type_contrat": ("CDD", "ALT"),
        "alternance": (False, True),
        "qualification_libelle": (None, "Bac"),
        "nature_contrat": (None, None),
        "salaire_libelle": (None, "26 000 €"),
    }
    for source_index, fields in enumerate((json_ld_preferred, markup_preferred)):
        for field, values in fields.items():
            assert (json_ld_row[field], markup_row[field], combined_row[field]) == (
                *values,
                values[source_index],
            )


def test_uses_first_job_posting_block(spark):
    skipped_blocks = (
        "{broken",
        json.dumps(POSTING) * 2,
        {"@type": "Map"},
        [{}, POSTING],
        [[POSTING]],
        7,
    )
    (page,) = collect_classified_pages(
        spark,
        make_offer_page(
            *skipped_blocks, [POSTING, {}], POSTING | {"title": "later"}, []
        ),
    )
    assert (page["n_blocks"], page["block_index"], page["outcome"]) == (9, 6, "parsed")
    assert json.loads(page["posting"]) == POSTING


def test_classifies_page_type_and_outcome(spark):
    wrong_type_posting = POSTING | {"employmentType": ["CDI"], "identifier": "X"}
    cases = [
        (None, None, "not_found"),
        ('<body class="error404"><!-- <body class="paged-x"> -->', "404", "not_found"),
        ('<body class="unpaged-x Paged-y error4040"><h1>Patience</h1>', "waf", "error"),
        ("", "waf", "error"),
        (make_offer_page(POSTING | {"title": 7}), "offer", "not_found"),
        (make_offer_page([], POSTING), "offer", "error"),
        (make_offer_page([], markup=MARKUP), "offer", "error"),
        (make_offer_page(POSTING | {"hiringOrganization": None}), "offer", "error"),
        (make_offer_page(POSTING | {"jobLocation": [{}]}), "offer", "error"),
        (make_offer_page(POSTING | {"employmentType": ["CDI"]}), "offer", "error"),
        (make_offer_page(POSTING | {"identifier": "X"}), "offer", "error"),
        (
            make_offer_page(POSTING | {"jobLocation": [], "identifier": ""}),
            "offer",
            "parsed",
        ),
        (make_offer_page(wrong_type_posting, markup=MARKUP), "offer", "parsed"),
    ]
    pages = collect_classified_pages(spark, *(case[0] for case in cases))
    assert [(page["page_type"], page["outcome"]) for page in pages] == [
        case[1:] for case in cases
    ]


def test_meta_name_takes_precedence_over_property(spark):
    property_tag = "<meta content=' a &amp;\n b ' property=topic>"
    fetches = (
        make_fetch(1, property_tag),
        make_fetch(2, f"{property_tag}<meta name=topic>"),
        make_fetch(3, ""),
    )
    meta_df = extract_meta_tags(
        table(spark, "board_pages", *fetches, *fetches), {"topic": "topic"}
    )
    assert collect_sorted_tuples(meta_df, "fetch_id", "topic") == [
        (1, "a & b"),
        (2, None),
        (3, None),
    ]


def test_validates_json_lines(spark):
    valid_line = '{"id": "1", "nombre_postes": "3", "alternance": "true", "titre": 7, '
    valid_line += '"date_publication": "2026-02-28", "date_creation": "2026-02-30"}'
    invalid_lines = (
        valid_line[:30],
        valid_line * 2,
        "[]",
        '{"id": 1, "alternance": 1}',
        '{"id": "1", "alternance": 1}',
    )
    validated_df = check_lines(
        table(
            spark, "board_lines", *number_lines(valid_line, *invalid_lines, " \t", "")
        )
    )
    valid_row, *invalid_rows = validated_df.orderBy("line_no").collect()
    assert [row.verdict for row in invalid_rows] == ["malformed"] * 3 + [
        "no_id",
        "bad_type",
    ]
    assert (valid_row.verdict, valid_row.nombre_postes, valid_row.alternance) == (
        "ok",
        3,
        True,
    )
    assert valid_row.titre is None
    assert (valid_row.date_publication, valid_row.date_creation) == (
        date(2026, 2, 28),
        None,
    )


def test_string_count_must_contain_only_digits(spark):
    lines = (
        json.dumps({"id": "1", "nombre_postes": count})
        for count in ("+3", "-3", -3, "03")
    )
    validated_df = check_lines(
        table(spark, "board_lines", *number_lines(*lines))
    ).orderBy("line_no")
    assert [row.verdict for row in validated_df.collect()] == [
        "bad_type",
        "bad_type",
        "ok",
        "ok",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pending_ranges_handle_large_id_gaps(spark):
    large_id = 10**15
    statuses = {5: 500, 6: 404, 7: 410, 9: 429, 10: None, 12: 404, large_id: 404}
    fetches = [
        make_fetch(offer_id, None, status=status)
        for offer_id, status in statuses.items()
    ]
    fetches += [make_fetch(20, "blocked", 12), make_fetch(21, "blocked", 13)]
    pages_df = table(spark, "board_pages", *fetches)
    inner_ranges = [(8, 11, 4, 2), (13, large_id - 1, large_id - 13, 1)]
    assert collect_sorted_tuples(find_pending_ranges(pages_df)) == [
        (5, 5, 1, 1),
        *inner_ranges,
    ]
    extended_ranges_df = find_pending_ranges(pages_df, 1, large_id + 2)
    assert collect_sorted_tuples(extended_ranges_df) == [
        (1, 5, 5, 1),
        *inner_ranges,
        (large_id + 1, large_id + 2, 2, 0),
    ]


def test_crawl_writes_utf8_json_lines_and_rejects(spark, tmp_path):
    fetches = (
        make_fetch_with_title(1, "Tôlier", 10),
        make_fetch(2, "blocked", 11),
        make_fetch_with_title(3, "Out of range", 12),
    )
    data_dir = land_rows(tmp_path / "data", "board_pages", *fetches)
    output_dir = str(tmp_path / "out")
    board_jobs.board_crawl_job(spark, data_dir, output_dir, first_id=10, last_id=11)
    files = Path(output_dir).glob("lines/*/*/*.txt")
    (line,) = "".join(file.read_text("utf-8") for file in files).splitlines()
    assert '"titre":"Tôlier"' in line
    assert '"code_rome":null' in line
    assert json.loads(line)["raw_data"] == POSTING | {"title": "Tôlier"}
    rejects_df = spark.read.parquet(f"{output_dir}/rejects/board_pages/*")
    assert collect_sorted_tuples(rejects_df, "offer_id", "reason") == [(11, "blocked")]
    assert (
        read_last_report(output_dir, "board_extract").items()
        >= {"n_ids": 2, "blocked": 1}.items()
    )


def test_resuming_appends_each_missing_offer_once(spark, tmp_path):
    fetches = [
        make_fetch_with_title(1, "old", 1),
        make_fetch_with_title(2, "cut", 2),
        make_fetch_with_title(3, "done", 3),
    ]
    fetches += [make_fetch_with_title(4, "new", 1, run_id=2)]
    data_dir = land_rows(tmp_path / "data", "board_pages", *fetches)
    output_dir = str(tmp_path / "out")
    land_rows(
        data_dir, "board_lines", *number_lines('{"id": "3"}', '{"id": "2", "titre')
    )
    appended_per_run = [
        collect_sorted_tuples(
            board_jobs.board_crawl_resume(spark, data_dir, output_dir, last_id=last_id),
            "titre",
        )
        for last_id in (1, None, None)
    ]
    assert appended_per_run == [[("new",)], [("cut",)], []]


def test_interrupted_extraction_preserves_completed_parts(spark, tmp_path, monkeypatch):
    data_dir = land_rows(
        tmp_path,
        "board_pages",
        *(make_fetch_with_title(n, "Soudeur", n) for n in range(1, 11)),
    )
    (input_file,) = tmp_path.glob("*.parquet/*")
    scope = board_jobs.CrawlScope(bytes_per_part=input_file.stat().st_size - 1)
    warehouse = Warehouse(spark, data_dir)

    def fail_on_second_part(pages_df):
        if board_jobs.next_part_number(warehouse) > 1:
            raise ConnectionError
        return judge_pages(pages_df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(board_jobs, "judge_pages", fail_on_second_part)
        board_jobs.extract_pages(warehouse, data_dir, scope)
    assert 0 < board_jobs.board_crawl_resume(spark, data_dir, data_dir).count() < 10
    written_lines = check_lines(board_jobs.read_lines(warehouse, data_dir)).collect()
    assert sorted(int(line.id) for line in written_lines) == list(range(1, 11))


def test_upsert_prefers_pages_then_lines_then_existing_rows(spark, tmp_path):
    inserted_at = datetime(2025, 1, 1)
    existing_rows = (
        {"id": offer_id, "titre": "stored", "inserted_at": inserted_at}
        for offer_id in "123"
    )
    data_dir = land_rows(tmp_path / "data", "board_offres", *existing_rows)
    output_dir = str(tmp_path / "out")
    lines = [{"id": "1", "titre": "line"}, {"id": "2", "titre": "first"}, {"id": "2"}]
    land_rows(data_dir, "board_lines", *number_lines(*map(json.dumps, lines)))
    not_found_fetch = make_fetch(3, None, 1, status=404, run_id=11)
    land_rows(
        data_dir,
        "board_pages",
        make_fetch_with_title(1, "run 9", 1, 9),
        make_fetch_with_title(2, "run 10", 1, 10),
        not_found_fetch,
    )
    for _ in range(2):
        export_df = board_jobs.board_ingest_job(spark, data_dir, output_dir)
        assert collect_sorted_tuples(export_df, "id", "titre") == [
            ("1", "run 10"),
            ("2", None),
            ("3", "stored"),
        ]
    upserted_df = (
        open_keyed_table(Warehouse(spark, output_dir), data_dir, "board_offres")
        .read()
        .orderBy("id")
    )
    assert [row.inserted_at > inserted_at for row in upserted_df.collect()] == [
        True,
        True,
        False,
    ]
    footers = map(
        pq.read_metadata, Path(output_dir).glob("exports/board_offres/*/*.parquet")
    )
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
