"""Tests for Python worker memory usage during HTML parsing, using synthetic pages."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from hirescope.operators import markup
from hirescope.plans import board_pages
from tests.support import land_rows, collect_sorted_tuples

N_PAGES = 1000
LONG_TEXT = "L’atelier recrute." * 1000

# A quarter of the total page text. Without chunking, all pages would fit in one Arrow batch.
MAX_BYTES = N_PAGES * len(LONG_TEXT) // 4


@pytest.fixture
def held_bytes(spark, monkeypatch):
    """Return an accumulator that sums the peak Python heap usage of each ``mapInArrow`` task."""
    peak_bytes = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_memory_tracing(df, func, schema):
        def trace_memory(batches):
            batches = list(batches)
            # Warm up PyArrow so imports triggered by the first conversion are not measured.
            pa.array([""])
            tracemalloc.start()
            results = list(func(iter(batches)))
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return iter(results)

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_tracing)
    return peak_bytes


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Return an accumulator that collects the size in bytes of each ``mapInArrow`` input batch."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        sizes.add([batch.nbytes])
        return batch

    def map_with_size_tracking(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_tracking)
    return sizes


def land_pages(folder, content):
    page = {"run_id": 1, "status": 200, "html": f'<body class="paged-1">{content}'}
    rows = (page | {"fetch_id": n, "offer_id": n} for n in range(N_PAGES))
    return land_rows(folder, "board_pages", *rows)


def test_page_classification_uses_bounded_memory(spark, tmp_path, held_bytes):
    folder = land_pages(tmp_path, f"<h1>Soudeur</h1>{LONG_TEXT}")
    classified_df = board_pages.judge_pages(
        spark.read.parquet(f"{folder}/board_pages.parquet")
    )
    assert collect_sorted_tuples(classified_df, "fetch_id", "outcome") == [
        (n, "parsed") for n in range(N_PAGES)
    ]
    assert 0 < held_bytes.value < MAX_BYTES


def test_extraction_preserves_row_alignment_for_any_page_size(spark):
    texts = [None, "é" * 700_000, "", None, *(str(n) * 90_000 for n in range(20)), None]
    rows = [(n, str(n), text and f"<p>{text}") for n, text in enumerate(texts)]
    pages_df = spark.createDataFrame(rows, "n int, name string, html string").coalesce(
        1
    )
    extracted_df = markup.extract_elements(
        pages_df, "html", text=markup.ExtractionRule("p")
    )
    assert collect_sorted_tuples(extracted_df) == [
        (n, str(n), text or None) for n, text in enumerate(texts)
    ]


def test_entity_decoding_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(markup.F, "arrow_udf", lambda _: lambda func: func)
    texts = pa.array([f"{LONG_TEXT}&eacute;", None, "plain"] * N_PAGES)
    tracemalloc.start()
    decoded = markup.decode_entities(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decoded.equals(pa.array([f"{LONG_TEXT}é", None, "plain"] * N_PAGES))
    assert peak_bytes < MAX_BYTES
    assert markup.decode_entities(pa.array([None, "plain"])).to_pylist() == [
        None,
        "plain",
    ]


def test_json_ld_extraction_uses_bounded_memory(spark, tmp_path, held_bytes):
    posting = f'{{"@type":"JobPosting","description":"{LONG_TEXT}"}}'
    folder = land_pages(
        tmp_path, f'<script type="application/ld+json">{posting}</script>'
    )
    postings_df = board_pages.page_json_ld(spark, folder)
    assert collect_sorted_tuples(postings_df) == [
        (n, n, 1, 0, posting) for n in range(N_PAGES)
    ]
    assert 0 < held_bytes.value < MAX_BYTES


def test_headline_extraction_uses_bounded_memory(spark, tmp_path, held_bytes):
    folder = land_pages(
        tmp_path, f'<h1>Soudeur</h1><p class="offer-detail_content">{LONG_TEXT}'
    )
    headlines = collect_sorted_tuples(
        board_pages.page_headline(spark, folder), "fetch_id", "titre", "description"
    )
    assert headlines == [(n, "Soudeur", LONG_TEXT) for n in range(N_PAGES)]
    assert 0 < held_bytes.value < MAX_BYTES


def test_json_ld_extraction_limits_arrow_batch_size(spark, tmp_path, batch_sizes):
    posting = f'{{"@type":"JobPosting","description":"{LONG_TEXT}"}}'
    folder = land_pages(
        tmp_path, f'<script type="application/ld+json">{posting}</script>'
    )
    postings_df = board_pages.page_json_ld(spark, folder)
    assert collect_sorted_tuples(postings_df) == [
        (n, n, 1, 0, posting) for n in range(N_PAGES)
    ]
    assert max(batch_sizes.value) < MAX_BYTES


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_extraction_preserves_pages_across_batch_boundaries(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    texts = [None, *(("é🔧\r\n\u2028\0 " * 80)[:n] for n in range(520)), None]
    html_pages = (text and f"<p>{text}&amp;</p>" for text in texts)
    rows = [(n, html, [n] if n % 2 else None) for n, html in enumerate(html_pages)]
    pages_df = spark.createDataFrame(
        rows, "n int not null, html string, tags array<int>"
    ).coalesce(1)
    extracted_df = markup.extract_elements(
        pages_df, "html", text=markup.ExtractionRule("p")
    )
    expected = [(n, tags, f"{texts[n]}&" if html else None) for n, html, tags in rows]
    assert collect_sorted_tuples(extracted_df) == expected


def test_arrow_batch_size_does_not_grow_with_description_length(
    spark, tmp_path, batch_sizes
):
    max_batch_sizes = []
    for text in (LONG_TEXT, LONG_TEXT * 3):
        content = f'<h1>Soudeur</h1><p class="offer-detail_content">{text}'
        headlines_df = board_pages.page_headline(
            spark, land_pages(tmp_path / str(len(text)), content)
        )
        expected = [(n, "Soudeur", text) for n in range(N_PAGES)]
        assert (
            collect_sorted_tuples(headlines_df, "fetch_id", "titre", "description")
            == expected
        )
        max_batch_sizes.append(max(batch_sizes.value))
    assert max_batch_sizes[1] < 1.1 * max_batch_sizes[0] < MAX_BYTES
