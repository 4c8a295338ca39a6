"""Tests for cross-site boilerplate line removal."""

from collections import Counter

import pytest

from hirescope.llm.boilerplate import (
    cross_site_line_dedup,
    remove_boilerplate,
    find_boilerplate_lines,
)
from hirescope.statements import load_statement
from tests.llm.corpus import documents, make_edge_case_rows, add_extra_columns
from tests.support import assert_same_rows, collect_sorted_tuples

BANNERS = [(1, "", "a"), (2, " \t", None), (None, "\r", "a")]


@pytest.mark.usefixtures("as_if_large")
def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    shared = [
        (n, f"own {n}\n\n{pad}Banner{pad}\nBanner", site) for n, pad, site in BANNERS
    ]
    one_site = [(7, "House style\nBanner", "hot")] * 3000
    two_sites = [(8, "Almost", "a"), (9, "Almost", None), (10, "Almost", None)]
    rows = [*shared, *one_site, *two_sites, *make_edge_case_rows()]
    cleaned = remove_boilerplate(add_extra_columns(documents(spark, rows)), min_sites=3)
    expected = [(n, f"own {n}\n", 2) for n, *_ in BANNERS] + [
        (7, "House style", 1)
    ] * 3000
    expected += [
        (doc_id, text or "", 0) for doc_id, text, _ in two_sites + make_edge_case_rows()
    ]
    assert Counter(
        collect_sorted_tuples(cleaned, "doc_id", "text", "n_removed_lines")
    ) == Counter(expected)
    assert {"line", "key", "a.b"} < set(cleaned.columns)


def test_uses_exact_site_counts_near_threshold(spark):
    occurrences = spark.range(1, 400).selectExpr(
        "id line", "explode(sequence(1, id)) site"
    )
    occurrences = occurrences.selectExpr("line", "xxhash64(line, site) site")
    actual = collect_sorted_tuples(
        find_boilerplate_lines(
            occurrences.union(occurrences), min_sites=200, sketch_bits=7
        )
    )
    assert [line for line, *_ in actual] == list(range(200, 400))
    assert all(n_sites == line for line, n_sites, is_exact in actual if is_exact)
    assert {is_exact for *_, is_exact in actual} == {True, False}


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_matches_exact_counts_on_sample(spark, sample_dir, duck):
    cte = f"WITH documents AS (FROM '{sample_dir}/documents.parquet')"
    expected = duck(f"{cte} FROM ({load_statement('cross_site_line_dedup')})")
    assert_same_rows(cross_site_line_dedup(spark, sample_dir), expected)
