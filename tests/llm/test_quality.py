"""Tests for line-level, then document-level quality rules. Low-quality texts are synthetic."""

import re
from collections import Counter

from hirescope.llm.quality import document_quality, evaluate_quality, filter_by_quality
from hirescope.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def figures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    repetitive_rows = [
        (seed, generate_text(seed, seed * 7, 4).replace(". ", ".\n"))
        for seed in range(30)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [
        *make_edge_case_rows(),
        *repetitive_rows,
        (30, "a a a a"),
        (31, "x\n \nx\n \nx #"),
        (32, half_repeated),
    ]
    evaluated_df = evaluate_quality(add_extra_columns(documents(spark, rows)))
    assert Counter(
        collect_sorted_tuples(evaluated_df, "doc_id", *METRIC_COLUMNS)
    ) == Counter((row[0], *figures(row[1])) for row in rows)
    assert dict(evaluated_df.dtypes)["kept"] == "boolean"


def test_reports_line_rule_violations(spark):
    cases = {
        "Home | Products | About us | Contact.": ["navigation"],
        "Home > Tools > Saws": ["navigation"],
        "This site USES COOKIES.": ["boilerplate"],
        "TOUS DROITS RÉSERVÉS": ["boilerplate"],
        "Buy### now$$$ cheap***.": ["symbols"],
        "THE BEST OFFER EVER!!": ["capitals"],
        "Read more at example.com": ["punctuation"],
        "A.": [],
        "She said “enough.”": [],
        "It ends here. And is then cut off": [],
        "今日は晴れです。": [],
        "The fee is $5, or 10% & no more than that.": [],
        f"{generate_text(0, 40)} The court found the privacy policy unlawful.": [],
        " \t": [],
    }
    evaluated_df = evaluate_quality(documents(spark, enumerate(cases)))
    assert dict(collect_sorted_tuples(evaluated_df, "text", "broken_rules")) == cases


def test_filter_cleans_or_rejects_documents_by_amount_removed(spark):
    body = generate_text(0, 60)
    menu = "Home | Shop | Help"
    navigation_text = "\n".join(f"Item {n} | Shop{n} | Help{n}" for n in range(20))
    rows = [
        (1, f"{menu}\n{body}\n\nEnd."),
        (2, f"{body}\n{navigation_text}"),
        (3, generate_text(0, 49)),
        (None, body),
    ]
    docs_df = add_extra_columns(documents(spark, [*rows, (4, None)]))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(None, body, "extra"), (1, f"{body}\n\nEnd.", "extra")]
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "kept") == expected
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_filter_matches_exact_count_reference(spark):
    rows = [(size, generate_text(size, 200, size)) for size in range(1, 40)]
    rows += [
        (n, f"{generate_text(1, 15)} {generate_text(2, n - 70)} {generate_text(1, 15)}")
        for n in range(95, 106)
    ]
    expected = [(doc_id,) for doc_id, text in rows if not figures(text)[-1]]
    assert (100,) in expected and (99,) not in expected
    docs_df = documents(spark, rows)
    assert set(collect_sorted_tuples(filter_by_quality(docs_df), "doc_id")) == set(
        expected
    )
    assert set(
        collect_sorted_tuples(evaluate_quality(docs_df).where("kept"), "doc_id")
    ) == set(expected)


def test_preserves_input_columns_that_collide_with_intermediate_columns(spark):
    columns = ["document", "lines", "words", "hashes", "runs", "n_again"]
    docs_df = spark.createDataFrame(
        [(generate_text(0, 60), *columns)], ["text", *columns]
    )
    for result_df in evaluate_quality(docs_df), filter_by_quality(docs_df):
        assert collect_sorted_tuples(result_df, *columns) == [tuple(columns)]


def test_quality_results_match_sample_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir):
        assert results_by_id[doc["doc_id"]][1:7] == figures(doc["text"])
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] is not None
    ]
    eligible_labels = [
        row for row in labels if results_by_id[row["doc_id"]].n_words >= 50
    ]
    n_correct = sum(
        results_by_id[row["doc_id"]].kept == row["quality"] for row in eligible_labels
    )
    assert n_correct >= 0.99 * len(eligible_labels)


def test_filter_runs_in_single_pass_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    filter_by_quality(read_corpus(spark, sample_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("THEN navigation") == plan.count("array_remove(") == 1
