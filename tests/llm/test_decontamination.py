"""Tests for benchmark decontamination. The items and their edited copies are synthetic."""

import re
from collections import Counter

import pytest

from hirescope.llm.decontamination import benchmark_leaks, drop_contaminated, find_leaks
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 40)) for item_id in range(6)
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (None, generate_text("unnamed", 20)),
    (7, None),
    (8, ""),
    (9, "one"),
]
ITEM_WORDS = BENCHMARK_ITEMS[1][1].split()


def make_items_df(spark, rows=BENCHMARK_ITEMS):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def embed_in_text(words):
    return " ".join([generate_text("before", 100), *words, generate_text("after", 50)])


CONTAMINATED_DOCS = [
    (1, embed_in_text(ITEM_WORDS)),
    (2, embed_in_text(f"“{word.upper()},”\n" for word in ITEM_WORDS)),
    (
        3,
        embed_in_text(
            "other" if i % 4 == 3 else word for i, word in enumerate(ITEM_WORDS)
        ),
    ),
    (
        4,
        embed_in_text(
            f"{word} added" if i % 5 == 0 else word for i, word in enumerate(ITEM_WORDS)
        ),
    ),
    (5, embed_in_text(word for i, word in enumerate(ITEM_WORDS) if i % 6)),
    (6, embed_in_text(ITEM_WORDS[20:] + ITEM_WORDS[:20])),
    (7, embed_in_text(ITEM_WORDS[10:23])),
    (8, f"{generate_text('long', 100_000)} {BENCHMARK_ITEMS[1][1]}"),
]
CLEAN_DOCS = [
    (20, embed_in_text(ITEM_WORDS[10:19])),
    (21, embed_in_text(sorted(ITEM_WORDS))),
    (
        22,
        embed_in_text(
            " ".join([*ITEM_WORDS[i : i + 4], generate_text(i, 30)])
            for i in range(0, 40, 4)
        ),
    ),
    *((23 + i, " ".join(ITEM_WORDS[i : i + 10])) for i in range(0, 40, 10)),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 800])
def test_detects_edited_copies_and_ignores_incidental_overlap(spark, block_bytes):
    multi_item_docs = [
        (
            None,
            f"{BENCHMARK_ITEMS[0][1]} {generate_text('unnamed', 20)} {BENCHMARK_ITEMS[0][1]}",
        )
    ] * 2
    rows = [*CONTAMINATED_DOCS, *CLEAN_DOCS, *multi_item_docs, *make_edge_case_rows()]
    docs = documents(spark, rows, 1).sortWithinPartitions("doc_id")
    leaks = find_leaks(docs, make_items_df(spark), block_bytes=block_bytes).collect()
    expected = {(doc_id, 1): 1 for doc_id, _ in CONTAMINATED_DOCS} | {
        (None, 0): 2,
        (None, None): 2,
    }
    assert Counter((leak.doc_id, leak.item_id) for leak in leaks) == expected
    metrics = {leak.doc_id: leak[3:] for leak in leaks}
    assert metrics[1] == metrics[2] == (80, 1.0, 100, 140)
    assert metrics[3] == (51, 51 / 80, 100, 139)
    assert metrics[8] == (80, 1.0, 100_000, 100_040)


@pytest.mark.usefixtures("as_if_large")
def test_drops_contaminated_docs_when_item_appears_in_most_docs(spark):
    clean_rows = [(1, "A text with the id of a copy.", None), *make_edge_case_rows()]
    docs = add_extra_columns(
        documents(spark, [(1, BENCHMARK_ITEMS[1][1])] * 3000 + clean_rows)
    )
    result = drop_contaminated(docs, add_extra_columns(make_items_df(spark)))
    assert result.columns == docs.columns
    assert Counter(
        collect_sorted_tuples(result, "doc_id", "text", "source")
    ) == Counter(clean_rows)


def test_ignores_template_shared_by_many_items(spark):
    template = generate_text("template", 20)
    items = make_items_df(
        spark, [(n, f"{template} {generate_text(n, 30)}") for n in range(40)]
    )
    docs = documents(spark, [(1, template), (2, f"{template} {generate_text(7, 30)}")])
    assert collect_sorted_tuples(find_leaks(docs, items), "doc_id", "item_id") == [
        (2, 7)
    ]


def test_new_variant_matches_all_near_duplicate_items(spark):
    def make_variant(n):
        return " ".join([*ITEM_WORDS[:20], f"figure{n}", *ITEM_WORDS[20:]])

    items = make_items_df(spark, [(n, make_variant(n)) for n in range(40)])
    docs = documents(spark, [(1, embed_in_text([make_variant(99)])), *CLEAN_DOCS])
    assert collect_sorted_tuples(find_leaks(docs, items), "doc_id", "item_id") == [
        (1, n) for n in range(40)
    ]


def test_handles_empty_inputs(spark):
    assert drop_contaminated(documents(spark, []), make_items_df(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, CONTAMINATED_DOCS[:2]), make_items_df(spark, [])
        ).count()
        == 2
    )


def test_agrees_with_substring_search_on_sample(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = [
        normalize(item["text"]).split()
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    ngrams = {" ".join(item[i : i + 4]) for item in items for i in range(len(item) - 3)}
    is_contaminated = dict(
        collect_sorted_tuples(
            benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    for doc in read_sample_rows(sample_dir):
        text = normalize(doc["text"])
        if any(" ".join(item) in text for item in items):
            assert is_contaminated[doc["doc_id"]]
        elif is_contaminated[doc["doc_id"]]:
            assert sum(ngram in text for ngram in ngrams) >= 4
    assert 0 < sum(is_contaminated.values()) < len(is_contaminated) / 10
