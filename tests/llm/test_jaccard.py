"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hirescope.llm import jaccard
from hirescope.llm.signatures import SimilarityConfig
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def shingles(text, length):
    words = split_words((text or "").lower())
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    }


def reference_jaccard_join(rows, threshold=0.8, shingle_length=5):
    shingle_sets = [set(map(hash, shingles(row[1], shingle_length))) for row in rows]
    neighbors = defaultdict(set)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap / (len(left) + len(right) - overlap) >= threshold:
            neighbors[a].add(b)
            neighbors[b].add(a)
    result = Counter()
    for i, row in enumerate(rows):
        component = [i]
        for node in component:
            component += neighbors[node].difference(component)
        ids = (rows[node][0] for node in component if rows[node][0] is not None)
        result[row[0], min(ids, default=None), len(neighbors[i])] += 1
    return result


def generate_variants(seed, count, length, max_edits):
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, length).split()
        for i in rng.sample(range(length), rng.randint(0, max_edits)):
            words[i] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.usefixtures("as_if_large")
def test_classes_and_links_match_reference_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(jaccard, "_BLOCK_TEXTS", 24)
    chain = generate_text("chain", 500).split()
    texts = generate_variants("large", 150, 120, 5) + [
        " ".join(chain[i:][:94]) for i in range(0, 400, 10)
    ]
    texts += [text for seed in range(30) for text in generate_variants(seed, 3, 80, 2)]
    texts += [
        "Two words",
        "two \n WORDS",
        "two words more",
        generate_text("long", 150_000, 10**6) + " end",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = add_extra_columns(documents(spark, rows))
    expected = reference_jaccard_join(rows)
    assert Counter(collect_sorted_tuples(jaccard.jaccard_join(docs))) == expected
    deduplicated = collect_sorted_tuples(jaccard.drop_near_duplicates(docs), "doc_id")
    assert set(deduplicated) == {(class_id,) for _, class_id, _ in expected}


def test_counts_near_identical_docs_without_pairwise_verification(spark, monkeypatch):
    verified_row_counts = []
    original_verify = jaccard._verified_links

    def verify_spy(similarity, tiled):
        verified_row_counts.append(tiled.count())
        return original_verify(similarity, tiled)

    monkeypatch.setattr(jaccard, "_verified_links", verify_spy)
    template = generate_text("template", 100)
    docs = spark.range(6000).selectExpr(
        "id as doc_id", f"concat('{template} ', id) as text"
    )
    class_counts = jaccard.jaccard_join(docs).groupBy("class_id", "n_links").count()
    assert collect_sorted_tuples(class_counts) == [(0, 5999, 6000)]
    assert sum(verified_row_counts) == 0


def test_supports_custom_threshold_and_shingle_length(spark):
    rows = list(
        enumerate(
            text for seed in range(20) for text in generate_variants(seed, 4, 40, 9)
        )
    )
    result = jaccard.jaccard_join(documents(spark, rows), SimilarityConfig(0.5, 2))
    assert Counter(collect_sorted_tuples(result)) == reference_jaccard_join(
        rows, 0.5, 2
    )


def test_deduplication_keeps_first_row_per_class(spark):
    template = generate_text("template", 100)
    other = generate_text("other", 100)
    near_duplicates = [
        (doc_id, f"{template} {doc_id}", "a") for doc_id in range(10, 1500)
    ]
    expected = [
        (9, template, "b"),
        (9, other, "c"),
        (None, generate_text("alone", 9), None),
        (3, None, "a"),
    ]
    duplicates = [
        (None, template, "a"),
        (4, "", "a"),
        *near_duplicates,
        *expected[1:3] * 1500,
    ]
    docs = add_extra_columns(documents(spark, duplicates + expected))
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        collect_sorted_tuples(deduplicated, "doc_id", "text", "source")
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert jaccard.jaccard_join(documents(spark, [])).count() == 0


def test_matches_reference_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    classes = jaccard.near_duplicate_classes(spark, sample_dir)
    assert Counter(collect_sorted_tuples(classes)) == reference_jaccard_join(rows)
