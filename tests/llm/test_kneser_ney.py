"""Tests for the Kneser-Ney language model against a textbook reference implementation."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from hirescope.llm import kneser_ney
from hirescope.llm.kneser_ney import (
    LanguageModel,
    language_model_scores,
    train_language_model,
)
from hirescope.storage.direct import DirectFolder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

START, END = "start marker", "end marker"


def tokenize(text):
    return [
        *split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.contexts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = kneser_ney.discounts(
                [n[1], n[2], n[3], n[4]]
            ).tolist()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        if ngram[:-1] not in self.contexts:
            backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
            self.contexts[ngram[:-1]] = backoff_mass, sum(next_counts.values())
        backoff_mass, total = self.contexts[ngram[:-1]]
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / total

    def figures(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), base_score, score), rel=1e-9
        )


def figures(row):
    return row.n_tokens, row.n_known, row.base_score, row.score


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.discounts([100, 50, 20, 10]).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert kneser_ney.discounts([1, 1, 90, 1]).tolist() == [0, 0.5, 1, 1.5]
    assert kneser_ney.discounts([5, 0, 0, 0]).tolist() == [0, 0.5, 1, 1.5]


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(seed, 200, 12) for seed in range(10)], 3)
    for context in (
        (START, START),
        ("w1é", "w2é"),
        ("unseen", "w3é"),
        ("unseen", "unseen"),
    ):
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_sharded_model_scores_match_reference(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_SHARD_TEXT_BYTES", 50_000)
    train_rows = [(seed, generate_text(seed, 20 * seed, 15)) for seed in range(30)] + [
        (30, "</s> <s> W1é w1É")
    ]
    train_rows += [row for row in make_edge_case_rows() if row[0] != 905] + [
        (31, generate_text("long", 20_000, 400))
    ]
    held_out_rows = [(seed, generate_text(seed, 50, 18)) for seed in range(40, 50)]
    train_language_model(
        add_extra_columns(documents(spark, train_rows)), str(tmp_path), order
    )
    docs = add_extra_columns(documents(spark, train_rows + held_out_rows))
    scored = LanguageModel.load(spark, str(tmp_path)).score(docs).collect()
    reference = ReferenceModel([row[1] for row in train_rows], order)
    assert len(scored) == len(train_rows + held_out_rows)
    for row in scored:
        assert figures(row) == reference.figures(row.text)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_unmounted_model_is_copied_to_workers(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, "a b c"), (2, "c b a")])
    model = train_language_model(docs.filter("doc_id = 1"), str(tmp_path), order=2)
    mounted_scores = collect_sorted_tuples(model.score(docs), "doc_id", "score")
    monkeypatch.setattr(DirectFolder, "is_mounted", False)
    assert collect_sorted_tuples(model.score(docs), "doc_id", "score") == mounted_scores
    assert mounted_scores[0][1] > mounted_scores[1][1]


def test_handles_empty_inputs(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).count() == 0
    assert figures(model.score(documents(spark, [(1, "a b")])).first()) == (3, 0, 0, 0)


def test_held_out_scores_match_reference_on_sample(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )
    scored = [
        row
        for row in language_model_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in scored} == held_out_ids
    assert {row.train_tokens for row in scored} == {reference.words.total()}
    assert all(figures(row) == reference.figures(texts[row.doc_id]) for row in scored)
    assert sum(row.score for row in scored) > sum(row.base_score for row in scored)
