"""Tests for mixing sources on a low-discrepancy schedule."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from hirescope.llm.mixing import (
    MixConfig,
    golden_ratio_stride,
    mix_blocks,
    mix_documents,
    plan_mix,
    source_mix,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

RECIPE = MixConfig((5, 2, 1), volume=1.5, max_epochs=2, block_words=16)


def compute_expected_targets(text_source_pairs):
    """Return target word counts, capping one source at a time and redistributing the excess."""
    word_counts = Counter()
    for text, source in text_source_pairs:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        scale = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if scale * weights[source] > 2 * word_counts[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 2 * word_counts[over_cap[0]]
        del weights[over_cap[0]]


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 4096, 30_030])
def test_every_schedule_prefix_approximates_weights(slots):
    points = np.arange(slots) * golden_ratio_stride(slots) % slots
    assert sorted(points) == list(range(slots))
    for share in (slots // 2, slots // 7, slots // 100):
        assert np.abs(np.cumsum((points < share) - share / slots)).max() < 5


@pytest.mark.usefixtures("as_if_large")
def test_plan_mix_meets_targets_with_fixed_size_blocks(spark):
    rows = [
        (n, generate_text(n, 5 + n % 90), ["hot", "hot", "Z", "b", None][n % 5])
        for n in range(300)
    ]
    rows += [row for row in make_edge_case_rows() if row[0] != 905] + [
        (300, "", "wordless")
    ]
    mix = plan_mix(add_extra_columns(documents(spark, rows)), RECIPE)
    targets = compute_expected_targets(row[1:] for row in rows)
    assert dict(
        collect_sorted_tuples(mix.sources, "source", "target")
    ) == pytest.approx(targets)

    source_by_row = dict(collect_sorted_tuples(mix.documents, "row", "source"))
    slot_offsets = defaultdict(list)
    epoch_offsets = defaultdict(list)
    sampled_words = Counter()
    for piece in mix.pieces.collect():
        source = source_by_row[piece.row]
        slot_offsets[piece.slot, source] += range(
            piece.offset, piece.offset + piece.words
        )
        epoch_offsets[piece.row, piece.epoch] += range(
            piece.first_word, piece.first_word + piece.words
        )
        sampled_words[source] += piece.words
        assert piece.first_word + piece.words <= piece.size and piece.epoch in (0, 1)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    for offsets in (*slot_offsets.values(), *epoch_offsets.values()):
        assert sorted(offsets) == list(range(len(offsets)))
    assert sorted(slot for slot, _ in slot_offsets) == list(range(len(slot_offsets)))
    assert sum(len(offsets) != 16 for offsets in slot_offsets.values()) <= len(targets)
    is_hot = np.array([source == "hot" for _, source in sorted(slot_offsets)])
    assert np.abs(np.cumsum(is_hot - is_hot.mean())).max() < 5


def test_mix_documents_keeps_whole_documents_and_is_deterministic(spark):
    rows = [(n, generate_text(n, 10), "abc"[n % 3]) for n in range(90)] + [
        (None, generate_text(0, 10), None)
    ] * 10
    config = MixConfig(
        {"a": 9, "b": 3, None: 100}, volume=0.8, max_epochs=2, block_words=16
    )
    docs_df = add_extra_columns(documents(spark, rows))
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    sampled_rows = collect_sorted_tuples(mixed_df, "doc_id", "text", "source")
    assert Counter(source for *_, source in sampled_rows) == {
        "a": 45,
        "b": 15,
        None: 20,
    }
    assert {row for row in rows if row[2] == "a"} < set(sampled_rows) < set(rows)
    remixed_df = mix_documents(
        add_extra_columns(documents(spark, rows[::-1], 5)), config
    )
    assert collect_sorted_tuples(remixed_df, "doc_id", "text", "source") == sampled_rows


@pytest.mark.usefixtures("as_if_large")
def test_single_epoch_blocks_reconstruct_every_document(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 37).replace(". ", ".\n\n"), "a") for n in range(30)),
    ]
    config = MixConfig((1,), block_words=50)
    blocks = sorted(
        mix_blocks(add_extra_columns(documents(spark, rows)), config).collect()
    )
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    sizes_by_source = defaultdict(list)
    text_by_document = defaultdict(str)
    for block in blocks:
        assert block.words == sum(
            len(split_words(passage.text)) for passage in block.passages
        )
        sizes_by_source[block.source].append(block.words)
        for doc_id, text in block.passages:
            text_by_document[doc_id, block.source] += text
    assert all(set(sizes[:-1]) <= {50} for sizes in sizes_by_source.values())
    nonblank_counts = Counter(row for row in rows if split_words(row[1]))
    assert text_by_document == {
        (n, source): text * count
        for (n, text, source), count in nonblank_counts.items()
    }


@pytest.mark.parametrize(
    "settings",
    [((),), ((0, 0),), ({"a": -1, "b": 2},), ((1,), float("nan")), ((1,), 1.0, 0)],
)
def test_mix_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(*settings)


def test_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), RECIPE).count() == 0
    assert mix_blocks(documents(spark, []), RECIPE).count() == 0


def test_long_document_spans_multiple_blocks(spark):
    pieces_df = plan_mix(documents(spark, [(1, "word " * 160_000, "a")]), RECIPE).pieces
    assert collect_sorted_tuples(pieces_df.groupBy("epoch", "words").count()) == [
        (0, 16, 10_000),
        (1, 16, 5000),
    ]


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    mixed_rows = source_mix(spark, sample_dir).collect()
    targets = compute_expected_targets((doc["text"], doc["source"]) for doc in docs)
    sampled_words = Counter()
    expected_sizes = {(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs}
    assert {row[:2] for row in mixed_rows} == expected_sizes
    for row in mixed_rows:
        assert 0 <= row.taken <= 2 * row.size and row.target == pytest.approx(
            targets[row.source]
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
