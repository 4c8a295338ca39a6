"""The array code that runs inside tasks, against plain Python."""

import os
import re
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from hirescope.llm import alignment, encoding, hash_arrays, signatures, tiles, words
from hirescope.llm.tallies import CountTable
from hirescope.storage.direct import DirectFolder
from tests.llm.corpus import generate_text, split_words

TEXT_FRAGMENTS = [
    *"abZé×÷1.,' \n\t\r\x00\x1c",
    "'s",
    "'ll",
    " ",
    "\u0085",
    " ",
    "　",
    "😀",
]
TEXT_FRAGMENTS += [" ", " ", "日", "  ", "abcdefgh", "x" * 64, "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
)
FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@FAST_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    hashed = words.hash_words(pa.array(["sliced off", *texts], pa.string())[1:])
    spelt = [word for text in texts for word in split_words(text)]
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(spelt))
        == len(set(hashed.values))
        == len(set(zip(spelt, hashed.values)))
    )


def test_bare_words_ignore_case_and_punctuation():
    hashed = words.hash_bare_words(pa.array(["l été x2 日本", "«L’ÉTÉ» — (x2)… 日本"]))
    assert hashed.run(0).tolist() == hashed.run(1).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_gives_the_ids_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 300)
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = encoding.Encoder(definition)
    library = Tokenizer.from_str(definition)

    @settings(FAST_SETTINGS, max_examples=400)
    @given(TEXTS_STRATEGY)
    def compare(texts):
        ids = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.run(number).tolist() for number in range(len(texts))] == expected

    compare()


@FAST_SETTINGS
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_equals_the_full_table(item, passage):
    table = Counter()
    for (i, a), (j, b) in product(enumerate(item), enumerate(passage)):
        paired = table[i - 1, j - 1] + (2 if a == b else -1)
        table[i, j] = max(0, paired, table[i - 1, j] - 1, table[i, j - 1] - 1)
    item, passage = np.array(item), np.array(passage)
    score, item_end, end = alignment.find_alignment_end(item, passage)
    start = alignment.find_alignment_start(item, passage, item_end, end)
    assert score == max(table.values(), default=0)
    assert score == alignment.find_alignment_end(item, passage[start:end])[0]


@pytest.mark.parametrize(
    ("size", "shard_bits", "check_bytes"), [(1, 0, 4), (9, 3, 8), (5000, 2, 4)]
)
def test_hash_arrays_find_what_they_hold_and_nothing_else(
    tmp_path, size, shard_bits, check_bytes
):
    rng = np.random.default_rng(size)
    hashes, absent = np.sort(rng.integers(0, 2**64, (2, size), np.uint64))
    columns = rng.integers(1, [[4], [2**40]], (2, size))
    folder = DirectFolder(fs.LocalFileSystem(), str(tmp_path))
    files = {}
    for shard, part in hash_arrays.shard_ranges(hashes, shard_bits):
        with folder.create(files.setdefault(shard, f"{shard}.arrow")) as file:
            hash_arrays.write_shard(
                file, hashes[part], columns[:, part], shard_bits, check_bytes
            )
    table = hash_arrays.HashTable(folder, files, shard_bits)
    asked = rng.integers(0, size, 3 * size)
    assert (table.get(hashes[asked], 2) == columns[:, asked]).all()
    assert not table.get(absent, 2).any()


def test_tallies_keep_their_sums_through_blocks():
    rng = np.random.default_rng(0)
    first, second, counts = rng.integers(0, [[30], [3], [200]], (3, 4000), np.uint64)
    second = second << np.uint64(62)
    blocks = CountTable([first, second], [counts.astype(np.uint8)]).to_blocks(3)
    tally, _ = CountTable.from_blocks(pa.Table.from_batches([blocks] * 2), 2).summed()
    expected = Counter()
    for *key, count in zip(first, second, counts.tolist()):
        expected[tuple(key)] += 2 * count
    assert dict(zip(zip(*tally.keys), tally.counts[0])) == expected


def test_tiles_stand_for_pairs_within_one_block_or_between_two():
    sides = [0, 0, 0, -1, -1, 1, 1, 1, 1]
    rows = pa.record_batch({"tile": [-5] * 3 + [0] * 4 + [7] * 2, "side": sides})
    regrouped = list(
        tiles.align_batches_to_tiles(iter([rows[:2], rows[2:4], rows[4:]]))
    )
    assert list(map(len, regrouped)) == [3, 4, 2]
    pairs = np.vstack(list(tiles.pairs_in_tiles(rows)))
    assert list(map(tuple, pairs)) == [
        *combinations(range(3), 2),
        *product((3, 4), (5, 6)),
    ]


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(160, 0.995, 1), (100, 0, 0.005)]
)
def test_pruning_keeps_pairs_at_the_threshold_and_drops_distant_ones(
    shared, least, most
):
    similarity = signatures.SimilarityConfig(shingle_words=1)
    own = (200 - shared) // 2
    spelt = [
        re.findall(r"\w+", generate_text(seed, 200, 10**9)) for seed in range(1000)
    ]
    texts = [" ".join(part) for each in spelt for part in (each[own:], each[:-own])]
    values, _ = similarity.sign(similarity.shingles(pa.array(texts)))
    pairs = np.arange(len(texts)).reshape(-1, 2)
    survivors = signatures.prune_candidates(
        pairs, np.ascontiguousarray(values), similarity.least_matches()
    )
    assert least <= len(survivors) / len(pairs) <= most


@pytest.mark.parametrize("count", [3, 30])
def test_exact_similarity_for_few_and_for_many_pairs(count):
    rng = np.random.default_rng(count)
    sets = [
        np.unique(rng.integers(0, 6000, rng.integers(1, 3000))) for _ in range(count)
    ]
    pairs = list(combinations(range(count), 2))
    expected = [
        len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]}) for a, b in pairs
    ]
    assert signatures.exact_jaccard(np.array(pairs), sets).tolist() == expected
