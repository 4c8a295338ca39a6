"""Detection of benchmark items in training text, including edited copies.

A *seed* is an n-gram from an item that is too rare to occur in a document by chance. Seed matches
produce candidate (passage, item) pairs, which are scored with Smith-Waterman alignment. Items are
broadcast in blocks of bounded size, so the corpus text is only scanned and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.llm.alignment import (
    MATCH_SCORE,
    find_alignment_end,
    find_alignment_start,
)
from hirescope.llm.rows import digest, checkpoint
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    hash_bare_words,
    ngram_hashes,
    concat_ranges,
    row_slices,
)
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_key": "string",
        "doc_id": "int64",
        "item_id": "int64",
        "score": "int64",
        "similarity": "double",
        "first_word": "int64",
        "end_word": "int64",
    }
)

# A seed is the shortest rare n-gram among these lengths. The longest is always considered rare.
_SEED_LENGTHS = (3, 4, 6, 8)

# Number of hash buckets for word counts. A collision only makes a word appear more frequent.
_WORD_BUCKETS = 1 << 16

# An n-gram shared by more items than this is template text, such as a standard question prompt.
_TEMPLATE_ITEMS = 16


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a passage as a copy of an item.

    The alignment must reach ``min_similarity`` times the exact-match score, and at least the score
    of ``min_words`` matching words (or of the whole item, if shorter). The score of ``sure_words``
    matching words is sufficient for an item of any length. An n-gram is rare if its probability
    under a unigram model of the corpus is below ``2 ** -seed_bits``. A template shared by many
    items is only a leak on its own for items of which it covers at least ``min_similarity``.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_bits: float = 28.0

    def needed_score(self, item_length: int) -> float:
        """Return the minimum score that flags an item of ``item_length`` words as leaked."""
        required_words = max(
            self.min_similarity * item_length, min(self.min_words, item_length)
        )
        return MATCH_SCORE * min(required_words, self.sure_words)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Reports the best alignment's ``score``, its ``similarity`` as a fraction of the exact-match
    score, and its ``first_word`` and ``end_word`` in the document. ``doc_key`` is a digest of the ID
    and text. Case and punctuation are ignored. The corpus is scanned once to count words, and once
    per ``block_bytes`` of items. Only one block is collected and broadcast at a time.

    Null and empty texts never match, nor do items under three words, or under eight with no rare
    n-gram. Duplicate documents produce duplicate rows, while items are deduplicated. Null IDs are
    passed through, other columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        _doc_key().alias("doc_key"), F.col("doc_id").cast("long"), "text"
    )
    items = checkpoint(items.select(F.col("item_id").cast("long"), "text").distinct())
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    word_surprisal = _compute_word_surprisal(texts.select("text"))

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _SeedIndex(
            block_items.dropna(subset="text").toArrow(), word_surprisal, rules
        )
        # Unlike default broadcast pickling, cloudpickle ships the class to executors that lack it.
        broadcast_index = spark.sparkContext.broadcast(cloudpickle.dumps(index))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_index = cloudpickle.loads(broadcast_index.value)
            for batch in row_slices(batches):
                if matches := list(local_index.leaks(hash_bare_words(batch["text"]))):
                    row_indices, *match_cols = map(list, zip(*matches))
                    id_cols = (
                        batch.select(["doc_key", "doc_id"]).take(row_indices).columns
                    )
                    yield pa.record_batch([*id_cols, *match_cols], schema=_LEAKS_SCHEMA)

        leaks = checkpoint(
            texts.mapInArrow(scan_partition, from_arrow_schema(_LEAKS_SCHEMA))
        )
        broadcast_index.destroy()
        return leaks

    leaks = find_block_leaks(0)
    for block_id in range(1, n_blocks):
        leaks = leaks.union(find_block_leaks(block_id))
    return leaks


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the other rows unchanged."""
    contaminated_keys = checkpoint(
        find_leaks(docs, items, rules).select("doc_key").distinct()
    )
    keyed_docs = docs.select(
        _doc_key().alias("doc_key"), F.struct("*").alias("document")
    )
    return lookup_join(keyed_docs, contaminated_keys, ["doc_key"], "left_anti").select(
        "document.*"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the best-matching benchmark item for each document."""
    docs = read_corpus(spark, data_dir)
    leaks = find_leaks(
        repartition_small_input(docs), read_corpus(spark, data_dir, "benchmark")
    )
    best_match = F.max(
        F.struct("similarity", "item_id", "first_word", "end_word")
    ).alias("closest")
    doc_matches = leaks.groupBy("doc_key").agg(best_match)
    annotated_docs = lookup_join(
        docs.select("doc_id", _doc_key().alias("doc_key")), doc_matches, ["doc_key"]
    )
    return annotated_docs.select(
        "doc_id", F.isnotnull("closest").alias("contaminated"), "closest.*"
    )


class _SeedIndex:
    """A block of tokenized items and an inverted index of their seeds, sorted by hash."""

    def __init__(
        self, items: pa.Table, word_surprisal: np.ndarray, rules: LeakRules
    ) -> None:
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._items = hash_bare_words(items["text"].combine_chunks())
        ngrams = _find_seed_ngrams(self._items, word_surprisal, rules.seed_bits)
        seeds = _drop_template_seeds(
            ngrams, self._items, rules.min_similarity
        ).sort_values("item")
        seed_counts = np.bincount(seeds["item"], minlength=len(self._item_ids))
        self._own_seeds = RaggedArray(
            seeds["seed"].to_numpy(), sizes_to_offsets(seed_counts)
        )
        seeds = seeds.sort_values("seed")
        self._seeds = seeds["seed"].to_numpy()
        self._owners = seeds["item"].to_numpy()
        # This sparse prefilter rejects most n-grams in one lookup, avoiding a binary search.
        self._shift = 60 - max(len(seeds), 1 << 14).bit_length()
        self._may_be_seed = np.zeros(1 << (64 - self._shift), bool)
        self._may_be_seed[self._seeds >> self._shift] = True

    def leaks(self, texts: RaggedArray) -> Iterator[tuple]:
        """Yield (text index, item ID, score, similarity, first word, end word) for each leak."""
        hits = self._hits(texts)
        positions = hits["at"].to_numpy()
        seeds = hits["seed"].to_numpy()
        for text_idx, hit_indices in hits.groupby("text").indices.items():
            for item_idx in self._items_with(seeds[hit_indices]):
                item_words = self._items.run(item_idx)
                seed_positions = positions[
                    hit_indices[
                        np.isin(seeds[hit_indices], self._own_seeds.run(item_idx))
                    ]
                ]
                if best := self._best_copy(
                    item_words, texts.run(text_idx), np.unique(seed_positions)
                ):
                    score, start, end = best
                    yield text_idx, self._item_ids[
                        item_idx
                    ], score, score / MATCH_SCORE / len(item_words), start, end

    def _hits(self, texts: RaggedArray) -> pd.DataFrame:
        """Return one (``text``, ``at``, ``seed``) row per hit, even if items share the seed."""
        frames = []
        for length in _SEED_LENGTHS:
            hashes = ngram_hashes(texts.values, length)
            positions = np.flatnonzero(
                self._may_be_seed[(hashes >> self._shift).view(np.int64)]
            )
            text_indices = np.searchsorted(texts.bounds, positions, "right") - 1
            _, item_counts = self._owner_ranges(hashes[positions])
            hits = pd.DataFrame(
                {
                    "text": text_indices,
                    "at": positions - texts.bounds[text_indices],
                    "seed": hashes[positions],
                }
            )
            frames.append(
                hits[
                    (item_counts > 0)
                    & (positions + length <= texts.bounds[text_indices + 1])
                ]
            )
        return pd.concat(frames, ignore_index=True)

    def _items_with(self, seeds: np.ndarray) -> np.ndarray:
        return np.unique(
            self._owners[concat_ranges(*self._owner_ranges(np.unique(seeds)))]
        )

    def _owner_ranges(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = (
            self._seeds.searchsorted(seeds, side) for side in ("left", "right")
        )
        return starts, ends - starts

    def _best_copy(
        self, item_words: np.ndarray, doc_words: np.ndarray, seed_positions: np.ndarray
    ) -> tuple | None:
        """Return the best alignment around the seed positions that meets the threshold, if any."""
        # Beyond three times the item length, gap penalties outweigh the maximum possible score.
        max_span = 3 * len(item_words)
        min_score = self._rules.needed_score(len(item_words))
        best = None
        for cluster in np.split(
            seed_positions, np.flatnonzero(np.diff(seed_positions) > 2 * max_span) + 1
        ):
            start = max(int(cluster[0]) - max_span, 0)
            passage = doc_words[start : cluster[-1] + max_span]
            if MATCH_SCORE * np.isin(item_words, passage).sum() < min_score:
                continue
            score, item_end, passage_end = find_alignment_end(item_words, passage)
            if score >= min_score:
                best = (
                    score,
                    start
                    + find_alignment_start(item_words, passage, item_end, passage_end),
                    start + passage_end,
                )
                min_score = score + 1
        return best


def _doc_key() -> Column:
    return digest(F.col("doc_id"), F.col("text"))


def _bucket_indices(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(_WORD_BUCKETS - 1)).view(np.int64)


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute the surprisal in bits of each hash bucket from corpus-wide word counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in row_slices(batches):
            counts += np.bincount(
                _bucket_indices(hash_bare_words(batch["text"]).values),
                None,
                _WORD_BUCKETS,
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["cell", "words"]
        )

    bucket_totals = (
        texts.mapInArrow(count_words, "cell long, words long")
        .groupBy("cell")
        .sum("words")
        .toArrow()
    )
    counts = np.ones(_WORD_BUCKETS)
    counts[bucket_totals[0].to_numpy()] += bucket_totals[1].to_numpy()
    return np.log2(counts.sum() / counts)


def _find_seed_ngrams(
    items: RaggedArray, word_surprisal: np.ndarray, seed_bits: float
) -> pd.DataFrame:
    """Return the ``seed`` starting at each word, if any, with its ``item``, offset and ``length``."""
    cumulative_surprisal = np.concatenate(
        [[0], np.cumsum(word_surprisal[_bucket_indices(items.values)])]
    )
    item_indices = np.repeat(np.arange(len(items.sizes)), items.sizes)
    positions = np.arange(len(item_indices))
    frames = []
    for length in _SEED_LENGTHS:
        positions = positions[
            positions + length <= items.bounds[item_indices[positions] + 1]
        ]
        surprisal = (
            cumulative_surprisal[positions + length] - cumulative_surprisal[positions]
        )
        is_rare = (surprisal >= seed_bits) | (length == _SEED_LENGTHS[-1])
        seed_positions = positions[is_rare]
        positions = positions[~is_rare]
        seeds = ngram_hashes(items.values, length)[seed_positions]
        columns = {
            "seed": seeds,
            "item": item_indices[seed_positions],
            "at": seed_positions,
            "length": length,
        }
        frames.append(pd.DataFrame(columns))
    return pd.concat(frames, ignore_index=True)


def _drop_template_seeds(
    ngrams: pd.DataFrame, items: RaggedArray, min_similarity: float
) -> pd.DataFrame:
    """Return the distinct (``seed``, ``item``) pairs, excluding template n-grams.

    An item keeps them if it has no rarer seed, or if they cover at least ``min_similarity`` of it.
    """
    item_counts = ngrams.groupby("seed")["item"].transform("nunique")
    min_item_counts = item_counts.groupby(ngrams["item"]).transform("min")
    is_template = (
        item_counts > np.maximum(min_item_counts, _TEMPLATE_ITEMS)
    ).to_numpy()
    is_covered = np.zeros(len(items.values), bool)
    is_covered[
        concat_ranges(*ngrams.loc[is_template, ["at", "length"]].to_numpy(np.int64).T)
    ] = True
    has_min_coverage = (
        np.diff(sizes_to_offsets(is_covered)[items.bounds])
        >= min_similarity * items.sizes
    )
    return ngrams.loc[
        ~is_template | has_min_coverage[ngrams["item"]], ["seed", "item"]
    ].drop_duplicates()
