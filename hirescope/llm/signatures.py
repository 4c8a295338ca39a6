"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012) on one-byte MinHash values
(Li and König, WWW 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirescope.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    chain,
    hash_words,
    ngram_hashes,
    concat_ranges,
)

HASHES = 192

# Number of signature values compared per pruning step.
_STEP = 32

# Probability that different MinHash values collide when truncated to one byte.
_CHANCE_MATCH = 1 / 256

_POSTERIOR_GRID = 4000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    A shingle is an n-gram of ``shingle_words`` lowercased words, split on ASCII whitespace and
    stored as a 64-bit hash. A shorter text is a single shingle. ``tolerance`` bounds two
    false-negative risks for a pair at the threshold: the probability of sharing no LSH band, and
    the posterior probability of reaching the threshold when pruned. Both drop quickly above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle hashes of each text in order, including duplicates."""
        words = hash_words(pc.utf8_lower(texts))
        offsets = sizes_to_offsets(np.maximum(words.sizes, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.sizes)] = words.values
        counts = np.diff(offsets) - (self.shingle_words - 1)
        hashes = ngram_hashes(padded, self.shingle_words)
        return RaggedArray(
            hashes[concat_ranges(offsets[:-1], counts)], sizes_to_offsets(counts)
        )

    def sign(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's signature of ``HASHES`` one-byte MinHash values and LSH band keys."""
        seeds = np.arange(1, HASHES + 1, dtype=np.uint64)
        values = shingles.values.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((HASHES, len(shingles.sizes)), np.uint64)
        for row, multiplier in zip(
            min_hashes, chain(seeds, seeds).astype(np.uint32) | 1
        ):
            np.multiply(values, multiplier, out=permuted)
            row[:] = np.minimum.reduceat(permuted, shingles.bounds[:-1])
        hashed = chain(seeds, min_hashes.T)
        width = self._band_width()
        bands = (
            hashed[:, : HASHES // width * width]
            .reshape(len(hashed), -1, width)
            .sum(axis=2)
        )
        return hashed.astype(np.uint8), bands.astype(np.int64)

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs to pass each pruning step.

        At that count, the posterior probability of reaching the threshold, under a uniform prior on
        the similarity, is at least the tolerance. A pair with no mismatches is never pruned.
        """
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        match_prob = similarity + (1 - similarity) * _CHANCE_MATCH
        min_matches = []
        for num_compared in range(_STEP, HASHES + 1, _STEP):
            matches = np.arange(num_compared)[:, None]
            likelihood = match_prob**matches * (1 - match_prob) ** (
                num_compared - matches
            )
            posterior = likelihood[:, similarity >= self.threshold].sum(
                1
            ) / likelihood.sum(1)
            min_matches.append(int((posterior < self.tolerance).sum()))
        return min_matches

    def _band_width(self) -> int:
        """Return the largest band width whose miss rate at the threshold is within tolerance."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (HASHES // width)
            for width in range(2, 33)
        }
        return max(
            (width for width, rate in miss_rates.items() if rate <= self.tolerance),
            default=1,
        )


def prune_candidates(
    pairs: np.ndarray, signatures: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the row index pairs that pass pruning. Each step compares only the remaining pairs."""
    matches = np.zeros(len(pairs), np.int64)
    for step, cutoff in enumerate(min_matches):
        values = signatures[:, step * _STEP : (step + 1) * _STEP]
        is_match = values[pairs[:, 0]] == values[pairs[:, 1]]
        matches += sum(np.bitwise_count(is_match.view(np.uint64)).T)
        pairs = pairs[matches >= cutoff]
        matches = matches[matches >= cutoff]
    return pairs


def distinct(shingles: np.ndarray) -> np.ndarray:
    """Return a text's shingles, sorted and deduplicated."""
    ordered = np.sort(shingles)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def exact_jaccard(pairs: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Return the Jaccard similarity of index pairs into ``sets``, arrays of distinct shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    if len(pairs) <= 4 * len(sets):
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True) for a, b in pairs
        )
        intersection_sizes = np.array([len(shingles) for shingles in intersections])
    else:
        intersection_sizes = _intersection_sizes(sets, sizes)[pairs[:, 0], pairs[:, 1]]
    return intersection_sizes / (sizes[pairs].sum(axis=1) - intersection_sizes)


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, chunk_size: int = 2048
) -> np.ndarray:
    """Compute all pairwise intersection sizes from the incidence matrix, in chunks of shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    shingles = shingles[order]
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_new[:-1] & is_new[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new[:-1][is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)))
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        counts += incidence @ incidence.T
    return counts
