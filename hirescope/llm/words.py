"""Words: as columns, and as 64-bit hashes computed straight from Arrow buffers."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Working arrays take several times the size of their text, and are fastest while they fit a cache.
_SLICE_BYTES = 1 << 20

# Words are hashed together, eight bytes at a time, up to this length. Longer ones go one by one.
_SHORT_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class RaggedArray(NamedTuple):
    """Several arrays laid end to end: number ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each array."""
        return np.diff(self.bounds)

    def run(self, number: int) -> np.ndarray:
        """One of the arrays."""
        return self.values[self.bounds[number] : self.bounds[number + 1]]


def text_or_empty(column: str = "text") -> Column:
    """A text column with '' for null."""
    return F.coalesce(column, F.lit(""))


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.array_size(split_words(text)).cast("long")


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    # Splits at one plain character cost a fraction of a pattern, which few texts need.
    has_rare_space = F.greatest(*map(text.contains, "\t\v\f\r"))
    spaced = F.when(
        has_rare_space, F.regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(F.array_join(F.split(text, "\n"), " "))
    return F.array_remove(F.split(spaced, " "), "")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where arrays of these sizes begin when laid end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all the ranges with these starts and sizes, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(first * _GOLDEN_GAMMA + second)


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position that has so many left."""
    count = max(len(words) - length + 1, 0)
    hashes = words[:count].copy()
    for offset in range(1, length):
        hashes *= _GOLDEN_GAMMA
        hashes += words[offset : offset + count]
    return mix64(hashes)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """The first and end index of consecutive groups whose sizes add up to about ``limit``."""
    _, firsts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)
    return pairwise([*firsts.tolist(), len(sizes)])


def text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``limit`` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[first:end] for first, end in chunk_bounds(sizes, limit))


def row_slices(
    batches: Iterator[pa.RecordBatch], limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text`` or less."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[first:end] for first, end in chunk_bounds(sizes, limit))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each text, without copying them. A null has none."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """The hashes of the runs of characters other than ASCII white space in each text."""
    data, _ = text = utf8_bytes(texts)
    return _hash_masked_words(text, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_bare_words(texts: pa.Array) -> RaggedArray:
    """The hashes of the lower-cased words of each text, which punctuation also separates."""
    data, _ = text = utf8_bytes(pc.utf8_lower(texts))
    in_word = _IS_LETTER_BYTE[data]
    # In UTF-8, the signs of Latin-1 begin with C2, and dashes, quotes and spaces with E2 80.
    signs = np.flatnonzero(data[:-1] == 0xC2)
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_word[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
    return _hash_masked_words(text, in_word)


def _hash_masked_words(text: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[:-1] & in_word[1:]
    joined[text.bounds] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    sizes = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts

    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(in_word) + 1, "<u8", padded, strides=(1,))
    hashes = chain(
        sizes.view(np.uint64),
        eight_from[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    longer = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        left = sizes[longer] - offset
        further = (
            eight_from[starts[longer] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[longer] = chain(hashes[longer], further)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            padded[starts[word] : starts[word] + sizes[word]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, text.bounds))
