"""Encode texts as token ids with the ``tokenizers`` library, caching each distinct word's ids."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hirescope.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    text_slices,
    utf8_bytes,
)

# Half of the segment cache is evicted when the cached text exceeds this size.
_REMEMBERED_BYTES = 12 << 20

# The tokenizer uses about 100 bytes of memory per input byte in a batch.
_LIBRARY_BATCH_BYTES = 32 << 10


class Encoder:
    """Caching encoder whose output exactly matches tokenizing whole texts without special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split there and only uncached
    segments are sent to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_at_words = _is_plain_byte_level(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._pieces = pa.array([], pa.large_string())
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces an empty sequence."""
        text_bytes = utf8_bytes(texts)
        offsets = self._cuts(texts, text_bytes)
        buffers = pa.py_buffer(offsets), pa.py_buffer(text_bytes.values)
        cache_indices = self._remember(
            pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        )
        starts = self._ids.bounds[cache_indices]
        sizes = self._ids.bounds[cache_indices + 1] - starts
        ids = self._ids.values[concat_ranges(starts, sizes)]
        return RaggedArray(
            ids, sizes_to_offsets(sizes)[np.searchsorted(offsets, text_bytes.bounds)]
        )

    def _cuts(self, texts: pa.Array, text: RaggedArray) -> np.ndarray:
        is_boundary = np.zeros(len(text.values) + 1, bool)
        if self._cuts_at_words:
            is_boundary[2:-1] = _word_boundary_mask(text.values)
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text.bounds[row] : text.bounds[row + 1]] = False
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any new segments, then return the cache index of every segment."""
        while self._pieces.nbytes - 8 * len(self._pieces) > _REMEMBERED_BYTES:
            # Keep the older half: segments seen first tend to be the most frequent.
            self._pieces = self._pieces[: len(self._pieces) // 2]
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, segments]).dictionary_encode()
        self._pieces = dict_array.dictionary
        # Arrow would otherwise retain the hash table's memory, which may never be reused.
        pa.default_memory_pool().release_unused()
        values = [self._ids.values[: self._ids.bounds[n_cached]]]
        sizes = [self._ids.sizes[:n_cached]]
        for batch in text_slices(self._pieces[n_cached:], _LIBRARY_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            sizes.append(np.fromiter(map(len, ids), np.int64))
        self._ids = RaggedArray(
            np.concatenate(values), sizes_to_offsets(np.concatenate(sizes))
        )
        return dict_array.indices.to_numpy()[n_cached:]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ``data[2:]`` that the byte-level pre-tokenizer always splits before.

    It splits between a letter and an ASCII non-letter, and at the start of a whitespace run.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # In UTF-8, 0xC3 is the lead byte of accented letters and the multiplication and division signs.
    after_letter = is_letter[1:-1] | (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_after_space = (
        (prev2 == 0xC2) | (prev2 == 0x80) | (prev2 == 0x81) | (prev2 == 0x9A)
    )
    after_non_space = (prev > 0x20) & ((prev < 0x80) | ~maybe_after_space)
    is_space = (current == 0x20) | (current == 0x0A)
    return after_letter & (current < 0x80) & ~is_letter[2:] | after_non_space & is_space
