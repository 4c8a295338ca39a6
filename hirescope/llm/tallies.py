"""Counts by integer key, pre-aggregated in tasks and shuffled as compressed columnar blocks.

A corpus has almost as many distinct n-grams as words. As Spark rows they would take several times
the space of the text; as blocks they take less than the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from hirescope.llm.hash_arrays import narrowed, shard_ranges
from hirescope.llm.words import chain

BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "rows": pa.int64(), "columns": pa.list_(pa.binary())}
)


def key_hashes(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return one hash per row of the given key columns."""
    hashes = np.ones(len(keys[0]), np.uint64)
    for column in keys:
        hashes = chain(hashes, column.astype(np.uint64, copy=False))
    return hashes


@dataclass(frozen=True)
class CountTable:
    """A columnar table of ``keys`` and ``counts``, each a list of unsigned integer columns."""

    keys: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    @classmethod
    def from_blocks(cls, blocks: pa.Table, num_key_columns: int) -> Self:
        """Decompress and concatenate blocks that follow ``BLOCK_SCHEMA``."""
        decompress = zstandard.ZstdDecompressor().decompress
        decoded_blocks = []
        for block in blocks.to_pylist():
            planes = (
                np.frombuffer(decompress(column), np.uint8)
                for column in block["columns"]
            )
            values = (buffer.reshape(-1, block["rows"]).T.copy() for buffer in planes)
            decoded_blocks.append(
                [array.view(f"<u{array.shape[1]}").ravel() for array in values]
            )
        columns = [np.concatenate(column) for column in zip(*decoded_blocks)]
        return cls(columns[:num_key_columns], columns[num_key_columns:])

    def summed(self) -> tuple[Self, np.ndarray]:
        """Sum the counts by key and return the table, sorted by key hash, with those hashes."""
        hashes = key_hashes(self.keys)
        order = np.argsort(hashes)
        hashes = hashes[order]
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sums = (
            np.add.reduceat(column[order], group_starts, dtype=np.uint64)
            for column in self.counts
        )
        key_indices = order[group_starts]
        aggregated = type(self)(
            [column[key_indices] for column in self.keys], list(map(narrowed, sums))
        )
        return aggregated, hashes[group_starts]

    def to_blocks(self, shard_bits: int) -> pa.RecordBatch:
        """Sum the counts by key and encode them as one ``BLOCK_SCHEMA`` row per shard.

        Each block is sorted by its first key and split into byte planes for better zstd compression.
        """
        aggregated, hashes = self.summed()
        low_bits_mask = np.uint64(2 ** (64 - shard_bits) - 1)
        sort_keys = (
            hashes & ~low_bits_mask
            | aggregated.keys[0].astype(np.uint64) & low_bits_mask
        )
        order = np.argsort(sort_keys)
        columns = [
            narrowed(column)[order] for column in (*aggregated.keys, *aggregated.counts)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            {
                "shard": shard,
                "rows": row_slice.stop - row_slice.start,
                "columns": [
                    _compress_column(column[row_slice], compressor)
                    for column in columns
                ],
            }
            for shard, row_slice in shard_ranges(sort_keys[order], shard_bits)
        ]
        return pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)


def _compress_column(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    stream = compressor.compressobj(values.nbytes)
    planes = values.view(np.uint8).reshape(len(values), -1).T
    # Flush a zstd block after each byte plane so that each plane gets its own entropy coding.
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        stream.compress(plane.tobytes()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join([*chunks, stream.flush()])
