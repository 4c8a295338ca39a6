"""Read-only lookup tables from 64-bit hashes to count rows, stored as memory-mapped sorted arrays.

A table is sharded by the leading bits of the hash, with one Arrow file per shard. The next bits
index a directory of buckets of about 16 entries, so only the bits after those are stored, as
fingerprints (``checks``). Most entries share a few count rows, so the rows are dictionary-encoded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from hirescope.llm.words import sizes_to_offsets
from hirescope.storage.direct import DirectFolder

_RANGE_BITS = 4


def shard_ranges(
    sorted_hashes: np.ndarray, shard_bits: int
) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard, slice)`` for each shard present in hashes sorted by their leading bits."""
    shards = sorted_hashes >> np.uint64(64 - shard_bits)
    starts = np.flatnonzero(shards[1:] != shards[:-1]) + 1
    for start, end in pairwise([0, *starts, len(shards)] if len(shards) else []):
        yield int(shards[start]), slice(start, end)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def write_shard(
    file: pa.NativeFile,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    shard_bits: int,
    check_bytes: int = 4,
) -> None:
    """Write the sorted, distinct ``hashes`` of one shard with their ``columns``.

    ``check_bytes`` is the fingerprint size. With 4 bytes, lookups of missing hashes have a false
    positive rate of 1 in 2 ** 28, regardless of table size. With 8, there are no false positives.
    """
    bucket_bits = max(len(hashes).bit_length() - _RANGE_BITS, 0)
    buckets, fingerprints = _split_hashes(
        hashes, shard_bits, bucket_bits, np.dtype(f"u{check_bytes}")
    )
    codes = np.zeros(len(hashes), np.int64)
    for column in columns:
        column_codes, unique_values = pd.factorize(column)
        codes, unique_rows = pd.factorize(codes * len(unique_values) + column_codes)
    row_indices = np.empty(len(unique_rows), np.int64)
    row_indices[codes] = np.arange(len(codes))
    arrays = {
        "directory": narrowed(
            sizes_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
        ),
        "checks": fingerprints,
        "codes": narrowed(codes),
        **{
            f"column_{i}": narrowed(column[row_indices])
            for i, column in enumerate(columns)
        },
    }
    list_arrays = (
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    )
    batch = pa.record_batch(list(list_arrays), list(arrays))
    with pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


@dataclass
class HashTable:
    """Lookup table over the shards listed in ``files``, each memory-mapped on first access."""

    folder: DirectFolder
    files: dict[int, str]
    shard_bits: int
    _mapped: dict[int, list[np.ndarray]] = field(default_factory=dict)

    def get(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the first ``width`` columns for each hash, with zeros for missing hashes."""
        # Sorted lookups touch each page only once. Packing the original index into the low bits
        # and sorting is several times faster than an argsort.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        sort_keys = np.sort(
            hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        )
        sort_order = (sort_keys & index_mask).view(np.int64)
        sorted_hashes = hashes[sort_order]
        values = np.zeros((width, len(hashes)), np.int64)
        for shard, shard_slice in shard_ranges(sorted_hashes, self.shard_bits):
            if shard in self.files:
                directory, fingerprints, codes, *columns = self._arrays(shard)
                hits, entries = self._search(
                    sorted_hashes[shard_slice], directory, fingerprints
                )
                positions = sort_order[shard_slice][hits]
                rows = codes[entries].astype(np.intp)
                for target, column in zip(values, columns):
                    target[positions] = column[rows]
        return values

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            with self.folder.open(self.files[shard]) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _search(
        self, hashes: np.ndarray, directory: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket and return the input and entry indices of the hits."""
        bucket_bits = (len(directory) - 1).bit_length() - 1
        buckets, targets = _split_hashes(
            hashes, self.shard_bits, bucket_bits, fingerprints.dtype
        )
        pos = directory[buckets].astype(np.int64)
        last = directory[buckets + 1].astype(np.int64) - 1
        is_nonempty = pos <= last
        for bit in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + (1 << bit), last)
            pos = np.where(fingerprints[probe] <= targets, probe, pos)
        hits = np.flatnonzero(
            is_nonempty & (fingerprints[np.minimum(pos, last)] == targets)
        )
        return hits, pos[hits]


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = hashes << np.uint64(shard_bits)
    fingerprints = (
        suffixes << np.uint64(bucket_bits) >> np.uint64(64 - 8 * dtype.itemsize)
    )
    return (suffixes >> np.uint64(64 - bucket_bits)).view(
        np.int64
    ), fingerprints.astype(dtype)
