"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table of frame sizes is stored in a skippable frame, so any Zstandard tool can read the file as
a regular stream.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from hirescope.llm.words import sizes_to_offsets

# Magic numbers for the skippable frame and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

# Entry: compressed and decompressed frame size. Footer: frame count, flags and magic number.
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    """Groups records into frames of at least ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int) -> None:
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._file.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        table_end = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES, b"\0")
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file does not end in a plain seek table; it may be cut short"
            )
        table = file.read_at(
            num_frames * _ENTRY_BYTES, table_end - num_frames * _ENTRY_BYTES
        )
        self._bounds = sizes_to_offsets(np.frombuffer(table, "<u4")[::2]).tolist()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame, verifying its checksum."""
        start, end = self._bounds[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
