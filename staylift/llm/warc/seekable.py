"""Zstandard seekable format: independently compressed frames followed by a seek table of their sizes."""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts defined by the seekable format specification.
SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<II")
TABLE_FOOTER = struct.Struct("<IBI")


class BundleWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if self._pending and len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Flush the last frame and append the seek table, which standard decompressors skip."""
        if self._pending:
            self._end_frame()
        table = b"".join(self._entries) + TABLE_FOOTER.pack(
            len(self._entries), 0, SEEK_TABLE_MAGIC
        )
        self._stream.write(TABLE_HEADER.pack(SKIPPABLE_FRAME_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(TABLE_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()


class BundleReader:
    """Provides random access to a bundle's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - TABLE_FOOTER.size
        footer = (
            file.read_at(TABLE_FOOTER.size, footer_start)
            if footer_start >= 0
            else bytes(TABLE_FOOTER.size)
        )
        self.frames, descriptor, magic = TABLE_FOOTER.unpack(footer)
        if magic != SEEK_TABLE_MAGIC or descriptor:
            raise ValueError("the bundle does not end in a plain seek table")
        entries = file.read_at(
            self.frames * TABLE_ENTRY.size,
            footer_start - self.frames * TABLE_ENTRY.size,
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in TABLE_ENTRY.iter_unpack(entries)
            ),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
