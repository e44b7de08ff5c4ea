"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard decoder reads the file as the
concatenation of its frames. Another skippable frame just before it holds application metadata.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# File format constants.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"  # magic, content size
ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
FOOTER_FORMAT = "<IBI"  # number of entries, flags, magic

READ_BYTES = 4 * 1024 * 1024


class CorruptFileError(ValueError):
    """The file is truncated, corrupted or not in the seekable format."""


class SeekableWriter:
    """Appends frames to a stream. The file is valid once :meth:`finish` has run."""

    def __init__(self, sink: BinaryIO):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor()
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write a frame and return its index."""
        self._append(self._compressor.compress(content), content)
        return len(self._entries) - 1

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame and the seek table."""
        self._append(_pack_skippable_frame(METADATA_MAGIC, metadata), b"")
        footer = struct.pack(
            FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand.

    ``starts[i]`` is the total decompressed size of all frames before frame ``i``, and ``note``
    holds the application metadata.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_start = source.seek(0, 2) - struct.calcsize(FOOTER_FORMAT)
        count, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(footer_start, source.tell())
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptFileError("The file does not end with a seek table")
        table = self._read(
            footer_start - count * struct.calcsize(ENTRY_FORMAT), footer_start
        )
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._offsets = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]
        self.starts = [0, *np.cumsum(sizes, dtype=np.int64).tolist()]
        self.frame_count = count - 1
        self.note = self._read(*self._offsets[-2:])[
            struct.calcsize(SKIPPABLE_HEADER_FORMAT) :
        ]

    def frames(self, indices: Sequence[int]) -> Iterator[list[tuple[int, bytes]]]:
        """Yield verified ``(index, content)`` pairs, one list per batched read of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor()

        def batch_key(item: tuple[int, int]) -> tuple[int, int]:
            rank, index = item
            return index - rank, self.starts[index] // READ_BYTES

        for _, items in groupby(enumerate(indices), batch_key):
            batch = [index for _, index in items]
            base = self._offsets[batch[0]]
            buffer = self._read(base, self._offsets[batch[-1] + 1])
            frames = (
                buffer[self._offsets[i] - base : self._offsets[i + 1] - base]
                for i in batch
            )
            yield [
                (i, self._content(i, frame, decompressor))
                for i, frame in zip(batch, frames)
            ]

    def _content(
        self, index: int, frame: bytes, codec: zstandard.ZstdDecompressor
    ) -> bytes:
        try:
            content = codec.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed") from error
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"Frame {index} does not match its checksum")
        return content

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short")
        self._source.seek(start)
        return self._source.read(end - start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
