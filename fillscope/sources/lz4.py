"""Read LZ4 frames, which Spark's built-in LZ4 codec cannot as it uses another container format."""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

# From the LZ4 frame format: the magic number and the flag bits for optional fields.
_MAGIC = bytes.fromhex("04224d18")
_HAS_BLOCK_CHECKSUMS = 0x10
_HAS_CONTENT_SIZE = 0x08
_HAS_CONTENT_CHECKSUM = 0x04
_HAS_DICTIONARY_ID = 0x01
_BLOCK_SIZE_MASK = 0x7FFFFFFF
_MAX_BLOCK_BYTES = 4 * 1024 * 1024


def open_frame(source: BinaryIO) -> pa.NativeFile:
    """Open a stream of the frame's decompressed data, buffering one block at a time.

    Reading raises ``ValueError`` unless the source is exactly one complete frame, and ``OSError``
    if the frame's contents are corrupt.
    """
    return pa.CompressedInputStream(
        pa.PythonFile(_SingleFrameReader(source), "r"), "lz4"
    )


class _SingleFrameReader(io.RawIOBase):
    """Pass-through reader that enforces a single frame, as the decoder would accept several."""

    def __init__(self, source: BinaryIO):
        self._source, self._parts, self._part = source, self._follow(), io.BytesIO()

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        if data := self._part.read(size):
            return data
        self._part = io.BytesIO(next(self._parts, b""))
        return self._part.read(size)

    def _follow(self) -> Iterator[bytes]:
        header = self._source.read(len(_MAGIC) + 1)
        if header[:-1] != _MAGIC:
            raise ValueError("not an LZ4 frame")
        flags = header[-1]
        optional_size = 8 * bool(flags & _HAS_CONTENT_SIZE) + 4 * bool(
            flags & _HAS_DICTIONARY_ID
        )
        yield header + self._take(2 + optional_size)
        while block_header := int.from_bytes(prefix := self._take(4), "little"):
            if (size := block_header & _BLOCK_SIZE_MASK) > _MAX_BLOCK_BYTES:
                raise ValueError("LZ4 block is too large")
            yield prefix + self._take(size + 4 * bool(flags & _HAS_BLOCK_CHECKSUMS))
        trailer = prefix + self._take(4 * bool(flags & _HAS_CONTENT_CHECKSUM))
        if self._source.read(1):
            raise ValueError("data after LZ4 frame")
        yield trailer

    def _take(self, size: int) -> bytes:
        if len(data := self._source.read(size)) < size:
            raise ValueError("LZ4 frame is cut off")
        return data
