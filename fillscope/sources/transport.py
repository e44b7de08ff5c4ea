"""Distinguish file system failures from file corruption.

PyArrow raises ``OSError`` for both timeouts and corrupt blocks. All reads therefore go through
:class:`RetryingFile`, so any ``OSError`` raised by a decoder indicates corrupt content.
"""

import io
import time
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem

# Backoff in seconds before each retry.
RETRY_DELAYS = (0.05, 0.25, 1.0)

Answer = TypeVar("Answer")


class FileUnavailableError(Exception):
    """A file system request failed. This may be transient and does not imply a corrupt file."""


def call_with_retries(request: Callable[[], Answer]) -> Answer:
    """Run a file system request and return its result, retrying with backoff on ``OSError``."""
    for delay in RETRY_DELAYS:
        try:
            return request()
        except OSError:
            time.sleep(delay)
    try:
        return request()
    except OSError as error:
        raise FileUnavailableError(f"{type(error).__name__}: {error}") from error


class RetryingFile(io.RawIOBase):
    """A file that reopens after a failed read and resumes from the same offset.

    Raises :class:`FileUnavailableError` once retries are exhausted, and never ``OSError``.
    """

    def __init__(self, files: FileSystem, path: str):
        self._files, self._path = files, path
        self._opened: pa.NativeFile | None = None
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END:
            self._position = self._ask(pa.NativeFile.size)
        self._position = offset if whence == io.SEEK_SET else self._position + offset
        return self._position

    def readinto(self, buffer) -> int:
        def read(file: pa.NativeFile) -> bytes:
            in_bounds = 0 <= self._position < file.size()
            return file.read_at(len(buffer), self._position) if in_bounds else b""

        data = self._ask(read)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _ask(self, operation: Callable[[pa.NativeFile], Answer]) -> Answer:
        def request() -> Answer:
            file, self._opened = (
                self._opened or self._files.open_input_file(self._path),
                None,
            )
            result, self._opened = operation(file), file
            return result

        return call_with_retries(request)
