"""Made-up failures of the file system, for the files that tasks open through PyArrow."""

import io
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from fillscope.paths import FolderHandle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Outages:
    """Makes reads time out. What is left of each outage is kept in files, which all tasks see."""

    def __init__(self, folder: Path, monkeypatch):
        folder.mkdir()
        self._folder, connect = folder, FolderHandle.open
        monkeypatch.setattr(
            FolderHandle, "open", lambda tree: _FlakyFileSystem(connect(tree), folder)
        )

    def fail(self, key: str, reads: int, from_byte: int = 0) -> None:
        """Have so many reads of a file fail, of those that start at ``from_byte`` or later."""
        _note(self._folder, key).write_text(f"{reads} {from_byte}")

    def left(self, key: str) -> int:
        return int(_note(self._folder, key).read_text().split()[0])


class _FlakyFileSystem:
    def __init__(self, files, folder: Path):
        self._files, self._folder = files, folder

    def __getattr__(self, name: str):
        return getattr(self._files, name)

    def open_input_file(self, key: str) -> pa.NativeFile:
        file = _FlakyFile(self._files.open_input_file(key).read())
        file.note = _note(self._folder, key)
        return pa.PythonFile(file, "r")


class _FlakyFile(io.BytesIO):
    note: Path

    def read(self, size: int = -1) -> bytes:
        reads, from_byte = (
            map(int, self.note.read_text().split()) if self.note.exists() else (0, 0)
        )
        if reads and self.tell() >= from_byte:
            self.note.write_text(f"{reads - 1} {from_byte}")
            raise TimeoutError("made-up outage")
        return super().read(size)


def _note(folder: Path, key: str) -> Path:
    return folder / key.replace("/", " ")
