"""Read UTF-8 JSON Lines files, each compressed as a single LZ4 frame."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fillscope.functions.frames import arrow_schema
from fillscope.paths import FolderHandle
from fillscope.sources.files import SourceFile, iter_files
from fillscope.sources.lz4 import open_frame

_LINE_SCHEMA = (
    "object_key string, size_bytes long, line_number long, line string, damage string"
)
_TEXT_SIZE_PER_ARROW_BATCH = 8 * 1024 * 1024
_LINES_PER_RUN = 500


def split_lines(files: DataFrame, folder: FolderHandle | None = None) -> DataFrame:
    """Return one row per non-blank ``line``, plus one trailer row per file.

    The trailer has a null line and records any decoding error in ``damage``. File system errors
    fail the task instead, so Spark retries it. LZ4 frames are not splittable, so Python
    decompresses each sequentially, a few megabytes at a time. Chunks of lines are then rebalanced
    across tasks to parallelize the more expensive parsing step, even for a single large file.
    """
    schema = arrow_schema(_LINE_SCHEMA)
    return (
        files.mapInArrow(
            lambda batches: _line_batches(iter_files(batches, folder), schema),
            _LINE_SCHEMA,
        )
        .selectExpr("*", f"line_number DIV {_LINES_PER_RUN} AS run")
        .hint("rebalance", "object_key", "run")
        .drop("run")
    )


def _line_batches(
    files: Iterator[SourceFile], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for file in files:
        for line_number, line, error_message in _lines(file):
            rows.append((file.key, file.size_bytes, line_number, line, error_message))
            buffered_chars += len(file.key) + len(line or "")
            if buffered_chars >= _TEXT_SIZE_PER_ARROW_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_chars = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _lines(file: SourceFile) -> Iterator[tuple[int | None, str | None, str | None]]:
    error_message = None
    try:
        with io.TextIOWrapper(
            open_frame(file.open()), encoding="utf-8", newline="\n"
        ) as reader:
            for line_number, line in enumerate(reader, start=1):
                if not line.isspace():
                    yield line_number, line, None
    except UnicodeDecodeError:
        error_message = "not UTF-8 text"
    except (ValueError, OSError) as error:
        error_message = str(error)
    yield None, None, error_message
