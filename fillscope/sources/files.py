"""Distributed listing and reading of files too numerous or too large for Spark's file sources.

The built-in sources hold all paths on the driver, skip empty files and reject files over 2 GiB.
Here, tasks list and open files through PyArrow using the session's settings. Locations accessible
only through Hadoop are handled by :mod:`fillscope.sources.hadoop_files`.
"""

import io
import math
import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import date
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.paths import Location, FolderHandle
from fillscope.plans.ordering import with_rank
from fillscope.plans.scratch import checkpoint
from fillscope.sources.hadoop_files import list_through_hadoop
from fillscope.sources.transport import RetryingFile, call_with_retries

FILES_PER_BATCH = 20_000
BYTES_PER_TASK = 64 * 1024 * 1024
READ_AHEAD_BYTES = 1024 * 1024
LISTING_SCHEMA = "object_key string, size_bytes bigint"

_ENTRY_SCHEMA = f"{LISTING_SCHEMA}, modified_ns bigint"


class SourceFile(NamedTuple):
    """An input file within a task. Each call to ``open`` returns a new stream at offset 0."""

    key: str
    size_bytes: int
    open: Callable[[], BinaryIO]


class FileSet(NamedTuple):
    """File ``rows`` keyed by ``object_key``, with ``content`` inline or stored under ``tree``."""

    rows: DataFrame
    tree: FolderHandle | None = None


def list_files(
    spark: SparkSession,
    root: str,
    suffix: str = "",
    dates: Iterable[date] | None = None,
) -> DataFrame:
    """List the ``object_key`` (relative to ``root``) and ``size_bytes`` of each non-hidden file.

    If ``dates`` is given, folders named for any other date (YYYYMMDD) are skipped.
    """
    location = _require_location(spark, root)
    date_folders = None if dates is None else {f"{day:%Y%m%d}" for day in dates}
    is_excluded = partial(_should_skip, dates=date_folders)
    if location.needs_hadoop():
        return list_through_hadoop(spark, root, suffix, is_excluded)
    trigger = spark.range(1, numPartitions=1)
    return _walk(trigger, location.tree(), suffix, is_excluded).drop("modified_ns")


def watch_files(
    heartbeats: DataFrame, root: str, suffix: str, is_excluded: Callable[[str], bool]
) -> DataFrame:
    """List the files once per row of ``heartbeats``, including each file's ``modified_ns``.

    Files and folders whose names match ``is_excluded`` are skipped.
    """
    folder = _require_location(heartbeats.sparkSession, root).tree()
    return _walk(
        heartbeats, folder, suffix, lambda name: _should_skip(name) or is_excluded(name)
    )


def batch_listing(
    files: DataFrame, batch_size: int = FILES_PER_BATCH
) -> Iterator[tuple[DataFrame, int]]:
    """Split a listing into batches of at most ``batch_size`` files, each with its task count.

    Batches follow key order so that each spans only a few days.
    """
    listing = checkpoint(files.select("object_key", "size_bytes"))
    total_files = listing.count()
    if total_files > batch_size:
        listing = checkpoint(with_rank(listing, "object_key"))
    for offset in range(0, total_files, batch_size):
        batch = (
            listing.where(f"rank - {offset} BETWEEN 1 AND {batch_size}")
            if total_files > batch_size
            else listing
        )
        file_count, size_bytes = batch.selectExpr("count(*)", "sum(size_bytes)").first()
        num_tasks = estimate_task_count(files.sparkSession, file_count, size_bytes)
        yield batch.select("object_key", "size_bytes"), num_tasks


def estimate_task_count(spark: SparkSession, files: int, size_bytes: int) -> int:
    """Estimate read tasks: one per core up to the file count, or more if the size requires it."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(cores, files), math.ceil(size_bytes / BYTES_PER_TASK))


def iter_files(
    batches: Iterable[pa.RecordBatch], folder: FolderHandle | None
) -> Iterator[SourceFile]:
    """Yield the files in a task's partition of a :class:`FileSet`.

    Reading a file raises ``FileUnavailableError`` if its file system fails.
    """
    filesystem = folder and folder.open()
    for batch in batches:
        for index, key in enumerate(batch["object_key"].to_pylist()):
            if filesystem is not None:
                yield SourceFile(
                    key,
                    batch["size_bytes"][index].as_py(),
                    partial(_open_buffered, filesystem, key),
                )
            elif (content := batch["content"][index].as_buffer()) is not None:
                yield SourceFile(key, content.size, partial(pa.BufferReader, content))
            else:
                yield SourceFile(key, 0, _raise_file_too_large)


def _open_buffered(files: FileSystem, key: str) -> BinaryIO:
    return io.BufferedReader(RetryingFile(files, key), READ_AHEAD_BYTES)


def _raise_file_too_large() -> BinaryIO:
    raise ValueError(
        "too large to be read through Hadoop; copy it to a bucket of your own"
    )


def _require_location(spark: SparkSession, root: str) -> Location:
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(root)
    return location


def _should_skip(name: str, dates: Collection[str] | None = None) -> bool:
    is_excluded_date = (
        dates is not None and name not in dates and re.fullmatch(r"\d{8}", name)
    )
    return name.startswith((".", "_")) or bool(is_excluded_date)


def _walk(
    triggers: DataFrame,
    root_folder: FolderHandle,
    suffix: str,
    is_excluded: Callable[[str], bool],
) -> DataFrame:
    """List files recursively, starting in one task until enough folders exist to parallelize."""
    schema = arrow_schema(_ENTRY_SCHEMA)
    num_tasks = triggers.sparkSession.sparkContext.defaultParallelism

    def expand_folders(
        batches: Iterable[pa.RecordBatch], max_pending: float
    ) -> Iterator[pa.RecordBatch]:
        """Expand folders (rows with a null size) breadth-first until ``max_pending`` are queued."""
        filesystem, pending_folders = root_folder.open(), deque()
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(schema)
            pending_folders += batch.filter(batch["size_bytes"].is_null())[
                "object_key"
            ].to_pylist()
        while 0 < len(pending_folders) < max_pending:
            listing = call_with_retries(
                partial(
                    filesystem.get_file_info, FileSelector(pending_folders.popleft())
                )
            )
            entries = [entry for entry in listing if not is_excluded(entry.base_name)]
            pending_folders += (entry.path for entry in entries if not entry.is_file)
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(suffix)
            ]
            if rows := [(file.path, file.size, file.mtime_ns) for file in files]:
                yield pa.record_batch(list(zip(*rows)), schema)
        yield pa.RecordBatch.from_pylist(
            [{"object_key": path} for path in pending_folders], schema
        )

    root_entry = aliased_columns(
        object_key="''", size_bytes="bigint(NULL)", modified_ns="bigint(NULL)"
    )
    return (
        triggers.select(*root_entry)
        .mapInArrow(partial(expand_folders, max_pending=4 * num_tasks), _ENTRY_SCHEMA)
        .repartition(num_tasks, "object_key")
        .mapInArrow(partial(expand_folders, max_pending=math.inf), _ENTRY_SCHEMA)
    )
