"""Readers for the exchange's fill archive. Each file is one LZ4 frame of JSON Lines blocks."""

import logging
from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.paths import Location, FolderHandle
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import StagingTable
from fillscope.sources.blocks import (
    explode_block_fills,
    parse_blocks,
    reparse_rejected_blocks,
)
from fillscope.sources.files import FILES_PER_BATCH, FileSet, batch_listing, list_files
from fillscope.sources.hadoop_files import read_through_hadoop
from fillscope.sources.json_lines import split_lines
from fillscope.sources.listing import filter_by_dates

log = logging.getLogger(__name__)


class ArchiveFolder:
    """Archive files (``.../YYYYMMDD/H.lz4``) or other LZ4 files in any Spark-readable location."""

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self._spark = spark
        self._root = root
        self._files_per_batch = files_per_batch

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per file with its ``object_key``, listing only folders for ``dates``."""
        return filter_by_dates(
            list_files(self._spark, self._root, ".lz4", dates), "object_key", dates
        )

    def fetch(self, requested_files: DataFrame) -> Iterator[FileSet]:
        """Yield the requested files in batches, partitioned across the tasks that read them."""
        location = Location(self._spark, self._root)
        for files, num_tasks in batch_listing(requested_files, self._files_per_batch):
            if location.needs_hadoop():
                yield FileSet(
                    read_through_hadoop(
                        self._root, files, num_tasks, self._files_per_batch
                    )
                )
            else:
                yield FileSet(files.repartition(num_tasks), location.tree())


class ArchiveTable:
    """Archive files stored as table rows with ``object_key`` and ``content`` columns."""

    def __init__(self, files: DataFrame):
        self._files = files.select("object_key", "content")

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per file with its ``object_key``, optionally filtered by ``dates``."""
        return filter_by_dates(self._files.select("object_key"), "object_key", dates)

    def fetch(self, requested_files: DataFrame) -> Iterator[FileSet]:
        """Yield the ``object_key`` and ``content`` of the requested files."""
        keys = LookupTable(requested_files.select("object_key"), "object_key")
        if keys.rows:
            yield FileSet(keys.matching(self._files))


ArchiveSource = ArchiveFolder | ArchiveTable


class DecodedArchive:
    """Archive files decoded once and staged. A malformed line invalidates only its own file.

    Parsed blocks remain in the shared scratch directory until :meth:`discard` is called.
    """

    def __init__(self, files: DataFrame, folder: FolderHandle | None = None):
        self._stage = StagingTable(
            parse_blocks(split_lines(files, folder), "line").drop("line")
        )
        error_expr = "IF(line_number IS NULL, damage, concat('line ', line_number, ': ', problem))"
        self._lines = reparse_rejected_blocks(self._stage.rows).withColumn(
            "problem", F.expr(error_expr)
        )

    def report(self) -> DataFrame:
        """Return each file's ``size_bytes``, ``fill_count`` and, if unreadable, ``problem``."""
        return self._lines.groupBy("object_key", "size_bytes").agg(
            *aliased_columns(
                fill_count="IF(count(problem) = 0, sum(fill_count), 0)",
                problem="min(problem)",
            )
        )

    def blocks(self) -> DataFrame:
        """Return one row per block, excluding unreadable files."""
        error_rows = self._lines.where("problem IS NOT NULL")
        unreadable_files = LookupTable(
            error_rows.select("object_key").distinct(), "object_key"
        )
        if unreadable_files.rows:
            log.warning(
                "Leaving out %d unreadable archive files", unreadable_files.rows
            )
        blocks = unreadable_files.missing(self._lines.where("line_number IS NOT NULL"))
        return blocks.select(
            "object_key", "block_number", "block_time", "fill_count", "events"
        )

    def fills(self) -> DataFrame:
        """Return unvalidated fills from readable files, using the exchange's field names."""
        return explode_block_fills(self.blocks(), "object_key")

    def discard(self) -> None:
        """Delete the staged data. DataFrames returned by this object cannot be read afterwards."""
        self._stage.discard()
