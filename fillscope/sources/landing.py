"""Landing files: Parquet files of fills that use the exchange's field names.

A file ID is ``YYYYMMDD/H.parquet`` or ``YYYYMMDD/H-N.parquet``. All three sources expose the same
interface to the loader: list file IDs, and fetch the requested files as ingest batches.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import ExitStack
from datetime import date
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns, quoted
from fillscope.functions.frames import arrow_schema, create_local_dataframe
from fillscope.paths import Location
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import StagingTable, checkpoint
from fillscope.schemas import FILL_COLUMNS
from fillscope.sources.conform import conform_fills
from fillscope.sources.deliveries import (
    IngestBatch,
    summarize_file_contents,
    validate_files,
)
from fillscope.sources.files import (
    FILES_PER_BATCH,
    LISTING_SCHEMA,
    batch_listing,
    list_files,
    estimate_task_count,
    watch_files,
)
from fillscope.sources.listing import (
    file_id_from_path,
    parse_date_prefix,
    filter_by_dates,
)
from fillscope.sources.parquet_files import Footer, ParquetFiles
from fillscope.storage.catalog import LANDED_FILES, LANDING
from fillscope.storage.store import Snapshot

log = logging.getLogger(__name__)

# Up to this size, staging a file's rows is cheaper than reopening the file.
SMALL_FILE_BYTES = 256 * 1024
WRITE_BUFFER_BYTES = 64 * 1024

# This predicate reads every column, so any corruption surfaces before the file is accepted.
_IS_VALID_UTF8 = (
    f"is_valid_utf8(concat_ws(' ', {', '.join(f'string({c})' for c in FILL_COLUMNS)}))"
)


class LandingFolder:
    """A directory tree with one Parquet file per file ID, written by any tool.

    At most ``files_per_batch`` files are processed at once, which bounds all in-memory file lists.
    """

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self._spark = spark
        self._root = root
        self._files_per_batch = files_per_batch
        self._location = Location(spark, root)
        self._files = ParquetFiles(spark, root)
        self._prefix = f"{self._location.qualified().rstrip('/')}/"
        self._file_id = file_id_from_path(f"{quoted(self._prefix)} || object_key")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._location.create()

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the directory does not exist."""
        if not self._location.exists():
            raise FileNotFoundError(self._root)

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per file with its ``file_id``, listing only directories for ``dates``."""
        files = list_files(self._spark, self._root, ".parquet", dates)
        return filter_by_dates(
            files.select("*", *aliased_columns(file_id=self._file_id)), "file_id", dates
        )

    def listings(
        self, ticks: DataFrame, should_skip: Callable[[str], bool]
    ) -> DataFrame:
        """List files with their ``modified_ns`` on each tick, excluding skipped directories."""
        files = watch_files(ticks, self._root, ".parquet", should_skip)
        return files.select("*", *aliased_columns(file_id=self._file_id))

    def fetch(self, requested_files: DataFrame) -> Iterator[IngestBatch]:
        """Yield the requested files in batches, each valid only until the next is fetched."""
        for files, _ in batch_listing(requested_files, self._files_per_batch):
            with ExitStack() as cleanup:
                yield self._deliver(self._files.footers(files), cleanup)

    def rows(self, files: DataFrame) -> DataFrame:
        """Read the listed files, preserving any stored ``file_id``. Fails on an unreadable file."""
        assert_readable = f"IF(damage IS NULL, true, raise_error({self._file_id} || ' is ' || damage))"
        parts = []
        for batch, _ in batch_listing(files, self._files_per_batch):
            footers = self._files.footers(batch)
            parts.append((self._files.scan(footers), _file_id_from_url("url")))
            if to_convert := [footer for footer in footers if footer.layout is None]:
                parts.append(
                    (
                        self._files.convert(to_convert).where(assert_readable),
                        self._file_id,
                    )
                )
        parts_with_ids = (
            rows.select(
                *aliased_columns(file_id=f"coalesce(file_id, {id_from_path})"),
                *FILL_COLUMNS,
            )
            for rows, id_from_path in parts
        )
        return reduce(DataFrame.union, parts_with_ids, _empty_fills(self._spark))

    def write(self, rows: DataFrame) -> None:
        """Write one zstd-compressed file per ``file_id``, each visible only once complete."""
        tree = self._location.tree()
        schema = arrow_schema(rows.drop("file_id").schema.toDDL())
        options = {"compression": "zstd", "write_page_checksum": True}

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, files_written = tree.open(), 0
            create_dir = cache(fs.create_dir)
            for file_id, file_batches in groupby(
                split_batches_by_file(batches), itemgetter(0)
            ):
                directory = file_id.rpartition("/")[0]
                temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
                create_dir(directory)
                with (
                    fs.open_output_stream(temp_path, None, WRITE_BUFFER_BYTES) as sink,
                    pq.ParquetWriter(sink, schema, **options) as writer,
                ):
                    for _, batch in file_batches:
                        writer.write_batch(
                            batch if batch.schema == schema else batch.cast(schema)
                        )
                fs.move(temp_path, file_id)
                files_written += 1
            yield pa.record_batch({"files": [files_written]})

        by_file = rows.repartition("file_id").sortWithinPartitions("file_id")
        by_file.mapInArrow(write_files, "files bigint").count()

    def _deliver(self, footers: list[Footer], cleanup: ExitStack) -> IngestBatch:
        """Validate the files and build an ingest batch.

        Files that Spark can read in full are scanned twice: once to validate and once to load.
        The rest fall back to PyArrow and are staged. Small files are also staged if they outnumber
        the cores, since opening them dominates their read cost.
        """
        footers_by_id = {
            "/".join((self._prefix + f.object_key).split("/")[-2:]): f for f in footers
        }
        small_files = {
            f for f in footers if f.layout and f.size_bytes <= SMALL_FILE_BYTES
        }
        if len(small_files) <= self._spark.sparkContext.defaultParallelism:
            small_files = set()
        summary, small_rows = self._survey(
            sorted(small_files), [f for f in footers if f not in small_files], cleanup
        )
        row_counts = dict(summary.groupBy("file_id").sum("rows").collect())
        to_convert = {
            file_id: footer
            for file_id, footer in footers_by_id.items()
            if not footer.damage and row_counts.get(file_id, 0) != footer.rows
        }
        read_errors = [
            (file_id, footer.damage) for file_id, footer in footers_by_id.items()
        ]
        files = create_local_dataframe(
            self._spark, read_errors, "file_id string, damage string"
        )
        converted = _empty_fills(self._spark)
        if to_convert:
            rows = self._files.convert(to_convert.values()).withColumn(
                "file_id", F.expr(self._file_id)
            )
            cleanup.callback((staged := StagingTable(rows)).discard)
            converted = staged.rows.where("damage IS NULL")
            files = files.union(staged.rows.select(files.columns).dropna())
            summary = summary.join(self._ids(to_convert), "file_id", "left_anti").union(
                summarize_file_contents(converted)
            )

        validated = validate_files(files, summary)
        accepted_ids = {
            row[0]
            for row in validated.where("reason IS NULL").select("file_id").collect()
        }
        scannable = {
            name: footers_by_id[name]
            for name in sorted(accepted_ids - to_convert.keys())
            if footers_by_id[name].rows
        }
        parts = (
            self._files.scan(
                footer for footer in scannable.values() if footer not in small_files
            ),
            small_rows.join(self._ids(scannable), "file_id", "left_semi"),
            converted.join(self._ids(accepted_ids & to_convert.keys()), "file_id"),
        )
        fills = reduce(
            DataFrame.union, (rows.selectExpr(*FILL_COLUMNS) for rows in parts)
        )
        return IngestBatch(
            validated, fills, partial(self._files.changed, scannable.values())
        )

    def _survey(
        self, small_files: list[Footer], other_files: list[Footer], cleanup: ExitStack
    ) -> tuple[DataFrame, DataFrame]:
        """Return a summary of all files, and the rows of ``small_files`` compacted into staging.

        Both cover only the rows that Spark's native reader manages to read from each file.
        """
        file_id = F.expr(_file_id_from_url("file_id"))

        def scan_files(footers: list[Footer]) -> DataFrame:
            rows = self._files.scan(footers, forgiving=True)
            return rows.selectExpr("url AS file_id", *FILL_COLUMNS)

        def stage_and_summarize(
            to_stage: list[Footer], to_scan: list[Footer]
        ) -> tuple[DataFrame, DataFrame]:
            rows = scan_files(to_stage)
            if to_stage:
                num_tasks = estimate_task_count(
                    self._spark, len(to_stage), sum(f.size_bytes for f in to_stage)
                )
                cleanup.callback(
                    (staged := StagingTable(rows.coalesce(num_tasks))).discard
                )
                rows = staged.rows
            summary = summarize_file_contents(
                rows.union(scan_files(to_scan)), counted=_IS_VALID_UTF8
            )
            summary, rows = (
                df.withColumn("file_id", file_id) for df in (summary, rows)
            )
            return checkpoint(summary), rows

        try:
            return stage_and_summarize(small_files, other_files)
        except (Py4JJavaError, PySparkException):
            # Dictionaries are decoded outside the reader, where ignoreCorruptFiles does not apply.
            num_files = len(small_files) + len(other_files)
            log.warning(
                "Spark failed on one of %d files, so each is read by itself", num_files
            )
            return stage_and_summarize([], [])

    def _ids(self, file_ids: Iterable[str]) -> DataFrame:
        return F.broadcast(
            create_local_dataframe(self._spark, list(zip(file_ids)), "file_id string")
        )


class LandingTable:
    """Landing files combined into one table, where ``file_id`` identifies each row's file."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per file with its ``file_id``, filtered to ``dates``."""
        return filter_by_dates(
            self._rows.select("file_id").distinct(), "file_id", dates
        )

    def fetch(self, requested_files: DataFrame) -> Iterator[IngestBatch]:
        """Validate the requested files, if any, and yield them as a single batch."""
        ids = LookupTable(requested_files.select("file_id"), "file_id")
        if ids.rows:
            fills = conform_fills(self._rows, "file_id")
            files = ids.table.selectExpr("file_id", "string(NULL) AS damage")
            validated = validate_files(
                files, summarize_file_contents(ids.matching(fills))
            )
            accepted_ids = LookupTable(
                validated.where("reason IS NULL").select("file_id"), "file_id"
            )
            yield IngestBatch(validated, accepted_ids.matching(fills))


class LandingStore:
    """Landing files that the backfill has written to a store."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per file with its ``file_id``, filtered to ``dates``."""
        return filter_by_dates(
            self._snapshot.read(LANDED_FILES).select("file_id"), "file_id", dates
        )

    def fetch(self, requested_files: DataFrame) -> Iterator[IngestBatch]:
        """Fetch the requested files, reading only their date partitions."""
        dates = (
            requested_files.selectExpr(parse_date_prefix("file_id"))
            .distinct()
            .collect()
        )
        return LandingTable(
            self._snapshot.read(LANDING, [row[0] for row in dates])
        ).fetch(requested_files)


LandingSource = LandingFolder | LandingTable | LandingStore


def read_landing(
    spark: SparkSession, path: str, on_date: date | None = None
) -> DataFrame:
    """Read conformed fills with their ``file_id`` from a file, a date directory or a whole tree.

    The result is empty if there are no files. Any stored ``file_id`` is preserved. An unreadable
    file fails the read with an error naming it, whereas the loader reports the file and continues.
    """
    root = path if on_date is None else f"{path}/{on_date:%Y%m%d}"
    location = Location(spark, root)
    if not location.exists():
        return _empty_fills(spark)
    if location.is_file():
        parent, _, name = location.qualified().rpartition("/")
        listing = create_local_dataframe(
            spark, [(name, location.size_bytes())], LISTING_SCHEMA
        )
        return LandingFolder(spark, parent).rows(listing)
    folder = LandingFolder(spark, root)
    return folder.rows(folder.listing())


def _empty_fills(spark: SparkSession) -> DataFrame:
    return conform_fills(create_local_dataframe(spark, [], "file_id string"), "file_id")


def _file_id_from_url(url: str) -> str:
    """Build SQL to extract the file ID from a URL-encoded path, treating ``+`` as a literal."""
    return f"url_decode(replace({file_id_from_path(url)}, '+', '%2B'))"


def split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches where ``file_id`` changes, yielding each ID and its slice minus that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_id"])
        ends = runs.run_ends.to_pylist()
        for file_id, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield file_id, batch[start:end].drop_columns("file_id")
