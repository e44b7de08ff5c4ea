"""Read Parquet files of fills as one table despite schema drift.

A column may be missing, null-typed, or a struct in some files and a string in others, and Spark
cannot merge such schemas. Tasks therefore read the footers first, and files with the same *layout*
(read schema) share one scan by Spark's vectorized reader. PyArrow is the fallback only for files
that need type conversion or that Spark cannot read in full. Both paths prune columns that the fact
table does not use.

Every file list here is a single batch of a listing, so its size is bounded.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.frames import arrow_schema, create_local_dataframe
from fillscope.paths import Location
from fillscope.schemas import LANDING_COLUMNS, LIQUIDATION_KEYS, ddl
from fillscope.sources.conform import conform_fills
from fillscope.sources.files import BYTES_PER_TASK
from fillscope.sources.hadoop_files import load_paths
from fillscope.sources.transport import (
    RetryingFile,
    FileUnavailableError,
    call_with_retries,
)

# Error message prefixes for invalid file contents and file system failures, respectively.
UNREADABLE = "not readable as Parquet"
UNAVAILABLE = "not delivered by the file system"
# Each layout adds a scan to the plan. Beyond this limit, the rarest layouts fall back to PyArrow.
MAX_LAYOUTS = 64

# The columns to read from each file, where present.
_DECLARED_COLUMNS = {**LANDING_COLUMNS, "file_id": "string"}
_CONVERTED_SCHEMA = f"object_key string, damage string, {ddl(_DECLARED_COLUMNS)}, liquidation_text string"
_FOOTER_SCHEMA = (
    "object_key string, size_bytes bigint, modified_ns bigint, rows bigint, layout string,"
    " damage string"
)
_READ_ERRORS = (FileUnavailableError, OSError, ValueError, KeyError, pa.ArrowException)


class Footer(NamedTuple):
    """Parquet file metadata. ``layout`` is a schema that Spark can read the file with, if any."""

    object_key: str
    size_bytes: int = 0
    modified_ns: int | None = None
    rows: int = 0
    layout: str | None = None
    damage: str | None = None


class ParquetFiles:
    """Spark and PyArrow readers for files under ``root``. Both preserve any stored ``file_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._tree = Location(spark, root).tree()

    def footers(self, files: DataFrame) -> list[Footer]:
        """Read the footer of each listed file, recording any read error in ``damage``."""
        footers = self._ask(files, _read_footer)
        common_layouts = set(list(_group_by_layout(footers))[:MAX_LAYOUTS])
        return [
            f if f.layout in common_layouts else f._replace(layout=None)
            for f in footers
        ]

    def changed(self, footers: Collection[Footer]) -> list[str]:
        """Return the keys of files modified or deleted since their footers were read."""
        current = self._ask(self._table(footers), _stat_file) if footers else []
        return sorted(
            key for key, *_ in {f[:3] for f in footers} - {f[:3] for f in current}
        )

    def scan(self, footers: Iterable[Footer], forgiving: bool = False) -> DataFrame:
        """Scan the files that have a layout, returning conformed rows with their source ``url``.

        If ``forgiving``, a read error silently skips the rest of that file, which can only be
        detected from its row count.
        """
        options = {
            "format": "parquet",
            "ignoreCorruptFiles": forgiving,
            "ignoreMissingFiles": forgiving,
            "parquet.page.verify-checksum.enabled": True,
            # This also disables partition discovery from directory names.
            "recursiveFileLookup": True,
        }
        scans = [
            load_paths(
                self._spark,
                (f"{self._root}/{key}" for key in keys),
                schema=layout,
                **options,
            ).selectExpr("*", "_metadata.file_path AS url")
            for layout, keys in _group_by_layout(footers).items()
        ]
        scans = scans or [
            create_local_dataframe(self._spark, [], "url string, file_id string")
        ]
        return reduce(
            DataFrame.union, (conform_fills(scan, "url", "file_id") for scan in scans)
        )

    def convert(self, footers: Collection[Footer]) -> DataFrame:
        """Read files with PyArrow, returning conformed rows with their ``object_key``.

        A read failure emits a row with the error in ``damage``. The row groups of a large file are
        distributed across several tasks.
        """
        tree = self._tree
        schema = arrow_schema(_CONVERTED_SCHEMA)

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = tree.open()
            for batch in batches:
                for key, num_splits, split_index in zip(*batch.to_pydict().values()):
                    try:
                        file = _open(fs, key)
                        row_groups = range(split_index, file.num_row_groups, num_splits)
                        columns = [
                            name
                            for name in file.schema_arrow.names
                            if name in _DECLARED_COLUMNS
                        ]
                        for rows in file.iter_batches(
                            2**16, row_groups, columns, use_threads=False
                        ):
                            yield _cast_to_declared_schema(rows, key, schema)
                    except _READ_ERRORS as error:
                        error_row = {
                            "object_key": key,
                            "damage": _format_read_error(error),
                        }
                        yield pa.RecordBatch.from_pylist([error_row], schema)

        parallelism = self._spark.sparkContext.defaultParallelism
        raw = (
            self._table(footers)
            .selectExpr("object_key", f"size_bytes DIV {BYTES_PER_TASK} + 1 AS parts")
            .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
            .repartition(
                max(parallelism, sum(f.size_bytes for f in footers) // BYTES_PER_TASK)
            )
            .mapInArrow(read_splits, _CONVERTED_SCHEMA)
        )
        return (
            conform_fills(raw, "object_key", "damage", "file_id", "liquidation_text")
            .withColumn("liquidation", F.coalesce("liquidation", "liquidation_text"))
            .drop("liquidation_text")
        )

    def _table(self, footers: Collection[Footer]) -> DataFrame:
        sizes = [footer[:2] for footer in footers]
        return create_local_dataframe(
            self._spark, sizes, "object_key string, size_bytes bigint"
        )

    def _ask(
        self, files: DataFrame, read_metadata: Callable[[FileSystem, str], Footer]
    ) -> list[Footer]:
        tree = self._tree
        schema = arrow_schema(_FOOTER_SCHEMA)

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = tree.open()
            for batch in batches:
                records = [
                    read_metadata(fs, key)._asdict() for key in batch[0].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

        keys = files.select("object_key").repartition(
            self._spark.sparkContext.defaultParallelism
        )
        return [
            Footer(*row)
            for row in keys.mapInArrow(read_partition, _FOOTER_SCHEMA).collect()
        ]


def _group_by_layout(footers: Iterable[Footer]) -> dict[str, list[str]]:
    """Group object keys by layout, most common layout first."""
    keys = defaultdict(list)
    for footer in footers:
        if footer.layout is not None:
            keys[footer.layout].append(footer.object_key)
    return dict(sorted(keys.items(), key=lambda group: -len(group[1])))


def _stat_file(files: FileSystem, key: str) -> Footer:
    file_info = call_with_retries(partial(files.get_file_info, key))
    return Footer(key, file_info.size, file_info.mtime_ns)


def _read_footer(files: FileSystem, key: str) -> Footer:
    try:
        file_stat = _stat_file(files, key)
        file = _open(files, key)
        layout = _infer_layout(file.schema_arrow, _DECLARED_COLUMNS)
        return file_stat._replace(rows=file.metadata.num_rows, layout=layout)
    except _READ_ERRORS as error:
        return Footer(key, damage=_format_read_error(error))


def _open(files: FileSystem, key: str) -> pq.ParquetFile:
    return pq.ParquetFile(RetryingFile(files, key), page_checksum_verification=True)


def _format_read_error(error: Exception) -> str:
    return f"{UNAVAILABLE if isinstance(error, FileUnavailableError) else UNREADABLE}: {error}"


def _infer_layout(
    fields: Iterable[pa.Field], declared_types: dict[str, str]
) -> str | None:
    """Infer a Spark read schema for the declared columns, which ``fields`` need not all contain.

    Return None if a type needs conversion, or if a field name differs from a declared one only by
    case, since Spark would treat them as the same column.
    """
    columns = dict(declared_types)
    lowercase_names = {name.lower() for name in declared_types}
    for field in fields:
        if field.name not in declared_types:
            if field.name.lower() in lowercase_names:
                return None
        elif pa.types.is_null(field.type) and field.name != "file_id":
            # Null-typed columns are stored as integers and cannot be read as any other type.
            if declared_types[field.name] != "bigint":
                del columns[field.name]
        elif (actual_type := _to_spark_type(field.type)) != declared_types[field.name]:
            if field.name != "liquidation" or actual_type in (
                None,
                "bigint",
                "boolean",
            ):
                return None
            columns[field.name] = actual_type
    return ddl(columns)


def _to_spark_type(data_type: pa.DataType) -> str | None:
    if pa.types.is_dictionary(data_type):
        return _to_spark_type(data_type.value_type)
    if data_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "string"
    if pa.types.is_struct(data_type):
        # Spark needs at least one readable field to tell a null struct from a struct of nulls.
        is_readable = (
            f.name in LIQUIDATION_KEYS and _to_spark_type(f.type) for f in data_type
        )
        fields = any(is_readable) and _infer_layout(
            data_type, dict.fromkeys(LIQUIDATION_KEYS, "string")
        )
        return f"struct<{fields}>" if fields else None
    return {pa.int32(): "bigint", pa.int64(): "bigint", pa.bool_(): "boolean"}.get(
        data_type
    )


def _cast_to_declared_schema(
    rows: pa.RecordBatch, key: str, layout: pa.Schema
) -> pa.RecordBatch:
    """Cast a file's rows to the declared types, filling missing columns with nulls."""
    arrays = {name: rows[name] for name in rows.column_names}
    if "liquidation" in arrays and not pa.types.is_struct(arrays["liquidation"].type):
        arrays["liquidation_text"] = arrays.pop("liquidation")
    arrays["object_key"] = pa.repeat(key, len(rows))
    nulls = pa.nulls(len(rows))
    columns = [arrays.get(field.name, nulls).cast(field.type) for field in layout]
    converted = pa.record_batch(columns, layout)
    converted.validate(full=True)
    return converted
