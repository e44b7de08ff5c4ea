"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes and cannot span two tables, so an interrupted job
could lose a day or load a file without its ledger entry. Instead, every write goes to a new folder,
``TABLE/write=ID/``, and a transaction commits by adding a small manifest to ``_commits/`` that
lists the active folders. Readers use the latest manifest. Files are never modified or deleted, so
an interrupted job leaves only orphaned folders and is safe to rerun.

A store supports one writer at a time and any number of readers.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.frames import create_local_dataframe, sums
from fillscope.functions.times import (
    PARTITION_DAY_BOUNDS,
    to_partition_day,
    filed_day_of,
)
from fillscope.paths import Location
from fillscope.plans.parallel import repartition_for_write
from fillscope.plans.scratch import scratch_path
from fillscope.schemas import ddl

# Once a tier has this many appended folders, they are compacted into one folder of the next tier.
FOLDERS_PER_TIER = 8
# A partition column used only for physical layout. It is not returned on read.
BUCKET = "hash_bucket"
BY_BUCKET = (BUCKET,)
BY_DAY = ("day",)

# Storage-only column: the original day if the row's partition day was clamped, otherwise null.
_OUT_OF_RANGE_DAY = "stray_day"
_EDGE_FOLDERS = tuple(f"/day={day}" for day in PARTITION_DAY_BOUNDS)
_COMMITS_DIR = "_commits"
_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the store. The rejected job is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table's name and layout. With a ``schema`` it reads as empty until it is first written.

    The values of the first ``partition_by`` column are the *partitions* that can be read and
    replaced independently. With ``sum_by``, appended rows are deltas: each append has one row per
    ``sum_by`` key, and the deltas are summed on read.

    In a ``BY_DAY`` table, all days before 1970 share one partition, as do all days from 2100 on.
    Rows keep their original day, but reading or replacing one of those days applies to the whole
    partition.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    sum_by: tuple[str, ...] = ()

    def summed(self, df: DataFrame) -> DataFrame:
        """Sum delta rows by the ``sum_by`` key, if the table has one."""
        if not self.sum_by:
            return df
        return (
            df.groupBy(*self.sum_by)
            .agg(*sums(df.drop(*self.sum_by)))
            .select(df.columns)
        )

    def filed(self, df: DataFrame) -> DataFrame:
        """Clamp ``day`` to its stored partition value, for callers that sort by partition."""
        if self.partition_by != BY_DAY or _OUT_OF_RANGE_DAY in df.columns:
            return df
        day = filed_day_of()
        return df.withColumns(
            {"day": F.expr(day), _OUT_OF_RANGE_DAY: F.expr(f"nullif(day, {day})")}
        )

    def partition_name(self, value: object) -> str:
        """Return the partition name for a partition column value."""
        if value is None:
            return _NULL_PARTITION
        is_day = self.partition_by == BY_DAY and isinstance(value, int)
        return str(to_partition_day(value) if is_day else value)


class Snapshot:
    """All tables of a store as of one commit. Later commits do not affect it."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = root
        self.version: int = state["version"]
        # Job metadata, committed atomically with the tables.
        self.notes: dict = state["notes"]
        self._tables: dict = state["tables"]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._tables

    def days(self, table: Table) -> list[int]:
        """List the partitions of a day-partitioned table, oldest first."""
        return sorted(map(int, self._folders_by_partition(table)))

    def folders(self, table: Table, partitions: Iterable | None = None) -> list[str]:
        """List the table's data folders, optionally limited to ``partitions``."""
        return [f"{self.root}/{folder}" for folder in self._folders(table, partitions)]

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table. Passing ``partitions`` prunes all others before files are listed."""
        complete_folders, delta_folders = [], []
        for folders in self._partitions(table, partitions):
            (
                delta_folders if table.sum_by and len(folders) > 1 else complete_folders
            ).extend(folders)
        df = self._read(table, sorted(complete_folders))
        return (
            df.union(table.summed(self._read(table, delta_folders)))
            if delta_folders
            else df
        )

    def _partitions(self, table: Table, partitions: Iterable | None) -> list[list[str]]:
        stored = self._folders_by_partition(table)
        requested = (
            stored if partitions is None else set(map(table.partition_name, partitions))
        )
        return [stored[name] for name in requested if name in stored]

    def _folders(self, table: Table, partitions: Iterable | None) -> list[str]:
        return sorted(chain.from_iterable(self._partitions(table, partitions)))

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        columns = self._tables[table.name]["columns"] if self.has(table) else {}
        schema = ddl(columns) if columns else table.schema
        if schema is None:
            raise LookupError(f"{self.root} has no table {table.name}")
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        # Scan the boundary partitions separately so that a filter on day still prunes the rest.
        scans = []
        if regular_folders := [
            folder for folder in folders if not folder.endswith(_EDGE_FOLDERS)
        ]:
            scans.append(self._scan(table, regular_folders, schema))
        if boundary_folders := [
            folder for folder in folders if folder.endswith(_EDGE_FOLDERS)
        ]:
            boundary_df = self._scan(
                table, boundary_folders, f"{schema}, {_OUT_OF_RANGE_DAY} bigint"
            )
            scans.append(
                boundary_df.withColumn("day", F.coalesce(_OUT_OF_RANGE_DAY, "day"))
            )
        quoted_columns = [f"`{name}`" for name in columns]
        return reduce(DataFrame.union, (df.selectExpr(*quoted_columns) for df in scans))

    def _scan(self, table: Table, folders: list[str], schema: str) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.root}/{table.name}"
        )

    def _folders_by_partition(self, table: Table) -> dict[str, list[str]]:
        return self._tables[table.name]["folders"] if self.has(table) else {}


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes.

    Different tables may be written concurrently from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, before: dict):
        self._before = before
        self.state = copy.deepcopy(before)
        super().__init__(spark, root, self.state)

    def has_changes(self) -> bool:
        """Return whether any table or job metadata has changed."""
        return self.state != self._before

    def append(
        self, table: Table, df: DataFrame, compact_fn: Callable = lambda df: df
    ) -> list[str]:
        """Append rows and return the names of the partitions written.

        Appends use tiered compaction, so a partition's folder count and write amplification grow
        logarithmically with the number of appends. ``compact_fn`` is applied during compaction.
        """
        partitioned_df = repartition_for_write(table.filed(df), table.partition_by)
        written_partitions = self._write(table, partitioned_df, [], "-t0")
        for tier in count():
            tier_groups = (
                [
                    folder
                    for folder in self._folders(table, [name])
                    if f"-t{tier}/" in f"{folder}/"
                ]
                for name in written_partitions
            )
            to_compact = [
                folder
                for group in tier_groups
                if len(group) >= FOLDERS_PER_TIER
                for folder in group
            ]
            if not to_compact:
                return written_partitions
            compacted_df = table.filed(
                compact_fn(table.summed(self._read(table, to_compact)))
            )
            self._write(
                table,
                compacted_df.hint("rebalance", *table.partition_by),
                to_compact,
                f"-t{tier + 1}",
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        *,
        keep_layout: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        ``keep_layout`` preserves the caller's partitioning and sort order. For day-partitioned
        tables, the caller must apply :meth:`Table.filed` before partitioning and sorting.
        """
        df = table.filed(df)
        partitioned_df = (
            df if keep_layout else repartition_for_write(df, table.partition_by)
        )
        self._write(table, partitioned_df, self._folders(table, partitions))

    def clear(self, table: Table) -> None:
        """Truncate a table that has already been written."""
        self._tables[table.name]["folders"] = {}

    def _write(
        self, table: Table, df: DataFrame, replaced_folders: list, tier_suffix: str = ""
    ) -> list[str]:
        replaced = set(replaced_folders)
        columns = dict(df.drop(BUCKET, _OUT_OF_RANGE_DAY).dtypes)
        folders = {
            name: retained
            for name, stored in self._folders_by_partition(table).items()
            if (retained := [folder for folder in stored if folder not in replaced])
        }
        if folders and columns != self._tables[table.name]["columns"]:
            raise ValueError(
                f"These columns differ from those of table {table.name}: {columns}"
            )

        folder = f"{table.name}/write=v{self.version + 1}-{uuid.uuid4().hex[:12]}{tier_suffix}"
        path = f"{self.root}/{folder}"
        df.write.parquet(path, partitionBy=list(table.partition_by), compression="zstd")

        written = {_UNPARTITIONED: folder}
        if table.partition_by:
            partition_dirs = [
                name for name in Location(self.spark, path).names() if "=" in name
            ]
            written = {
                name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs
            }
        for name, new_folder in written.items():
            folders.setdefault(name, []).append(new_folder)
        self._tables[table.name] = {"columns": columns, "folders": folders}
        return list(written)


class Store:
    """The tables under ``root``, which is created by the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Location(spark, f"{self.root}/{_COMMITS_DIR}")
        self._seen_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared checkpoint directory."""
        return cls(spark, scratch_path(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root, self._newest_state())

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, planned_on: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an error.

        Raises :class:`ConcurrentWriteError`, and commits nothing, if another writer commits during
        the block or has committed since the ``planned_on`` snapshot.
        """
        base_state = self._newest_state()
        if planned_on is not None and planned_on.version != base_state["version"]:
            raise ConcurrentWriteError(self.root)
        changes = Transaction(self.spark, self.root, base_state)
        yield changes
        if changes.has_changes():
            state = {**changes.state, "version": base_state["version"] + 1}
            try:
                self._commits.publish_text(
                    _commit_name(state["version"]), json.dumps(state)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(self.root) from error
            changes.version = state["version"]

    def unused_paths(self) -> list[str]:
        """List old commit files and replaced or orphaned data folders.

        They are safe to remove while no job is writing and no reader holds an older snapshot.
        """
        state = self._newest_state()
        referenced = {
            folder
            for table in state["tables"].values()
            for folders in table["folders"].values()
            for folder in folders
        }
        parents = {folder.rpartition("/")[0] for folder in referenced} | set(
            state["tables"]
        )
        listed = {
            f"{parent}/{name}"
            for parent in parents
            for name in Location(self.spark, f"{self.root}/{parent}").names()
            if "=" in name
        }
        latest_commit = _commit_name(state["version"])
        older_commits = {
            f"{_COMMITS_DIR}/{name}"
            for name in self._commits.names()
            if name < latest_commit
        }
        return sorted(
            f"{self.root}/{path}"
            for path in (listed - referenced - parents) | older_commits
        )

    def _newest_state(self) -> dict:
        """Load the latest manifest. Commits are listed once; later calls probe for new versions."""
        version = self._seen_version
        if not (version and self._commits.holds(_commit_name(version))):
            commits = [name for name in self._commits.names() if name.endswith(".json")]
            if not commits:
                return {"version": 0, "tables": {}, "notes": {}}
            version = int(commits[-1].removesuffix(".json"))
        while self._commits.holds(_commit_name(version + 1)):
            version += 1
        self._seen_version = version
        return json.loads(self._commits.read_text(_commit_name(version)))


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
