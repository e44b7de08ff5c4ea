"""Hash-bucketed tables with one row per key. Updates read and rewrite only the affected buckets."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.storage.store import BUCKET, Snapshot, Table, Transaction

ROWS_PER_BUCKET = 20_000
# Capped because every commit lists each bucket's directory.
MAX_BUCKETS = 16_384


@dataclass(frozen=True)
class BucketedTable:
    """A ``table`` partitioned into hash buckets by its ``keys``.

    Once the mean bucket size exceeds ``ROWS_PER_BUCKET``, the table is rebucketed to half that
    size. This keeps the number of rows read per key roughly constant as the table grows.
    """

    table: Table
    keys: tuple[str, ...]

    def holding(self, snapshot: Snapshot, rows: DataFrame) -> list[int]:
        """Return the buckets that the keys in ``rows`` hash to, including keys not yet stored."""
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(snapshot)).distinct().collect()
        ]

    def replace(
        self,
        transaction: Transaction,
        rows: DataFrame,
        buckets: Collection[int] | None = None,
    ) -> bool:
        """Overwrite ``buckets`` (all by default) and return whether the table was rebucketed."""
        self.write_alike(transaction, self.table, rows, buckets)
        num_buckets = self._count(transaction)
        buckets_written = num_buckets if buckets is None else len(buckets)
        mean_rows = transaction.read(self.table, buckets).count() / max(
            buckets_written, 1
        )
        if should_rebucket := mean_rows > ROWS_PER_BUCKET and num_buckets < MAX_BUCKETS:
            target_buckets = math.ceil(2 * num_buckets * mean_rows / ROWS_PER_BUCKET)
            transaction.notes[self._note] = min(target_buckets, MAX_BUCKETS)
            self.write_alike(transaction, self.table, transaction.read(self.table))
        return should_rebucket

    def write_alike(
        self,
        transaction: Transaction,
        table: Table,
        rows: DataFrame,
        buckets: Collection[int] | None = None,
    ) -> None:
        """Overwrite buckets of any table that shares this table's keys and bucketing."""
        bucketed = rows.withColumn(BUCKET, self._bucket(transaction))
        if self._count(transaction) > 1:
            bucketed = bucketed.hint("rebalance", BUCKET)
        transaction.replace(table, bucketed, buckets, keep_layout=True)

    @property
    def _note(self) -> str:
        return f"buckets.{self.table.name}"

    def _count(self, snapshot: Snapshot) -> int:
        return snapshot.notes.get(self._note, 1)

    def _bucket(self, snapshot: Snapshot) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._count(snapshot)))
