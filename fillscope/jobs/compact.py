"""Compact older day partitions of the fact table into a few files clustered by trader."""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import functions as F

from fillscope.functions.times import DAY_MS
from fillscope.storage import catalog
from fillscope.storage.catalog import FILLS
from fillscope.storage.facts import COMPACT_DAYS, get_tracked_days
from fillscope.storage.store import Store, Table

METADATA_TABLES = (
    catalog.LANDED_FILES,
    catalog.UNREADABLE_FILES,
    catalog.LEDGER,
    catalog.FILE_TOTALS,
    catalog.REJECTED_FILES,
)


def compact_fills(
    store: Store, now_ms: int, min_age_ms: int = DAY_MS, days_per_commit: int = 31
) -> list[int]:
    """Compact days that ended at least ``min_age_ms`` ago and return them. Data is unchanged.

    Rows are sorted by trader and then by descending time, so they compress well and single-wallet
    queries skip most files. Range partitioning splits a high-volume wallet's day by time. Compacted
    days are skipped until they receive late-arriving fills.
    """
    snapshot = store.snapshot()
    eligible_days = {
        day for day in snapshot.days(FILLS) if day + DAY_MS + min_age_ms <= now_ms
    }
    pending_days = sorted(eligible_days - get_tracked_days(snapshot, COMPACT_DAYS))
    sort_keys = ("day", "user_address", F.desc("time"))
    for days in batched(pending_days, days_per_commit):
        with store.transaction() as txn:
            # Salt with the input partition ID to spread duplicate rows across ranges.
            # Small ranges are coalesced into one file.
            fills = FILLS.filed(txn.read(FILLS, days))
            fills = fills.withColumn("origin", F.spark_partition_id())
            clustered = fills.repartitionByRange(*sort_keys, "origin").drop("origin")
            txn.replace(
                FILLS,
                clustered.sortWithinPartitions(*sort_keys),
                days,
                keep_layout=True,
            )
            txn.notes[COMPACT_DAYS] = sorted(
                get_tracked_days(txn, COMPACT_DAYS).union(days)
            )
    return pending_days


def compact_unpartitioned_tables(
    store: Store, tables: Iterable[Table] = METADATA_TABLES
) -> None:
    """Compact each unpartitioned table into one directory without waiting for auto-compaction."""
    with store.transaction() as txn:
        for table in tables:
            if len(txn.folders(table)) > 1:
                txn.replace(table, txn.read(table).hint("rebalance"))
