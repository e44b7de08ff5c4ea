"""Append to the day-partitioned fact table and track which days need a refresh or compaction."""

from pyspark.sql import DataFrame

from fillscope.functions.times import truncate_to_day
from fillscope.schemas import FILL_COLUMNS
from fillscope.storage.catalog import FILLS
from fillscope.storage.store import Snapshot, Table, Transaction

# Store metadata keys: days with fills not yet in the rollups, and days that are fully compacted.
STALE_DAYS = "stale_days"
COMPACT_DAYS = "compact_days"


def append_fills(changes: Transaction, fills: DataFrame, table: Table = FILLS) -> None:
    """Append conformed fills and mark the affected days as stale and no longer compacted."""
    rows = fills.selectExpr(*FILL_COLUMNS, f"{truncate_to_day()} AS day")
    days = set(map(int, changes.append(table, rows)))
    changes.notes[STALE_DAYS] = sorted(get_tracked_days(changes, STALE_DAYS) | days)
    changes.notes[COMPACT_DAYS] = sorted(get_tracked_days(changes, COMPACT_DAYS) - days)


def get_tracked_days(snapshot: Snapshot, metadata_key: str) -> set[int]:
    """Return the days recorded under :data:`STALE_DAYS` or :data:`COMPACT_DAYS`."""
    return set(snapshot.notes.get(metadata_key, ()))
