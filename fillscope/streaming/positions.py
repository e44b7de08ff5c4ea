"""Derive closed trades from a stream of fills.

Keyed state would route all fills of a hot wallet to one task. Instead, each micro-batch is
partitioned like a batch job and position state is kept in two tables. Recently updated positions
are in a short changelog. All others are in a hash-bucketed base table, from which a batch reads
only the buckets it needs, so idle positions add no cost. Closed positions are dropped when the
changelog is merged into the base table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fillscope.functions.expressions import aliased_columns
from fillscope.operators.positions import PositionHistory
from fillscope.plans.parallel import run_concurrently
from fillscope.storage.buckets import BucketedTable
from fillscope.storage.store import (
    BY_BUCKET,
    FOLDERS_PER_TIER,
    Snapshot,
    Store,
    Table,
    Transaction,
)
from fillscope.streaming.sink import commit_each_batch

INPUT_COLUMNS = ("user_address", "coin", "time", "tid", "dir", "sz", "closed_pnl")
# Merge the changelog into the base table just before the store would compact it.
LOGGED_BATCHES = FOLDERS_PER_TIER - 1

_POSITION_KEY = ["user_address", "coin"]
_POSITION_SCHEMA = (
    "user_address string, coin string, size decimal(30, 8), entry_time bigint"
)

CLOSED_TRADES = Table("closed_trades")
# The row with the highest version is a position's current state. A null entry time means closed.
POSITION_CHANGES = Table("position_changes", f"{_POSITION_SCHEMA}, version bigint")
RESTING_POSITIONS = Table("resting_positions", _POSITION_SCHEMA, BY_BUCKET)

_BUCKETS = BucketedTable(RESTING_POSITIONS, tuple(_POSITION_KEY))


def start_closed_trades(
    fills: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each trade as it closes. Batches must arrive in event-time order.

    Each batch commits its trades and position updates atomically.
    """
    return commit_each_batch(
        fills.select(*INPUT_COLUMNS), store, "closed_trades", _apply_batch, every
    )


def open_positions(snapshot: Snapshot) -> DataFrame:
    """Return the ``size`` and ``entry_time`` of every position that is open as of the snapshot."""
    return _get_latest_open_positions(_read_position_versions(snapshot))


def _apply_batch(changes: Transaction, fills: DataFrame) -> None:
    initial_positions = None
    if changes.has(POSITION_CHANGES):
        initial_positions = _read_open_positions(
            changes, fills.select(*_POSITION_KEY).distinct()
        )
    history = PositionHistory(fills, initial_positions)
    updated_positions = history.final_positions().select(
        "*", *aliased_columns(version=f"{changes.version}L")
    )
    writes = [
        partial(changes.append, CLOSED_TRADES, history.closed_trades()),
        partial(changes.append, POSITION_CHANGES, updated_positions),
    ]
    run_concurrently(changes.spark, writes)
    if len(changes.folders(POSITION_CHANGES)) >= LOGGED_BATCHES:
        buckets = _BUCKETS.holding(changes, changes.read(POSITION_CHANGES))
        _BUCKETS.replace(
            changes,
            _get_latest_open_positions(_read_position_versions(changes, buckets)),
            buckets,
        )
        changes.clear(POSITION_CHANGES)


def _read_open_positions(snapshot: Snapshot, keys: DataFrame) -> DataFrame:
    buckets = []
    if snapshot.has(RESTING_POSITIONS):
        unmatched_keys = keys.join(
            snapshot.read(POSITION_CHANGES), _POSITION_KEY, "left_anti"
        )
        buckets = _BUCKETS.holding(snapshot, unmatched_keys)
    return _get_latest_open_positions(
        _read_position_versions(snapshot, buckets).join(
            keys, _POSITION_KEY, "left_semi"
        )
    )


def _read_position_versions(
    snapshot: Snapshot, buckets: list[int] | None = None
) -> DataFrame:
    base_positions = snapshot.read(RESTING_POSITIONS, buckets).select(
        "*", *aliased_columns(version="-1L")
    )
    return base_positions.union(snapshot.read(POSITION_CHANGES))


def _get_latest_open_positions(versions: DataFrame) -> DataFrame:
    latest_values = {
        name: f"max_by({name}, version)" for name in ("size", "entry_time")
    }
    return (
        versions.groupBy(*_POSITION_KEY)
        .agg(*aliased_columns(**latest_values))
        .where("entry_time IS NOT NULL")
    )
