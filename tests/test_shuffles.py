"""Tests for refresh job shuffle counts and parity between stored rollups and operator output."""

from pathlib import Path

import pytest

from fillscope import Market, Store
from fillscope.jobs import refresh
from fillscope.storage import catalog
from fillscope.storage.facts import append_fills
from tests.builders import at, edge_case_fills, fill, table
from tests.compare import assert_same_rows


def add_fills(store: Store, rows: list[dict]) -> None:
    with store.transaction() as txn:
        append_fills(txn, table(store.spark, "fills", rows))


def count_trader_shuffles(shuffles: list[set[str]]) -> int:
    return sum("user_address" in columns for columns in shuffles)


def count_files_by_day(store: Store, stored_table) -> list[int]:
    folders = store.snapshot().folders(stored_table)
    return [len(list(Path(folder).glob("*.parquet"))) for folder in folders]


def test_full_refresh_shuffles_traders_twice_and_writes_few_files(store, shuffles):
    add_fills(
        store,
        [fill(f"wallet-{n}", time=at(day)) for n in range(50) for day in range(12)],
    )
    shuffles.clear()
    refresh.refresh_rollups(store, snapshots=False)
    assert count_trader_shuffles(shuffles) == 2
    file_counts = count_files_by_day(store, catalog.TRADER_DAILY)
    assert len(file_counts) == 12 and max(file_counts) <= 3


@pytest.mark.parametrize("job", [refresh.refresh_scheduled, refresh.refresh_recent])
def test_trailing_week_refresh_shuffles_traders_twice(
    store, shuffles, monkeypatch, job
):
    monkeypatch.setattr(refresh, "_write_snapshots", lambda *args: None)
    add_fills(store, [fill(time=at(0)), fill(time=at(8))])
    refresh.refresh_rollups(store, snapshots=False)
    add_fills(
        store,
        [fill(user, time=at(day)) for user in ("ann", "bob", None) for day in (0, 8)],
    )
    old_partition_folders = store.snapshot().folders(catalog.TRADER_DAILY, [at(0)])
    shuffles.clear()
    assert job(store, now_ms=at(10)) == [at(8)]
    assert count_trader_shuffles(shuffles) == 2
    assert (
        store.snapshot().folders(catalog.TRADER_DAILY, [at(0)]) == old_partition_folders
    )
    coin_daily = store.read(catalog.COIN_DAILY).select(
        "day", "fill_count", "unique_traders"
    )
    assert_same_rows(coin_daily, [(at(0), 1, 1), (at(8), 4, 2)])


EDGE_CASE_FILLS = [
    *[
        fill("ann", coin=coin, builder=builder)
        for coin in "AB"
        for builder in (None, "x", "y")
    ]
    * 2,
    fill("ann", coin=None),
    fill("bob", coin=None, builder="direct"),
    fill(None, coin="A"),
    fill(None, coin="ONLY", builder="only"),
    fill(None, coin=None, time=at(1)),
    fill("", coin="", builder=""),
    *(fill("cy", time=time) for time in (at(0) * 10**6, at(1) * 10**6, -at(1), -at(2))),
]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_FILLS, *edge_case_fills(200)]], ids=["empty", "odd"]
)
def test_stored_rollups_match_derived_with_null_keys_and_duplicates(
    store, as_if_large, rows
):
    add_fills(store, rows)
    refresh.refresh_rollups(store, snapshots=False)
    activity = Market(table(store.spark, "fills", rows)).activity
    for rollup, derive in refresh.ROLLUPS.items():
        assert store.read(rollup).dtypes == derive(activity).dtypes
        assert_same_rows(store.read(rollup), derive(activity))
