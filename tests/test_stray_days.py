"""Tests for a feed that persistently sends timestamps in the wrong unit, using synthetic data."""

from collections import Counter

from fillscope import Market
from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.times import DAY_MS, PARTITION_DAY_BOUNDS
from fillscope.jobs.compact import compact_fills
from fillscope.jobs.refresh import SNAPSHOTS, refresh_stale
from fillscope.storage import catalog
from fillscope.storage.facts import append_fills
from fillscope.storage.store import BY_DAY, Table
from fillscope.streaming import rollups
from fillscope.streaming.replay import replay_by_key
from tests.builders import at, fill, smart_trader_fills, table
from tests.compare import assert_same_rows

EARLY, LATE = PARTITION_DAY_BOUNDS
NANOSECONDS = [at(0, hour) * 10**6 for hour in range(500)]
COUNTS = Table("counts", "day bigint, value bigint", BY_DAY, sum_by=BY_DAY)


def test_out_of_range_days_use_boundary_partitions_and_preserve_values(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fillscope.storage.store.FOLDERS_PER_TIER", 2)
    days = [
        None,
        -(2**63),
        EARLY - DAY_MS,
        EARLY,
        0,
        at(0),
        LATE,
        *NANOSECONDS,
        2**63 - 1,
    ]
    for _ in range(3):
        with store.transaction() as txn:
            txn.append(
                COUNTS,
                create_local_dataframe(
                    spark, [(day, 1) for day in days], COUNTS.schema
                ),
            )
    assert len(txn.folders(COUNTS)) == 2 * len([None, EARLY, 0, at(0), LATE])
    assert Counter(map(tuple, txn.read(COUNTS).collect())) == {
        (day, 3): 1 for day in days
    }
    single_day_df = txn.read(COUNTS, NANOSECONDS[:1]).where(f"day = {NANOSECONDS[0]}")
    assert_same_rows(single_day_df, [(NANOSECONDS[0], 3)])


def test_refresh_and_compaction_group_out_of_range_days_by_partition(spark, store):
    first = [
        *smart_trader_fills("ann"),
        *(fill("bob", time=time) for time in NANOSECONDS),
    ]
    first += [
        fill(time=NANOSECONDS[7], closed_pnl="85000000"),
        fill("bob", time=-at(0)),
    ]
    second = [fill(time=NANOSECONDS[hour], closed_pnl="85000000") for hour in (7, 9)]
    for rows in (first, second):
        with store.transaction() as txn:
            append_fills(txn, table(spark, "fills", rows))
        refreshed_days = refresh_stale(store)
    assert refreshed_days == [LATE]
    assert compact_fills(store, now_ms=at(0)) == [EARLY, at(-90), at(-89)]

    expected = Market(table(spark, "fills", first + second))
    actual = Market(stored=store.snapshot())
    assert_same_rows(actual.trader_daily, expected.trader_daily)
    smart_money_df = store.read(catalog.SMART_MONEY_DAILY)
    assert_same_rows(smart_money_df, SNAPSHOTS[catalog.SMART_MONEY_DAILY](expected))
    assert smart_money_df.count() == 4
    assert actual.fills.where("time < 0").first().day == -at(0)
    assert actual.newest_time == NANOSECONDS[-1]
    assert actual.fills_since(NANOSECONDS[-2]).count() == 2


def test_streaming_out_of_range_days_yields_bounded_partitions_and_exact_rollups(
    spark, store
):
    times = [*NANOSECONDS, *(-time for time in NANOSECONDS), *[at(0)] * 1_000]
    fills_df = table(
        spark, "fills", [fill(time=time, tid=n) for n, time in enumerate(times * 2)]
    )
    replay_by_key(
        fills_df, "tid", lambda stream: rollups.start_daily_rollups(stream, store), 2
    )
    rollups.merge_late_fills(store)
    assert store.snapshot().days(catalog.COIN_DAILY) == [EARLY, at(0), LATE]
    assert_same_rows(store.read(catalog.COIN_DAILY), Market(fills_df).coin_daily)
