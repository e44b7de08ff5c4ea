"""Tests for incrementally refreshing profiles and summaries from changed day partitions."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest

from fillscope import Market, Store
from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.squares import sample_variance, square_coefficients
from fillscope.jobs import refresh
from fillscope.storage import buckets, catalog
from fillscope.storage.facts import STALE_DAYS, append_fills
from tests.builders import at, edge_case_fills, fill, smart_trader_fills, table
from tests.compare import assert_same_rows


@pytest.fixture
def add(store, reads):
    """Provide a helper that appends fills, refreshes and returns the ``trader_daily`` days read."""

    def append_and_refresh(rows: list[dict], job=refresh.refresh_stale) -> set[int]:
        with store.transaction() as txn:
            append_fills(txn, table(store.spark, "fills", rows))
        reads.forget()
        job(store)
        return set(reads.days[catalog.TRADER_DAILY.name])

    return append_and_refresh


def assert_matches_full_rebuild(store: Store, tables=refresh.SNAPSHOTS) -> None:
    market = Market(store.read(catalog.FILLS).drop("day"), reuse=True)
    for snapshot in tables:
        stored = store.read(snapshot)
        expected = refresh.SNAPSHOTS[snapshot](market)
        assert stored.dtypes == expected.dtypes
        assert_same_rows(stored.drop("updated_at"), expected.drop("updated_at"))


def test_sample_variance_is_accurate_across_magnitudes(spark):
    rng, groups = random.Random(0), []
    for digits in range(27):
        centre = rng.choice([-1, 1]) * rng.randrange(10**digits)
        groups += [
            [centre] * 3,
            [10**digits, 10**digits - 1],
            [centre, -centre, 1, centre // 7],
        ]
    rows = [
        (n, Decimal(f"{unscaled}e-8"))
        for n, group in enumerate(groups)
        for unscaled in group
    ]
    total = "CAST(sum(x) AS DECIMAL(28, 8))"
    square_sums = [f"sum({term})" for term in square_coefficients("x")]
    actual = spark.sql(
        f"SELECT {sample_variance('count(*)', total, square_sums)} FROM {{rows}} GROUP BY n ORDER BY n",
        rows=create_local_dataframe(spark, rows, "n int, x decimal(28, 8)"),
    )
    expected = [
        float(statistics.variance(Fraction(x, 10**8) for x in group))
        for group in groups
    ]
    assert [row[0] for row in actual.collect()] == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_refresh_reads_only_changed_day_and_matches_full_rebuild(
    store, add, reads, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    add([*edge_case_fills(400), *smart_trader_fills("ann")])
    folders_before = set(store.snapshot().folders(catalog.TRADER_PROFILES))
    late_fills = [
        fill(user, time=at(3), coin="NEW", closed_pnl="-7.5")
        for user in ("wallet-0", "ann")
    ]
    assert add(late_fills) == {at(3)} == reads.days[catalog.FILLS.name]
    rewritten = folders_before - set(store.snapshot().folders(catalog.TRADER_PROFILES))
    assert len(folders_before) >= 9 and len(rewritten) <= 2
    assert_matches_full_rebuild(store)

    new_trader_fills = [fill(f"new-{i}", time=at(40)) for i in range(100)]
    assert add(new_trader_fills) == {at(40)}
    assert len(store.snapshot().folders(catalog.TRADER_PROFILES)) > 20
    assert_matches_full_rebuild(store, [catalog.TRADER_PROFILES])


def test_extreme_daily_pnl_is_retracted_without_precision_loss(store, add):
    max_loss = "-999999999999.99999999"
    add(
        [
            *(fill(time=at(day), closed_pnl="0.1") for day in range(3)),
            fill(closed_pnl=max_loss),
        ]
    )
    for pnl in ("999999999999", "0.99999999"):
        add(
            [fill(closed_pnl=pnl)],
            lambda _: refresh.refresh_scheduled(store, now_ms=at(1, 1)),
        )
    assert add([]) == {at(0)}
    profile = store.read(catalog.TRADER_PROFILES).first()
    assert (profile.total_fills, profile.sharpe_ratio) == (6, 0)


def test_active_days_of_reclassified_traders_are_reaggregated(store, add):
    add(
        [
            *smart_trader_fills("ann"),
            fill("bob", time=at(-200)),
            smart_trader_fills("cy")[0],
        ]
    )
    new_fills = [
        fill("ann", closed_pnl="-900000000"),
        fill("cy", closed_pnl="80000000"),
    ]
    assert add(new_fills) == {at(-90), at(-89), at(0)}
    assert_same_rows(store.read(catalog.SMART_MONEY_USERS), [("cy",)])
    assert_matches_full_rebuild(store)


def test_refresh_after_deleting_fills_matches_full_rebuild(store, add):
    add(
        [
            fill(),
            fill(time=at(1)),
            fill(time=at(1), coin="B"),
            fill("bob", time=at(1), coin="B"),
        ]
    )
    with store.transaction() as txn:
        txn.replace(catalog.FILLS, txn.read(catalog.FILLS).where("coin = 'AAA'"))
        txn.notes[STALE_DAYS] = [at(1)]
    refresh.refresh_stale(store)
    assert_matches_full_rebuild(store, [catalog.TRADER_PROFILES])
