"""Boundary-condition tests for rankings, distributions and signals."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from fillscope import Market
from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.notionals import NOTIONAL_TYPE
from fillscope.functions.times import WEEK_MS
from fillscope.operators import (
    alerts,
    audit,
    cohorts,
    distributions,
    leaderboards,
    liquidations,
    smart_money,
    wallets,
)
from fillscope.plans.parallel import run_concurrently
from tests.builders import at, fill, notional, smart_trader_fills, table
from tests.compare import assert_same_rows, collect_rows


def make_market(spark, rows) -> Market:
    return Market(table(spark, "fills", rows))


def make_profiles(spark, *profits: str):
    rows = [fill(f"user-{i}", closed_pnl=pnl) for i, pnl in enumerate(profits)]
    return make_market(spark, rows).profiles


def test_leaderboards_rank_unrounded_values_and_break_ties_by_address(spark):
    profiles = make_profiles(spark, "1.001", "1.002", "1.001", "-3")
    boards = {"winners": leaderboards.Leaderboard("net_pnl", size=3)}
    actual = leaderboards.performance_leaderboards(profiles, boards).select(
        "rank", "user_address"
    )
    assert collect_rows(actual) == [(1, "user-1"), (2, "user-0"), (3, "user-2")]


def test_pnl_bucket_lower_bounds_are_inclusive(spark):
    buckets = cohorts.pnl_buckets(
        make_profiles(spark, "0", "100000", "-100000", "-0.00000001")
    )
    labels = [("$0 to $1K",), ("> $100K",), ("-$100K to -$10K",), ("-$1K to $0",)]
    assert_same_rows(buckets.select("pnl_bucket"), labels)


@pytest.mark.parametrize(
    ("profits", "occupied", "edges", "median"),
    [
        (
            ["-0.1", "0.1", "0.2", "4.9", "50000.01"],
            {1: 1, 3: 1, 4: 1, 50: 1},
            (-0.1, 4.9),
            "0.15",
        ),
        (["7", "7"], {26: 2}, (6.5, 7.5), "7"),
    ],
)
def test_histogram_bins(spark, profits, occupied, edges, median):
    bins = sorted(distributions.pnl_histogram(make_profiles(spark, *profits)).collect())
    assert [row.bin for row in bins] == list(range(1, 51))
    assert {row.bin: row.traders for row in bins if row.traders} == occupied
    assert (bins[0].lower_edge, bins[-1].upper_edge) == edges
    assert {row.median_pnl for row in bins} == {Decimal(median)}


def test_histogram_is_empty_when_no_traders_are_in_range(spark):
    assert distributions.pnl_histogram(make_profiles(spark, "60000")).isEmpty()


def test_liquidation_details_require_single_valid_json_object(spark):
    # Synthetic payloads, some intentionally malformed.
    method_by_payload = {
        ' {"method":"plain","steps":[{"method":"nested"}]} ': "plain",
        '"{""method"":""quoted""}"': "quoted",
        '{"method":"repeats","x":1,"x":2}': "repeats",
        '{"method":null}': None,
        '{"Method":"other case"}': None,
        '{"method":"cut off","markPx":': None,
        '{"method":"trailing"}}': None,
        '{"method":"first"},{"method":"second"}': None,
        '[{"method":"in a list"}]': None,
        "{'method':'single quotes'}": None,
        "": None,
    }
    rows = [fill(payload, liquidation=payload) for payload in method_by_payload]
    actual = liquidations.liquidation_fills(table(spark, "fills", [*rows, fill()]))
    assert_same_rows(actual.select("liquidator", "method"), method_by_payload.items())


def test_liquidation_feed_excludes_fills_exactly_seven_days_old(spark):
    rows = [fill(f"user-{ms}", time=at(0, ms=ms), liquidation="{}") for ms in (0, 1, 2)]
    fills = table(spark, "fills", [*rows, fill(time=at(1), liquidation="")])
    actual = liquidations.liquidation_feed(fills, at(0) + WEEK_MS).select(
        "rank", "liquidator"
    )
    assert collect_rows(actual) == [(1, "user-2"), (2, "user-1")]


def test_conviction_requires_both_sides_and_uses_rounded_ratio(spark):
    sizes = {
        "UP": ("1.995", "1"),
        "DOWN": ("1", "2"),
        "MIXED": ("1.99", "1"),
        "LONG": ("1", "0"),
    }
    rows = [
        fill(coin=coin, time=at(0, hour), dir=direction, sz=size)
        for coin, pair in sizes.items()
        for direction, size in zip(("Open Long", "Open Short"), pair)
        for hour in range(3)
    ]
    positions = make_market(spark, [*smart_trader_fills("ann"), *rows]).smart_positions
    actual = smart_money.conviction_signals(positions.where("coin != 'OLD'"))
    assert_same_rows(
        actual.select("coin", "signal", "trader_zscore"),
        [
            ("UP", "BULLISH", 0.0),
            ("DOWN", "BEARISH", 0.0),
            ("MIXED", None, 0.0),
            ("LONG", None, 0.0),
        ],
    )


def test_whale_order_must_exceed_notional_threshold(spark):
    half_threshold_fill = fill(dir="Open Long", sz="5000")
    rows = [
        {**half_threshold_fill, "oid": oid} for oid in (1, 1, 2, 2, None, None, None)
    ]
    rows.append(
        fill(oid=2, time=at(3), dir="Open Long", px="0.00000001", sz="0.00000001")
    )
    actual = alerts.whale_opens(table(spark, "fills", rows)).select(
        "oid", "fills", "last_time"
    )
    assert_same_rows(actual, [(2, 3, at(3))])


def test_retail_crowding_must_exceed_80_percent(spark):
    sizes = {"EXACT": ("4", "1"), "OVER": ("1", "4.00000001"), "NOTHING": ("0", "0")}
    rows = [
        fill(coin=coin, dir=direction, sz=size)
        for coin, pair in sizes.items()
        for direction, size in zip(("Open Long", "Open Short"), pair)
    ]
    market = make_market(spark, rows)
    actual = alerts.retail_crowding(market.fills, market.profiles).select(
        "coin", "crowded_side"
    )
    assert_same_rows(actual, [("OVER", "SHORT")])


def test_liquidation_spike_baseline_uses_trading_days_in_trailing_week(spark):
    rows = [
        fill(time=at(0)),
        fill(time=at(7), liquidation=""),
        fill(time=at(30), liquidation=""),
    ]
    rows.append(fill(time=at(8), liquidation="", sz="2"))
    actual = alerts.liquidation_spikes(make_market(spark, rows).coin_daily)
    assert_same_rows(
        actual.select("day", "baseline", "spike_ratio"), [(at(7), 0.0, None)]
    )


def test_volume_anomaly_requires_previous_day_and_price_change_below_one_percent(spark):
    cases = {"CALM": (1, "100.99"), "MOVED": (1, "101"), "GAP": (2, "100")}
    rows = [fill(coin=coin) for coin in cases]
    rows += [
        fill(coin=coin, time=at(day), px=px, sz="3")
        for coin, (day, px) in cases.items()
    ]
    actual = alerts.volume_anomalies(table(spark, "fills", rows)).select(
        "coin", "price_change"
    )
    assert_same_rows(actual, [("CALM", 0.0099)])


def test_new_wallet_requires_known_first_trade_on_or_after_cutoff(spark):
    users = ("at cutoff", "before", "failed", "retried", "unknown")
    watchlist = create_local_dataframe(
        spark,
        [
            (user, Decimal("0.125"), 2.675, 0.00125, notional("0.135"), 14)
            for user in users
        ],
        "user_address string, net_pnl decimal(28, 8), sharpe_ratio double, win_rate double,"
        f" total_volume {NOTIONAL_TYPE}, trading_days bigint",
    )
    responses = [
        ("at cutoff", at(1), None),
        ("before", at(5), None),
        ("before", at(1, ms=-1), None),
    ]
    responses += [
        ("failed", None, "b"),
        ("failed", None, "B"),
        ("retried", None, "busy"),
    ]
    responses += [("retried", at(2), None)]
    history = create_local_dataframe(
        spark, responses, "user_address string, time bigint, error string"
    )
    actual = wallets.new_smart_money(watchlist, history, date(2025, 8, 2))
    assert_same_rows(
        actual.select("address", "is_new", "error"),
        zip(users, (True, False, False, True, False), (None, None, "B", None, None)),
    )
    rounded_half_even = actual.select(
        "db_pnl", "sharpe", "win_rate", "volume"
    ).distinct()
    assert_same_rows(rounded_half_even, [(0.12, 2.68, 0.0012, 0.14)])


def test_fresh_wallet_must_exceed_twice_mean_volume(spark):
    def collect_fresh_wallets(size: str) -> list:
        rows = [
            fill("big", sz=size),
            fill("small"),
            fill("slow"),
            fill("slow", time=at(8), sz="0"),
        ]
        return collect_rows(
            wallets.fresh_wallets(make_market(spark, rows).profiles).select(
                "user_address"
            )
        )

    assert collect_fresh_wallets("4") == []
    assert collect_fresh_wallets("4.00000001") == [("big",)]


def test_trade_pair_validation_ignores_trailing_zeros(spark):
    rows = [fill(tid=tid) for tid in (0, 1, 2, 3, 3, None)]
    rows += [
        fill(tid=0, side="A", px="100.00"),
        fill(tid=2, side="A", coin="aaa"),
        fill(tid=3),
    ]
    actual = audit.find_invalid_trade_pairs(table(spark, "fills", rows)).select(
        "tid", "problem"
    )
    assert_same_rows(actual, [(1, "single"), (2, "mismatch"), (3, "excess")])


class TestAuditSample:
    @pytest.fixture
    def fills(self, spark):
        eligible = [fill(tid=tid, hash="0xab", sz="2") for tid in (1, 2, 3)]
        too_small = [
            fill("bob", tid=tid, hash="0xab", side="A") for tid in (1, 2, 3, 4)
        ]
        untraceable = [
            fill(tid=5, hash="0x00000000ab", sz="2"),
            fill(hash="0xab", sz="2"),
        ]
        return table(spark, "fills", eligible * 2 + too_small + untraceable)

    def test_flags_one_eligible_fill_and_returns_all_fills_of_its_trade(self, fills):
        sample_counts = Counter()
        for seed in range(8):
            rows = audit.audit_sample(fills, seed).collect()
            (sampled,) = [row for row in rows if row.sampled]
            assert (sampled.side, sampled.volume.rest) == ("Buy", 200)
            assert [row.tid for row in rows] == [sampled.tid] * 3
            sample_counts[sampled.tid] += 1
        assert set(sample_counts) == {1, 2, 3}

    def test_duplicate_fills_are_sampled_proportionally(self, spark):
        rows = [fill(tid=tid, hash="0xab", sz="2") for tid in [1] * 99 + [2]]
        samples = (
            audit.audit_sample(table(spark, "fills", rows), seed) for seed in range(16)
        )
        assert sum(sample.first().tid == 2 for sample in samples) <= 1

    def test_sampling_is_uniform_across_skewed_buckets(self, spark, monkeypatch):
        monkeypatch.setattr(audit, "DRAW_BUCKETS", 2)
        rows = [fill(tid=tid, hash="0xab", sz="2") for tid in [0] * 12 + [1, 2, 3, 4]]
        fills = table(spark, "fills", rows)
        tasks = [
            lambda seed=n: audit.audit_sample(fills, seed).first().tid
            for n in range(60)
        ]
        sample_counts = Counter(run_concurrently(spark, tasks))
        # Expect tid 0 in 75% of samples. If either stage were unweighted, it would be under 50%.
        assert 36 <= sample_counts[0] <= 54 and len(sample_counts) >= 4

    def test_only_one_bucket_of_fills_is_grouped(self, spark, monkeypatch):
        row_counts, original = [], audit._fastest
        monkeypatch.setattr(
            audit,
            "_fastest",
            lambda df, by: row_counts.append(df.count()) or original(df, by),
        )
        rows = (fill(tid=tid, hash="0xab", sz="2") for tid in range(20_000))
        assert audit.audit_sample(table(spark, "fills", rows)).count() == 1
        assert row_counts[0] == audit.DRAW_BUCKETS and row_counts[1] < 50

    def test_sample_is_independent_of_partitioning(self, fills):
        assert_same_rows(
            audit.audit_sample(fills.repartition(5)), audit.audit_sample(fills)
        )

    def test_sample_is_empty_without_eligible_fills(self, fills):
        assert audit.audit_sample(fills.where("tid > 3")).isEmpty()
