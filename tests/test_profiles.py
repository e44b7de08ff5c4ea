"""Tests for rollups, profiles and trader classification against hand-computed results."""

from decimal import Decimal

import pytest

from fillscope import Market
from fillscope.functions.frames import cast_to_doubles
from fillscope.operators import one_sided, performance, profiles, rollups
from fillscope.operators.behaviour import behaviour_profiles
from fillscope.queries import traders
from tests.builders import at, edge_case_fills, fill, smart_trader_fills, table
from tests.compare import assert_matches_sql, assert_same_rows, open_duckdb


def make_market(spark, rows, **options) -> Market:
    return Market(table(spark, "fills", rows), **options)


def by_user(df) -> dict:
    return {row.user_address: row for row in df.collect()}


def market_maker_fills(user: str, pnl: str) -> list[dict]:
    """Build one day of fills with a total volume of ten million and a 70% maker share."""
    rows = [fill(user, sz="10000", crossed=i >= 7) for i in range(10)]
    return [{**rows[0], "closed_pnl": pnl}, *rows[1:]]


def test_day_boundary_is_midnight_utc(spark):
    daily = make_market(
        spark, [fill(time=at(1, ms=-1)), fill(time=at(1)), fill(time=-1)]
    ).trader_daily
    assert sorted(row.day for row in daily.collect()) == [-86_400_000, at(0), at(1)]


def test_null_inputs_aggregate_to_zero(spark):
    daily = cast_to_doubles(make_market(spark, [fill(), fill()]).trader_daily)
    (row,) = daily.drop("day", "user_address").collect()
    nonzero_metrics = {
        name: value for name, value in row.asDict().items() if value != 0
    }
    assert nonzero_metrics == {"fill_count": 2, "volume": 200, "unique_coins": 1}


def test_position_flip_can_count_as_win_but_not_as_buy_or_sell(spark):
    market = make_market(
        spark, [fill(dir="Long > Short", closed_pnl="5"), fill(dir="Close Short")]
    )
    assert market.trader_daily.first().winning_fills == 1
    assert_same_rows(
        market.coin_daily.select("volume", "buy_volume", "sell_volume"), [(200, 100, 0)]
    )


def test_null_builder_is_grouped_with_direct(spark):
    market = make_market(
        spark, [fill(), fill("bob", builder="direct"), fill(builder="")]
    )
    assert_same_rows(
        market.builder_daily.select("builder", "unique_traders"),
        [("direct", 2), ("", 1)],
    )


@pytest.mark.parametrize(
    "roll_up", [rollups.trader_daily, rollups.coin_daily, rollups.builder_daily]
)
def test_preaggregated_activity_produces_same_rollups(spark, roll_up):
    rows = edge_case_fills(400)
    halves = [
        rollups.fill_activity(table(spark, "fills", part))
        for part in (rows[::2], rows[1::2])
    ]
    merged = rollups.aggregate_activity(
        rollups.aggregate_activity(halves[0]).union(
            rollups.aggregate_activity(halves[1])
        )
    )
    assert_same_rows(roll_up(merged), roll_up(halves[0].union(halves[1])))


def test_profile_and_fill_level_metrics_differ_by_definition(spark):
    rows = [
        fill("rebate", closed_pnl="10", fee="-1", builder_fee="2"),
        fill("even", dir="Close Long", closed_pnl="0.0"),
        fill("even", time=at(1), coin="BBB"),
    ]
    market = make_market(spark, rows)
    profile = by_user(market.profiles)
    fill_level = by_user(
        one_sided.fill_level_profiles(one_sided.enrich_fills(market.fills))
    )
    assert (profile["rebate"].net_pnl, fill_level["rebate"].net_pnl) == (9, 11)
    assert (profile["even"].win_rate, fill_level["even"].win_rate) == (None, 0)
    assert (profile["even"].unique_coins, fill_level["even"].coins_traded) == (1, 2)
    assert (profile["even"].total_volume.rest, fill_level["even"].volume) == (200, 100)


def test_sharpe_ratios(spark):
    daily_pnl = {"rising": ["10", "20", "30"], "flat": ["0.1"] * 3, "once": ["5"]}
    rows = [
        fill(user, time=at(2 * day), closed_pnl=pnl)
        for user, profits in daily_pnl.items()
        for day, pnl in enumerate(profits)
    ]
    market = make_market(spark, rows)
    stats = rollups.trader_daily_stats(market.trader_daily)
    sample_sharpe = {
        user: row.sharpe_ratio for user, row in by_user(market.profiles).items()
    }
    assert sample_sharpe == pytest.approx(
        {"rising": 38.2099, "flat": 0, "once": 0}, abs=1e-4
    )
    assert by_user(performance.population_sharpe(stats))[
        "rising"
    ].sharpe == pytest.approx(46.79744)
    assert (
        by_user(performance.population_sharpe(stats, risk_free=20))["rising"].sharpe
        == 0
    )


def test_classification_at_exact_thresholds(spark):
    def profitable_fills(user: str, fee: str) -> list[dict]:
        return [
            fill(user, closed_pnl="60000"),
            fill(user, time=at(1), closed_pnl="40000", fee=fee),
        ]

    rows = [
        *market_maker_fills("at the limit", "-10000"),
        *market_maker_fills("just over", "10000.00000001"),
        *(
            fill("one in five", crossed=False, liquidation=None if n else "")
            for n in range(5)
        ),
        *profitable_fills("enough", "0"),
        *profitable_fills("a cent short", "0.01"),
        fill("no volume", sz="0", crossed=False),
    ]
    actual = by_user(make_market(spark, rows).profiles)
    assert {user: row.trader_type for user, row in actual.items()} == {
        "at the limit": "HFT",
        "just over": "RETAIL",
        "one in five": "LIQUIDATOR",
        "enough": "SMART_DIRECTIONAL",
        "a cent short": "RETAIL",
        "no volume": "RETAIL",
    }
    lenient = make_market(
        spark, rows, rules=profiles.ClassRules(smart_min_net_pnl=50_000)
    )
    assert_same_rows(lenient.smart_users, [("enough",), ("a cent short",)])


def test_class_history_has_no_lookahead_bias(spark):
    rows = [
        *smart_trader_fills("ann"),
        fill(time=at(0)),
        fill(time=at(9), closed_pnl="-170000000"),
    ]
    assert_same_rows(
        profiles.class_history(make_market(spark, rows).trader_daily).drop(
            "user_address"
        ),
        [
            (at(-90), at(-89), "RETAIL", 1),
            (at(-89), at(9), "SMART_DIRECTIONAL", 2),
            (at(9), None, "RETAIL", 1),
        ],
    )


def test_drawdown_starts_from_zero_and_uses_first_trough(spark):
    daily_pnl = {
        "falls": ["-5", "20", "-30", "30", "-30"],
        "loses": ["-2"],
        "rises": ["1", "0"],
    }
    rows = [
        fill(user, time=at(day), closed_pnl=pnl)
        for user, profits in daily_pnl.items()
        for day, pnl in enumerate(profits)
    ]
    actual = by_user(performance.max_drawdown(make_market(spark, rows).trader_daily))
    assert actual["falls"][1:] == (30, at(2), 15, -15)
    assert actual["loses"][1:] == (2, at(0), 0, -2)
    assert actual["rises"][1:] == (0, None, None, 1)


def test_behavioural_classification(spark):
    def round_trip_fills(
        user, holding_hours, profits, position="1", **kwargs
    ) -> list[dict]:
        return [
            fill(
                user,
                time=time,
                dir=direction,
                closed_pnl=pnl,
                start_position=position,
                **kwargs,
            )
            for i, profit in enumerate(profits)
            for time, direction, pnl in (
                (at(3 * i), "Open Long", "0"),
                (at(3 * i, holding_hours), "Close Long", profit),
            )
        ]

    rows = [
        *round_trip_fills("scalper", 1, ["-50"], position="0.4", crossed=False),
        *round_trip_fills("swing", 1, ["60000", "40000"]),
        *round_trip_fills("star", 2, ["300000", "200000"]),
        *round_trip_fills("passive", 24, ["0"], crossed=False),
        *round_trip_fills("hedged", 24, ["0"], position="4"),
        fill("never closes", dir="Open Long", crossed=False, start_position="0.01"),
    ]
    market = make_market(spark, rows)
    actual = by_user(behaviour_profiles(market.fills, market.trader_daily))
    assert {
        user: (row.behaviour_type, row.strict_type) for user, row in actual.items()
    } == {
        "scalper": ("HFT", "HFT"),
        "swing": ("SMART_DIRECTIONAL", "RETAIL"),
        "star": ("SMART_DIRECTIONAL", "SMART_DIRECTIONAL"),
        "passive": ("BASIS", "RETAIL"),
        "hedged": ("RETAIL", "LIKELY_BASIS"),
        "never closes": ("RETAIL", "RETAIL"),
    }
    assert (actual["scalper"].turnover, actual["scalper"].realized_pnl) == (
        5,
        Decimal(-50),
    )


def test_sample_table_profiles_match_reference_sql(spark, data_dir):
    actual = traders.trader_profiles(spark, data_dir)
    assert actual.select("updated_at").distinct().count() == 1
    assert_matches_sql(
        actual.drop("updated_at"), "undated_trader_profiles", open_duckdb(data_dir)
    )
