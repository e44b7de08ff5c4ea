"""Tests for computing forward returns of signals without look-ahead bias."""

import pytest

from fillscope import Market
from fillscope.functions.frames import create_local_dataframe
from fillscope.operators import backtest
from tests.builders import at, fill, table
from tests.compare import assert_same_rows


def test_confluence_uses_point_in_time_smart_trader_status(spark):
    daily_pnl = ["900000", "800000", "0", "-5000000"]
    rows = [fill(time=at(day), closed_pnl=pnl) for day, pnl in enumerate(daily_pnl)]
    market = Market(table(spark, "fills", rows))
    confluence_df = backtest.point_in_time_confluence(market.fills, market.trader_daily)
    assert_same_rows(confluence_df.select("day"), [(at(1),), (at(2),)])


def test_forward_returns_use_latest_fill_price_strictly_before_timestamp(spark):
    tied_fills = [(None, "999"), (1, "500"), (2, "9"), (2, "10.0")]
    rows = [fill(time=at(0, 5), tid=tid, px=px) for tid, px in tied_fills]
    rows += [
        fill(time=at(1), px="11"),
        fill(time=at(1, 1), px="8"),
        fill(coin="FREE", px="0"),
    ]
    rows += [fill(time=at(2), coin="LAST")]
    signals_df = create_local_dataframe(
        spark, [("AAA", at(0)), ("FREE", at(0))], "coin string, day bigint"
    )
    returns_df = backtest.forward_returns(
        signals_df, table(spark, "fills", rows), [1, 24, 25]
    )
    assert_same_rows(
        returns_df.drop("day"),
        [
            ("AAA", 1, 10.0, 11.0, 0.1),
            ("AAA", 24, 10.0, 8.0, -0.2),
            ("AAA", 25, 10.0, None, None),
            *(("FREE", hours, 0.0, 0.0, None) for hours in (1, 24)),
            ("FREE", 25, 0.0, None, None),
        ],
    )
    summary_df = backtest.summarize_returns(
        returns_df.selectExpr("*", "true AS is_alert").drop("day")
    )
    expected = [(1, 1, 0.1, 1.0), (24, 1, -0.2, 0.0), (25, 0, None, None)]
    assert_same_rows(summary_df.drop("is_alert"), expected)


def test_forward_returns_rejects_non_positive_horizon(spark):
    fills_df = table(spark, "fills", [])
    with pytest.raises(ValueError, match="positive"):
        backtest.forward_returns(fills_df, fills_df, [0])
