"""Per-trader turnover, risk and return metrics."""

from pyspark.sql import DataFrame

from fillscope.functions.amounts import money_sum, safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import (
    CLOSED_PNL,
    FEE,
    IS_MAKER,
    NOTIONAL,
    TOTAL_VOLUME,
    VOLUME,
)
from fillscope.functions.notionals import Notional
from fillscope.functions.statistics import sharpe_ratio
from fillscope.operators.leaderboards import Leaderboard


def trader_lifetime(fills: DataFrame) -> DataFrame:
    """Compute lifetime totals from fills, with exact distinct coin counts and first/last times.

    ``turnover`` is volume divided by the average position notional before each fill.
    """
    position_notional = Notional.product("ltrim('-', px)", "ltrim('-', start_position)")
    totals = fills.groupBy("user_address").agg(
        *aliased_columns(
            total_trades="count(*)",
            total_volume=NOTIONAL.total(),
            realized_pnl=money_sum(CLOSED_PNL),
            fees_paid=money_sum(FEE),
            maker_pct=safe_divide(f"count_if({IS_MAKER})", "count(*)"),
            unique_coins="count(DISTINCT coin)",
            first_trade="min(time)",
            last_trade="max(time)",
            avg_position_notional=safe_divide(
                position_notional.total(), "count(start_position)"
            ),
        )
    )
    return totals.select(
        "*",
        *aliased_columns(turnover=safe_divide(TOTAL_VOLUME, "avg_position_notional")),
    )


def population_sharpe(daily_stats: DataFrame, risk_free: float = 0.0) -> DataFrame:
    """Compute per-trader totals and Sharpe ratio, using the population stddev over active days."""
    return daily_stats.groupBy("user_address").agg(
        *aliased_columns(
            trading_days="count(*)",
            total_volume=VOLUME.total(),
            total_pnl=money_sum("pnl"),
            sharpe=sharpe_ratio("pnl", population=True, risk_free=risk_free),
        )
    )


def top_volume_sharpe(
    daily_stats: DataFrame, k: int = 1_000, risk_free: float = 0.0
) -> DataFrame:
    """Return :func:`population_sharpe` for the top ``k`` traders by volume."""
    top_traders = Leaderboard(TOTAL_VOLUME.order, size=k).leaders(
        population_sharpe(daily_stats, risk_free)
    )
    return top_traders.select(
        "user_address", "rank", "trading_days", "total_volume", "total_pnl", "sharpe"
    )


def max_drawdown(trader_days: DataFrame) -> DataFrame:
    """Compute each trader's maximum drawdown in cumulative realized PnL, which starts at 0.

    ``trough_day`` is the first day on which that drawdown was reached. Window partitions contain
    one row per active day.
    """
    day_window = "OVER (PARTITION BY user_address ORDER BY day)"
    pnl_curve = trader_days.selectExpr(
        "*", f"{money_sum('realized_pnl', day_window)} AS cumulative"
    )
    with_peaks = pnl_curve.selectExpr(
        "*", f"greatest(max(cumulative) {day_window}, 0) AS peak"
    )
    drawdowns = with_peaks.groupBy("user_address").agg(
        *aliased_columns(
            worst="min(struct(cumulative - peak AS change, day, peak))",
            final_pnl=money_sum("realized_pnl"),
        )
    )
    return drawdowns.selectExpr(
        "user_address",
        "-worst.change AS max_drawdown",
        "IF(worst.change < 0, worst.day, NULL) AS trough_day",
        "IF(worst.change < 0, worst.peak, NULL) AS peak_pnl",
        "final_pnl",
    )


def trader_roi(fills: DataFrame, equity: DataFrame) -> DataFrame:
    """Compute ROI as realized PnL divided by peak equity; null unless peak equity is positive."""
    trader_pnl = fills.groupBy("user_address").agg(
        *aliased_columns(realized_pnl=money_sum(CLOSED_PNL))
    )
    peak_equity = equity.groupBy("user_address").agg(
        *aliased_columns(peak_equity="max(equity)")
    )
    return trader_pnl.join(peak_equity, "user_address", "left").selectExpr(
        "*",
        f"IF(peak_equity > 0, {safe_divide('realized_pnl', 'peak_equity')}, NULL) AS roi",
    )
