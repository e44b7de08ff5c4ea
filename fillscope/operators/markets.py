"""Reports on coins, builders (front ends) and daily market activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import percent, rounded_mean, rounded_ratio
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import VOLUME
from fillscope.functions.notionals import Notional
from fillscope.functions.times import day_to_date
from fillscope.operators.profiles import LIQUIDATION_VOLUME
from fillscope.plans.ordering import top_k

# ``trader_days`` counts each trader once per active day.
_ACTIVITY_AGGREGATES = {
    "fills": "sum(fill_count)",
    "trader_days": "sum(unique_traders)",
    "volume": VOLUME.total(),
}


def top_coins(coin_days: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` coins by volume, with buy volume, sell volume and their ratio."""
    buy_volume, sell_volume = map(Notional.column, ("buy_volume", "sell_volume"))
    coin_totals = coin_days.groupBy("coin").agg(
        *aliased_columns(
            **_ACTIVITY_AGGREGATES,
            buy_volume=buy_volume.total(),
            sell_volume=sell_volume.total(),
        )
    )
    return top_k(coin_totals, k, F.expr(VOLUME.order).desc(), "coin").selectExpr(
        "coin",
        "rank",
        "fills",
        "trader_days",
        f"{VOLUME.rounded(2)} AS volume",
        f"{buy_volume.rounded(2)} AS buy_volume",
        f"{sell_volume.rounded(2)} AS sell_volume",
        f"{rounded_ratio(buy_volume, sell_volume, 2)} AS buy_sell_ratio",
    )


def liquidations_by_coin(coin_days: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` coins by liquidation volume, with its share of each coin's volume."""
    coin_totals = coin_days.groupBy("coin").agg(
        *aliased_columns(
            liquidations="sum(liquidation_count)",
            liquidation_volume=LIQUIDATION_VOLUME.total(),
            volume=VOLUME.total(),
        )
    )
    liquidation_volume_desc = F.expr(LIQUIDATION_VOLUME.order).desc()
    return top_k(
        coin_totals.where("liquidations > 0"), k, liquidation_volume_desc, "coin"
    ).selectExpr(
        "coin",
        "rank",
        "liquidations",
        f"{LIQUIDATION_VOLUME.rounded(2)} AS liq_volume",
        f"{VOLUME.rounded(2)} AS total_volume",
        f"{percent(LIQUIDATION_VOLUME, VOLUME, 2)} AS liq_pct",
    )


def top_builders(builder_days: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` builders by routed volume, with the fees they earned."""
    builder_totals = builder_days.groupBy("builder").agg(
        *aliased_columns(**_ACTIVITY_AGGREGATES, earned="sum(builder_fees)")
    )
    return top_k(builder_totals, k, F.expr(VOLUME.order).desc(), "builder").selectExpr(
        "builder",
        "rank",
        "fills",
        "trader_days",
        f"{VOLUME.rounded(2)} AS volume",
        "round(earned, 2) AS builder_fees",
    )


def daily_trend(trader_days: DataFrame) -> DataFrame:
    """Aggregate market-wide fills, traders, volume and PnL per day, with cumulative PnL.

    The cumulative window is unpartitioned, but holds only one row per calendar day.
    """
    daily_totals = trader_days.groupBy("day").agg(
        *aliased_columns(
            trade_date=day_to_date(),
            fills="sum(fill_count)",
            traders="count(*)",
            volume=VOLUME.total().rounded(2),
            pnl="round(sum(realized_pnl), 2)",
        )
    )
    return daily_totals.selectExpr(
        "*", "sum(pnl) OVER (ORDER BY day) AS cumulative_pnl"
    )


def daily_summary(trader_days: DataFrame) -> DataFrame:
    """Return a single row with the market's daily averages, peak daily volume and total PnL."""
    return daily_trend(trader_days).agg(
        *aliased_columns(
            avg_daily_fills=rounded_mean("fills", 0),
            avg_daily_traders=rounded_mean("traders", 0),
            avg_daily_volume=rounded_mean("volume", 0),
            max_daily_volume="max(volume)",
            total_pnl="sum(pnl)",
        )
    )
