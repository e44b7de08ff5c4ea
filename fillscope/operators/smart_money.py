"""Smart trader activity aggregated by day, coin and hour.

``smart_fills`` are the fills of smart traders. Traders are classified on their full history, so
these tables have look-ahead bias; use ``profiles.class_history`` for point-in-time classes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    money_sum,
    safe_divide,
    rounded_double,
    rounded_ratio,
)
from fillscope.functions.expressions import double_literal, case_when, aliased_columns
from fillscope.functions.fills import OPENS_LONG, OPENS_SHORT, VOLUME, sum_volume_if
from fillscope.functions.notionals import Notional
from fillscope.functions.statistics import z_score
from fillscope.functions.times import HOUR_MS, to_hour_timestamp
from fillscope.plans.lookup import LookupTable
from fillscope.plans.ordering import top_k
from fillscope.plans.scratch import checkpoint

SMART_LONG, SMART_SHORT = map(
    Notional.column, ("smart_long_volume", "smart_short_volume")
)
LONG, SHORT = map(Notional.column, ("long_volume", "short_volume"))

# Aggregates over hourly positions. Each trader is counted once per active hour.
FLOW_TOTALS = {
    "trader_hours": "sum(smart_trader_count)",
    "long_volume": SMART_LONG.total(),
    "short_volume": SMART_SHORT.total(),
}
LONG_SHORT_RATIO = rounded_ratio(LONG, SHORT, 2)

_FLOW_DISPLAY_EXPRESSIONS = (
    f"{LONG.rounded(2)} AS long_volume",
    f"{SHORT.rounded(2)} AS short_volume",
    f"{LONG_SHORT_RATIO} AS ls_ratio",
)


def smart_money_daily(trader_days: DataFrame, smart_users: DataFrame) -> DataFrame:
    """Aggregate daily smart trader activity and PnL. ``net_bias`` is -1 (short) to 1 (long)."""
    smart_trader_days = trader_days.join(smart_users, "user_address", "left_semi")
    daily_totals = smart_trader_days.groupBy("day").agg(
        *aliased_columns(
            trader_count="count(*)",
            total_volume=VOLUME.total(),
            total_pnl=money_sum("realized_pnl"),
            long_count="sum(open_long_count)",
            short_count="sum(open_short_count)",
            fill_count="sum(fill_count)",
        )
    )
    bias = safe_divide("long_count - short_count", "long_count + short_count")
    return daily_totals.selectExpr("*", f"coalesce({bias}, 0D) AS net_bias")


def hourly_positions(smart_fills: DataFrame) -> DataFrame:
    """Sum opened long and short volume, and count traders with any fill, per coin and hour."""
    return smart_fills.groupBy("coin", *aliased_columns(hour=to_hour_timestamp())).agg(
        *aliased_columns(
            smart_long_volume=sum_volume_if(OPENS_LONG),
            smart_short_volume=sum_volume_if(OPENS_SHORT),
            smart_trader_count="count(DISTINCT user_address)",
        )
    )


def smart_last_hour(
    fills: DataFrame, smart_traders: LookupTable, now_ms: int
) -> DataFrame:
    """Aggregate smart trader positioning per coin, starting one hour before ``now_ms``."""
    recent_fills = smart_traders.matching(fills.where(f"time >= {now_ms - HOUR_MS}"))
    return recent_fills.groupBy("coin").agg(
        *aliased_columns(
            smart_long=sum_volume_if(OPENS_LONG),
            smart_short=sum_volume_if(OPENS_SHORT),
            ls_ratio=safe_divide(sum_volume_if(OPENS_LONG), sum_volume_if(OPENS_SHORT)),
            smart_trader_count="count(DISTINCT user_address)",
        )
    )


def smart_flow_by_coin(positions: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` coins by smart traders' opened volume, with their long/short ratio."""
    coin_flows = _coin_flows(positions).where("trader_hours >= 2")
    return _top_coins_by_opened_volume(coin_flows, k).selectExpr(
        "coin",
        "rank",
        "trader_hours",
        f"{LONG + SHORT} AS total_open_volume",
        *_FLOW_DISPLAY_EXPRESSIONS,
    )


def conviction_signals(positions: DataFrame, k: int = 15) -> DataFrame:
    """Label the top ``k`` coins bullish or bearish when one side is at least twice the other.

    ``trader_zscore`` is the z-score of a coin's ``trader_hours`` relative to all coins.
    """
    coin_flows = checkpoint(_coin_flows(positions))
    stats = coin_flows.selectExpr(
        "avg(trader_hours)", "stddev_samp(trader_hours)"
    ).first()
    mean, stddev = (double_literal(value or 0) for value in stats)
    top_coins = _top_coins_by_opened_volume(coin_flows.where("trader_hours >= 3"), k)
    signal = case_when({"BULLISH": "ls_ratio >= 2", "BEARISH": "ls_ratio <= 0.5"})
    return top_coins.selectExpr(
        "coin",
        "rank",
        "trader_hours",
        *_FLOW_DISPLAY_EXPRESSIONS,
        f"{rounded_double(z_score('trader_hours', mean, stddev), 2)} AS trader_zscore",
    ).selectExpr("*", f"{signal} AS signal")


def smart_activity_feeds(
    positions: DataFrame, whale_floor: int = 500_000, k: int = 30
) -> DataFrame:
    """Return the latest hourly positions ('recent') and the latest high-volume ones ('whale')."""
    opened_volume = SMART_LONG + SMART_SHORT

    def build_feed(name: str, df: DataFrame) -> DataFrame:
        return top_k(df, k, F.desc("hour"), "coin").withColumn("feed", F.lit(name))

    direction = case_when(
        {
            "NET LONG": (SMART_LONG - SMART_SHORT).above(0),
            "NET SHORT": (SMART_SHORT - SMART_LONG).above(0),
        },
        otherwise="NEUTRAL",
    )
    whale_positions = positions.where(f"{opened_volume.coarse} >= {whale_floor}")
    feeds = build_feed("recent", positions).union(build_feed("whale", whale_positions))
    return feeds.selectExpr(
        "feed",
        "rank",
        "hour",
        "coin",
        "smart_trader_count AS traders",
        f"{SMART_LONG.rounded(2)} AS long_volume",
        f"{SMART_SHORT.rounded(2)} AS short_volume",
        f"{opened_volume.rounded(2)} AS total_notional",
        f"{direction} AS direction",
    )


def _coin_flows(positions: DataFrame) -> DataFrame:
    return positions.groupBy("coin").agg(*aliased_columns(**FLOW_TOTALS))


def _top_coins_by_opened_volume(coin_flows: DataFrame, k: int) -> DataFrame:
    return top_k(coin_flows, k, F.expr((LONG + SHORT).order).desc(), "coin")
