"""Metrics computed directly from fills, following the conventions of public dashboards.

Each trade has a buyer's and a seller's fill, so *one-sided* volume and trade counts are halved.
Unlike in the trader profiles, net PnL excludes builder fees, and the win rate is computed over
fills with a closing direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import parse_amount, is_amount, money_sum, safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import CLOSES, IS_MAKER, NOTIONAL, VOLUME
from fillscope.functions.notionals import Notional
from fillscope.functions.times import (
    day_to_date,
    truncate_to_day,
    to_truncated_timestamp,
)
from fillscope.operators.leaderboards import Leaderboard, union_leaderboards
from fillscope.plans.distinct import join_counts, distinct_counts
from fillscope.plans.ordering import top_k

HAS_PRICE_AND_SIZE = f"coalesce({is_amount('px')} AND {is_amount('sz')}, false)"

_RAW_VOLUME = Notional.column("raw_volume")

BOARDS = {
    "volume": Leaderboard(_RAW_VOLUME.order, size=10),
    "net_pnl": Leaderboard("net_pnl", size=10),
    "maker_pct": Leaderboard("maker_pct", "fills >= 10", size=10),
    "win_rate": Leaderboard("win_rate", "total_closes >= 5", size=10),
}

_TRADER_MEASURES = ("volume", "trades", "realized_pnl", "fees", "net_pnl", "maker_pct")
_ONE_SIDED_MEASURES = (f"{_RAW_VOLUME.double} / 2 AS volume", "fills / 2 AS trades")


def enrich_fills(fills: DataFrame) -> DataFrame:
    """Parse fills and add ``timestamp``, ``volume``, ``is_maker``, ``is_close`` and ``is_win``.

    A null or malformed PnL or fee defaults to 0. Price and size must be valid amounts, so filter
    unvalidated fills on :data:`HAS_PRICE_AND_SIZE` first.
    """
    typed_fills = fills.selectExpr(
        f"{to_truncated_timestamp()} AS timestamp",
        "user_address",
        "coin",
        "side",
        "dir",
        "tid",
        f"{parse_amount('px')} AS px",
        f"{parse_amount('sz')} AS sz",
        f"{NOTIONAL} AS volume",
        f"IF({is_amount('closed_pnl')}, {parse_amount('closed_pnl')}, 0) AS closed_pnl",
        f"IF({is_amount('fee')}, {parse_amount('fee')}, 0) AS fee",
        f"coalesce({IS_MAKER}, false) AS is_maker",
        f"coalesce({CLOSES}, false) AS is_close",
    )
    return typed_fills.selectExpr("*", "is_close AND closed_pnl > 0 AS is_win")


def fill_level_profiles(enriched_fills: DataFrame) -> DataFrame:
    """Aggregate :func:`enrich_fills` output to one row per trader, with ratios as percentages."""
    return _trader_totals(enriched_fills).select(
        "user_address", *_TRADER_MEASURES, "total_closes", "win_rate", "coins_traded"
    )


def fill_level_leaderboards(enriched_fills: DataFrame) -> DataFrame:
    """Return the top ten traders by volume, net PnL, maker share and win rate."""
    return union_leaderboards(_trader_totals(enriched_fills), BOARDS).select(
        "board",
        "rank",
        "user_address",
        *_TRADER_MEASURES,
        "total_closes",
        "wins",
        "win_rate",
    )


def one_sided_coin_volume(fills: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` coins by volume, with distinct trader counts over the whole period."""
    totals = fills.groupBy("coin").agg(
        *aliased_columns(raw_volume=NOTIONAL.total(), fills="count(*)")
    )
    trader_counts = distinct_counts(fills, ["coin"], unique_traders="user_address")
    coin_stats = join_counts(totals, trader_counts, ["coin"], after="coin")
    top_coins = top_k(coin_stats, k, F.expr(_RAW_VOLUME.order).desc(), "coin")
    return top_coins.selectExpr("coin", "rank", "unique_traders", *_ONE_SIDED_MEASURES)


def market_summary(fills: DataFrame) -> DataFrame:
    """Summarize volume, trades, traders and coins per day, with a grand total as period 'all'.

    Fills are pre-aggregated by day, so the rollup expands the aggregated rows rather than the raw
    fills. Times outside the supported date range are grouped as 'undated'.
    """

    def rollup_by_period(daily_df: DataFrame, **measures: str | Notional) -> DataFrame:
        with_period = daily_df.withColumn(
            "period", F.expr(f"coalesce(string({day_to_date()}), 'undated')")
        )
        return (
            with_period.rollup("period")
            .agg(*aliased_columns(**measures))
            .fillna({"period": "all"})
        )

    daily_totals = fills.groupBy(*aliased_columns(day=truncate_to_day())).agg(
        *aliased_columns(
            fills="count(*)",
            volume=NOTIONAL.total(),
            first="min(time)",
            last="max(time)",
        )
    )
    period_totals = rollup_by_period(
        daily_totals,
        fills="sum(fills)",
        trades="sum(fills) DIV 2",
        raw_volume=VOLUME.total(),
        one_sided_volume=f"{VOLUME.total().double} / 2",
        first_time="min(first)",
        last_time="max(last)",
    )
    period_counts = rollup_by_period(
        fills.select(
            *aliased_columns(day=truncate_to_day()), "user_address", "coin"
        ).distinct(),
        unique_traders="count(DISTINCT user_address)",
        unique_coins="count(DISTINCT coin)",
    )
    return join_counts(
        period_totals, period_counts, ["period"], after="one_sided_volume"
    )


def _trader_totals(enriched_fills: DataFrame) -> DataFrame:
    totals = enriched_fills.groupBy("user_address").agg(
        *aliased_columns(
            fills="count(*)",
            raw_volume=VOLUME.total(),
            realized_pnl=money_sum("closed_pnl"),
            fees=money_sum("fee"),
            maker_fills="count_if(is_maker)",
            total_closes="count_if(is_close)",
            wins="count_if(is_win)",
            coins_traded="count(DISTINCT coin)",
        )
    )
    return totals.selectExpr(
        "*",
        *_ONE_SIDED_MEASURES,
        "realized_pnl - fees AS net_pnl",
        f"{safe_divide('100 * maker_fills', 'fills')} AS maker_pct",
        f"{safe_divide('100 * wins', 'total_closes')} AS win_rate",
    )
