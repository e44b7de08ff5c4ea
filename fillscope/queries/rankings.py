"""Trader leaderboards by PnL, volume, skill and fees."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import leaderboards, one_sided


def trader_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traders with at least a week of activity by net PnL, both descending and ascending."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.trader_ranking(market.profiles))


def smart_money_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank smart traders with at least two weeks of activity by Sharpe ratio."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.smart_money_watchlist(market.profiles))


def performance_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-20 leaderboards by profit, loss, activity and edge."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.performance_leaderboards(market.profiles))


def class_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top market makers, smart traders and liquidators."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.class_leaderboards(market.profiles))


def skill_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top traders by win rate and by Sharpe ratio, subject to activity thresholds."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.skill_leaderboards(market.profiles))


def class_leader_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical profiles of the top market makers and the top smart traders."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.class_leader_summary(market.profiles))


def fee_destroyed_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 fee payers among traders whose fees outweigh their net PnL."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.fee_destroyed_traders(market.profiles))


def top_twap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 traders by TWAP order volume."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(leaderboards.top_twap_users(market.profiles))


def trader_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 profitable traders by share of winning trading days."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        leaderboards.trader_consistency(market.trader_daily, market.rules)
    )


def fill_level_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 traders by one-sided volume, net PnL, maker share and closing win rate."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        one_sided.fill_level_leaderboards(one_sided.enrich_fills(market.fills))
    )
