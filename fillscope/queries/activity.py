"""Market-wide queries: daily activity, coins, front ends, liquidations and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import (
    audit,
    estimates,
    liquidations,
    markets,
    one_sided,
    summaries,
)


def coin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, trader counts, buy/sell activity, fees and liquidations per day and coin."""
    return cast_to_doubles(Market.in_folder(spark, data_dir).coin_daily)


def builder_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, trader counts and fees per day and builder (front end)."""
    return cast_to_doubles(Market.in_folder(spark, data_dir).builder_daily)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's totals and time range as a single row."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.dataset_stats(market.activity))


def maker_taker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of maker and taker fills as a single row."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.maker_taker_stats(market.activity))


def maker_taker_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of fills, with one row for makers and one for takers."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.maker_taker_breakdown(market.activity))


def top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most traded coins with their buying and selling pressure."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(markets.top_coins(market.coin_daily))


def liquidations_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 coins by liquidated volume."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(markets.liquidations_by_coin(market.coin_daily))


def top_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 builders (front ends) by routed volume, with their fee revenue."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(markets.top_builders(market.builder_daily))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fill counts, trader counts, volume, PnL and cumulative PnL."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(markets.daily_trend(market.trader_daily))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily averages, the peak day and total PnL as a single row."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(markets.daily_summary(market.trader_daily))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and overall totals using one-sided volume, comparable to public figures."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(one_sided.market_summary(market.fills))


def one_sided_coin_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coins by one-sided volume, with exact distinct trader counts."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(one_sided.one_sided_coin_volume(market.fills))


def approx_coin_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily, weekly and cumulative distinct trader counts per coin."""
    market = Market.in_folder(spark, data_dir)
    return estimates.approx_coin_traders(market.fills)


def recent_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all liquidation fills with their details parsed from JSON."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(liquidations.liquidation_fills(market.fills))


def liquidation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest liquidation fills from the last seven days of data."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        liquidations.liquidation_feed(market.fills, market.newest_time)
    )


def enrich_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fills with typed amounts, volume, and maker, close and win flags."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(one_sided.enrich_fills(market.fills))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills by direction label to show which fill types the table contains."""
    market = Market.in_folder(spark, data_dir)
    return audit.direction_counts(market.fills)


def trade_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that do not consist of exactly one matching pair of buy and sell fills."""
    market = Market.in_folder(spark, data_dir)
    return audit.find_invalid_trade_pairs(market.fills)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random fill and its counterpart for manual verification in a block explorer."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(audit.audit_sample(market.fills))
