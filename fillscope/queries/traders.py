"""Trader queries: daily activity, profiles, classification, positions and performance."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import one_sided, performance, positions, profiles, rollups
from fillscope.sources.tables import read_table


def trader_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity, PnL, fees, roles, liquidations and TWAP orders per trader."""
    return cast_to_doubles(Market.in_folder(spark, data_dir).trader_daily)


def trader_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, PnL, fill count and maker share per trader."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(rollups.trader_daily_stats(market.trader_daily))


def trader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's lifetime profile: activity, PnL, ratios, Sharpe ratio and class."""
    return cast_to_doubles(Market.in_folder(spark, data_dir).profiles)


def classify_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify traders as liquidator, market maker, smart or retail, with supporting metrics."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(profiles.trader_classes(market.profiles))


def trader_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each trader entered and left each class, using only point-in-time data."""
    market = Market.in_folder(spark, data_dir)
    return profiles.class_history(market.trader_daily, market.rules)


def trader_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's lifetime totals and turnover directly from fills."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(performance.trader_lifetime(market.fills))


def fill_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's one-sided volume, PnL, maker share and win rate on closing fills."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        one_sided.fill_level_profiles(one_sided.enrich_fills(market.fills))
    )


def population_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's Sharpe ratio, treating their active days as the full population."""
    market = Market.in_folder(spark, data_dir)
    daily_stats = rollups.trader_daily_stats(market.trader_daily)
    return cast_to_doubles(performance.population_sharpe(daily_stats))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's maximum drawdown of cumulative realized PnL."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(performance.max_drawdown(market.trader_daily))


def trader_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's ROI as realized PnL relative to peak account equity."""
    market = Market.in_folder(spark, data_dir)
    equity = read_table(spark, data_dir, "wallet_equity")
    return cast_to_doubles(performance.trader_roi(market.fills, equity))


def closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed trades with holding time and PnL, using positions reconstructed from fills."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(positions.closed_trades(market.fills))


def closed_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed-trade win rate, mean holding time and profit factor, per trader and overall."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        positions.closed_trade_metrics(positions.closed_trades(market.fills))
    )


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and entry time of each open position reconstructed from fills."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(positions.PositionHistory(market.fills).open_positions())


def net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day signed position and its value per trader, coin and active day."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(positions.net_exposure(market.fills))
