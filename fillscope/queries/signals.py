"""Signals from smart money, new wallet and retail activity, plus market stress indicators."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import alerts, backtest, leaderboards, smart_money, wallets
from fillscope.sources.tables import read_table


def smart_money_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses of all smart directional traders."""
    return Market.in_folder(spark, data_dir).smart_users


def smart_money_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity, PnL and long/short bias of smart traders."""
    market = Market.in_folder(spark, data_dir, reuse=True)
    return cast_to_doubles(
        smart_money.smart_money_daily(market.trader_daily, market.smart_users)
    )


def smart_money_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smart traders' long and short opening volume per coin and hour."""
    return cast_to_doubles(Market.in_folder(spark, data_dir).smart_positions)


def smart_flow_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 coins by smart money opening volume, with their long/short ratio."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(smart_money.smart_flow_by_coin(market.smart_positions))


def smart_activity_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest coin-hours of smart money activity and the 30 latest of whale size."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(smart_money.smart_activity_feeds(market.smart_positions))


def conviction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure unusual smart trader participation and directional bias for each top coin."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(smart_money.conviction_signals(market.smart_positions))


def smart_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smart trader positioning per coin for the last hour of data."""
    market = Market.in_folder(spark, data_dir)
    positioning = smart_money.smart_last_hour(
        market.fills, market.smart_traders, market.newest_time
    )
    return cast_to_doubles(positioning)


def smart_money_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-hours where smart money closing volume exceeds twice its opening volume."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.smart_money_exits(market.smart_fills))


def confluence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smart money flow per coin-day, flagging unusually high, mostly long participation."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.confluence_alerts(market.smart_positions))


def confluence_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily point-in-time confluence with 1-hour, 1-day and 1-week forward returns."""
    market = Market.in_folder(spark, data_dir)
    signals = backtest.point_in_time_confluence(
        market.fills, market.trader_daily, market.rules
    )
    return cast_to_doubles(backtest.forward_returns(signals, market.fills))


def confluence_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns on confluence alert days with other days of smart money flow."""
    return backtest.summarize_returns(confluence_forward_returns(spark, data_dir))


def whale_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smart traders' opening orders with a notional above one million."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.whale_opens(market.smart_fills))


def retail_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-days with over 80% of retail opening volume on one side (a contrarian signal)."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.retail_crowding(market.fills, market.profiles))


def liquidation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-days where liquidated volume exceeds twice the previous week's mean."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.liquidation_spikes(market.coin_daily))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-days with unusual volume but almost no price movement."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(alerts.volume_anomalies(market.fills))


def fresh_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest short-lived wallets with more than twice the mean trader volume."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(wallets.fresh_wallets(market.profiles))


def fresh_wallet_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-days where volume from wallets under a week old exceeds twice its baseline."""
    market = Market.in_folder(spark, data_dir)
    history = read_table(spark, data_dir, "wallet_history")
    return cast_to_doubles(wallets.fresh_wallet_accumulation(market.fills, history))


def efficient_new_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 new smart traders who earned their profit on the least volume."""
    market = Market.in_folder(spark, data_dir)
    history = read_table(spark, data_dir, "wallet_history")
    flagged_traders = wallets.new_smart_money(
        leaderboards.select_watchlist_traders(market.profiles), history
    )
    return cast_to_doubles(wallets.efficient_new_traders(flagged_traders))
