"""Trader cohort queries: class comparisons and performance distributions."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import cohorts, distributions, estimates, summaries


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics on activity, trader classes, winners and losers as a single row."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.dashboard_summary(market.profiles))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and date range of the trader profiles as a single row."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.profile_overview(market.profiles))


def trader_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader count, volume, PnL and mean ratios per class, without rounding."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(summaries.trader_type_stats(market.profiles))


def type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trader classes by size, activity, PnL, mean ratios and volume share."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.type_breakdown(market.profiles))


def active_trader_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, PnL and winners among active traders, per class and overall."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.active_trader_summary(market.profiles))


def fee_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees relative to PnL and volume per trader class."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.fee_efficiency(market.profiles))


def twap_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TWAP order usage per trader class."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.twap_by_type(market.profiles))


def pnl_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader count, volume and PnL for eight net PnL buckets."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.pnl_buckets(market.profiles))


def maker_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader profitability bucketed by maker share of fills."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.maker_buckets(market.profiles))


def win_rate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader profitability bucketed by win rate."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(cohorts.win_rate_buckets(market.profiles))


def edge_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and exact quartiles of edge (PnL per unit of volume) per trader class."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.edge_distribution(market.profiles))


def edge_pnl_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's edge, PnL and maker share, with outliers trimmed."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.edge_pnl_points(market.profiles))


def pnl_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profitable trader count and net PnL distribution per class."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.pnl_by_type(market.profiles))


def pnl_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact net PnL percentiles across all traders."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.pnl_percentiles(market.profiles))


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of net PnL excluding outliers, with its median."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.pnl_histogram(market.profiles))


def risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trader classes by Sharpe ratio and typical position size."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(distributions.risk_by_type(market.profiles))


def approx_fill_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of fill notional per trader class and coin."""
    market = Market.in_folder(spark, data_dir)
    return estimates.approx_fill_size_percentiles(market.fills, market.profiles)
