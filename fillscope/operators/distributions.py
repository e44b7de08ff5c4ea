"""Distributions of PnL, edge and risk across traders.

Quantiles are exact and computed from a distributed sort. Spark's ``percentile`` collects all
values of a group in one task, and the data is skewed: most traders are in one class.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    BASIS_POINTS,
    safe_divide,
    compare_ratio,
    rounded_double,
)
from fillscope.functions.expressions import all_of, aliased_columns
from fillscope.functions.fills import TOTAL_VOLUME
from fillscope.operators.cohorts import group_measures
from fillscope.plans.ordering import quantile, with_rank

PNL_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_EDGE_BPS = f"mtm_tv * {BASIS_POINTS} AS edge_bps"


def edge_distribution(profiles: DataFrame, min_volume: int = 10_000) -> DataFrame:
    """Compute the range and quartiles of edge per class, in basis points."""
    edges = profiles.where(TOTAL_VOLUME.above(min_volume)).selectExpr(
        "trader_type", "user_address", _EDGE_BPS
    )
    ranked = with_rank(edges, "edge_bps", "user_address", within=["trader_type"])
    class_stats = ranked.groupBy("trader_type").agg(
        *aliased_columns(
            min_edge_bps=rounded_double("min(edge_bps)", 2),
            p25_edge_bps=rounded_double(quantile("edge_bps", 0.25), 2),
            median_edge_bps=rounded_double(quantile("edge_bps", 0.5), 2),
            p75_edge_bps=rounded_double(quantile("edge_bps", 0.75), 2),
            max_edge_bps=rounded_double("max(edge_bps)", 2),
        )
    )
    return class_stats.orderBy(F.desc("median_edge_bps"))


def edge_pnl_points(
    profiles: DataFrame,
    min_volume: int = 10_000,
    max_edge: float = 0.05,
    max_pnl: int = 100_000,
) -> DataFrame:
    """Return each trader's edge, PnL and maker share, excluding outliers that would distort a plot."""
    inlier_condition = all_of(
        TOTAL_VOLUME.above(min_volume),
        compare_ratio("abs(realized_pnl)", TOTAL_VOLUME, "<", max_edge),
        f"abs(net_pnl) < {max_pnl}",
    )
    return profiles.where(inlier_condition).selectExpr(
        "user_address",
        "trader_type",
        _EDGE_BPS,
        "net_pnl",
        "total_volume",
        "maker_pct * 100 AS maker_pct",
    )


def pnl_by_type(profiles: DataFrame) -> DataFrame:
    """Summarize profitable trader counts and the net PnL distribution per class."""
    trader_pnl = profiles.select("trader_type", "user_address", "net_pnl")
    ranked = with_rank(trader_pnl, "net_pnl", "user_address", within=["trader_type"])
    class_stats = ranked.groupBy("trader_type").agg(
        *group_measures("traders", "profitable", "profitable_pct", "avg_pnl"),
        *aliased_columns(
            median_pnl=f"round({quantile('net_pnl', 0.5)}, 2)",
            min_pnl="round(min(net_pnl), 2)",
            max_pnl="round(max(net_pnl), 2)",
        ),
    )
    return class_stats.orderBy(F.desc("avg_pnl"))


def pnl_percentiles(profiles: DataFrame) -> DataFrame:
    """Return a single row of net PnL percentiles across all traders."""
    ranked = with_rank(
        profiles.select("user_address", "net_pnl"), "net_pnl", "user_address"
    )
    return ranked.selectExpr(
        *(f"round({quantile('net_pnl', p / 100)}, 2) AS p{p}" for p in PNL_PERCENTILES)
    )


def pnl_histogram(
    profiles: DataFrame, bins: int = 50, max_pnl: int = 50_000
) -> DataFrame:
    """Compute an equal-width histogram and the median of net PnL values within ``max_pnl`` of 0.

    Empty bins are included. Each bin includes its lower edge, and the last also its upper edge.
    """
    inliers = profiles.where(f"abs(net_pnl) <= {max_pnl}").select(
        "user_address", "net_pnl"
    )
    ranked = with_rank(inliers, "net_pnl", "user_address")
    low, high, median = ranked.selectExpr(
        "coalesce(min(net_pnl), 0)",
        "coalesce(max(net_pnl), 0)",
        quantile("net_pnl", 0.5),
    ).first()
    if low == high:
        low = low - Decimal("0.5")
        high = high + Decimal("0.5")
    range_start = f"({low:f}BD)"
    range_width = f"{high - low:f}BD"

    binned_traders = ranked.selectExpr(
        f"least((net_pnl - {range_start}) * {bins} DIV {range_width} + 1, {bins}) AS bin",
        "1L AS traders",
    )
    all_bins = profiles.sparkSession.range(
        0 if median is None else bins, numPartitions=1
    )
    return (
        binned_traders.union(all_bins.selectExpr("id + 1", "0L"))
        .groupBy("bin")
        .agg(*aliased_columns(traders="sum(traders)"))
        .select(
            *aliased_columns(
                bin="CAST(bin AS INT)",
                lower_edge=safe_divide(
                    f"{range_start} * {bins} + {range_width} * (bin - 1)", str(bins)
                ),
                upper_edge=safe_divide(
                    f"{range_start} * {bins} + {range_width} * bin", str(bins)
                ),
                traders="traders",
                median_pnl=f"CAST({median or 0:f}BD AS DECIMAL(38, 12))",
            )
        )
        .orderBy("bin")
    )


def risk_by_type(profiles: DataFrame, min_sharpe_days: int = 5) -> DataFrame:
    """Compute the mean, median and maximum of Sharpe ratio and average fill notional per class."""
    metrics = (
        profiles.selectExpr(
            "trader_type",
            "user_address",
            f"IF(trading_days >= {min_sharpe_days}, sharpe_ratio, NULL) AS sharpe",
            f"{safe_divide(TOTAL_VOLUME, 'total_fills')} AS position_size",
        )
        .unpivot(
            ["trader_type", "user_address"],
            ["sharpe", "position_size"],
            "metric",
            "value",
        )
        .where("value IS NOT NULL")
    )
    ranked = with_rank(
        metrics, "value", "user_address", within=["metric", "trader_type"]
    )
    class_stats = ranked.groupBy("metric", "trader_type").agg(
        *aliased_columns(
            traders="count(*)",
            avg_value=rounded_double("avg(value)", 2),
            median_value=rounded_double(quantile("value", 0.5), 2),
            max_value=rounded_double("max(value)", 2),
        )
    )
    return class_stats.orderBy("metric", F.desc("avg_value"))
