"""Summary statistics for the whole dataset.

``activity`` can be the stored trader rollup or the activity rows that the rollups are built from.
Passing the latter avoids an intermediate aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import money_sum, percent
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import TOTAL_VOLUME, VOLUME
from fillscope.functions.times import DAY_MS, to_truncated_timestamp
from fillscope.operators.profiles import HFT, LIQUIDATOR, RETAIL, SMART, is_type
from fillscope.plans.distinct import distinct_counts


def dataset_stats(
    activity: DataFrame, traded_coins: DataFrame | None = None
) -> DataFrame:
    """Return one row with totals and the time range. ``days_of_data`` is 0 for a single day.

    The trader rollup has no coin column, so it requires ``traded_coins``, a table with every coin.
    """
    coin_count = F.max("coins")
    distinct_columns = {"traders": "user_address", "coins": "coin"}
    if traded_coins is not None:
        coin_count = traded_coins.agg(
            F.count_distinct(distinct_columns.pop("coins"))
        ).scalar()
    totals = activity.agg(
        *aliased_columns(
            fills="sum(fill_count)",
            volume=VOLUME.total(),
            pnl="sum(realized_pnl)",
            fees="sum(fees_paid)",
            first="min(day)",
            last="max(day)",
        )
    )
    metrics = totals.unionByName(
        distinct_counts(activity, (), **distinct_columns), allowMissingColumns=True
    )
    return _dataset_totals(metrics, "max(traders)", coin_count)


def dataset_stats_from_profiles(
    profiles: DataFrame, traded_coins: DataFrame
) -> DataFrame:
    """Compute :func:`dataset_stats` from profiles, which are already aggregated by trader."""
    metrics = profiles.selectExpr(
        "user_address",
        "total_fills AS fills",
        "total_volume AS volume",
        "realized_pnl AS pnl",
        "fees_paid AS fees",
        "first_trade_time AS first",
        "last_trade_time AS last",
    )
    coin_count = traded_coins.agg(F.count_distinct("coin")).scalar()
    return _dataset_totals(metrics, "count(user_address)", coin_count)


def maker_taker_stats(activity: DataFrame) -> DataFrame:
    """Return one row of maker and taker fill counts and shares. Unknown roles count as neither."""
    return _maker_taker_counts(activity).select(
        "*",
        *aliased_columns(
            maker_pct=percent("maker_fills", "total_fills", 2),
            taker_pct=percent("taker_fills", "total_fills", 2),
        ),
    )


def maker_taker_breakdown(activity: DataFrame) -> DataFrame:
    """Return one row each for makers and takers, sorted by descending fill count."""
    return (
        _maker_taker_counts(activity)
        .selectExpr("total_fills", "maker_fills AS Maker", "taker_fills AS Taker")
        .unpivot("total_fills", ["Maker", "Taker"], "side", "fills")
        .select("side", "fills", *aliased_columns(pct=percent("fills", "total_fills")))
        .orderBy(F.desc("fills"), "side")
    )


def trader_type_stats(profiles: DataFrame) -> DataFrame:
    """Aggregate trader count, net PnL, volume and unweighted mean ratios by trader type."""
    stats_by_type = profiles.groupBy("trader_type").agg(
        *aliased_columns(
            trader_count="count(*)",
            total_pnl=money_sum("net_pnl"),
            total_volume=TOTAL_VOLUME.total(),
            avg_sharpe="avg(sharpe_ratio)",
            avg_win_rate="avg(win_rate)",
            avg_maker_pct="avg(maker_pct)",
        )
    )
    return stats_by_type.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {TOTAL_VOLUME.order} DESC, trader_type) AS volume_rank",
    )


def profile_overview(profiles: DataFrame) -> DataFrame:
    """Return one row with the totals and date range of all profiles."""
    return profiles.agg(
        *aliased_columns(
            total_fills="coalesce(sum(total_fills), 0)",
            unique_traders="count(*)",
            max_daily_coins="max(unique_coins)",
            total_volume=TOTAL_VOLUME.total().rounded(2),
            total_realized_pnl=f"round({money_sum('realized_pnl')}, 2)",
            total_fees=f"round({money_sum('fees_paid')}, 2)",
            first_day=to_truncated_timestamp("min(first_trade_time)"),
            last_day=to_truncated_timestamp("max(last_trade_time)"),
            days_of_data=f"max(last_trade_time) / {DAY_MS} - min(first_trade_time) / {DAY_MS}",
        )
    )


def dashboard_summary(profiles: DataFrame) -> DataFrame:
    """Return one row of dashboard metrics. Traders with zero net PnL count as losing."""
    return profiles.agg(
        *aliased_columns(
            total_fills="coalesce(sum(total_fills), 0)",
            total_traders="count(*)",
            max_daily_coins="max(unique_coins)",
            total_volume=TOTAL_VOLUME.total().rounded(0),
            total_realized_pnl=f"round({money_sum('realized_pnl')}, 2)",
            total_fees=f"round({money_sum('fees_paid')}, 2)",
            smart_traders=f"count_if({is_type(SMART)})",
            hft_traders=f"count_if({is_type(HFT)})",
            liquidators=f"count_if({is_type(LIQUIDATOR)})",
            retail_traders=f"count_if({is_type(RETAIL)})",
            total_profits=f"round({money_sum('greatest(net_pnl, 0)')}, 2)",
            total_losses=f"round({money_sum('least(net_pnl, 0)')}, 2)",
            profitable_traders="count_if(net_pnl > 0)",
            losing_traders="count_if(net_pnl <= 0)",
        )
    )


def _dataset_totals(
    metrics: DataFrame, trader_count: str, coin_count: Column
) -> DataFrame:
    return metrics.agg(
        *aliased_columns(
            total_fills="coalesce(sum(fills), 0)", total_traders=trader_count
        ),
        coin_count.alias("total_coins"),
        *aliased_columns(
            total_volume=VOLUME.total(),
            total_pnl=money_sum("pnl"),
            total_fees=money_sum("fees"),
            first_day="min(first)",
            last_day="max(last)",
            days_of_data=f"max(last) / {DAY_MS} - min(first) / {DAY_MS}",
        ),
    )


def _maker_taker_counts(activity: DataFrame) -> DataFrame:
    return activity.agg(
        *aliased_columns(
            maker_fills="coalesce(sum(maker_fills), 0)",
            taker_fills="coalesce(sum(taker_fills), 0)",
            total_fills="coalesce(sum(fill_count), 0)",
        )
    )
