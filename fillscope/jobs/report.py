"""Generate all trader analysis reports in one run."""

from functools import partial

from pyspark.sql import DataFrame

from fillscope.functions.frames import cast_to_doubles, create_local_dataframe
from fillscope.functions.times import WEEK_MS
from fillscope.market import Market
from fillscope.operators import (
    cohorts,
    distributions,
    leaderboards,
    liquidations,
    markets,
    segments,
    smart_money,
    summaries,
    wallets,
)
from fillscope.plans.parallel import run_concurrently
from fillscope.storage.published import Draft

PROFILE_REPORTS = (
    distributions.edge_distribution,
    distributions.edge_pnl_points,
    distributions.pnl_by_type,
    distributions.pnl_percentiles,
    distributions.pnl_histogram,
    distributions.risk_by_type,
    leaderboards.performance_leaderboards,
    leaderboards.class_leaderboards,
    leaderboards.class_leader_summary,
    leaderboards.skill_leaderboards,
    leaderboards.fee_destroyed_traders,
    leaderboards.top_twap_users,
    cohorts.type_breakdown,
    cohorts.pnl_buckets,
    cohorts.maker_buckets,
    cohorts.win_rate_buckets,
    cohorts.active_trader_summary,
    cohorts.fee_efficiency,
    cohorts.twap_by_type,
    summaries.dashboard_summary,
    summaries.trader_type_stats,
    wallets.fresh_wallets,
    segments.metric_correlations,
)
TRADER_DAY_REPORTS = (
    summaries.maker_taker_stats,
    markets.daily_trend,
    markets.daily_summary,
)
COIN_DAY_REPORTS = (markets.top_coins, markets.liquidations_by_coin)
POSITION_REPORTS = (
    smart_money.smart_flow_by_coin,
    smart_money.smart_activity_feeds,
    smart_money.conviction_signals,
)


def write_analysis_report(market: Market, output_dir: str) -> DataFrame:
    """Write every ranking, distribution, market and signal report, and return their row counts.

    Each report is a plain Parquet directory in ``output_dir``, named after the function that
    computes it. Existing reports are replaced only after all new ones are staged. Create the market
    with ``reuse=True`` so that tables missing from the store are computed once for all reports.
    """
    profiles = market.profiles
    trader_days = market.trader_daily
    coin_days = market.coin_daily
    now_ms = market.newest_time
    reports = [
        *(partial(report, profiles) for report in PROFILE_REPORTS),
        *(partial(report, trader_days) for report in TRADER_DAY_REPORTS),
        *(partial(report, coin_days) for report in COIN_DAY_REPORTS),
        *(partial(report, market.smart_positions) for report in POSITION_REPORTS),
        partial(summaries.dataset_stats, trader_days, coin_days),
        partial(leaderboards.trader_consistency, trader_days, market.rules),
        partial(markets.top_builders, market.builder_daily),
        partial(
            liquidations.liquidation_feed, market.fills_since(now_ms - WEEK_MS), now_ms
        ),
    ]
    spark = profiles.sparkSession
    names = [report.func.__name__ for report in reports]

    def stage_report(name: str, report: partial) -> Draft:
        return Draft(cast_to_doubles(report()), f"{output_dir}/{name}")

    def publish_report(name: str, staged_output: Draft) -> tuple[str, int]:
        return name, staged_output.publish().count()

    staged_outputs = run_concurrently(
        spark, (partial(stage_report, *pair) for pair in zip(names, reports))
    )
    row_counts = run_concurrently(
        spark, (partial(publish_report, *pair) for pair in zip(names, staged_outputs))
    )
    return create_local_dataframe(
        spark, row_counts, "report_name string, row_count bigint"
    )
