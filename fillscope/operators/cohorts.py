"""Cohort analysis of traders, grouped by class or by bands of a single measure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    BASIS_POINTS,
    percent,
    safe_divide,
    rounded_double,
    rounded_mean,
)
from fillscope.functions.expressions import case_when, aliased_columns, quoted
from fillscope.functions.fills import TOTAL_VOLUME
from fillscope.operators.profiles import TWAP_VOLUME

# Aggregate expressions for cohort reports. Means are unweighted and shares are percentages.
GROUP_MEASURES = {
    "traders": "count(*)",
    "profitable": "count_if(net_pnl > 0)",
    "profitable_pct": percent("count_if(net_pnl > 0)", "count(*)"),
    "total_volume": TOTAL_VOLUME.total().rounded(0),
    "total_pnl": "round(sum(net_pnl), 2)",
    "avg_trades": rounded_mean("total_fills", 0),
    "avg_volume": rounded_mean(TOTAL_VOLUME, 0),
    "avg_pnl": rounded_mean("net_pnl", 2),
    "avg_maker_pct": rounded_double("avg(maker_pct) * 100", 1),
    "avg_win_rate": rounded_double("avg(win_rate) * 100", 1),
    "avg_edge_bps": rounded_double(f"avg(mtm_tv) * {BASIS_POINTS}", 2),
}

# Band labels in ascending order, mapped to their exclusive upper bounds.
PNL_BANDS = {
    "< -$100K": -100_000,
    "-$100K to -$10K": -10_000,
    "-$10K to -$1K": -1_000,
    "-$1K to $0": 0,
    "$0 to $1K": 1_000,
    "$1K to $10K": 10_000,
    "$10K to $100K": 100_000,
    "> $100K": None,
}
MAKER_BANDS = {
    "0-30%": 0.3,
    "30-50%": 0.5,
    "50-70%": 0.7,
    "70-90%": 0.9,
    "90-100%": None,
}
WIN_RATE_BANDS = {
    "< 40%": 0.4,
    "40-50%": 0.5,
    "50-60%": 0.6,
    "60-70%": 0.7,
    "70%+": None,
}


def group_measures(*measures: str, **aliases: str) -> list[Column]:
    """Return aggregate columns from :data:`GROUP_MEASURES`, using keyword names as aliases."""
    measures_by_alias = {**{measure: measure for measure in measures}, **aliases}
    return aliased_columns(
        **{
            alias: GROUP_MEASURES[measure]
            for alias, measure in measures_by_alias.items()
        }
    )


def type_breakdown(profiles: DataFrame) -> DataFrame:
    """Summarize trader count, activity, PnL, mean ratios and volume share per class."""
    class_stats = profiles.groupBy("trader_type").agg(
        *group_measures(num_traders="traders"),
        *group_measures(
            "avg_trades", "avg_volume", "total_volume", "total_pnl", "avg_pnl"
        ),
        *group_measures("avg_maker_pct", "avg_win_rate", "avg_edge_bps"),
    )
    volume_share = percent("total_volume", "sum(total_volume) OVER ()")
    return class_stats.select(
        "*", *aliased_columns(volume_share_pct=volume_share)
    ).orderBy(F.desc("total_pnl"))


def active_trader_summary(profiles: DataFrame, min_volume: int = 1_000) -> DataFrame:
    """Summarize volume and profitability of traders above ``min_volume``, per class and as 'ALL'."""
    return (
        profiles.where(TOTAL_VOLUME.above(min_volume))
        .rollup("trader_type")
        .agg(
            *group_measures("traders", volume="total_volume", pnl="total_pnl"),
            *group_measures("profitable", "profitable_pct"),
        )
        .fillna({"trader_type": "ALL"})
        .orderBy(F.desc("pnl"))
    )


def fee_efficiency(profiles: DataFrame) -> DataFrame:
    """Compute exchange fees per class, relative to net PnL and to volume."""
    fee_rate = safe_divide("fees_paid", TOTAL_VOLUME)
    class_stats = profiles.groupBy("trader_type").agg(
        *aliased_columns(
            traders="count(*)",
            total_fees="round(sum(fees_paid), 2)",
            total_pnl=GROUP_MEASURES["total_pnl"],
            fees_pct_of_pnl=percent("sum(fees_paid)", "abs(sum(net_pnl))"),
            avg_fee_bps=rounded_double(f"avg({fee_rate}) * {BASIS_POINTS}", 2),
        )
    )
    return class_stats.orderBy(F.desc("total_fees"))


def twap_by_type(profiles: DataFrame) -> DataFrame:
    """Summarize TWAP order usage per class, among traders with at least one TWAP fill."""
    twap_users = profiles.where("twap_fills > 0")
    class_stats = twap_users.groupBy("trader_type").agg(
        *aliased_columns(
            traders="count(*)",
            twap_fills="sum(twap_fills)",
            total_fills="sum(total_fills)",
            twap_pct=percent("sum(twap_fills)", "sum(total_fills)", 2),
            twap_volume=TWAP_VOLUME.total().rounded(2),
        )
    )
    return class_stats.orderBy(F.desc("twap_volume"))


def pnl_buckets(profiles: DataFrame) -> DataFrame:
    """Aggregate trader count, volume and PnL per net PnL band."""
    measures = group_measures("traders", "total_volume", "total_pnl")
    return _aggregate_by_band(profiles, "net_pnl", PNL_BANDS, "pnl_bucket", measures)


def maker_buckets(profiles: DataFrame) -> DataFrame:
    """Summarize profitability per band of maker fill share."""
    measures = group_measures("traders", "total_volume", "total_pnl", "avg_pnl")
    measures += group_measures(
        profitable_count="profitable", profitable_pct="profitable_pct"
    )
    return _aggregate_by_band(
        profiles, "maker_pct", MAKER_BANDS, "maker_bucket", measures
    )


def win_rate_buckets(profiles: DataFrame) -> DataFrame:
    """Summarize profitability per win rate band, among traders with a realized profit or loss."""
    measures = group_measures(
        "traders", "profitable", "profitable_pct", "avg_pnl", "total_pnl"
    )
    with_win_rate = profiles.where("win_rate IS NOT NULL")
    return _aggregate_by_band(
        with_win_rate, "win_rate", WIN_RATE_BANDS, "win_rate_bucket", measures
    )


def _aggregate_by_band(
    profiles: DataFrame,
    value_column: str,
    bands: Mapping[str, float | None],
    band_column: str,
    measures: list[Column],
) -> DataFrame:
    """Return one row per non-empty band, in ascending order. Upper bounds are exclusive."""
    *bounded_labels, last_label = bands
    band_expr = case_when(
        {label: f"{value_column} < {bands[label]}" for label in bounded_labels},
        last_label,
    )
    sort_key = f"array_position(array({', '.join(map(quoted, bands))}), {band_column})"
    return (
        profiles.groupBy(F.expr(band_expr).alias(band_column))
        .agg(*measures)
        .orderBy(F.expr(sort_key))
    )
