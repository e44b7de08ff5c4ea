"""Mergeable per-trader aggregates (*moments*) for building profiles without rescanning daily rows.

Moments can be merged incrementally, and a recomputed day can be retracted. All sums are exact, so
any sequence of merges and retractions matches a full aggregation of the final daily rows.
"""

from pyspark.sql import DataFrame

from fillscope.functions.amounts import safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import sums
from fillscope.functions.notionals import Notional
from fillscope.functions.squares import (
    NUM_COEFFICIENTS,
    sample_variance,
    square_coefficients,
)
from fillscope.functions.statistics import TRADING_DAYS_PER_YEAR
from fillscope.operators.profiles import ClassRules, profiles_from_totals

_VOLUME_COLUMNS = ("volume", "liquidation_volume", "twap_volume")
_ADDITIVE_COLUMNS = (
    *("fill_count", "maker_fills", "taker_fills", "winning_fills", "closing_fills"),
    *("open_long_count", "open_short_count", "liquidation_fills", "twap_fills"),
    *("realized_pnl", "fees_paid", "builder_fees_paid"),
)
_PNL_SQUARES_COLUMNS = tuple(
    f"pnl_squares_{power}" for power in range(NUM_COEFFICIENTS)
)
_MIN_MAX_AGGREGATES = {
    "first_trade_time": "min",
    "last_trade_time": "max",
    "unique_coins": "max",
    "updated_at": "max",
}


def day_moments(trader_days: DataFrame) -> DataFrame:
    """Compute the moments for each trader and day."""
    return trader_days.select(
        "user_address",
        *_VOLUME_COLUMNS,
        *_ADDITIVE_COLUMNS,
        *aliased_columns(
            trading_days="1L",
            **dict(zip(_PNL_SQUARES_COLUMNS, square_coefficients("realized_pnl"))),
        ),
        *aliased_columns(first_trade_time="day", last_trade_time="day"),
        *aliased_columns(unique_coins="unique_coins", updated_at="current_timestamp()"),
    )


def build_retractions(moments: DataFrame) -> DataFrame:
    """Build retraction rows that cancel out ``moments`` when merged.

    Min/max aggregates (first day, last day and coin count) cannot be retracted. Each retracted day
    must therefore be merged again with at least as many coins, which holds for append-only fills.
    """
    negated = {
        **{
            name: Notional("0", "0") - Notional.column(name) for name in _VOLUME_COLUMNS
        },
        **{
            name: f"-{name}"
            for name in (*_ADDITIVE_COLUMNS, "trading_days", *_PNL_SQUARES_COLUMNS)
        },
    }
    return moments.select(
        "user_address", *aliased_columns(**negated), *_MIN_MAX_AGGREGATES
    )


def merged(moments: DataFrame) -> DataFrame:
    """Merge moments into one row per trader."""
    min_max_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in _MIN_MAX_AGGREGATES.items()
    }
    sum_columns = sums(moments.drop("user_address", *_MIN_MAX_AGGREGATES))
    return moments.groupBy("user_address").agg(
        *sum_columns, *aliased_columns(**min_max_exprs)
    )


def profiles(moments: DataFrame, rules: ClassRules) -> DataFrame:
    """Build each trader's profile from :func:`merged` moments."""
    pnl_stddev = (
        f"sqrt({sample_variance('trading_days', 'realized_pnl', _PNL_SQUARES_COLUMNS)})"
    )
    daily_sharpe = safe_divide(safe_divide("realized_pnl", "trading_days"), pnl_stddev)
    sharpe_ratio = f"coalesce({daily_sharpe} * sqrt({TRADING_DAYS_PER_YEAR}), 0D)"
    total_columns = aliased_columns(
        total_fills="fill_count", total_volume="volume", sharpe_ratio=sharpe_ratio
    )
    return profiles_from_totals(moments.select("*", *total_columns), rules)
