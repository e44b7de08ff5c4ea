"""Daily rollups by trader, coin and builder (front end).

All three are built from *activity*: rows with the four dimensions below and additive measures.
A row can represent a single fill or an aggregate of fills, so batch and streaming jobs share one
definition. Sums and distinct counts are partially aggregated before each shuffle, so a hot key
(a wallet or coin with a third of the fills) does not skew the shuffle. The distinct counts rescan
the dimensions, so activity should be read from storage or a checkpoint.
"""

from pyspark.sql import Column, DataFrame

from fillscope.functions.amounts import parse_amount, money_sum, safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import (
    CLOSED_PNL,
    CLOSES_LONG,
    CLOSES_SHORT,
    FEE,
    IS_MAKER,
    NOTIONAL,
    OPENS_LONG,
    OPENS_SHORT,
)
from fillscope.functions.notionals import Notional
from fillscope.functions.times import truncate_to_day
from fillscope.plans.distinct import join_counts, distinct_counts

DIMENSIONS = ("day", "user_address", "coin", "builder")
# Maps a dimension to the array column holding its distinct values per trader and day.
DIMENSION_USAGE_COLUMNS = {"coin": "coins", "builder": "builders"}

# Each count is the number of fills that meet its condition.
_COUNT_CONDITIONS = {
    "fill_count": "true",
    "taker_fills": "crossed",
    "maker_fills": IS_MAKER,
    "winning_fills": "pnl > 0",
    "losing_fills": "pnl < 0",
    "closing_fills": "pnl != 0",
    "open_long_count": OPENS_LONG,
    "open_short_count": OPENS_SHORT,
    "liquidation_fills": "liquidation IS NOT NULL",
    "twap_fills": "twap_id IS NOT NULL",
}
# Each volume is the notional of the fills that meet its condition.
_VOLUME_CONDITIONS = {
    "volume": "true",
    "buy_volume": f"{OPENS_LONG} OR {CLOSES_SHORT}",
    "sell_volume": f"{OPENS_SHORT} OR {CLOSES_LONG}",
    "liquidation_volume": "liquidation IS NOT NULL",
    "twap_volume": "twap_id IS NOT NULL",
}
_MONEY_EXPRESSIONS = {
    "realized_pnl": "pnl",
    "fees_paid": FEE,
    "builder_fees_paid": parse_amount("builder_fee"),
}


def fill_activity(fills: DataFrame) -> DataFrame:
    """Convert each fill to an activity row. A null builder defaults to 'direct'."""
    notional = Notional.column("notional")
    return fills.select(
        "*", *aliased_columns(notional=NOTIONAL, pnl=CLOSED_PNL)
    ).selectExpr(
        f"{truncate_to_day()} AS day",
        "user_address",
        "coin",
        "coalesce(builder, 'direct') AS builder",
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        ),
        *(
            f"{notional.where(condition)} AS {name}"
            for name, condition in _VOLUME_CONDITIONS.items()
        ),
        *(f"{expr} AS {name}" for name, expr in _MONEY_EXPRESSIONS.items()),
    )


def aggregate_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per day, trader, coin and builder."""
    return activity.groupBy(*DIMENSIONS).agg(
        *_sum_columns(*_COUNT_CONDITIONS, *_VOLUME_CONDITIONS, *_MONEY_EXPRESSIONS)
    )


def trader_daily(activity: DataFrame, *, with_uses: bool = False) -> DataFrame:
    """Aggregate activity, PnL, fees, maker/taker fills, liquidations and TWAPs per day and trader.

    ``with_uses`` adds the :data:`DIMENSION_USAGE_COLUMNS`, which the coin and builder rollups can
    use to count distinct traders. Collecting them sorts each task's rows, so pre-aggregate the
    activity when using this option.
    """
    keys = ("day", "user_address")
    count_and_volume = _sum_columns("fill_count", "volume")
    measures = [
        *_sum_columns(
            "realized_pnl",
            "fees_paid",
            "builder_fees_paid",
            "taker_fills",
            "maker_fills",
        ),
        *_sum_columns("winning_fills", "losing_fills", "closing_fills"),
        *_sum_columns("open_long_count", "open_short_count"),
        *_sum_columns(
            "liquidation_fills", "liquidation_volume", "twap_fills", "twap_volume"
        ),
    ]
    if with_uses:
        # A null grouping key gets a null distinct count, consistent with the other rollups.
        coin_counts = "IF(user_address IS NULL, NULL, bigint(size(collect_set(coin))))"
        usage_exprs = {
            name: f"collect_set({dimension})"
            for dimension, name in DIMENSION_USAGE_COLUMNS.items()
        }
        return activity.groupBy(*keys).agg(
            *count_and_volume,
            *aliased_columns(unique_coins=coin_counts),
            *measures,
            *aliased_columns(**usage_exprs),
        )
    totals = activity.groupBy(*keys).agg(*count_and_volume, *measures)
    coin_counts = distinct_counts(activity, keys, unique_coins="coin")
    return join_counts(totals, coin_counts, keys, after="volume")


def coin_daily(activity: DataFrame, trader_days: DataFrame | None = None) -> DataFrame:
    """Aggregate volume, traders, buy/sell volume, fees and liquidations per day and coin.

    Pass the matching ``trader_days`` with :data:`DIMENSION_USAGE_COLUMNS` to avoid another shuffle
    by trader.
    """
    return _daily_totals_by_dimension(
        activity,
        trader_days,
        "coin",
        *_sum_columns("volume", "buy_volume", "sell_volume"),
        *_sum_columns(total_pnl="realized_pnl", total_fees="fees_paid"),
        *_sum_columns(
            liquidation_count="liquidation_fills",
            liquidation_volume="liquidation_volume",
        ),
    )


def builder_daily(
    activity: DataFrame, trader_days: DataFrame | None = None
) -> DataFrame:
    """Aggregate volume, traders and fees per day and builder.

    See :func:`coin_daily` for ``trader_days``.
    """
    aggregates = _sum_columns(
        "volume", total_fees="fees_paid", builder_fees="builder_fees_paid"
    )
    return _daily_totals_by_dimension(activity, trader_days, "builder", *aggregates)


def trader_daily_stats(trader_days: DataFrame) -> DataFrame:
    """Project :func:`trader_daily` output to volume, PnL, fill count and maker share."""
    return trader_days.selectExpr(
        "user_address",
        "day",
        "volume",
        "realized_pnl AS pnl",
        "fill_count AS trades",
        f"{safe_divide('maker_fills', 'fill_count')} AS maker_pct",
    )


def _daily_totals_by_dimension(
    activity: DataFrame,
    trader_days: DataFrame | None,
    dimension: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute fill counts, distinct traders and ``aggregates`` by day and ``dimension``."""
    keys = ("day", dimension)
    totals = activity.groupBy(*keys).agg(*_sum_columns("fill_count"), *aggregates)
    if trader_days is None:
        trader_counts = distinct_counts(activity, keys, unique_traders="user_address")
    else:
        explode_expr = f"explode({DIMENSION_USAGE_COLUMNS[dimension]}) AS {dimension}"
        dimension_usage = trader_days.selectExpr("day", "user_address", explode_expr)
        trader_counts = distinct_counts(
            dimension_usage, keys, repeats=False, unique_traders="user_address"
        )
    return join_counts(totals, trader_counts, keys, after="fill_count")


def _sum_columns(*measures: str, **aliased_measures: str) -> list[Column]:
    """Build sum columns that default to 0 instead of null. Keyword names become column aliases."""
    measures_by_alias = {
        **{measure: measure for measure in measures},
        **aliased_measures,
    }
    return aliased_columns(
        **{
            alias: _sum_expression(measure)
            for alias, measure in measures_by_alias.items()
        }
    )


def _sum_expression(measure: str) -> str | Notional:
    if measure in _VOLUME_CONDITIONS:
        return Notional.column(measure).total()
    return (
        money_sum(measure)
        if measure in _MONEY_EXPRESSIONS
        else f"coalesce(sum({measure}), 0)"
    )
