"""Backtest confluence alerts against forward returns, without look-ahead bias."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import parse_amount, safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.times import HOUR_MS, truncate_to_day
from fillscope.operators.alerts import confluence_alerts
from fillscope.operators.profiles import (
    DEFAULT_RULES,
    SMART,
    ClassRules,
    daily_classes,
    is_type,
)
from fillscope.operators.smart_money import hourly_positions
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

HORIZON_HOURS = (1, 24, 168)


def point_in_time_confluence(
    fills: DataFrame, trader_days: DataFrame, rules: ClassRules = DEFAULT_RULES
) -> DataFrame:
    """Compute confluence alerts using each trader's class as of the end of the fill's day."""
    key_template = "struct(user_address, {} AS day)"
    smart_days = daily_classes(trader_days, rules).where(is_type(SMART))
    smart_lookup = LookupTable(
        smart_days.select(*aliased_columns(trader_day=key_template.format("day"))),
        "trader_day",
    )
    smart_fills = smart_lookup.matching(
        fills.select(
            "*", *aliased_columns(trader_day=key_template.format(truncate_to_day()))
        )
    )
    signals = confluence_alerts(hourly_positions(smart_fills))
    return signals.select("coin", "day", "ls_ratio", "trader_zscore", "is_alert")


def forward_returns(
    signals: DataFrame, fills: DataFrame, horizon_hours: Iterable[int] = HORIZON_HOURS
) -> DataFrame:
    """Compute each signal's return over each horizon, starting from the end of its day.

    ``signals`` must have one row per ``coin`` and ``day``. The as-of price comes from the coin's
    latest earlier fill, and is null after the table's last fill. Fills are first aggregated to
    hourly closes, so the forward-fill window holds one price per hour regardless of fill count.
    """
    horizons = sorted(set(map(int, horizon_hours)))
    if min(horizons, default=0) <= 0:
        raise ValueError("Give at least one horizon, and only positive ones")
    next_hour = f"time DIV {HOUR_MS} + int(time % {HOUR_MS} >= 0)"
    hourly_closes = checkpoint(
        fills.groupBy("coin", *aliased_columns(instant=next_hour)).agg(
            *aliased_columns(
                latest=f"max(struct(time, tid, {parse_amount('px')} AS price))"
            )
        )
    )
    last_fill_ms = hourly_closes.selectExpr("coalesce(max(latest.time), 0)").first()[0]
    signal_horizons = signals.withColumn(
        "horizon_hours", F.explode(F.lit([0, *horizons]))
    ).withColumn("instant", F.expr(f"day DIV {HOUR_MS} + 24 + horizon_hours"))
    asof_window = (
        "PARTITION BY coin ORDER BY instant, horizon_hours ROWS UNBOUNDED PRECEDING"
    )
    asof_price = f"IF(instant <= {last_fill_ms // HOUR_MS}, last(latest.price, true) OVER ({asof_window}), NULL)"
    entry_price = (
        "first(exit_price) OVER (PARTITION BY coin, day ORDER BY horizon_hours)"
    )
    signal_columns = [name for name in signals.columns if name not in ("coin", "day")]
    return (
        signal_horizons.unionByName(hourly_closes, allowMissingColumns=True)
        .withColumn("exit_price", F.expr(asof_price))
        .where("horizon_hours IS NOT NULL")
        .withColumn("entry_price", F.expr(entry_price))
        .where("horizon_hours > 0")
        .select(
            "coin", "day", "horizon_hours", *signal_columns, "entry_price", "exit_price"
        )
        .withColumn(
            "forward_return",
            F.expr(safe_divide("exit_price - entry_price", "entry_price")),
        )
    )


def summarize_returns(returns: DataFrame) -> DataFrame:
    """Compute the count, mean and positive share of non-null returns per horizon and alert flag."""
    aggregates = aliased_columns(
        returns="count(forward_return)",
        mean_return="avg(forward_return)",
        positive_share="avg(int(forward_return > 0))",
    )
    group_keys = ("horizon_hours", "is_alert")
    return returns.groupBy(*group_keys).agg(*aggregates).orderBy(*group_keys)
