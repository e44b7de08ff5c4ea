"""Lifetime trader profiles and rule-based trader classification."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fillscope.functions.amounts import (
    to_significant_decimal,
    money_sum,
    divide_by_notional,
    safe_divide,
    compare_ratio,
)
from fillscope.functions.expressions import all_of, case_when, aliased_columns, quoted
from fillscope.functions.fills import TOTAL_VOLUME, VOLUME
from fillscope.functions.notionals import Notional
from fillscope.functions.statistics import sharpe_ratio

LIQUIDATOR = "LIQUIDATOR"
HFT = "HFT"
SMART = "SMART_DIRECTIONAL"
RETAIL = "RETAIL"

LIQUIDATION_VOLUME = Notional.column("liquidation_volume")
TWAP_VOLUME = Notional.column("twap_volume")

_TRADER_DAY_WINDOW = "OVER (PARTITION BY user_address ORDER BY day)"


@dataclass(frozen=True)
class ClassRules:
    """Thresholds for classifying traders. Edge is realized PnL per unit of volume."""

    liquidator_min_share: float = 0.2
    hft_min_maker_share: float = 0.7
    hft_max_edge: float = 0.001
    smart_min_net_pnl: int = 100_000
    smart_min_edge: float = 0.001
    smart_min_sharpe: float = 1.0

    def trader_type(self) -> str:
        """Build a CASE expression that assigns the first class matching a trader's totals."""
        unsigned_pnl = f"abs(realized_pnl) * tinyint(sign({TOTAL_VOLUME.double}))"
        return case_when(
            {
                LIQUIDATOR: f"liquidation_pct >= {self.liquidator_min_share}",
                HFT: all_of(
                    f"maker_pct >= {self.hft_min_maker_share}",
                    compare_ratio(unsigned_pnl, TOTAL_VOLUME, "<=", self.hft_max_edge),
                ),
                SMART: all_of(
                    f"net_pnl >= {self.smart_min_net_pnl}",
                    compare_ratio(
                        "realized_pnl", TOTAL_VOLUME, ">=", self.smart_min_edge
                    ),
                    f"{to_significant_decimal('sharpe_ratio')} >= {self.smart_min_sharpe}",
                ),
            },
            otherwise=RETAIL,
        )


DEFAULT_RULES = ClassRules()


def is_type(trader_type: str) -> str:
    """Build a SQL predicate that matches profiles of the given trader type."""
    return f"trader_type = {quoted(trader_type)}"


def trader_profiles(
    trader_days: DataFrame, rules: ClassRules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per trader with activity, PnL, ratios, Sharpe ratio and class.

    Ratios are fractions, and ``mtm_tv`` is the edge. First and last trade times are truncated to
    the day, and ``unique_coins`` is the trader's maximum daily distinct coin count.
    """
    count_columns = (
        "winning_fills",
        "closing_fills",
        "open_long_count",
        "open_short_count",
        "twap_fills",
    )
    aggregates = aliased_columns(
        **_classification_aggregates(),
        **{name: f"sum({name})" for name in count_columns},
        first_trade_time="min(day)",
        last_trade_time="max(day)",
        trading_days="count(*)",
        unique_coins="max(unique_coins)",
        liquidation_volume=LIQUIDATION_VOLUME.total(),
        twap_volume=TWAP_VOLUME.total(),
        updated_at="current_timestamp()",
    )
    return profiles_from_totals(
        trader_days.groupBy("user_address").agg(*aggregates), rules
    )


def profiles_from_totals(totals: DataFrame, rules: ClassRules) -> DataFrame:
    """Build profiles from precomputed per-trader sums, min/max values and Sharpe ratios."""
    return _with_trader_type(totals, rules).selectExpr(
        "user_address",
        "first_trade_time",
        "last_trade_time",
        "trading_days",
        "total_fills",
        "total_volume",
        "unique_coins",
        "realized_pnl",
        "fees_paid",
        "builder_fees_paid",
        "net_pnl",
        "maker_pct",
        f"{safe_divide('winning_fills', 'closing_fills')} AS win_rate",
        "mtm_tv",
        f"{safe_divide('open_long_count', 'open_long_count + open_short_count')} AS long_ratio",
        "liquidation_fills",
        "liquidation_volume",
        "liquidation_pct",
        "twap_fills",
        "twap_volume",
        f"{safe_divide(TWAP_VOLUME, TOTAL_VOLUME)} AS twap_pct",
        "sharpe_ratio",
        "trader_type",
        "updated_at",
    )


def classified_totals(
    trader_days: DataFrame, rules: ClassRules, **measures: str | Notional
) -> DataFrame:
    """Return each trader's class, the totals used to classify them, and any extra ``measures``."""
    totals = trader_days.groupBy("user_address").agg(
        *aliased_columns(**_classification_aggregates(), **measures)
    )
    return _with_trader_type(totals, rules)


def trader_classes(profiles: DataFrame) -> DataFrame:
    """Select each trader's class and the five measures that determine it."""
    measures = ("liquidation_pct", "maker_pct", "mtm_tv", "net_pnl", "sharpe_ratio")
    return profiles.select("user_address", *measures, "trader_type")


def smart_money_users(profiles: DataFrame) -> DataFrame:
    """Return the address of every smart directional trader."""
    return profiles.where(is_type(SMART)).select("user_address")


def daily_classes(
    trader_days: DataFrame, rules: ClassRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each trader as of the end of each active day, without look-ahead bias.

    Window partitions contain one row per active day, regardless of the trader's fill count.
    """
    running_totals = trader_days.select(
        "user_address",
        "day",
        *aliased_columns(
            **_classification_aggregates(over=_TRADER_DAY_WINDOW),
            days_before=f"count(*) {_TRADER_DAY_WINDOW} - 1",
            all_days="count(*) OVER (PARTITION BY user_address)",
        ),
    )
    return _with_trader_type(running_totals, rules)


def class_history(
    trader_days: DataFrame, rules: ClassRules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each trader's :func:`daily_classes`.

    ``valid_to`` is the first day of the next period, or null for the current period.
    """
    class_changes = (
        daily_classes(trader_days, rules)
        .selectExpr("*", f"lag(trader_type) {_TRADER_DAY_WINDOW} AS previous_type")
        .where("trader_type IS DISTINCT FROM previous_type")
    )
    return class_changes.selectExpr(
        "user_address",
        "day AS valid_from",
        f"lead(day) {_TRADER_DAY_WINDOW} AS valid_to",
        "trader_type",
        f"coalesce(lead(days_before) {_TRADER_DAY_WINDOW}, all_days) - days_before AS active_days",
    )


def _classification_aggregates(over: str = "") -> dict[str, str | Notional]:
    """Return the aggregate expressions used for classification, optionally over a window."""
    return {
        "total_fills": f"sum(fill_count) {over}",
        "total_volume": VOLUME.total(over),
        "maker_fills": f"sum(maker_fills) {over}",
        "liquidation_fills": f"sum(liquidation_fills) {over}",
        "realized_pnl": money_sum("realized_pnl", over),
        "fees_paid": money_sum("fees_paid", over),
        "builder_fees_paid": money_sum("builder_fees_paid", over),
        "sharpe_ratio": sharpe_ratio("realized_pnl", over=over),
    }


def _with_trader_type(totals: DataFrame, rules: ClassRules) -> DataFrame:
    measures = aliased_columns(
        net_pnl="realized_pnl - fees_paid - builder_fees_paid",
        maker_pct=safe_divide("maker_fills", "total_fills"),
        liquidation_pct=safe_divide("liquidation_fills", "total_fills"),
        mtm_tv=divide_by_notional("realized_pnl", TOTAL_VOLUME),
    )
    return totals.select("*", *measures).selectExpr(
        "*", f"{rules.trader_type()} AS trader_type"
    )
