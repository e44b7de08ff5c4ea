"""Trader classification that also accounts for holding time and turnover."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fillscope.functions.amounts import (
    to_significant_decimal,
    divide_by_notional,
    compare_ratio,
)
from fillscope.functions.expressions import all_of, case_when
from fillscope.functions.fills import TOTAL_VOLUME
from fillscope.operators.performance import population_sharpe, trader_lifetime
from fillscope.operators.positions import closed_trade_metrics, closed_trades
from fillscope.operators.profiles import HFT, RETAIL, SMART
from fillscope.operators.rollups import trader_daily_stats

# Edge threshold (10 basis points) separating market making from directional trading.
DIRECTIONAL_EDGE = 0.001


@dataclass(frozen=True)
class BehaviourRules:
    """Smart money thresholds and the rule identifying basis traders among long-term holders."""

    smart_min_pnl: int
    smart_min_sharpe: float
    basis_label: str
    basis_test: str

    def trader_type(self) -> str:
        """Build a SQL expression that assigns the first matching class.

        Traders without closed trades match no rule and default to retail.
        """
        return case_when(
            {
                HFT: all_of(
                    "maker_pct >= 0.7",
                    f"{to_significant_decimal('turnover')} >= 5",
                    compare_ratio("realized_pnl", TOTAL_VOLUME, "<=", DIRECTIONAL_EDGE),
                    "avg_hold_hours <= 1",
                ),
                SMART: all_of(
                    f"realized_pnl >= {self.smart_min_pnl}",
                    compare_ratio("realized_pnl", TOTAL_VOLUME, ">=", DIRECTIONAL_EDGE),
                    "avg_hold_hours >= 1",
                    f"{to_significant_decimal('sharpe')} >= {self.smart_min_sharpe}",
                ),
                self.basis_label: all_of("avg_hold_hours >= 24", self.basis_test),
            },
            otherwise=RETAIL,
        )


STANDARD_RULES = BehaviourRules(100_000, 1.0, "BASIS", "maker_pct >= 0.5")
STRICT_RULES = BehaviourRules(
    500_000, 1.5, "LIKELY_BASIS", f"{to_significant_decimal('turnover')} <= 0.5"
)


def behaviour_profiles(fills: DataFrame, trader_days: DataFrame) -> DataFrame:
    """Return each trader's behavioural metrics and class under the standard and strict rules."""
    trade_metrics = closed_trade_metrics(closed_trades(fills), overall=False)
    sharpe = population_sharpe(trader_daily_stats(trader_days))
    return (
        trader_lifetime(fills)
        .join(
            trade_metrics.select("user_address", "avg_hold_hours"),
            "user_address",
            "left",
        )
        .join(sharpe.select("user_address", "sharpe"), "user_address", "left")
        .selectExpr(
            "user_address",
            "maker_pct",
            "turnover",
            "realized_pnl",
            f"{divide_by_notional('realized_pnl', TOTAL_VOLUME)} AS mtm_tv",
            "avg_hold_hours",
            "sharpe",
            f"{STANDARD_RULES.trader_type()} AS behaviour_type",
            f"{STRICT_RULES.trader_type()} AS strict_type",
        )
    )
