"""Trader rankings. Ties are always broken by ascending address."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    BASIS_POINTS,
    to_significant_decimal,
    percent,
    rounded_double,
    rounded_mean,
    rounded_ratio,
)
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import TOTAL_VOLUME
from fillscope.operators.profiles import (
    DEFAULT_RULES,
    HFT,
    LIQUIDATION_VOLUME,
    LIQUIDATOR,
    SMART,
    TWAP_VOLUME,
    ClassRules,
    classified_totals,
    is_type,
)
from fillscope.plans.ordering import with_rank, top_k

# Round Sharpe ratios to six decimal places so that floating-point error does not affect ranks.
SHARPE_SCORE = "round(sharpe_ratio, 6)"


@dataclass(frozen=True)
class Leaderboard:
    """A ranking of the top ``size`` traders by ``score``, filtered by the ``eligible`` predicate."""

    score: str
    eligible: str = "true"
    size: int = 20

    def leaders(self, traders: DataFrame) -> DataFrame:
        """Return the top eligible rows of ``traders`` with a ``rank`` column."""
        score_desc = F.expr(self.score).desc()
        return top_k(
            traders.where(self.eligible), self.size, score_desc, "user_address"
        )


PERFORMANCE_BOARDS = {
    "winners": Leaderboard("net_pnl"),
    "losers": Leaderboard("-net_pnl"),
    "volume": Leaderboard(TOTAL_VOLUME.order),
    "edge": Leaderboard("mtm_tv", TOTAL_VOLUME.above(100_000)),
}
CLASS_BOARDS = {
    HFT: Leaderboard(TOTAL_VOLUME.order, is_type(HFT)),
    SMART: Leaderboard("net_pnl", is_type(SMART), size=30),
    LIQUIDATOR: Leaderboard(LIQUIDATION_VOLUME.order, is_type(LIQUIDATOR)),
}
SKILL_BOARDS = {
    "high_win_rate": Leaderboard(
        "net_pnl", f"win_rate >= 0.6 AND {TOTAL_VOLUME.above(100_000)}"
    ),
    "sharpe": Leaderboard(
        SHARPE_SCORE, f"trading_days >= 10 AND {TOTAL_VOLUME.above(50_000)}"
    ),
    "profitable_sharpe": Leaderboard(SHARPE_SCORE, "net_pnl > 0 AND trading_days >= 5"),
}

# SQL expressions that format profile measures for reports. Shares are percentages.
_DISPLAY_EXPRESSIONS = {
    "trades": "total_fills",
    "volume": TOTAL_VOLUME.rounded(2),
    "net_pnl": "round(net_pnl, 2)",
    "fees": "round(fees_paid, 2)",
    "maker_pct": rounded_double("maker_pct * 100", 1),
    "win_rate": rounded_double("win_rate * 100", 1),
    "edge_bps": rounded_ratio("realized_pnl", TOTAL_VOLUME, 2, times=BASIS_POINTS),
    "sharpe": rounded_double("sharpe_ratio", 2),
    "liq_trades": "liquidation_fills",
    "liq_pct": percent("liquidation_fills", "total_fills"),
    "liq_volume": LIQUIDATION_VOLUME.rounded(2),
    "twap_pct": percent("twap_fills", "total_fills"),
    "twap_volume": TWAP_VOLUME.rounded(2),
    "fees_pct_of_pnl": percent("fees_paid", "abs(net_pnl)"),
}


def shown(*names: str) -> list[str]:
    """Return aliased display expressions for the named profile measures, for ``selectExpr``."""
    return [f"{_DISPLAY_EXPRESSIONS[name]} AS {name}" for name in names]


def union_leaderboards(
    traders: DataFrame, boards: Mapping[str, Leaderboard]
) -> DataFrame:
    """Union the leaderboards, labeled by a ``board`` column. They reuse the input's shuffles."""
    board_dfs = [
        board.leaders(traders).withColumn("board", F.lit(name))
        for name, board in boards.items()
    ]
    return reduce(DataFrame.unionByName, board_dfs)


def performance_leaderboards(
    profiles: DataFrame, boards: Mapping[str, Leaderboard] = PERFORMANCE_BOARDS
) -> DataFrame:
    """Return the top traders by net profit, net loss, volume and edge."""
    return union_leaderboards(profiles, boards).selectExpr(
        "board",
        "rank",
        "user_address",
        "trader_type",
        *shown(
            "trades", "volume", "net_pnl", "maker_pct", "win_rate", "edge_bps", "sharpe"
        ),
    )


def class_leaderboards(
    profiles: DataFrame, boards: Mapping[str, Leaderboard] = CLASS_BOARDS
) -> DataFrame:
    """Return the top traders per class. Market maker edge is small, so it keeps four decimals."""
    hft_edge_bps = rounded_ratio("realized_pnl", TOTAL_VOLUME, 4, times=BASIS_POINTS)
    return union_leaderboards(profiles, boards).selectExpr(
        "trader_type",
        "rank",
        "user_address",
        *shown("trades", "volume", "net_pnl", "fees", "maker_pct", "win_rate"),
        f"IF({is_type(HFT)}, {hft_edge_bps}, {_DISPLAY_EXPRESSIONS['edge_bps']}) AS edge_bps",
        *shown("sharpe", "liq_trades", "liq_pct", "liq_volume"),
    )


def skill_leaderboards(
    profiles: DataFrame, boards: Mapping[str, Leaderboard] = SKILL_BOARDS
) -> DataFrame:
    """Return the high win rate and Sharpe ratio leaderboards, subject to activity thresholds."""
    return union_leaderboards(profiles, boards).selectExpr(
        "board",
        "rank",
        "user_address",
        "trader_type",
        "trading_days",
        *shown("trades", "volume", "net_pnl", "win_rate", "edge_bps", "sharpe"),
    )


def class_leader_summary(profiles: DataFrame) -> DataFrame:
    """Summarize the top market makers and smart traders from their rounded leaderboard values."""
    leaders = class_leaderboards(
        profiles, {name: CLASS_BOARDS[name] for name in (HFT, SMART)}
    )
    return leaders.groupBy("trader_type").agg(
        *aliased_columns(
            traders="count(*)",
            total_trades="sum(trades)",
            total_volume="sum(volume)",
            total_pnl="sum(net_pnl)",
            avg_trades=rounded_mean("trades", 0),
            avg_volume=rounded_mean("volume", 0),
            avg_pnl=rounded_mean("net_pnl", 2),
            avg_edge_bps=rounded_mean(to_significant_decimal("edge_bps"), 2),
            avg_sharpe=rounded_mean("sharpe", 2),
            avg_maker_pct=rounded_mean("maker_pct", 1),
            avg_win_rate=rounded_mean("win_rate", 1),
        )
    )


def fee_destroyed_traders(profiles: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` traders by fees paid, among those whose fees exceed absolute net PnL."""
    board = Leaderboard(
        "fees_paid", f"fees_paid > abs(net_pnl) AND {TOTAL_VOLUME.above(10_000)}", k
    )
    return board.leaders(profiles).selectExpr(
        "user_address",
        "rank",
        "trader_type",
        *shown("trades", "volume", "fees", "net_pnl", "fees_pct_of_pnl"),
    )


def top_twap_users(profiles: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` traders by TWAP volume. ``twap_pct`` is based on fill count."""
    board = Leaderboard(TWAP_VOLUME.order, "twap_fills > 0", k)
    return board.leaders(profiles).selectExpr(
        "user_address",
        "rank",
        "trader_type",
        "twap_fills",
        "total_fills",
        *shown("twap_pct", "twap_volume", "net_pnl"),
    )


def trader_consistency(
    trader_days: DataFrame, rules: ClassRules = DEFAULT_RULES, k: int = 20
) -> DataFrame:
    """Return the top ``k`` profitable traders by share of trading days with a profit before fees."""
    day_counts = {
        "trading_days": "count(*)",
        "profitable_days": "count_if(realized_pnl > 0)",
    }
    candidates = (
        classified_totals(trader_days, rules, **day_counts)
        .where("trading_days >= 10 AND net_pnl > 10000")
        .select(
            "*",
            *aliased_columns(
                profitable_day_pct=percent("profitable_days", "trading_days")
            ),
        )
    )
    sort_keys = (F.desc("profitable_day_pct"), F.desc("net_pnl"), "user_address")
    return top_k(candidates, k, *sort_keys).selectExpr(
        "user_address",
        "rank",
        "trader_type",
        "trading_days",
        "profitable_days",
        "profitable_day_pct",
        *shown("net_pnl", "sharpe"),
    )


def trader_ranking(profiles: DataFrame, min_days: int = 7) -> DataFrame:
    """Rank traders with at least ``min_days`` trading days by descending and ascending net PnL."""
    performance_columns = ("trader_type", "net_pnl", "total_volume", "sharpe_ratio")
    activity_columns = ("win_rate", "maker_pct", "trading_days", "total_fills")
    active = profiles.where(f"trading_days >= {min_days}").select(
        "user_address", *performance_columns, *activity_columns
    )
    ranked_desc = with_rank(active, F.desc("net_pnl"), "user_address").selectExpr(
        "user_address", "rank AS best_rank", *performance_columns, *activity_columns
    )
    return with_rank(ranked_desc, "net_pnl", "user_address").selectExpr(
        "user_address",
        "best_rank",
        "rank AS worst_rank",
        *performance_columns,
        *activity_columns,
    )


def select_watchlist_traders(profiles: DataFrame, min_days: int = 14) -> DataFrame:
    """Return smart traders with Sharpe ratio >= 1 and at least ``min_days`` trading days, unsorted."""
    return profiles.where(
        f"{is_type(SMART)} AND {to_significant_decimal('sharpe_ratio')} >= 1 AND trading_days >= {min_days}"
    ).select(
        "user_address",
        "net_pnl",
        "sharpe_ratio",
        "win_rate",
        "total_volume",
        "trading_days",
    )


def smart_money_watchlist(profiles: DataFrame, min_days: int = 14) -> DataFrame:
    """Rank all traders from :func:`select_watchlist_traders` by Sharpe ratio."""
    watchlist = select_watchlist_traders(profiles, min_days)
    ranked = with_rank(watchlist, F.expr(SHARPE_SCORE).desc(), "user_address")
    return ranked.select("user_address", "rank", *watchlist.columns[1:])
