"""Detection of new smart traders and volume spikes from fresh wallets.

The fact table cannot distinguish a new wallet from one that was dormant when the data begins.
Wallet age therefore uses a ``history`` of each wallet's earliest fills, with the columns
``user_address``, ``time`` and ``error`` (set when the request to the exchange failed).
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    to_significant_decimal,
    exceeds_mean,
    safe_divide,
    rounded_double,
)
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import NOTIONAL, TOTAL_VOLUME, VOLUME
from fillscope.functions.notionals import Notional
from fillscope.functions.times import DAY_MS, WEEK_MS, truncate_to_day
from fillscope.operators.leaderboards import Leaderboard, shown
from fillscope.plans.lookup import LookupTable
from fillscope.plans.ordering import top_k
from fillscope.plans.scratch import checkpoint

DEFAULT_CUTOFF = date(2025, 8, 1)


def new_smart_money(
    watchlist: DataFrame, history: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Flag watchlist traders whose first-ever trade was on or after ``cutoff`` (UTC).

    A wallet with no known first trade is not flagged and reports the ``error`` from its lookup.
    Metrics are rounded half to even.
    """
    cutoff_ms = (cutoff - date(1970, 1, 1)).days * DAY_MS
    first_trades = history.groupBy("user_address").agg(
        *aliased_columns(first_time="min(time)", error="min(error)")
    )
    return watchlist.join(first_trades, "user_address", "left").selectExpr(
        "user_address AS address",
        f"coalesce(first_time >= {cutoff_ms}, false) AS is_new",
        "bround(net_pnl, 2) AS db_pnl",
        f"bround({to_significant_decimal('sharpe_ratio')}, 2) AS sharpe",
        f"bround({to_significant_decimal('win_rate')}, 4) AS win_rate",
        f"bround({TOTAL_VOLUME.coarse}, 2) AS volume",
        "trading_days AS days",
        "IF(first_time IS NULL, error, NULL) AS error",
    )


def efficient_new_traders(traders: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` lowest-volume new traders from the output of :func:`new_smart_money`."""
    lowest_volume_traders = top_k(traders.where("is_new"), k, "volume", "address")
    return lowest_volume_traders.select(
        "address", "rank", "db_pnl", "volume", "days", "sharpe"
    )


def fresh_wallets(
    profiles: DataFrame, max_days: int = 7, factor: int = 2, k: int = 20
) -> DataFrame:
    """Rank wallets active for at most ``max_days`` with over ``factor`` times the mean volume."""
    traders = checkpoint(
        profiles.selectExpr(
            "user_address",
            "trader_type",
            f"last_trade_time / {DAY_MS} - first_trade_time / {DAY_MS} AS days_active",
            "total_fills",
            "total_volume",
            "net_pnl",
        )
    )
    (trillions, remainder), count = traders.selectExpr(
        str(TOTAL_VOLUME.total()), "count(*)"
    ).first()
    total_volume = Notional(f"({trillions}L)", f"({remainder:f}BD)")
    mean_volume = safe_divide(total_volume, f"{count}L")
    is_high_volume = exceeds_mean(TOTAL_VOLUME, total_volume, f"{count}L", factor)
    leaderboard = Leaderboard(
        TOTAL_VOLUME.order, f"days_active <= {max_days} AND {is_high_volume}", k
    )
    return leaderboard.leaders(traders).selectExpr(
        "user_address",
        "rank",
        "trader_type",
        "days_active",
        *shown("trades", "volume", "net_pnl"),
        f"{rounded_double(safe_divide(TOTAL_VOLUME, mean_volume), 1)} AS volume_vs_avg",
    )


def fresh_wallet_accumulation(
    fills: DataFrame, history: DataFrame, max_age_ms: int = WEEK_MS, factor: float = 2
) -> DataFrame:
    """Return coin-days where fresh wallet volume exceeds ``factor`` times its mean for the coin.

    Fills are pre-aggregated by wallet, coin and day before the join with wallet age cutoffs.
    Individual fills are only needed for groups that span their wallet's cutoff.
    """
    group_keys = ("user_address", "coin", "day")
    dated_fills = fills.withColumn("day", F.expr(truncate_to_day()))
    aggregates = aliased_columns(
        first="min(time)", last="max(time)", volume=NOTIONAL.total()
    )
    rollup = checkpoint(dated_fills.groupBy(*group_keys).agg(*aggregates))
    trade_times = history.select("user_address", "time").union(
        rollup.select("user_address", "first")
    )
    age_cutoff = aliased_columns(
        youth_end=f"coalesce(try_add(min(time), {max_age_ms - 1}), {2**63 - 1})"
    )
    with_cutoff = LookupTable(
        trade_times.groupBy("user_address").agg(*age_cutoff), "user_address"
    ).attach(rollup)

    join_key = f"struct({', '.join(group_keys)})"
    boundary_groups = with_cutoff.where("first <= youth_end AND youth_end < last")
    fresh_boundary_fills = (
        LookupTable(
            boundary_groups.select(*aliased_columns(cell=join_key), "youth_end"), "cell"
        )
        .attach(dated_fills.withColumn("cell", F.expr(join_key)))
        .where("time <= youth_end")
        .select(*group_keys, *aliased_columns(volume=NOTIONAL, young="true"))
    )
    fresh_volume, coin_total = map(Notional.column, ("fresh_volume", "coin_total"))
    daily_totals = (
        with_cutoff.select(
            *group_keys, "volume", *aliased_columns(young="last <= youth_end")
        )
        .union(fresh_boundary_fills)
        .groupBy("coin", "day")
        .agg(
            *aliased_columns(
                fresh_wallets="count(DISTINCT IF(young, user_address, NULL))",
                fresh_volume=VOLUME.where("young").total(),
            )
        )
    )
    coin_window = "OVER (PARTITION BY coin)"
    baseline = aliased_columns(
        coin_total=fresh_volume.total(coin_window), coin_days=f"count(*) {coin_window}"
    )
    return (
        daily_totals.select("*", *baseline)
        .where(exceeds_mean(fresh_volume, coin_total, "coin_days", factor))
        .select(
            *daily_totals.columns,
            *aliased_columns(avg_fresh_volume=safe_divide(coin_total, "coin_days")),
        )
    )
