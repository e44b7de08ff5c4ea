"""Jobs that each publish one table: behaviour profiles, daily statistics, alerts or new wallets."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.notionals import NOTIONAL_TYPE
from fillscope.market import Market
from fillscope.operators import alerts, wallets
from fillscope.operators.behaviour import behaviour_profiles
from fillscope.operators.leaderboards import (
    SHARPE_SCORE,
    Leaderboard,
    select_watchlist_traders,
)
from fillscope.operators.rollups import trader_daily_stats
from fillscope.storage.published import Draft
from fillscope.storage.store import Store, Table

log = logging.getLogger(__name__)

BEHAVIOUR_PROFILES = Table("behaviour_profiles")
TRADER_DAILY_STATS = Table("trader_daily_stats")
ALERTS = Table(
    "alerts",
    f"alert_type string, coin string, day bigint, notional {NOTIONAL_TYPE},"
    " first_run int, last_run int",
)


class NewSmartMoneyReport(NamedTuple):
    """A published report's rows, JSON Lines directory, and counts of checked and new wallets."""

    rows: DataFrame
    folder: str
    checked: int
    new: int


def publish_behaviour_profiles(market: Market, store: Store) -> DataFrame:
    """Overwrite the stored behaviour profiles and return them."""
    profiles = behaviour_profiles(market.fills, market.trader_daily)
    return _publish(store, BEHAVIOUR_PROFILES, profiles)


def publish_daily_stats(market: Market, store: Store) -> DataFrame:
    """Overwrite the stored volume, profit, fill count and maker share per trader and day."""
    return _publish(store, TRADER_DAILY_STATS, trader_daily_stats(market.trader_daily))


def publish_new_smart_money(
    market: Market,
    history: DataFrame,
    output_dir: str,
    cutoff: date = wallets.DEFAULT_CUTOFF,
    best: int | None = 50,
) -> NewSmartMoneyReport:
    """Report which of the top ``best`` watchlist traders by Sharpe ratio are new wallets.

    If ``best`` is None, the whole watchlist is checked. The report is written as JSON Lines with
    null fields omitted, overwriting any previous report in ``<output_dir>/new_smart_money``.
    """
    watchlist = select_watchlist_traders(market.profiles)
    if best is not None:
        watchlist = Leaderboard(SHARPE_SCORE, size=best).leaders(watchlist)
    report_dir = f"{output_dir}/new_smart_money"
    report = Draft(
        wallets.new_smart_money(watchlist, history, cutoff), report_dir, "json"
    ).publish()
    checked_count, new_count = report.selectExpr("count(*)", "count_if(is_new)").first()
    log.info(
        "Checked %d traders, of whom %d are new since %s",
        checked_count,
        new_count,
        cutoff,
    )
    return NewSmartMoneyReport(report, report_dir, checked_count, new_count)


def merge_alerts(
    market: Market, history: DataFrame, store: Store, run: int
) -> DataFrame:
    """Upsert the alerts for run number ``run`` by type, coin and day, and return the table.

    Alerts that no longer fire are retained with their last run number and notional.
    """
    current_alerts = alerts.daily_alerts(
        alerts.confluence_alerts(market.smart_positions),
        wallets.fresh_wallet_accumulation(market.fills, history),
        alerts.whale_opens(market.smart_fills),
    )
    with store.transaction() as txn:
        existing_alerts = txn.read(ALERTS).selectExpr("*", "false AS just_raised")
        versions = existing_alerts.union(
            current_alerts.selectExpr("*", str(run), str(run), "true")
        )
        merged = versions.groupBy("alert_type", "coin", "day").agg(
            *aliased_columns(
                notional="max_by(notional, struct(last_run, just_raised))",
                first_run="min(first_run)",
                last_run="max(last_run)",
            )
        )
        txn.replace(ALERTS, merged)
    return txn.read(ALERTS)


def _publish(store: Store, table: Table, df: DataFrame) -> DataFrame:
    with store.transaction() as txn:
        txn.replace(table, df)
    return txn.read(table)
