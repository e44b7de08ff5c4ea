"""Keep the stored rollups and snapshots in sync with the fact table.

Each refresh is one atomic commit, so readers never see partial results. Classification ``rules``
passed to a refresh are committed with it and apply to later refreshes until they are replaced.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.times import (
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    to_partition_day,
    filed_day_of,
)
from fillscope.jobs.profiles import (
    import_profiles,
    following_days,
    request_full_rebuild,
    write_profiles,
)
from fillscope.market import Market
from fillscope.operators import profiles, rollups, smart_money, summaries
from fillscope.operators.profiles import ClassRules
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.storage import catalog
from fillscope.storage.facts import STALE_DAYS, get_tracked_days
from fillscope.storage.store import Store, Table, Transaction

ROLLUPS: dict[Table, Callable[..., DataFrame]] = {
    catalog.TRADER_DAILY: rollups.trader_daily,
    catalog.COIN_DAILY: rollups.coin_daily,
    catalog.BUILDER_DAILY: rollups.builder_daily,
}

# In dependency order. The last four depend on the first two but not on each other.
SNAPSHOTS: dict[Table, Callable[[Market], DataFrame]] = {
    catalog.TRADER_PROFILES: lambda m: profiles.trader_profiles(
        m.trader_daily, m.rules
    ),
    catalog.SMART_MONEY_USERS: lambda m: profiles.smart_money_users(m.profiles),
    catalog.DATASET_STATS: lambda m: summaries.dataset_stats(
        m.trader_daily, m.coin_daily
    ),
    catalog.SMART_MONEY_DAILY: (
        lambda m: smart_money.smart_money_daily(m.trader_daily, m.smart_users)
    ),
    catalog.MAKER_TAKER_STATS: lambda m: summaries.maker_taker_stats(m.trader_daily),
    catalog.TRADER_TYPE_STATS: lambda m: summaries.trader_type_stats(m.profiles),
}
# Store metadata key: whether all snapshots were built from the current rollups.
_SNAPSHOTS_CURRENT_KEY = "snapshots_current"
# Store metadata key: the days rolled up since smart_money_daily was last built for the stored
# smart_money_users.
_UNAGGREGATED_DAYS_KEY = "unsummed_days"


def refresh_rollups(
    store: Store,
    start_ms: float = -math.inf,
    end_ms: float = math.inf,
    *,
    snapshots: bool = True,
    rules: ClassRules | None = None,
) -> list[int]:
    """Recompute the days fully within the range (all by default), and then the snapshots.

    Other days are untouched, except that days sharing a partition (see :func:`to_partition_day`)
    are recomputed together. Returns the recomputed partition days. Passing ``rules`` always
    rebuilds the snapshots.
    """
    min_day = to_partition_day(start_ms)
    max_day = end_ms - DAY_MS
    with store.transaction() as changes:
        days = [day for day in changes.days(catalog.FILLS) if min_day <= day <= max_day]
        _refresh(changes, days, snapshots or rules is not None, rules)
    return days


def refresh_scheduled(store: Store, now_ms: int) -> list[int]:
    """Run the hourly rollup-only refresh of the past week's days that ended an hour ago or more."""
    return refresh_rollups(store, now_ms - WEEK_MS, now_ms - HOUR_MS, snapshots=False)


def refresh_recent(store: Store, now_ms: int) -> list[int]:
    """Run the post-load refresh of the past week, including today, and then the snapshots."""
    return refresh_rollups(store, now_ms - WEEK_MS)


def refresh_stale(store: Store, rules: ClassRules | None = None) -> list[int]:
    """Recompute only the days with new fills, regardless of age, and then the snapshots."""
    with store.transaction() as changes:
        days = sorted(get_tracked_days(changes, STALE_DAYS))
        if days or rules or not changes.notes.get(_SNAPSHOTS_CURRENT_KEY):
            _refresh(changes, days, snapshots=True, rules=rules)
    return days


def refresh_snapshots(
    store: Store,
    names: Iterable[str] | None = None,
    fills: DataFrame | None = None,
    rules: ClassRules | None = None,
) -> list[str]:
    """Rebuild all snapshots or the named ones, and return their names in build order.

    Snapshots are built from the store's rollups. If it has none, pass ``fills`` instead.
    Passing ``rules`` also rebuilds every snapshot that depends on them.
    """
    tables_by_name = {table.name: table for table in SNAPSHOTS}
    selected_names = set(tables_by_name if names is None else names)
    if unknown_names := selected_names - set(tables_by_name):
        raise ValueError(f"Unknown snapshots: {', '.join(sorted(unknown_names))}")
    if rules is not None:
        selected_names.update(table.name for table in catalog.CLASSIFICATION_TABLES)
    if catalog.SMART_MONEY_DAILY.name in selected_names:
        selected_names.add(catalog.SMART_MONEY_USERS.name)
    tables = [table for table in SNAPSHOTS if table.name in selected_names]
    with store.transaction() as changes:
        request_full_rebuild(changes)
        changes.notes.pop(_UNAGGREGATED_DAYS_KEY, None)
        _write_snapshots(changes, tables, rules, fills)
    return [table.name for table in tables]


def refresh_profiles(changes: Transaction) -> None:
    """Recompute the days with new fills and the affected profiles, skipping summary tables."""
    _roll_up(changes, sorted(get_tracked_days(changes, STALE_DAYS)))
    write_profiles(changes, Market(stored=changes).rules)


@contextmanager
def changing_rollups(changes: Transaction, days: Collection[int]) -> Iterator[None]:
    """Mark the snapshots stale and track the rollup ``days`` written in the ``with`` block."""
    changes.notes[_SNAPSHOTS_CURRENT_KEY] = False
    if _UNAGGREGATED_DAYS_KEY in changes.notes:
        changes.notes[_UNAGGREGATED_DAYS_KEY] = sorted(
            get_tracked_days(changes, _UNAGGREGATED_DAYS_KEY).union(days)
        )
    with following_days(changes, days):
        yield


def _refresh(
    changes: Transaction, days: list[int], snapshots: bool, rules: ClassRules | None
) -> None:
    _roll_up(changes, days)
    if snapshots:
        _write_snapshots(changes, list(SNAPSHOTS), rules)


def _roll_up(changes: Transaction, days: list[int]) -> None:
    # Read the fills and parse their amounts once for all three rollups.
    fills = changes.read(catalog.FILLS, days)
    activity = checkpoint(rollups.aggregate_activity(rollups.fill_activity(fills)))
    # One extra shuffle covers per-trader sums, all distinct counts and trader_daily's file layout.
    trader_days = checkpoint(
        rollups.trader_daily(_partition_by_trader_day(activity), with_uses=True)
    )
    trader_daily = trader_days.drop(*rollups.DIMENSION_USAGE_COLUMNS.values())
    writes = [
        partial(
            changes.replace, catalog.TRADER_DAILY, trader_daily, days, keep_layout=True
        )
    ]
    for table in (catalog.COIN_DAILY, catalog.BUILDER_DAILY):
        writes.append(
            partial(changes.replace, table, ROLLUPS[table](activity, trader_days), days)
        )
    with changing_rollups(changes, days):
        run_concurrently(changes.spark, writes)
    changes.notes[STALE_DAYS] = sorted(
        get_tracked_days(changes, STALE_DAYS) - set(days)
    )


def _partition_by_trader_day(activity: DataFrame) -> DataFrame:
    """Range-partition aggregated activity by day and trader, so each task writes to few days.

    Even a high-volume wallet has only one row per coin and front end here. Tasks hold both their
    input rows and the aggregates, so the partition count is doubled to halve the input per task.
    """
    num_partitions = 2 * max(activity.rdd.getNumPartitions(), 1)
    return activity.repartitionByRange(num_partitions, "day", "user_address")


def _write_snapshots(
    changes: Transaction,
    tables: list[Table],
    rules: ClassRules | None,
    fills: DataFrame | None = None,
) -> None:
    if rules is not None:
        changes.notes[catalog.CLASS_RULES] = asdict(rules)
        request_full_rebuild(changes)
    # Market reads stored tables lazily, so it picks up the upstream snapshots written below.
    market = Market(fills, changes, reuse=True, one_rollup=True)
    builders = dict(SNAPSHOTS)
    has_rollups = changes.has(catalog.TRADER_DAILY)
    is_full_refresh = len(tables) == len(SNAPSHOTS)
    if _UNAGGREGATED_DAYS_KEY in changes.notes:
        earlier_users = changes.read(catalog.SMART_MONEY_USERS)
        builders[catalog.SMART_MONEY_DAILY] = partial(
            _recompute_smart_money_days, changes, earlier_users
        )
    if catalog.TRADER_PROFILES in tables:
        traded_coins = (
            market.coin_daily if changes.has(catalog.COIN_DAILY) else market.fills
        )
        builders[catalog.DATASET_STATS] = partial(
            _dataset_stats_from_profiles, traded_coins
        )
        if has_rollups:
            write_profiles(changes, market.rules)
            trader_moments = changes.read(catalog.TRADER_MOMENTS)
            builders[catalog.MAKER_TAKER_STATS] = lambda _: summaries.maker_taker_stats(
                trader_moments
            )
        else:
            import_profiles(changes, SNAPSHOTS[catalog.TRADER_PROFILES](market))
    if catalog.SMART_MONEY_USERS in tables:
        changes.replace(
            catalog.SMART_MONEY_USERS, builders[catalog.SMART_MONEY_USERS](market)
        )
    summary_tables = [table for table in list(SNAPSHOTS)[2:] if table in tables]
    run_concurrently(
        changes.spark,
        (partial(changes.replace, t, builders[t](market)) for t in summary_tables),
    )
    if is_full_refresh:
        changes.notes[_SNAPSHOTS_CURRENT_KEY] = True
        if has_rollups:
            changes.notes[_UNAGGREGATED_DAYS_KEY] = []


def _dataset_stats_from_profiles(traded_coins: DataFrame, market: Market) -> DataFrame:
    return summaries.dataset_stats_from_profiles(market.profiles, traded_coins)


def _recompute_smart_money_days(
    changes: Transaction, earlier_users: DataFrame, market: Market
) -> DataFrame:
    """Recompute refreshed days and the date range of traders whose smart money status changed."""
    days = get_tracked_days(changes, _UNAGGREGATED_DAYS_KEY)
    membership_counts = (
        earlier_users.union(market.smart_users).groupBy("user_address").count()
    )
    reclassified_traders = market.profiles.join(
        membership_counts.where("count = 1"), "user_address"
    )
    day_bounds = map(filed_day_of, ("min(first_trade_time)", "max(last_trade_time)"))
    min_day, max_day = reclassified_traders.selectExpr(*day_bounds).first()
    if min_day is not None:
        days.update(
            day
            for day in changes.days(catalog.TRADER_DAILY)
            if min_day <= day <= max_day
        )
    affected_days = create_local_dataframe(
        changes.spark, list(zip(days)), "revised_day bigint"
    )
    join_condition = F.expr(f"{filed_day_of()} = revised_day")
    unchanged_rows = changes.read(catalog.SMART_MONEY_DAILY).join(
        affected_days, join_condition, "left_anti"
    )
    trader_days = changes.read(catalog.TRADER_DAILY, days)
    return unchanged_rows.union(
        smart_money.smart_money_daily(trader_days, market.smart_users)
    )
