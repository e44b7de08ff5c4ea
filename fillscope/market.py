"""A point-in-time view of the fills and the derived tables that analyses build on."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.times import DAY_MS, to_partition_day
from fillscope.operators import profiles, rollups, smart_money
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint
from fillscope.sources.tables import read_table
from fillscope.storage import catalog
from fillscope.storage.store import Snapshot, Store, Table


class Market:
    """Provides lazy access to fills, their daily rollups and trader profiles.

    Tables are read from the ``stored`` snapshot when available and derived otherwise. By default,
    derived tables stay lazy so that a single report benefits from column pruning. With ``reuse``,
    each is computed once and checkpointed, which is faster when running many reports. The activity
    table shared by the rollups is also checkpointed, unless ``one_rollup`` indicates that only one
    rollup will be derived.

    ``rules`` defaults to the classification rules of the stored profiles. Passing different rules
    recomputes the classification tables.
    """

    def __init__(
        self,
        fills: DataFrame | None = None,
        stored: Snapshot | None = None,
        *,
        reuse: bool = False,
        one_rollup: bool = False,
        rules: profiles.ClassRules | None = None,
    ):
        if fills is None and stored is None:
            raise ValueError("A market needs fills or a stored snapshot")
        self._fills = fills
        self._stored = stored
        self._reuse = reuse
        self._shares_activity = reuse and not one_rollup
        metadata = {} if stored is None else stored.notes
        stored_rules = profiles.ClassRules(**metadata.get(catalog.CLASS_RULES, {}))
        self.rules = rules or stored_rules
        self._outdated = (
            () if self.rules == stored_rules else catalog.CLASSIFICATION_TABLES
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, *, reuse: bool = False
    ) -> "Market":
        """Load a market from the store at ``data_dir``, falling back to its raw ``fills`` table."""
        snapshot = Store(spark, data_dir).snapshot()
        if snapshot.has(catalog.FILLS):
            return cls(stored=snapshot, reuse=reuse)
        return cls(read_table(spark, data_dir, "fills"), reuse=reuse)

    @cached_property
    def fills(self) -> DataFrame:
        """The fact table."""
        return self._stored.read(catalog.FILLS) if self._fills is None else self._fills

    def fills_since(self, start_ms: int) -> DataFrame:
        """Return fills at or after ``start_ms``, pruning stored partitions before file listing."""
        fills = self._fills
        if fills is None:
            previous_day = to_partition_day(start_ms) - DAY_MS
            days = [
                day for day in self._stored.days(catalog.FILLS) if day > previous_day
            ]
            fills = self._stored.read(catalog.FILLS, days)
        return fills.where(f"time >= {start_ms}")

    @cached_property
    def newest_time(self) -> int:
        """The latest fill timestamp, or 0. Used as the as-of time for all recent-activity reports."""
        fills = self._fills
        if fills is None:
            fills = self._stored.read(
                catalog.FILLS, self._stored.days(catalog.FILLS)[-1:]
            )
        return fills.selectExpr("coalesce(max(time), 0)").first()[0]

    @cached_property
    def activity(self) -> DataFrame:
        """The additive measures from which all rollups are aggregated."""
        activity = rollups.fill_activity(self.fills)
        return (
            checkpoint(rollups.aggregate_activity(activity))
            if self._shares_activity
            else activity
        )

    @cached_property
    def trader_daily(self) -> DataFrame:
        """One row per day and trader."""
        return self.table(
            catalog.TRADER_DAILY, lambda: rollups.trader_daily(self.activity)
        )

    @cached_property
    def coin_daily(self) -> DataFrame:
        """One row per day and coin."""
        return self.table(catalog.COIN_DAILY, lambda: rollups.coin_daily(self.activity))

    @cached_property
    def builder_daily(self) -> DataFrame:
        """One row per day and builder (front end)."""
        return self.table(
            catalog.BUILDER_DAILY, lambda: rollups.builder_daily(self.activity)
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per trader."""
        return self.table(
            catalog.TRADER_PROFILES,
            lambda: profiles.trader_profiles(self.trader_daily, self.rules),
        )

    @cached_property
    def smart_users(self) -> DataFrame:
        """The addresses of smart-money traders."""
        return self.table(
            catalog.SMART_MONEY_USERS, lambda: profiles.smart_money_users(self.profiles)
        )

    @cached_property
    def smart_traders(self) -> LookupTable:
        """A lookup table of smart-money traders for joining with fills."""
        return LookupTable(profiles.smart_money_users(self.profiles), "user_address")

    @cached_property
    def smart_fills(self) -> DataFrame:
        """All fills by smart-money traders."""
        return self.smart_traders.matching(self.fills)

    @cached_property
    def smart_positions(self) -> DataFrame:
        """Positions opened by smart-money traders, per coin and hour."""
        return self._kept(smart_money.hourly_positions(self.smart_fills))

    def table(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        """Read the stored table if it exists and is not stale, otherwise call ``derive``."""
        if (
            self._stored is not None
            and self._stored.has(table)
            and table not in self._outdated
        ):
            return self._stored.read(table)
        return self._kept(derive())

    def _kept(self, df: DataFrame) -> DataFrame:
        return checkpoint(df) if self._reuse else df
