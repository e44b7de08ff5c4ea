"""Exact streaming totals and distinct trader counts per coin and period, with no lateness limit.

Each batch appends one delta row per affected period and coin, and the store sums the deltas on
read. Distinct counts are not additive, so a second table tracks each period's traders and a batch
counts only the new ones. Writes are append-only and there is no watermark, so late fills are never
dropped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.notionals import Notional
from fillscope.functions.times import truncate_to_day, filed_day_of
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.storage.store import BY_DAY, Table, Transaction

# Batches with more days than this read whole partitions instead of using a range filter per day.
MAX_PERIOD_RANGES = 32

# Parquet keeps no statistics for Spark timestamps, so the period is stored as epoch milliseconds.
_TRADERS_SCHEMA = "day bigint, period_ms bigint, coin string, user_address string"


@dataclass(frozen=True)
class PeriodTotals:
    """Maintains the ``published`` table of totals by day, ``period`` and coin.

    ``sums`` maps each measure column to an aggregate over that same column, and ``traders`` names
    the distinct trader count column. Rows with a null period are aggregated under a null day.
    """

    published: Table
    period: str
    sums: Mapping[str, str | Notional]
    traders: str

    def add(self, changes: Transaction, df: DataFrame) -> None:
        """Add a batch with the period timestamp, ``coin``, ``user_address`` and measure columns."""
        traders_table = Table(f"{self.published.name}_traders", _TRADERS_SCHEMA, BY_DAY)
        start_ms = f"unix_millis({self.period})"
        keys = (
            *aliased_columns(day=truncate_to_day(start_ms), period_ms=start_ms),
            "coin",
            "user_address",
        )
        trader_totals = checkpoint(df.groupBy(*keys).agg(*aliased_columns(**self.sums)))
        new_traders = _find_new_traders(
            changes, traders_table, trader_totals.drop(*self.sums)
        )
        deltas = (
            trader_totals.unionByName(
                new_traders.selectExpr("*", "1 AS new"), allowMissingColumns=True
            )
            .groupBy(
                "day",
                *aliased_columns(**{self.period: "timestamp_millis(period_ms)"}),
                "coin",
            )
            .agg(*aliased_columns(**self.sums, **{self.traders: "count(new)"}))
        )
        writes = [
            partial(changes.append, traders_table, new_traders),
            partial(changes.append, self.published, deltas),
        ]
        run_concurrently(changes.spark, writes)


def _find_new_traders(
    changes: Transaction, traders_table: Table, traders: DataFrame
) -> DataFrame:
    """Return rows not yet in ``traders_table``, pruning the scan to their days and periods."""
    by_day = traders.groupBy(*aliased_columns(filed=filed_day_of()))
    period_ranges = by_day.agg(
        *aliased_columns(first="min(period_ms)", last="max(period_ms)")
    ).collect()
    days = [row.filed for row in period_ranges]
    if not changes.folders(traders_table, days):
        return traders
    existing_traders = changes.read(traders_table, days)
    if len(days) <= MAX_PERIOD_RANGES:
        predicates = (
            (
                "period_ms IS NULL"
                if day is None
                else f"period_ms BETWEEN {min_ms}L AND {max_ms}L"
            )
            for day, min_ms, max_ms in period_ranges
        )
        existing_traders = existing_traders.where(" OR ".join(predicates))
    return checkpoint(traders.subtract(existing_traders))
