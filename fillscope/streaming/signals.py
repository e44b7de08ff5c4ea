"""Derive signals from a stream of fills, for a set of smart traders that is fixed at startup."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.functions.amounts import safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import OPENS_LONG, OPENS_SHORT, sum_volume_if
from fillscope.functions.notionals import NOTIONAL_TYPE, Notional
from fillscope.functions.times import HOUR_MS, truncate_time
from fillscope.operators.alerts import (
    OPENED_NOTIONAL,
    ORDER_KEY,
    WHALE_THRESHOLD,
    opening_fills,
)
from fillscope.plans.lookup import LookupTable
from fillscope.plans.ordering import with_running_total
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.storage.store import BY_DAY, Snapshot, Store, Table, Transaction
from fillscope.streaming.periods import PeriodTotals
from fillscope.streaming.sink import commit_each_batch

INPUT_COLUMNS = ("user_address", "coin", "time", "oid", "dir", "px", "sz")
SLIDE_MS = HOUR_MS // 4

SMART_POSITIONING = Table(
    "smart_positioning",
    f"day bigint, window_start timestamp, coin string, smart_long {NOTIONAL_TYPE},"
    f" smart_short {NOTIONAL_TYPE}, smart_trader_count bigint",
    BY_DAY,
    sum_by=("day", "window_start", "coin"),
)
WHALE_ALERTS = Table("whale_alerts")
ORDER_NOTIONALS = Table(
    "order_notionals",
    f"user_address string, coin string, oid bigint, direction string, notional {NOTIONAL_TYPE}",
)

_LONG, _SHORT = map(Notional.column, ("smart_long", "smart_short"))
_WINDOW_TOTALS = PeriodTotals(
    SMART_POSITIONING,
    period="window_start",
    sums={"smart_long": _LONG.total(), "smart_short": _SHORT.total()},
    traders="smart_trader_count",
)


def start_smart_positioning(
    fills: DataFrame, smart_traders: LookupTable, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate smart traders' opened notional per coin in 1-hour windows sliding by 15 minutes.

    Fills may arrive out of order and arbitrarily late. Those with an out-of-range timestamp are
    aggregated under a null window. Read the result with :func:`smart_positioning`.
    """

    def process_batch(changes: Transaction, smart_fills: DataFrame) -> None:
        slide_totals = smart_fills.groupBy(
            "coin",
            "user_address",
            *aliased_columns(quarter=truncate_time(unit_ms=SLIDE_MS)),
        ).agg(
            *aliased_columns(
                smart_long=sum_volume_if(OPENS_LONG),
                smart_short=sum_volume_if(OPENS_SHORT),
            )
        )
        window_starts = f"explode_outer(sequence(quarter - {HOUR_MS - SLIDE_MS}, quarter, {SLIDE_MS}))"
        windows = slide_totals.select("*", *aliased_columns(start=window_starts))
        _WINDOW_TOTALS.add(
            changes, windows.withColumn("window_start", F.timestamp_millis("start"))
        )

    return commit_each_batch(
        smart_traders.matching(fills), store, "positioning", process_batch, every
    )


def smart_positioning(snapshot: Snapshot) -> DataFrame:
    """Return the published windows, including open ones, with their long/short ratio."""
    return snapshot.read(SMART_POSITIONING).select(
        *("coin", "window_start", "smart_long", "smart_short"),
        *aliased_columns(ls_ratio=safe_divide(_LONG, _SHORT)),
        "smart_trader_count",
    )


def start_whale_alerts(
    fills: DataFrame,
    smart_traders: LookupTable,
    store: Store,
    every: str | None = None,
    threshold: int = WHALE_THRESHOLD,
) -> StreamingQuery:
    """Append one alert when the notional opened by a smart trader's order exceeds ``threshold``.

    Batches must arrive in event-time order. Each appends its per-order notional to a state table
    and reads back only its own orders. Order IDs increase over time, so filtering on their range
    also skips older files.
    """

    def process_batch(changes: Transaction, opens: DataFrame) -> None:
        totals_by_time = checkpoint(_aggregate_order_totals(opens, "time"))
        min_oid, max_oid = totals_by_time.selectExpr("min(oid)", "max(oid)").first()
        orders_in_range = changes.read(ORDER_NOTIONALS).where(
            F.col("oid").between(min_oid, max_oid)
        )
        previous_totals = LookupTable(
            totals_by_time.select("oid").distinct(), "oid"
        ).matching(orders_in_range)
        # Totals from previous batches have a null time, so they sort first.
        timeline = totals_by_time.unionByName(previous_totals, allowMissingColumns=True)
        running_total = Notional.column("running_total")
        crosses_threshold = f"{running_total.above(threshold)} AND NOT {(running_total - OPENED_NOTIONAL).above(threshold)}"
        alerts = (
            with_running_total(timeline, ORDER_KEY, "time", OPENED_NOTIONAL)
            .where(f"time IS NOT NULL AND {crosses_threshold}")
            .selectExpr(
                *ORDER_KEY, "time AS alert_time", "running_total AS notional_at_alert"
            )
        )
        writes = [
            partial(changes.append, WHALE_ALERTS, alerts),
            partial(
                changes.append,
                ORDER_NOTIONALS,
                _aggregate_order_totals(totals_by_time),
                _aggregate_order_totals,
            ),
        ]
        run_concurrently(changes.spark, writes)

    smart_opens = opening_fills(smart_traders.matching(fills))
    return commit_each_batch(smart_opens, store, "whale_alerts", process_batch, every)


def _aggregate_order_totals(opens: DataFrame, *keys: str) -> DataFrame:
    return opens.groupBy(*ORDER_KEY, *keys).agg(
        *aliased_columns(notional=OPENED_NOTIONAL.total())
    )
