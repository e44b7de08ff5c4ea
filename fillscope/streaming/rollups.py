"""Incrementally maintain the three daily rollups from a stream of fills that may arrive late.

Each batch appends delta rows, which the store sums on read. Distinct counts are not additive, so
the job also tracks which coins and builders (front ends) each trader has used per day, and a batch
counts only the new ones. It never rereads earlier fills or overwrites a day.

A watermark would drop very late fills. Instead, they are buffered and merged periodically, so that
occasional old fills do not force every batch to scan old partitions.
"""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.functions.times import HOUR_MS, WEEK_MS, filed_day_of
from fillscope.jobs.refresh import ROLLUPS, changing_rollups
from fillscope.operators.rollups import DIMENSIONS, aggregate_activity, fill_activity
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.storage.catalog import BUILDER_DAILY, COIN_DAILY, TRADER_DAILY
from fillscope.storage.store import BY_DAY, Store, Table, Transaction
from fillscope.streaming.clock import EventClock
from fillscope.streaming.sink import commit_each_batch, with_heartbeat

DAILY_USES = Table("daily_uses", partition_by=BY_DAY)
LATE_ACTIVITY = Table("late_activity")

# Per rollup: the distinct-counted column, and the dimension that must be new for the trader and day.
_DISTINCT_COLUMNS = {
    TRADER_DAILY: ("coin", "coin"),
    COIN_DAILY: ("user_address", "coin"),
    BUILDER_DAILY: ("user_address", "builder"),
}
# Store metadata keys: the event clock's weights, and the time when late-fill buffering began.
_EVENT_CLOCK_KEY = "event_clock"
_BUFFERED_SINCE_KEY = "parked_since_ms"


def start_daily_rollups(
    fills: DataFrame,
    store: Store,
    every: str | None = None,
    lateness_ms: int = WEEK_MS,
    max_wait_ms: int = HOUR_MS,
) -> StreamingQuery:
    """On each batch, update the days that are at most ``lateness_ms`` behind :class:`EventClock`.

    Older fills are buffered. They are merged when the clock's day changes, after ``max_wait_ms``
    even if no data arrives, or when :func:`merge_late_fills` is called.
    """

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        now_ms = time.time_ns() // 10**6
        activity = checkpoint(aggregate_activity(batch))
        fills_by_day = _count_fills_by_day(activity)
        previous_clock = EventClock(changes.notes.get(_EVENT_CLOCK_KEY, ()))
        clock = previous_clock.after(fills_by_day, now_ms)
        changes.notes[_EVENT_CLOCK_KEY] = clock.votes
        buffer_age_ms = now_ms - changes.notes.get(_BUFFERED_SINCE_KEY, now_ms)
        if clock.day != previous_clock.day or buffer_age_ms >= max_wait_ms:
            _merge_late_activity(changes)

        on_time_days = [
            day
            for day in fills_by_day
            if clock.day is None or day >= clock.day - lateness_ms
        ]
        if len(on_time_days) < len(fills_by_day):
            is_late = F.col("day") < clock.day - lateness_ms
            changes.append(LATE_ACTIVITY, activity.where(is_late))
            changes.notes.setdefault(_BUFFERED_SINCE_KEY, now_ms)
            activity = activity.where(~is_late)
        if on_time_days or not changes.has(TRADER_DAILY):
            _append_to_rollups(changes, activity, on_time_days)

    return commit_each_batch(
        with_heartbeat(fill_activity(fills)),
        store,
        "daily_rollups",
        process_batch,
        every,
    )


def merge_late_fills(store: Store) -> None:
    """Merge buffered late fills into the daily rollups. Run only while the stream is stopped."""
    with store.transaction() as changes:
        _merge_late_activity(changes)


def _merge_late_activity(changes: Transaction) -> None:
    if changes.notes.pop(_BUFFERED_SINCE_KEY, None) is not None:
        late_activity = changes.read(LATE_ACTIVITY)
        _append_to_rollups(
            changes,
            aggregate_activity(late_activity),
            list(_count_fills_by_day(late_activity)),
        )
        changes.clear(LATE_ACTIVITY)


def _append_to_rollups(
    changes: Transaction, activity: DataFrame, days: list[int]
) -> None:
    """Append pre-aggregated activity to the rollups."""
    if changes.folders(DAILY_USES, days):
        existing_usage = changes.read(DAILY_USES, days)
        for dimension in ("coin", "builder"):
            join_keys = ["day", "user_address", dimension]
            seen_keys = (
                existing_usage.select(join_keys)
                .distinct()
                .withColumn(f"has_{dimension}", F.lit(True))
            )
            activity = activity.join(seen_keys, join_keys, "left")
        activity = checkpoint(activity)
    else:
        activity = activity.withColumns(
            {"has_coin": F.lit(None), "has_builder": F.lit(None)}
        )

    new_usage = activity.where("has_coin IS NULL OR has_builder IS NULL").select(
        *DIMENSIONS
    )
    writes = [partial(changes.append, DAILY_USES, new_usage)]
    for table, (distinct_column, dimension) in _DISTINCT_COLUMNS.items():
        masked_activity = activity.withColumn(
            distinct_column,
            F.expr(f"IF(has_{dimension} IS NULL, {distinct_column}, NULL)"),
        )
        writes.append(partial(changes.append, table, ROLLUPS[table](masked_activity)))
    with changing_rollups(changes, days):
        run_concurrently(changes.spark, writes)


def _count_fills_by_day(activity: DataFrame) -> dict[int, int]:
    return dict(activity.groupBy(F.expr(filed_day_of())).sum("fill_count").collect())
