"""Stream the exchange's live block feed into the fact table, hourly activity and profiles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import NOTIONAL, VOLUME
from fillscope.functions.notionals import NOTIONAL_TYPE
from fillscope.functions.times import (
    DAY_MS,
    truncate_time,
    filed_day_of,
    to_hour_timestamp,
)
from fillscope.jobs.refresh import refresh_profiles
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.schemas import FILL_COLUMNS
from fillscope.sources.blocks import (
    explode_block_fills,
    parse_blocks,
    reparse_rejected_blocks,
)
from fillscope.sources.conform import FILL_PROBLEM, conform_fills
from fillscope.storage.facts import append_fills
from fillscope.storage.store import BY_DAY, Store, Table, Transaction
from fillscope.streaming.periods import PeriodTotals
from fillscope.streaming.sink import commit_each_batch

SEEN_PAYLOADS = Table("seen_payloads", "digest string, day bigint", BY_DAY)
QUARANTINE = Table("quarantine", "message_id bigint, reason string, content string")
COIN_HOURLY = Table(
    "coin_hourly",
    f"day bigint, hour timestamp, coin string, fill_count bigint, volume {NOTIONAL_TYPE},"
    " unique_traders bigint",
    BY_DAY,
    sum_by=("day", "hour", "coin"),
)

_HOURLY_TOTALS = PeriodTotals(
    COIN_HOURLY,
    period="hour",
    sums={"fill_count": "sum(fill_count)", "volume": VOLUME.total()},
    traders="unique_traders",
)


def start_live_feed(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid fills from a stream of ``message_id`` and ``payload``, with no lateness limit.

    Redelivered payloads are deduplicated, no matter how late they arrive. Malformed blocks and
    individual invalid fills go to the quarantine table with a reason. A valid fill with an
    out-of-range timestamp is stored and aggregated under a null hour.
    """
    return commit_each_batch(
        messages.select("message_id", "payload"), store, "live", _apply_batch, every
    )


def start_live_profiles(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Like :func:`start_live_feed`, but also update the rollups and profiles of a populated store.

    Each batch atomically commits its fills, the affected days of the three rollups and the affected
    trader profiles. No other days are read. Summary snapshots are updated by the next refresh.
    """

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        _apply_batch(changes, batch)
        refresh_profiles(changes)

    return commit_each_batch(
        messages.select("message_id", "payload"), store, "live", process_batch, every
    )


def _apply_batch(changes: Transaction, messages: DataFrame) -> None:
    blocks = _deduplicate_blocks(changes, messages)
    events = conform_fills(
        explode_block_fills(blocks.where("problem IS NULL"), "message_id"), "message_id"
    )
    fills = checkpoint(events.select("*", *aliased_columns(problem=FILL_PROBLEM)))
    valid_fills = fills.where("problem IS NULL")

    message_checks = blocks.selectExpr("message_id", "problem AS reason", "content")
    fill_checks = fills.selectExpr(
        "message_id", "problem", f"to_json(struct({', '.join(FILL_COLUMNS)}))"
    )
    quarantined = message_checks.union(fill_checks).where("reason IS NOT NULL")
    activity = valid_fills.select(
        "*",
        *aliased_columns(hour=to_hour_timestamp(), fill_count="1L", volume=NOTIONAL),
    )
    writes = [
        partial(append_fills, changes, valid_fills),
        partial(changes.append, SEEN_PAYLOADS, blocks.select("digest", "day")),
        partial(changes.append, QUARANTINE, quarantined),
        partial(_HOURLY_TOTALS.add, changes, activity),
    ]
    run_concurrently(changes.spark, writes)


def _deduplicate_blocks(changes: Transaction, messages: DataFrame) -> DataFrame:
    """Return parsed payloads, deduplicated within the batch and against earlier batches.

    Digests are partitioned by the day of the block's first fill. Duplicates share that day, so only
    the batch's own partitions are scanned and no state accumulates in executor memory.
    """
    payloads = messages.groupBy("payload").agg(
        *aliased_columns(message_id="min(message_id)")
    )
    payload_columns = aliased_columns(
        content="IF(problem IS NULL, NULL, payload)",
        digest="coalesce(sha2(payload, 256), '')",
    )
    parsed = checkpoint(
        parse_blocks(payloads, "payload").select("*", *payload_columns).drop("payload")
    )
    first_fill_day = f"coalesce({truncate_time('get(events, 0).fill.time', DAY_MS)}, 0)"
    blocks = reparse_rejected_blocks(parsed).select(
        "*", *aliased_columns(day=first_fill_day)
    )
    days = [day for (day,) in blocks.selectExpr(filed_day_of()).distinct().collect()]
    return blocks.join(changes.read(SEEN_PAYLOADS, days), "digest", "left_anti")
