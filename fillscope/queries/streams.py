"""Trial runs of the streaming jobs. Each replays a full table and returns the final result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import quoted
from fillscope.functions.frames import cast_to_doubles
from fillscope.jobs.load import filter_canonical_files
from fillscope.jobs.refresh import refresh_profiles
from fillscope.market import Market
from fillscope.plans.scratch import scratch_path
from fillscope.sources.landing import LandingFolder
from fillscope.sources.tables import read_table
from fillscope.storage import catalog
from fillscope.storage.facts import append_fills
from fillscope.storage.store import Store
from fillscope.streaming import ingest, live, positions, rollups, signals
from fillscope.streaming.replay import (
    DEFAULT_BATCHES,
    replay_by_key,
    replay_in_time_order,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files on arrival and return each trader's daily rollups and final class."""
    store = Store.scratch(spark)
    landing = LandingFolder(spark, scratch_path(spark, "landing"))
    landing_fills = filter_canonical_files(read_table(spark, data_dir, "landing_fills"))
    landing.create()
    for batch in range(DEFAULT_BATCHES):
        landing.write(
            landing_fills.where(f"pmod(xxhash64(file_id), {DEFAULT_BATCHES}) = {batch}")
        )
        ingest.start_file_ingest(landing, store).awaitTermination()
    snapshot = store.snapshot()
    trader_types = snapshot.read(catalog.TRADER_PROFILES).select(
        "user_address", "trader_type"
    )
    trader_daily = snapshot.read(catalog.TRADER_DAILY).join(
        trader_types, "user_address"
    )
    measures = ("fill_count", "volume", "unique_coins", "realized_pnl")
    return cast_to_doubles(
        trader_daily.select("day", "user_address", *measures, "trader_type")
    )


def stream_live_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the live feed, deduplicate resent messages and return activity per coin and hour."""
    store = Store.scratch(spark)
    messages = read_table(spark, data_dir, "live_blocks")
    replay_by_key(
        messages, "message_id", lambda stream: live.start_live_feed(stream, store)
    )
    coin_hourly = store.read(live.COIN_HOURLY)
    return cast_to_doubles(
        coin_hourly.select("coin", "hour", "fill_count", "unique_traders", "volume")
    )


def stream_live_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feed to the stored fills and return each profile with its changes."""
    store = Store.scratch(spark)
    with store.transaction() as backfill_txn:
        append_fills(backfill_txn, read_table(spark, data_dir, "fills"))
        refresh_profiles(backfill_txn)
    messages = read_table(spark, data_dir, "live_blocks")
    replay_by_key(
        messages, "message_id", lambda stream: live.start_live_profiles(stream, store)
    )
    previous_profiles = backfill_txn.read(catalog.TRADER_PROFILES).selectExpr(
        "user_address", "trader_type AS previous_type", "total_fills AS previous_fills"
    )
    profiles = store.read(catalog.TRADER_PROFILES).join(
        previous_profiles, "user_address", "left"
    )
    return cast_to_doubles(
        profiles.selectExpr(
            *(
                "user_address",
                "trading_days",
                "total_fills",
                "total_volume",
                "unique_coins",
            ),
            *("net_pnl", "win_rate", "sharpe_ratio", "trader_type", "previous_type"),
            "total_fills - coalesce(previous_fills, 0) AS live_fills",
        )
    )


def stream_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three rollups from out-of-order fills and return their common measures."""
    store = Store.scratch(spark)
    fills = read_table(spark, data_dir, "fills")
    replay_by_key(
        fills, "time", lambda stream: rollups.start_daily_rollups(stream, store)
    )
    rollups.merge_late_fills(store)
    snapshot = store.snapshot()
    columns_by_table = {
        catalog.TRADER_DAILY: ("user_address", "unique_coins", "fees_paid"),
        catalog.COIN_DAILY: ("coin", "unique_traders", "total_fees"),
        catalog.BUILDER_DAILY: ("builder", "unique_traders", "total_fees"),
    }
    rollup_dfs = (
        snapshot.read(table).selectExpr(
            f"{quoted(table.name)} AS rollup_name",
            "day",
            f"{key} AS group_key",
            "fill_count",
            f"{distinct_count} AS distinct_count",
            "volume",
            f"{fees} AS fees",
        )
        for table, (key, distinct_count, fees) in columns_by_table.items()
    )
    return cast_to_doubles(reduce(DataFrame.union, rollup_dfs))


def stream_closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open positions over the fill stream and return all emitted closed trades."""
    store = Store.scratch(spark)
    fills = read_table(spark, data_dir, "fills").select(*positions.INPUT_COLUMNS)
    replay_in_time_order(
        fills, lambda stream: positions.start_closed_trades(stream, store)
    )
    return cast_to_doubles(store.read(positions.CLOSED_TRADES))


def stream_smart_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smart traders' opening volume per coin for every one-hour sliding window."""
    store = Store.scratch(spark)
    market = Market.in_folder(spark, data_dir)
    replay_in_time_order(
        market.fills.select(*signals.INPUT_COLUMNS),
        lambda stream: signals.start_smart_positioning(
            stream, market.smart_traders, store
        ),
    )
    return cast_to_doubles(signals.smart_positioning(store.snapshot()))


def stream_whale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a smart trader's opening order exceeds one million, and return all alerts."""
    store = Store.scratch(spark)
    market = Market.in_folder(spark, data_dir)
    replay_in_time_order(
        market.fills.select(*signals.INPUT_COLUMNS),
        lambda stream: signals.start_whale_alerts(stream, market.smart_traders, store),
    )
    return cast_to_doubles(store.read(signals.WHALE_ALERTS))
