"""Trial runs of the batch jobs. Each runs against a scratch store and returns its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import aliased_columns, quoted
from fillscope.functions.fills import TOTAL_VOLUME, VOLUME
from fillscope.functions.frames import cast_to_doubles
from fillscope.jobs import (
    backfill,
    explorer,
    ingest,
    load,
    publish,
    refresh,
    report,
    views,
)
from fillscope.market import Market
from fillscope.operators import performance
from fillscope.plans.scratch import scratch_path
from fillscope.sources import exports
from fillscope.sources.archive import ArchiveTable
from fillscope.sources.conform import conform_fills
from fillscope.sources.explorer import explorer_file_counts
from fillscope.sources.landing import LandingTable
from fillscope.sources.tables import read_table
from fillscope.storage import catalog
from fillscope.storage.store import Snapshot, Store

LATEST_SMART_HOURS_IN_TOP_COIN = """
SELECT coin, hour, smart_long_volume, smart_short_volume, smart_trader_count
FROM smart_money_positions
WHERE coin = (
    SELECT coin FROM coin_daily
    GROUP BY coin
    ORDER BY sum(CAST(volume AS DECIMAL(38, 8))) DESC, coin
    LIMIT 1
)
ORDER BY hour DESC
LIMIT 24
"""


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hours 0-11, then the full archive, and return the second run's report."""
    source = _read_archive_table(spark, data_dir)
    landing = Store.scratch(spark)
    backfill.backfill_archive(source, landing, hours=range(12))
    return backfill.backfill_archive(source, landing).drop("reason")


def land_explorer_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land chain blocks below height 15 million, then all blocks, and return per-file results."""
    files = read_table(spark, data_dir, "explorer_files")
    store = Store.scratch(spark)
    height_expr = r"try_cast(regexp_extract(object_key, r'(\d+)\.rmp\.lz4$') AS BIGINT)"
    explorer.land_explorer_blocks(
        ArchiveTable(files.where(f"{height_expr} < 15000000")), store
    )
    outcomes = explorer.land_explorer_blocks(ArchiveTable(files), store).drop("reason")
    stored_counts = explorer_file_counts(explorer.read_explorer_files(store.snapshot()))
    return outcomes.join(stored_counts, "object_key")


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new landing files into a copy of the fact table and return a per-file report."""
    store = _copy_fact_table(spark, data_dir)
    return cast_to_doubles(
        load.load_new_files(_read_landing_table(spark, data_dir), store).drop("reason")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-file row counts across the landing table, load ledger and fact table."""
    return load.reconcile_load(
        conform_fills(read_table(spark, data_dir, "landing_fills"), "file_id"),
        read_table(spark, data_dir, "load_progress"),
        read_table(spark, data_dir, "fills"),
    )


def refresh_rollups_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files and return daily rollup totals after a scheduled, then a manual refresh."""
    store = _create_store_with_stale_rollups(spark, data_dir)
    now_ms = Market(stored=store.snapshot()).newest_time
    refresh.refresh_scheduled(store, now_ms)
    scheduled = _rollup_days(store.snapshot()).selectExpr("'scheduled' AS mode", "*")
    refresh.refresh_recent(store, now_ms)
    manual = _rollup_days(store.snapshot()).selectExpr("'manual' AS mode", "*")
    return cast_to_doubles(scheduled.union(manual))


def refresh_rollups_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the rollups after a load and report the rows and fills added per day."""
    store = _create_store_with_stale_rollups(spark, data_dir)
    before = _rollup_days(store.snapshot()).selectExpr(
        "rollup_name", "day", "row_count AS rows_before", "fill_count AS fills_before"
    )
    refresh.refresh_rollups(store)
    after = _rollup_days(store.snapshot())
    delta_columns = aliased_columns(
        rows_added="row_count - coalesce(rows_before, 0)",
        fills_added="fill_count - coalesce(fills_before, 0)",
    )
    joined = after.join(before, ["rollup_name", "day"], "left")
    return cast_to_doubles(joined.select(*after.columns, *delta_columns))


def refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trader profiles and five summary snapshots, and return per-table statistics."""
    store = Store.scratch(spark)
    refresh.refresh_snapshots(store, fills=read_table(spark, data_dir, "fills"))
    snapshot = store.snapshot()
    table_stats = []
    for step, table in enumerate(refresh.SNAPSHOTS, start=1):
        df = snapshot.read(table)
        volume_expr = (
            TOTAL_VOLUME.total().double if "total_volume" in df.columns else "NULL"
        )
        table_stats.append(
            df.selectExpr(
                f"{quoted(table.name)} AS snapshot_name",
                f"{step} AS step",
                "count(*) AS row_count",
                f"CAST({volume_expr} AS DOUBLE) AS total_volume",
            )
        )
    return reduce(DataFrame.union, table_stats)


def archive_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load, roll up and profile the archive, and return the main stored profile columns."""
    store = Store.scratch(spark)
    ingest.ingest_archive(_read_archive_table(spark, data_dir), store)
    activity_columns = ("trading_days", "total_fills", "total_volume")
    performance_columns = (
        "net_pnl",
        "maker_pct",
        "win_rate",
        "sharpe_ratio",
        "trader_type",
    )
    profiles = store.read(catalog.TRADER_PROFILES)
    return cast_to_doubles(
        profiles.select("user_address", *activity_columns, *performance_columns)
    )


def archive_trader_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trader directly from the archive files, using one-sided volume."""
    analysis = ingest.analyse_archive(
        _read_archive_table(spark, data_dir), Store.scratch(spark)
    )
    return cast_to_doubles(analysis.profiles)


def new_smart_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON Lines report of which watchlist traders first traded on or after the cutoff."""
    published = publish.publish_new_smart_money(
        Market.in_folder(spark, data_dir),
        read_table(spark, data_dir, "wallet_history"),
        scratch_path(spark, "new-smart-money"),
        best=None,
    )
    return cast_to_doubles(published.rows)


def classify_by_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each trader's holding time, turnover and Sharpe ratio with both behavioural classes."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(
        publish.publish_behaviour_profiles(market, Store.scratch(spark))
    )


def top_volume_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily trader statistics and return Sharpe ratios for the top 1,000 by volume."""
    market = Market.in_folder(spark, data_dir)
    daily_stats = publish.publish_daily_stats(market, Store.scratch(spark))
    return cast_to_doubles(performance.top_volume_sharpe(daily_stats))


def merge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table after one run before loading the new landing files and one run after it."""
    fills, history = (
        read_table(spark, data_dir, name) for name in ("fills", "wallet_history")
    )
    store = Store.scratch(spark)
    publish.merge_alerts(Market(fills), history, store, run=1)
    # Write the ledger and the new fills to the store. Existing fills are read in place.
    with store.transaction() as txn:
        txn.append(catalog.LEDGER, read_table(spark, data_dir, "load_progress"))
    load.load_new_files(_read_landing_table(spark, data_dir), store)
    all_fills = fills.unionByName(store.read(catalog.FILLS).drop("day"))
    return cast_to_doubles(
        publish.merge_alerts(Market(all_fills), history, store, run=2)
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 35 trader analysis reports from one consistent snapshot, and list them."""
    market = Market.in_folder(spark, data_dir, reuse=True)
    return report.write_analysis_report(market, scratch_path(spark, "analysis"))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for the 24 latest hourly smart money positions in the top-volume coin."""
    market = Market.in_folder(spark, data_dir)
    return cast_to_doubles(views.run_sql(spark, market, LATEST_SMART_HOURS_IN_TOP_COIN))


def export_fills_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as TSV for database bulk loading, and return the lines written."""
    path = scratch_path(spark, "export")
    exports.write_fills_tsv(read_table(spark, data_dir, "fills"), path)
    return exports.read_tsv_lines(spark, path)


def _read_archive_table(spark: SparkSession, data_dir: str) -> ArchiveTable:
    return ArchiveTable(read_table(spark, data_dir, "archive_files"))


def _read_landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable(read_table(spark, data_dir, "landing_fills"))


def _copy_fact_table(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    fills, ledger = (
        read_table(spark, data_dir, name) for name in ("fills", "load_progress")
    )
    load.import_fact_table(fills, ledger, store)
    return store


def _create_store_with_stale_rollups(spark: SparkSession, data_dir: str) -> Store:
    """Create a store whose rollups cover the existing fills but not the newly loaded files."""
    store = _copy_fact_table(spark, data_dir)
    refresh.refresh_rollups(store, snapshots=False)
    load.load_new_files(_read_landing_table(spark, data_dir), store)
    return store


def _rollup_days(snapshot: Snapshot) -> DataFrame:
    rollups = (
        snapshot.read(table).selectExpr(
            f"{quoted(table.name)} AS rollup_name", "day", "fill_count", "volume"
        )
        for table in refresh.ROLLUPS
    )
    grouped = reduce(DataFrame.union, rollups).groupBy("rollup_name", "day")
    totals = aliased_columns(
        row_count="count(*)", fill_count="sum(fill_count)", volume=VOLUME.total()
    )
    return grouped.agg(*totals)
