"""Run the jobs and queries from a shell or a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fillscope.access import BucketAccess
from fillscope.jobs import (
    backfill,
    compact,
    ingest,
    load,
    publish,
    refresh,
    report,
    sync,
    views,
)
from fillscope.jobs.explorer import land_explorer_blocks, read_explorer_files
from fillscope.market import Market
from fillscope.operators import backtest
from fillscope.operators.profiles import ClassRules
from fillscope.operators.wallets import DEFAULT_CUTOFF
from fillscope.queries.index import QUERIES
from fillscope.schemas import TABLE_SCHEMAS
from fillscope.session import build_session, changed_settings, size_shuffles
from fillscope.sources import explorer, listing
from fillscope.sources.archive import ArchiveFolder
from fillscope.sources.conform import conform_fills
from fillscope.sources.exports import write_fills_tsv
from fillscope.sources.files import list_files
from fillscope.sources.landing import LandingFolder, LandingStore, read_landing
from fillscope.sources.tables import read_table
from fillscope.storage import catalog
from fillscope.storage.store import Store
from fillscope.streaming import live, positions, rollups, signals
from fillscope.streaming.ingest import start_file_ingest
from fillscope.streaming.retries import RETRY_QUEUE
from fillscope.streaming.sweep import SweepSchedule

Options = argparse.Namespace

_STREAMS = (
    "live",
    "live-profiles",
    "rollups",
    "closed-trades",
    "positioning",
    "whales",
)
_EXPLORER_VIEWS = {
    "files": explorer.explorer_file_summary,
    "blocks": explorer.explorer_blocks,
    "actions": explorer.block_action_counts,
}
_ARGUMENTS = {
    "folder": {"help": "folder to read, with everything below it"},
    "archive": {"help": "folder of YYYYMMDD/H.lz4 files"},
    "landing": {"help": "store or plain folder of landing files"},
    "store": {"help": "store with the fact table, rollups and snapshots"},
    "data_dir": {"help": "folder with one Parquet table per input"},
    "history": {"help": "Parquet table of each wallet's oldest fills"},
    "output": {"help": "where to write"},
    "text": {"help": f"Spark SQL over {', '.join(views.VIEWS)}"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "run": {"type": int, "help": "number of this run; repeating one changes nothing"},
    "job": {
        "choices": _STREAMS,
        "help": "the live jobs read messages and the others read fills",
    },
    "--profiles": {
        "help": "store whose smart traders 'positioning' and 'whales' follow"
    },
    "--view": {"choices": _EXPLORER_VIEWS, "default": "files"},
    "--dates": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "--hours": {"nargs": "+", "type": int},
    "--date": {"type": date.fromisoformat, "help": "only the files of this date"},
    "--mode": {"choices": ("stale", "scheduled", "recent", "full"), "default": "stale"},
    "--now": {
        "type": int,
        "help": "epoch milliseconds; by default the time of the newest fill",
    },
    "--between": {
        "nargs": 2,
        "type": int,
        "help": "epoch milliseconds, instead of a mode",
    },
    "--only": {"nargs": "+", "choices": [table.name for table in refresh.SNAPSHOTS]},
    "--rules": {
        "type": lambda text: ClassRules(**json.loads(text)),
        "help": 'class thresholds to use from now on, such as {"smart_min_net_pnl": 50000}',
    },
    "--horizons": {
        "nargs": "+",
        "type": int,
        "default": backtest.HORIZON_HOURS,
        "help": "hours",
    },
    "--cutoff": {"type": date.fromisoformat, "default": DEFAULT_CUTOFF},
    "--best": {"type": int, "default": 50, "help": "traders to check, by Sharpe ratio"},
    "--all": {"action": "store_true", "help": "check the whole watchlist"},
    "--every": {
        "help": "such as '1 hour'; by default, stop when nothing is left to do"
    },
    "--sweep": {
        "type": int,
        "default": SweepSchedule.passes,
        "help": "passes that share the old dates",
    },
    "--endpoint": {"help": "address of the object store that holds the input"},
    "--region": {"help": "region of the input's bucket"},
    "--path-style": {
        "action": "store_const",
        "const": True,
        "help": "name the bucket in the path",
    },
    "--requester-pays": {
        "action": "store_const",
        "const": True,
        "help": "pay for the transfer",
    },
    "--max-bytes": {
        "type": int,
        "help": "download nothing if the new files are larger in all",
    },
    "--save": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {"type": int, "default": 40, "help": "rows to print"},
}
_INPUT_ARGS = ("folder", "archive", "landing", "store", "data_dir")
_OUTPUT_ARGS = ("--save", "--rows")
_BUCKET_ARGS = ("--endpoint", "--region", "--path-style", "--requester-pays")
_MAX_PRINTED_FAILURES = 20
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse ``arguments`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="fillscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(arguments)

    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fillscope").setLevel(logging.INFO)
    handler, argument_names = _COMMANDS[options.command]
    input_path = next(
        getattr(options, name) for name in argument_names if name in _INPUT_ARGS
    )
    access_fields = (flag.removeprefix("--").replace("-", "_") for flag in _BUCKET_ARGS)
    access = BucketAccess(
        **{field: vars(options).get(field) for field in access_fields}
    )
    spark = spark or build_session()
    with changed_settings(spark, access.settings(input_path)):
        # Sizing the input requires a full directory listing, which date-filtered runs must avoid.
        if not (vars(options).get("dates") or vars(options).get("date")):
            size_shuffles(spark, input_path)
        handler(spark, options)


def _register_command(name: str, *argument_names: str) -> Callable:
    """Register a subcommand handler. Its first input path is used to size shuffles."""

    def decorator(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, argument_names)
        return handler

    return decorator


@_register_command("ingest", "archive", "store", *_BUCKET_ARGS)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest new archive files, then refresh the rollups and trader profiles."""
    result = ingest.ingest_archive(
        ArchiveFolder(spark, options.archive), Store(spark, options.store)
    )
    _print_status_summary(result.backfill_report)
    _print_status_summary(result.load_report)
    print(f"Refreshed {len(result.refreshed_days)} days")


@_register_command(
    "backfill", "archive", "landing", "--dates", "--hours", "--max-bytes", *_BUCKET_ARGS
)
def _backfill(spark: SparkSession, options: Options) -> None:
    """Convert archive files to Parquet in the landing zone."""
    source = ArchiveFolder(spark, options.archive)
    destination = Store(spark, options.landing)
    limits = _get_date_range(options), options.hours, options.max_bytes
    _print_status_summary(backfill.backfill_archive(source, destination, *limits))


@_register_command("sync", "archive", "landing", "store", "--dates", *_BUCKET_ARGS)
def _sync(spark: SparkSession, options: Options) -> None:
    """Convert the selected archive dates to plain Parquet landing files and load them."""
    source = ArchiveFolder(spark, options.archive)
    landing = LandingFolder(spark, options.landing)
    store = Store(spark, options.store)
    _print_status_summary(
        sync.sync_archive(source, landing, store, _get_date_range(options))
    )


@_register_command("analyse", "archive", "landing", *_OUTPUT_ARGS, *_BUCKET_ARGS)
def _analyse(spark: SparkSession, options: Options) -> None:
    """Profile traders directly from archive files, without a fact table."""
    source = ArchiveFolder(spark, options.archive)
    landing = Store(spark, options.landing)
    analysis = ingest.analyse_archive(source, landing)
    analysis.unreadable_files.show(truncate=False)
    print(f"Set aside {analysis.bad_fills.count()} fills with a bad price or size")
    _deliver(analysis.profiles.orderBy("net_pnl", ascending=False), options)


@_register_command("load", "landing", "store", "--date")
def _load(spark: SparkSession, options: Options) -> None:
    """Load new landing files into the fact table."""
    source = _open_landing(spark, options)
    store = Store(spark, options.store)
    _print_status_summary(
        load.load_new_files(source, store, options.date and [options.date])
    )


@_register_command("watch", "landing", "store", "--every", "--sweep")
def _watch(spark: SparkSession, options: Options) -> None:
    """Watch a landing directory, load new or repaired files, and refresh downstream tables."""
    landing = LandingFolder(spark, options.landing)
    store = Store(spark, options.store)
    start_file_ingest(
        landing, store, options.every, sweep=SweepSchedule(options.sweep)
    ).awaitTermination()


@_register_command("retries", "store", *_OUTPUT_ARGS)
def _list_retries(spark: SparkSession, options: Options) -> None:
    """List the files in the watcher's retry queue, oldest failure first."""
    retry_queue = Store(spark, options.store).read(RETRY_QUEUE).drop("version")
    _deliver(retry_queue.orderBy("first_failed_at", "file_id"), options)


@_register_command("stream", "folder", "job", "store", "--profiles", "--every")
def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over incoming Parquet files in a directory."""
    schema = TABLE_SCHEMAS["live_blocks" if options.job.startswith("live") else "fills"]
    stream_df = spark.readStream.schema(schema).parquet(
        options.folder, recursiveFileLookup=True
    )
    store = Store(spark, options.store)
    trigger_interval = options.every
    match options.job:
        case "live":
            live.start_live_feed(stream_df, store, trigger_interval).awaitTermination()
        case "live-profiles":
            live.start_live_profiles(
                stream_df, store, trigger_interval
            ).awaitTermination()
        case "rollups":
            rollups.start_daily_rollups(
                stream_df, store, trigger_interval
            ).awaitTermination()
            rollups.merge_late_fills(store)
        case "closed-trades":
            positions.start_closed_trades(
                stream_df, store, trigger_interval
            ).awaitTermination()
        case _ if options.profiles is None:
            raise SystemExit(f"The job '{options.job}' needs --profiles")
        case "positioning":
            smart_traders = _load_market(spark, options.profiles).smart_traders
            signals.start_smart_positioning(
                stream_df, smart_traders, store, trigger_interval
            ).awaitTermination()
        case "whales":
            smart_traders = _load_market(spark, options.profiles).smart_traders
            signals.start_whale_alerts(
                stream_df, smart_traders, store, trigger_interval
            ).awaitTermination()


@_register_command("reconcile", "store", "landing", *_OUTPUT_ARGS)
def _reconcile(spark: SparkSession, options: Options) -> None:
    """List files with row mismatches between the landing zone, the ledger and the fact table."""
    store_snapshot, landing_snapshot = (
        Store(spark, root).snapshot() for root in (options.store, options.landing)
    )
    if landing_snapshot.has(catalog.LANDING):
        landing_df = conform_fills(landing_snapshot.read(catalog.LANDING), "file_id")
    else:
        landing_df = read_landing(spark, options.landing)
    status_df = load.reconcile_load(
        landing_df,
        store_snapshot.read(catalog.LEDGER),
        store_snapshot.read(catalog.FILLS),
    )
    _deliver(status_df.where("status != 'ok'"), options)


@_register_command("coverage", "folder", *_OUTPUT_ARGS, *_BUCKET_ARGS)
def _show_coverage(spark: SparkSession, options: Options) -> None:
    """Show date and hour coverage for each dataset under the archive root."""
    manifest = listing.build_file_manifest(list_files(spark, options.folder))
    _deliver(listing.compute_archive_coverage(manifest), options)


@_register_command("explore", "folder", "store", "--view", *_OUTPUT_ARGS, *_BUCKET_ARGS)
def _explore(spark: SparkSession, options: Options) -> None:
    """Ingest new raw block files from a directory, then show all files, blocks or actions."""
    store = Store(spark, options.store)
    _print_status_summary(
        land_explorer_blocks(ArchiveFolder(spark, options.folder), store)
    )
    _deliver(
        _EXPLORER_VIEWS[options.view](read_explorer_files(store.snapshot())), options
    )


@_register_command("adopt", "data_dir", "store")
def _import_tables(spark: SparkSession, options: Options) -> None:
    """Initialize a store from the fills and load_progress tables in a data directory."""
    fills = read_table(spark, options.data_dir, "fills")
    ledger = read_table(spark, options.data_dir, "load_progress")
    load.import_fact_table(fills, ledger, Store(spark, options.store))


@_register_command("refresh", "store", "--mode", "--now", "--between")
def _refresh(spark: SparkSession, options: Options) -> None:
    """Recompute the rollups for stale days, the past week, a time range or all days."""
    store = Store(spark, options.store)
    match options.mode:
        case _ if options.between:
            days = refresh.refresh_rollups(store, *options.between)
        case "stale":
            days = refresh.refresh_stale(store)
        case "scheduled":
            days = refresh.refresh_scheduled(store, _resolve_now(spark, options))
        case "recent":
            days = refresh.refresh_recent(store, _resolve_now(spark, options))
        case _:
            days = refresh.refresh_rollups(store)
    print(f"Refreshed {len(days)} days")


@_register_command("snapshots", "store", "--only", "--rules")
def _rebuild_snapshots(spark: SparkSession, options: Options) -> None:
    """Rebuild the trader profiles and summary snapshots from the stored rollups."""
    store = Store(spark, options.store)
    print(
        "Rebuilt", *refresh.refresh_snapshots(store, options.only, rules=options.rules)
    )


@_register_command("compact", "store", "--now")
def _compact(spark: SparkSession, options: Options) -> None:
    """Compact older fact table partitions, clustering by trader, and compact the ledger."""
    store = Store(spark, options.store)
    days = compact.compact_fills(store, _resolve_now(spark, options))
    compact.compact_unpartitioned_tables(store)
    print(f"Compacted {len(days)} days")


@_register_command("unused", "store")
def _list_unused_paths(spark: SparkSession, options: Options) -> None:
    """List paths that the store no longer references, without deleting them."""
    for path in Store(spark, options.store).unused_paths():
        print(path)


@_register_command("report", "store", "output")
def _write_reports(spark: SparkSession, options: Options) -> None:
    """Write all trader analysis reports."""
    summary_df = report.write_analysis_report(
        _load_market(spark, options.store), options.output
    )
    summary_df.show(100, truncate=False)


@_register_command("behaviour", "store")
def _publish_behaviour(spark: SparkSession, options: Options) -> None:
    """Rebuild positions and store each trader's behavioural classifications."""
    market = _load_market(spark, options.store)
    store = Store(spark, options.store)
    profiles = publish.publish_behaviour_profiles(market, store)
    profiles.groupBy("behaviour_type", "strict_type").count().show()


@_register_command("alerts", "store", "history", "run")
def _update_alerts(spark: SparkSession, options: Options) -> None:
    """Merge confluence, fresh-wallet and whale alerts into the alerts table."""
    market = _load_market(spark, options.store)
    history = _read_wallet_history(spark, options)
    alerts = publish.merge_alerts(
        market, history, Store(spark, options.store), options.run
    )
    alerts.where(f"first_run = {options.run}").groupBy("alert_type").count().show()


@_register_command("backtest", "store", "--horizons", *_OUTPUT_ARGS)
def _backtest(spark: SparkSession, options: Options) -> None:
    """Compare forward returns after point-in-time confluence alerts with those of other days."""
    market = _load_market(spark, options.store)
    confluence = backtest.point_in_time_confluence(
        market.fills, market.trader_daily, market.rules
    )
    returns = backtest.forward_returns(confluence, market.fills, options.horizons)
    _deliver(backtest.summarize_returns(returns), options)


@_register_command(
    "new-smart-money", "store", "history", "output", "--cutoff", "--best", "--all"
)
def _publish_new_smart_money(spark: SparkSession, options: Options) -> None:
    """Write a JSON Lines report of which watchlist traders first traded on or after the cutoff."""
    market = _load_market(spark, options.store)
    history = _read_wallet_history(spark, options)
    top_n = None if options.all else options.best
    result = publish.publish_new_smart_money(
        market, history, options.output, options.cutoff, top_n
    )
    print(result.folder)


@_register_command("export", "store", "output")
def _export(spark: SparkSession, options: Options) -> None:
    """Export the fact table as TSV for bulk loading into a database."""
    write_fills_tsv(_load_market(spark, options.store).fills, options.output)


@_register_command("sql", "store", "text", *_OUTPUT_ARGS)
def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query against the store's tables and views."""
    _deliver(
        views.run_sql(spark, _load_market(spark, options.store), options.text), options
    )


@_register_command("query", "name", "data_dir", *_OUTPUT_ARGS)
def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query against a data directory."""
    _deliver(QUERIES[options.name](spark, options.data_dir), options)


def _load_market(spark: SparkSession, root: str) -> Market:
    snapshot = Store(spark, root).snapshot()
    if not snapshot.version:
        raise SystemExit(f"There is no store at {root}")
    return Market(stored=snapshot, reuse=True)


def _resolve_now(spark: SparkSession, options: Options) -> int:
    return (
        _load_market(spark, options.store).newest_time
        if options.now is None
        else options.now
    )


def _open_landing(
    spark: SparkSession, options: Options
) -> LandingStore | LandingFolder:
    snapshot = Store(spark, options.landing).snapshot()
    if snapshot.has(catalog.LANDED_FILES):
        return LandingStore(snapshot)
    return LandingFolder(spark, options.landing)


def _read_wallet_history(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["wallet_history"]).parquet(options.history)


def _get_date_range(options: Options) -> list[date] | None:
    if not options.dates:
        return None
    start_date, end_date = options.dates
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _print_status_summary(status_df: DataFrame) -> None:
    """Print file counts by status and the first few failures. The store records all failures."""
    status_df.groupBy("status").count().show()
    failures = status_df.select(status_df.columns[0], "reason").dropna()
    for name, reason in failures.orderBy(status_df.columns[0]).take(
        _MAX_PRINTED_FAILURES
    ):
        print(f"Failed: {name}: {reason}")


def _deliver(result_df: DataFrame, options: Options) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)
