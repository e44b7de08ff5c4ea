"""Load each landing file into the fact table exactly once."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import case_when, aliased_columns
from fillscope.plans.lookup import LookupTable
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.sources.deliveries import ZERO_VOLUME, IngestBatch
from fillscope.sources.landing import LandingSource
from fillscope.storage.catalog import FILE_TOTALS, FILLS, LEDGER, REJECTED_FILES
from fillscope.storage.facts import append_fills
from fillscope.storage.failures import record_failures
from fillscope.storage.store import Snapshot, Store, Table, Transaction

# Writers format single-digit hours as 8 or 08. Both identify the same file; the ledger uses 08.
PADDED_FILE_ID = r"regexp_replace(file_id, r'/(\d)(?!\d)', '/0$1')"

_FILL_KEY_COLUMNS = ("time", "user_address", "coin", "side", "tid")


class FileChangedError(RuntimeError):
    """Raised if a file changes during a load. Its batch is not committed and can be retried."""


def load_new_files(
    source: LandingSource,
    store: Store,
    dates: Collection[date] | None = None,
    table: Table = FILLS,
    ledger: Table = LEDGER,
) -> DataFrame:
    """Append files not yet in the ledger, creating the table and the ledger if needed.

    Returns a report with one row per file. Its ``status`` is 'loaded', 'skipped' (already in the
    ledger), or 'failed' with a ``reason``. One invalid row fails the whole file, which is retried
    on the next run. A file's rows and its ledger entry are committed atomically. If ``dates`` is
    given, only those dates are listed.
    """
    snapshot = store.snapshot()
    files = checkpoint(
        with_ledger_entries(source.listing(dates), snapshot.read(ledger))
    )
    report = load_files(
        source, files.where("entries IS NULL"), store, snapshot, table, ledger
    )
    return _build_skipped_report(files.where("entries IS NOT NULL")).union(report)


def with_ledger_entries(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate the listing and add each file's count of ledger ``entries`` (null if none)."""
    return deduplicate_file_ids(listing).join(
        _aggregate_ledger(ledger), "padded_id", "left"
    )


def load_files(
    source: LandingSource,
    files: DataFrame,
    store: Store,
    planned_on: Snapshot,
    table: Table = FILLS,
    ledger: Table = LEDGER,
) -> DataFrame:
    """Load ``files`` and return a per-file report. They must not be in ``planned_on``'s ledger."""
    reports = [_build_skipped_report(files.limit(0))]
    for batch in source.fetch(files):
        with store.transaction(planned_on) as txn:
            reports.append(_load_batch(txn, batch, table, ledger))
        planned_on = txn
    return reduce(DataFrame.union, reports)


def import_fact_table(fills: DataFrame, ledger: DataFrame, store: Store) -> None:
    """Bootstrap a store from an external fact table and ledger."""
    with store.transaction() as txn:
        if txn.has(FILLS):
            raise ValueError(f"{store.root} already has a fact table")
        writes = [
            partial(append_fills, txn, fills),
            partial(txn.append, LEDGER, ledger),
        ]
        run_concurrently(store.spark, writes)


def reconcile_load(
    landed_fills: DataFrame, ledger: DataFrame, fills: DataFrame
) -> DataFrame:
    """Reconcile each file's row count against the ledger and the fact table.

    ``landed_fills`` holds conformed fills with their ``file_id``. A row counts as found if any fill
    in the fact table matches on time, trader, coin, side and trade ID. Only the landed time range
    of the fact table is scanned. Both sides are deduplicated by key first, so duplicate rows cause
    neither join skew nor fan-out.
    """
    in_time_range = F.col("time").between(
        *landed_fills.selectExpr("min(time)", "max(time)").first()
    )
    join_key = aliased_columns(identity=f"struct({', '.join(_FILL_KEY_COLUMNS)})")
    fact_keys = (
        fills.where(in_time_range)
        .select(*join_key)
        .distinct()
        .withColumn("found", F.lit(True))
    )
    source_counts = (
        landed_fills.groupBy("file_id", *join_key)
        .agg(*aliased_columns(copies="count(*)"))
        .join(fact_keys, "identity", "left")
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                source_rows="sum(copies)", rows_found="sum(IF(found, copies, 0))"
            )
        )
    )
    status = case_when(
        {
            "pending": "entries IS NULL",
            "loaded_twice": "entries > 1",
            "source_gone": "source_rows IS NULL",
            "ok": "source_rows = rows_found AND rows_found = ledger_rows",
        },
        otherwise="mismatch",
    )
    files = deduplicate_file_ids(source_counts).join(
        _aggregate_ledger(ledger), "padded_id", "full"
    )
    return files.selectExpr(
        "padded_id AS file_id",
        "source_rows",
        "rows_found",
        "ledger_rows",
        f"{status} AS status",
    )


def deduplicate_file_ids(files: DataFrame) -> DataFrame:
    """Add ``padded_id`` and deduplicate on it, preferring the zero-padded ``file_id``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY padded_id ORDER BY length(file_id) DESC)"
    )
    return (
        files.select("*", *aliased_columns(padded_id=PADDED_FILE_ID))
        .select("*", *aliased_columns(preference=rank_expr))
        .where("preference = 1")
        .drop("preference")
    )


def filter_canonical_files(rows: DataFrame) -> DataFrame:
    """Keep the landing rows whose ``file_id`` remains after deduplicating across all files."""
    canonical_files = deduplicate_file_ids(rows.select("file_id").distinct())
    return LookupTable(canonical_files.select("file_id"), "file_id").matching(rows)


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    entries_by_file = ledger.groupBy(*aliased_columns(padded_id=PADDED_FILE_ID))
    return entries_by_file.agg(
        *aliased_columns(entries="count(*)", ledger_rows="sum(rows_loaded)")
    )


def _build_skipped_report(files: DataFrame) -> DataFrame:
    default_columns = aliased_columns(
        rows_loaded="0L", volume=ZERO_VOLUME, reason="string(NULL)"
    )
    return files.select(
        *aliased_columns(file_id="padded_id", status="'skipped'"), *default_columns
    )


def _load_batch(
    txn: Transaction, batch: IngestBatch, table: Table, ledger: Table
) -> DataFrame:
    files = batch.files.withColumn("file_id", F.expr(PADDED_FILE_ID))
    valid_files = files.where("reason IS NULL")
    ledger_entries = valid_files.selectExpr(
        "file_id", "rows_loaded", "current_timestamp() AS loaded_at"
    )
    file_totals = valid_files.select(
        "file_id", "liquidation_fills", "twap_fills", "volume"
    )
    writes = [
        partial(append_fills, txn, batch.fills, table),
        partial(txn.append, ledger, ledger_entries),
        partial(txn.append, FILE_TOTALS, file_totals),
        partial(
            record_failures, txn, REJECTED_FILES, files.where("reason IS NOT NULL")
        ),
    ]
    try:
        run_concurrently(txn.spark, writes)
    finally:
        if changed_files := batch.changed():
            raise FileChangedError(f"{changed_files[0]} changed while it was loaded")
    status = aliased_columns(status="IF(reason IS NULL, 'loaded', 'failed')")
    return files.select("file_id", *status, "rows_loaded", "volume", "reason")
