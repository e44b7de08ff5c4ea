"""Daily sync: convert archive files to plain Parquet landing files and load them into the store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from fillscope.functions.expressions import case_when, aliased_columns
from fillscope.functions.frames import create_local_dataframe
from fillscope.jobs.backfill import FILE_ID
from fillscope.jobs.load import PADDED_FILE_ID, load_new_files, deduplicate_file_ids
from fillscope.plans.scratch import checkpoint
from fillscope.schemas import LANDING_COLUMNS
from fillscope.sources.archive import ArchiveSource, DecodedArchive
from fillscope.sources.landing import LandingFolder
from fillscope.storage.catalog import UNREADABLE_FILES
from fillscope.storage.failures import record_failures
from fillscope.storage.store import Store


def sync_archive(
    archive: ArchiveSource,
    landing: LandingFolder,
    store: Store,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Land and load new archive files. If ``dates`` is given, only those dates are listed.

    Each archive file is written atomically as ``YYYYMMDD/HH-N.parquet``. The landing directory
    therefore tracks what has been landed, and the ledger tracks what has been loaded. Late-arriving
    files are picked up by the next run that covers their date.

    Returns one row per listed file. Its ``status`` is 'unreadable' or 'rejected' (both with a
    ``reason``), 'empty' or 'loaded'. ``rows_landed`` and ``rows_loaded`` count this run only.
    """
    landing.create()
    archive_files = checkpoint(
        archive.listing(dates).select("*", *aliased_columns(file_id=FILE_ID))
    )
    landed_files = landing.listing(dates).select(
        *aliased_columns(padded_id=PADDED_FILE_ID)
    )
    decode_report = create_local_dataframe(
        store.spark, [], "padded_id string, fill_count bigint, problem string"
    )
    for batch in archive.fetch(
        deduplicate_file_ids(archive_files).join(landed_files, "padded_id", "left_anti")
    ):
        decode_report = decode_report.union(
            _land_files(DecodedArchive(*batch), landing, store)
        )

    load_report = load_new_files(landing, store, dates).selectExpr(
        "file_id AS padded_id", "file_id AS landing_path", "rows_loaded", "reason"
    )
    status_conditions = {
        "unreadable": "problem IS NOT NULL",
        "empty": "landing_path IS NULL",
        "rejected": "reason IS NOT NULL",
    }
    return (
        archive_files.select("object_key", *aliased_columns(padded_id=PADDED_FILE_ID))
        .join(decode_report, "padded_id", "left")
        .join(load_report, "padded_id", "left")
        .selectExpr(
            "object_key",
            f"{case_when(status_conditions, 'loaded')} AS status",
            "landing_path",
            "coalesce(fill_count, 0) AS rows_landed",
            "coalesce(rows_loaded, 0) AS rows_loaded",
            "coalesce(problem, reason) AS reason",
        )
    )


def _land_files(
    archive: DecodedArchive, landing: LandingFolder, store: Store
) -> DataFrame:
    def select_with_file_id(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("*", *aliased_columns(file_id=FILE_ID)).select(
            *aliased_columns(file_id=PADDED_FILE_ID), *columns
        )

    try:
        report = checkpoint(
            select_with_file_id(archive.report(), "fill_count", "problem")
        )
        landing.write(select_with_file_id(archive.fills(), *LANDING_COLUMNS))
    finally:
        archive.discard()
    unreadable_files = report.selectExpr("file_id", "problem AS reason").dropna()
    with store.transaction() as txn:
        record_failures(txn, UNREADABLE_FILES, unreadable_files)
    return report
