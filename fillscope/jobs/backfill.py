"""Backfill landing Parquet from the exchange's compressed archive."""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import case_when, aliased_columns
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import checkpoint
from fillscope.schemas import LANDING_COLUMNS
from fillscope.sources.archive import ArchiveSource, DecodedArchive
from fillscope.sources.listing import (
    file_id_from_path,
    parse_date_prefix,
    parse_hour_prefix,
)
from fillscope.storage.catalog import LANDED_FILES, LANDING, UNREADABLE_FILES
from fillscope.storage.failures import record_failures
from fillscope.storage.store import Store, Transaction

log = logging.getLogger(__name__)

# SQL expressions that derive the landing file ID, date and hour from an archive object key.
FILE_ID = f"regexp_replace({file_id_from_path('object_key')}, r'\\.lz4$', '.parquet')"
_DATE = parse_date_prefix(file_id_from_path("object_key"))
_HOUR = parse_hour_prefix("substring_index(object_key, '/', -1)")


class DownloadLimitExceededError(RuntimeError):
    """Raised before any download starts if the pending files exceed the size limit."""


def backfill_archive(
    source: ArchiveSource,
    destination: Store,
    dates: Collection[date] | None = None,
    hours: Iterable[int] | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Write new archive files to the landing table, optionally filtered by date and hour.

    Returns a report with one row per file. Its ``status`` is 'written', 'skipped' (already landed),
    'empty' (no fills), or 'failed' with a ``reason``. Empty and failed files write no fills and are
    retried on the next run. Fill values are validated later by the loader.

    Raises :class:`DownloadLimitExceededError` if the pending files of a folder source total more
    than ``max_bytes``.
    """
    files = source.listing(dates).select("*", *aliased_columns(file_id=FILE_ID))
    if hours is not None:
        files = files.where(F.expr(_HOUR).isin(list(hours)))
    snapshot = destination.snapshot()
    files = checkpoint(files.join(snapshot.read(LANDED_FILES), "file_id", "left"))
    pending_files = files.where("landed_at IS NULL")
    if max_bytes is not None:
        (total_bytes,) = pending_files.selectExpr(
            "coalesce(sum(size_bytes), 0)"
        ).first()
        if total_bytes > max_bytes:
            raise DownloadLimitExceededError(
                f"The new files have {total_bytes:,} bytes, more than {max_bytes:,}"
            )

    reports = [
        files.where("landed_at IS NOT NULL").selectExpr(
            "object_key",
            "'skipped' AS status",
            "0L AS bytes_read",
            "fill_count",
            "CAST(NULL AS STRING) AS reason",
        )
    ]
    for batch in source.fetch(pending_files):
        archive = DecodedArchive(*batch)
        try:
            with destination.transaction(planned_on=snapshot) as txn:
                reports.append(_land_files(txn, archive))
        finally:
            archive.discard()
        snapshot = txn
    report = reduce(DataFrame.union, reports)
    if log.isEnabledFor(logging.INFO):
        log.info("Backfill: %s", backfill_totals(report).first().asDict())
    return report


def backfill_totals(report: DataFrame) -> DataFrame:
    """Aggregate a report into one row: fills landed, bytes read, and file counts by status."""
    return report.agg(
        *aliased_columns(
            fills="coalesce(sum(IF(status = 'written', fill_count, 0)), 0)",
            bytes_read="coalesce(sum(bytes_read), 0)",
            written="count_if(status = 'written')",
            skipped="count_if(status = 'skipped')",
            empty="count_if(status = 'empty')",
            errors="count_if(status = 'failed')",
        )
    )


def _land_files(txn: Transaction, archive: DecodedArchive) -> DataFrame:
    status = case_when(
        {"failed": "problem IS NOT NULL", "empty": "fill_count = 0"}, "written"
    )
    report = checkpoint(
        archive.report().selectExpr(
            "object_key",
            f"{status} AS status",
            "size_bytes AS bytes_read",
            "fill_count",
            "problem AS reason",
        )
    )
    fills = archive.fills().select(
        *aliased_columns(file_id=FILE_ID),
        *LANDING_COLUMNS,
        *aliased_columns(date=_DATE, hour=_HOUR),
    )
    landed_files = report.where("status = 'written'").selectExpr(
        f"{FILE_ID} AS file_id", "fill_count", "current_timestamp() AS landed_at"
    )
    failed_files = report.where("status = 'failed'").select(
        *aliased_columns(file_id=FILE_ID), "reason"
    )
    writes = [
        partial(txn.append, LANDING, fills),
        partial(txn.append, LANDED_FILES, landed_files),
        partial(record_failures, txn, UNREADABLE_FILES, failed_files),
    ]
    run_concurrently(txn.spark, writes)
    return report
