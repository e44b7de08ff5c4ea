"""End-to-end pipelines that read from the archive."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fillscope.jobs.backfill import backfill_archive
from fillscope.jobs.load import load_new_files
from fillscope.jobs.refresh import refresh_stale
from fillscope.operators.one_sided import (
    HAS_PRICE_AND_SIZE,
    enrich_fills,
    fill_level_profiles,
)
from fillscope.sources.archive import ArchiveSource
from fillscope.sources.conform import conform_fills
from fillscope.sources.landing import LandingStore
from fillscope.storage.catalog import FILLS, LANDING, LEDGER
from fillscope.storage.store import Snapshot, Store


class IngestResult(NamedTuple):
    """Per-stage results of an :func:`ingest_archive` run."""

    backfill_report: DataFrame
    load_report: DataFrame
    refreshed_days: list[int]


class ArchiveAnalysis(NamedTuple):
    """Trader profiles built from the archive alone, plus the excluded fills and files."""

    profiles: DataFrame
    typed_fills: DataFrame
    bad_fills: DataFrame
    unreadable_files: DataFrame


def ingest_archive(source: ArchiveSource, store: Store) -> IngestResult:
    """Land and load new archive files, then refresh the affected days and the snapshots.

    Each stage derives its pending work from the store, so a run resumes where the last one stopped.
    """
    backfill_report = backfill_archive(source, store)
    load_report = load_new_files(LandingStore(store.snapshot()), store)
    check_ledger_total(store.snapshot())
    return IngestResult(backfill_report, load_report, refresh_stale(store))


def check_ledger_total(snapshot: Snapshot) -> None:
    """Raise ``RuntimeError`` if the fact table's row count differs from the ledger total."""
    fact_count = snapshot.read(FILLS).count()
    ledger_total = (
        snapshot.read(LEDGER).selectExpr("coalesce(sum(rows_loaded), 0)").first()[0]
    )
    if fact_count != ledger_total:
        raise RuntimeError(
            f"The fact table has {fact_count} rows but the ledger records {ledger_total}"
        )


def analyse_archive(source: ArchiveSource, landing: Store) -> ArchiveAnalysis:
    """Profile every trader without using a fact table. Files decoded by earlier runs are reused.

    Unlike the loader, this rejects only the fills with an invalid price or size, not whole files.
    """
    report = backfill_archive(source, landing)
    fills = conform_fills(landing.read(LANDING), "file_id")
    typed_fills = enrich_fills(fills.where(HAS_PRICE_AND_SIZE))
    return ArchiveAnalysis(
        profiles=fill_level_profiles(typed_fills),
        typed_fills=typed_fills,
        bad_fills=fills.where(f"NOT {HAS_PRICE_AND_SIZE}"),
        unreadable_files=report.where("status = 'failed'").select(
            "object_key", "reason"
        ),
    )
