"""Backfill fills from the exchange's requester-pays bucket."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame

from fillscope.access import BucketAccess
from fillscope.jobs.backfill import backfill_archive
from fillscope.session import changed_settings
from fillscope.sources.archive import ArchiveFolder
from fillscope.storage.store import Store


def fetch_remote_archive(
    archive_path: str,
    destination: Store,
    access: BucketAccess = BucketAccess(requester_pays=True),
    dates: Collection[date] | None = None,
    hours: Iterable[int] | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Backfill from a path such as ``s3a://BUCKET/FOLDER`` and return the backfill report.

    ``access`` applies to all listings and reads of that bucket only, for the duration of the job.
    Only the requested dates are listed, and landed files are not downloaded again.
    """
    spark = destination.spark
    with changed_settings(spark, access.settings(archive_path)):
        return backfill_archive(
            ArchiveFolder(spark, archive_path), destination, dates, hours, max_bytes
        )
