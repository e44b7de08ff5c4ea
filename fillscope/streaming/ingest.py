"""Incremental ingestion of new and repaired landing files."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fillscope.jobs.load import FileChangedError
from fillscope.jobs.refresh import refresh_stale
from fillscope.sources.landing import LandingFolder
from fillscope.storage.store import Store
from fillscope.streaming.retries import RETRY_QUEUE, Backoff, Progress, load_due_files
from fillscope.streaming.sink import for_each_batch, create_heartbeat_stream
from fillscope.streaming.sweep import SweepSchedule

log = logging.getLogger(__name__)


def start_file_ingest(
    landing: LandingFolder,
    store: Store,
    every: str | None = None,
    refresh: bool = True,
    backoff: Backoff = Backoff(),
    after_pass: Callable[[Progress], None] = log.info,
    sweep: SweepSchedule = SweepSchedule(),
) -> StreamingQuery:
    """Ingest files as they land, then optionally ``refresh`` the rollups and snapshots.

    Spark's file source reports each file only once and skips empty files. Instead, each micro-batch
    is a pass that relists the folder on the executors and checks the ledger for pending files. A
    failed file does not block others: it is added to the retry queue with its failure reason and
    retried even if no new files arrive. The store tracks days left stale by an interrupted pass.

    The first pass after startup lists every date. Later passes follow the ``sweep`` schedule, so a
    long-running query lists and shuffles only part of its history each time.
    """
    landing.require()
    completed_passes = 0

    def ingest(heartbeat: DataFrame, _batch_id: int) -> None:
        nonlocal completed_passes
        scope = sweep.scope(
            completed_passes, datetime.now(UTC).date(), store.read(RETRY_QUEUE)
        )
        listing = landing.listings(heartbeat, scope.skips)
        try:
            progress = load_due_files(landing, listing, store, backoff, scope)
        except FileChangedError as error:
            log.warning("Leaving the rest to the next pass: %s", error)
            return
        completed_passes += 1
        if refresh:
            refresh_stale(store)
        after_pass(progress)

    return for_each_batch(
        create_heartbeat_stream(store.spark), store, "ingest", ingest, every
    )
