"""Retry queue and backoff policy for landing files that failed to load."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.jobs.load import load_files, with_ledger_entries
from fillscope.plans.scratch import checkpoint
from fillscope.sources.deliveries import FAILURE_CATEGORY
from fillscope.sources.landing import LandingFolder
from fillscope.storage.catalog import LEDGER
from fillscope.storage.store import Store, Table
from fillscope.streaming.sweep import ListingScope

# ``attempts`` counts only attempts on the most recently tried ``version`` of the file.
RETRY_QUEUE = Table(
    "retry_queue",
    "file_id string, failure string, reason string, attempts int, first_failed_at timestamp,"
    " next_attempt_at timestamp, version struct<size_bytes: bigint, modified_ns: bigint>",
)


@dataclass(frozen=True)
class Backoff:
    """Capped exponential backoff, starting after ``prompt_attempts`` tries on consecutive passes.

    Files are retried indefinitely. A modified file is retried immediately with its attempts reset.
    """

    prompt_attempts: int = 3
    first_wait_s: int = 60
    longest_wait_s: int = 3_600

    def next_attempt(self, attempts: str) -> str:
        """Return a SQL expression for the next retry time of a file that has just failed."""
        exponential_delay = f"{self.first_wait_s} * pow(2, least({attempts} - {self.prompt_attempts}, 62))"
        capped_delay = f"least({exponential_delay}, {self.longest_wait_s})"
        delay = f"IF({attempts} < {self.prompt_attempts}, 0, {capped_delay})"
        return f"timestamp_seconds(unix_seconds(current_timestamp()) + {delay})"


class Progress(NamedTuple):
    """Counts of files ``loaded`` by a pass and still ``waiting`` in the retry queue after it."""

    loaded: int
    waiting: int


def load_due_files(
    landing: LandingFolder,
    listing: DataFrame,
    store: Store,
    backoff: Backoff,
    scope: ListingScope,
) -> Progress:
    """Try to load each listed file in ``scope`` that is due and not yet in the ledger.

    Afterwards the retry queue holds exactly the listed files that are still unloaded. The queue
    only delays attempts, so a crash before it is written causes at most an early retry.
    """
    snapshot = store.snapshot()
    # Apply the same filter to both sides of the join so that no listed file loses its ledger entry.
    listing = scope.of(listing)
    ledger = scope.of(snapshot.read(LEDGER))
    unloaded = with_ledger_entries(listing, ledger).where("entries IS NULL")
    queue = snapshot.read(RETRY_QUEUE).select(
        *aliased_columns(padded_id="file_id", queued="struct(*)")
    )
    files = checkpoint(
        unloaded.select(
            "*", *aliased_columns(version="struct(size_bytes, modified_ns)")
        )
        .join(queue, "padded_id", "full")
        .selectExpr("*", "version <=> queued.version AS unchanged")
        .selectExpr(
            "*", "unchanged AND queued.next_attempt_at > current_timestamp() AS waits"
        )
    )
    is_due = "file_id IS NOT NULL AND NOT waits"
    counts = files.selectExpr(f"count_if({is_due})", "count_if(waits)", "count(*)")
    due_count, waiting_count, total_count = counts.first()
    if waiting_count == total_count:
        return Progress(0, waiting_count)

    report = load_files(landing, files.where(is_due), store, snapshot)
    failed = report.where("reason IS NOT NULL").selectExpr(
        "file_id AS padded_id", "reason"
    )
    attempts = "IF(unchanged, queued.attempts + 1, 1)"
    retry_entries = files.join(failed, "padded_id").select(
        *aliased_columns(
            file_id="padded_id",
            failure=FAILURE_CATEGORY,
            reason="reason",
            attempts=attempts,
            first_failed_at="coalesce(queued.first_failed_at, current_timestamp())",
            next_attempt_at=backoff.next_attempt(attempts),
            version="version",
        )
    )
    with store.transaction() as changes:
        still_queued = files.where("waits").select("queued.*")
        changes.replace(
            RETRY_QUEUE, retry_entries.unionByName(still_queued).hint("rebalance")
        )
    queued_count = changes.read(RETRY_QUEUE).count()
    return Progress(due_count + waiting_count - queued_count, queued_count)
