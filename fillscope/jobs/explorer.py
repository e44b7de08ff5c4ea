"""Decode raw chain blocks once and store them, so that queries need no Python decoding."""

from functools import partial

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.plans.parallel import run_concurrently
from fillscope.plans.scratch import StagingTable, checkpoint
from fillscope.sources.archive import ArchiveSource
from fillscope.sources.explorer import (
    BLOCK_TYPE,
    decode_explorer_files,
    readable_blocks,
)
from fillscope.storage.catalog import FAILURE_SCHEMA
from fillscope.storage.failures import record_failures
from fillscope.storage.store import Snapshot, Store, Table, Transaction

BLOCKS = Table(
    "explorer_blocks", f"object_key string, position int, block {BLOCK_TYPE}"
)
LANDED_FILES = Table(
    "explorer_ledger", "object_key string, block_count bigint, landed_at timestamp"
)
UNREADABLE_FILES = Table("unreadable_explorer_files", FAILURE_SCHEMA)


def land_explorer_blocks(source: ArchiveSource, store: Store) -> DataFrame:
    """Ingest blocks, with their transactions and actions, from files not yet in the ledger.

    Returns one row per file. Its ``status`` is 'landed', 'skipped' (already landed), or 'failed'
    with a ``reason``. Failed files write no blocks and are retried on the next run.
    """
    snapshot = store.snapshot()
    files = checkpoint(
        source.listing().join(snapshot.read(LANDED_FILES), "object_key", "left")
    )
    report = files.where("landed_at IS NOT NULL").select(
        "object_key", *aliased_columns(status="'skipped'", reason="string(NULL)")
    )
    for batch in source.fetch(files.where("landed_at IS NULL")):
        decoded = StagingTable(decode_explorer_files(*batch))
        try:
            with store.transaction(planned_on=snapshot) as txn:
                report = report.union(_land_blocks(txn, decoded.rows))
        finally:
            decoded.discard()
        snapshot = txn
    return report


def read_explorer_files(snapshot: Snapshot) -> DataFrame:
    """Reconstruct the ``decode_explorer_files`` output for all processed files from the store."""
    landed_files = snapshot.read(LANDED_FILES)
    failures_by_file = snapshot.read(UNREADABLE_FILES).groupBy(
        *aliased_columns(object_key="file_id")
    )
    latest_failures = failures_by_file.agg(
        *aliased_columns(problem="max_by(reason, failed_at)")
    )
    return (
        snapshot.read(BLOCKS)
        .unionByName(
            landed_files.where("block_count = 0").select("object_key"),
            allowMissingColumns=True,
        )
        .unionByName(
            latest_failures.join(landed_files, "object_key", "left_anti"),
            allowMissingColumns=True,
        )
    )


def _land_blocks(txn: Transaction, decoded: DataFrame) -> DataFrame:
    aggregations = aliased_columns(block_count="count(position)", reason="min(problem)")
    files = checkpoint(decoded.groupBy("object_key").agg(*aggregations))
    landed_files = files.where("reason IS NULL").selectExpr(
        "object_key", "block_count", "current_timestamp() AS landed_at"
    )
    failed_files = files.selectExpr("object_key AS file_id", "reason").dropna()
    writes = [
        partial(txn.append, BLOCKS, readable_blocks(decoded)),
        partial(txn.append, LANDED_FILES, landed_files),
        partial(record_failures, txn, UNREADABLE_FILES, failed_files),
    ]
    run_concurrently(txn.spark, writes)
    status = "IF(reason IS NULL, 'landed', 'failed')"
    return files.select("object_key", *aliased_columns(status=status), "reason")
