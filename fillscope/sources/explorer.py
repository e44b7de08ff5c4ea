"""Read raw chain blocks. Each file is one LZ4 frame containing a MessagePack list of blocks."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.paths import FolderHandle
from fillscope.plans.lookup import LookupTable
from fillscope.plans.parallel import repartition_for_decoding
from fillscope.plans.scratch import checkpoint
from fillscope.sources.files import SourceFile, iter_files
from fillscope.sources.lz4 import open_frame
from fillscope.sources.messagepack import read_records

BLOCK_TYPE = """struct<
    header: struct<height: bigint, block_time: string>,
    txs: array<struct<`user`: string, error: string, actions: array<struct<type: string>>>>
>"""

_DECODED_SCHEMA = f"object_key string, position int, block {BLOCK_TYPE}, problem string"
_BLOCKS_PER_ARROW_BATCH = 1_000
_TX_COUNT = "coalesce(array_size(block.txs), 0L)"
_ACTION_COUNT = """coalesce(
    aggregate(block.txs.actions, 0L, (total, some) -> total + coalesce(array_size(some), 0)), 0
)"""


def decode_explorer_files(
    files: DataFrame, folder: FolderHandle | None = None
) -> DataFrame:
    """Return one row per ``block``, pruned to the declared fields, with its 1-based ``position``.

    Each file is decoded in one streaming pass and ends with a trailer row that has no block. If the
    trailer has a ``problem``, the file is unreadable and its blocks must be excluded. File system
    errors fail the task instead, so Spark retries it.
    """
    schema = arrow_schema(_DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"object_key": file.key, **row}
            for file in iter_files(batches, folder)
            for row in _decode_file_rows(file, schema.field("block").type)
        )
        for batch_rows in batched(rows, _BLOCKS_PER_ARROW_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return repartition_for_decoding(files).mapInArrow(decode, _DECODED_SCHEMA)


def readable_blocks(decoded: DataFrame) -> DataFrame:
    """Return block rows from files that decoded without errors. ``decoded`` is scanned twice."""
    unreadable_files = LookupTable(
        decoded.where("problem IS NOT NULL").select("object_key"), "object_key"
    )
    return unreadable_files.missing(decoded.where("position IS NOT NULL")).drop(
        "problem"
    )


def explorer_blocks(decoded: DataFrame) -> DataFrame:
    """Return one row per block with its file position, transaction count and action count."""
    block_stats = decoded.selectExpr(
        "object_key",
        "position",
        "block.header.height",
        "block.header.block_time",
        f"{_TX_COUNT} AS tx_count",
        f"{_ACTION_COUNT} AS action_count",
        "problem",
    )
    return readable_blocks(checkpoint(block_stats))


def explorer_file_summary(decoded: DataFrame) -> DataFrame:
    """Return each file's block count and header fields from its first and last blocks."""
    is_readable = "count(problem) = 0"
    agg_exprs = {
        "block_count": "count(position)",
        "first_height": "min_by(block.header.height, position)",
        "last_height": "max_by(block.header.height, position)",
        "first_block_time": "min_by(block.header.block_time, position)",
    }
    guarded_exprs = {
        name: f"IF({is_readable}, {expr}, NULL)" for name, expr in agg_exprs.items()
    }
    return decoded.groupBy("object_key").agg(
        *aliased_columns(readable=is_readable, **guarded_exprs)
    )


def explorer_file_counts(decoded: DataFrame) -> DataFrame:
    """Count blocks, transactions, actions, failed transactions and distinct users per file."""
    error_count = "array_size(array_compact(block.txs.error))"
    totals = decoded.groupBy("object_key").agg(
        *aliased_columns(
            block_count="count(position)",
            tx_count=f"sum({_TX_COUNT})",
            action_count=f"sum({_ACTION_COUNT})",
            error_txs=f"coalesce(sum({error_count}), 0)",
        )
    )
    senders = decoded.selectExpr(
        "object_key", "explode_outer(block.txs.`user`) AS sender"
    )
    user_counts = senders.groupBy("object_key").agg(
        *aliased_columns(unique_users="count(DISTINCT sender)")
    )
    return totals.join(user_counts, "object_key")


def block_action_counts(decoded: DataFrame) -> DataFrame:
    """Count actions by type, reporting null types as 'unknown'."""
    action_types = (
        "flatten(filter(block.txs.actions, actions -> actions IS NOT NULL)).type"
    )
    by_file = (
        decoded.selectExpr(
            "object_key",
            "problem",
            f"posexplode_outer({action_types}) AS (place, type)",
        )
        .groupBy(
            "object_key", *aliased_columns(action_type="coalesce(type, 'unknown')")
        )
        .agg(*aliased_columns(actions="count(place)", problems="count(problem)"))
        .withColumn("problems", F.expr("sum(problems) OVER (PARTITION BY object_key)"))
    )
    by_type = by_file.where("problems = 0 AND actions > 0").groupBy("action_type")
    return by_type.agg(*aliased_columns(actions="sum(actions)")).orderBy(
        F.desc("actions"), "action_type"
    )


def _decode_file_rows(file: SourceFile, block_type: pa.StructType) -> Iterator[dict]:
    error_message = None
    try:
        blocks = read_records(open_frame(file.open()), block_type)
        for position, block in enumerate(blocks, start=1):
            yield {"position": position, "block": block}
    except (ValueError, OSError) as error:
        error_message = str(error)
    yield {"problem": error_message}
