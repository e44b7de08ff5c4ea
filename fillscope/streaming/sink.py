"""Exactly-once micro-batch writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fillscope.storage.store import Store, Transaction


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, for work that must run even without new data."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch, possibly empty, on every trigger without adding rows to the stream."""
    empty_heartbeat = (
        create_heartbeat_stream(stream.sparkSession).where("value < 0").select()
    )
    return stream.unionByName(empty_heartbeat, allowMissingColumns=True)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch`` at least once.

    The checkpoint is kept inside the store, so neither is accidentally moved or reset on its own.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def commit_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch exactly once, in a single transaction.

    The batch ID is committed atomically with the writes, which makes replays idempotent: if the
    job stops between the store commit and Spark's own commit, the replayed batch is skipped. A
    batch that writes nothing creates no commit.
    """
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                apply_batch(txn, batch_df)
            if txn.has_changes():
                txn.notes[last_batch_key] = batch_id

    return for_each_batch(stream, store, name, commit_batch, interval)
