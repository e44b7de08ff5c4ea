"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fillscope.paths import Location
from fillscope.plans.scratch import scratch_path

DEFAULT_BATCHES = 3

StartJob = Callable[[DataFrame], StreamingQuery]


def replay_in_time_order(
    df: DataFrame, start_job: StartJob, batches: int = DEFAULT_BATCHES
) -> None:
    """Replay in equal-width ``time`` intervals. Rows with the same time are in the same batch."""
    min_time, max_time = df.selectExpr(
        "coalesce(min(time), 0)", "coalesce(max(time), 0)"
    ).first()
    replay(
        df,
        f"(time - ({min_time}BD)) DIV {(max_time - min_time) // batches + 1}",
        start_job,
    )


def replay_by_key(
    df: DataFrame, key: str, start_job: StartJob, batches: int = DEFAULT_BATCHES
) -> None:
    """Replay in no particular order. Rows with the same ``key`` hash to the same batch."""
    replay(df, f"pmod(xxhash64({key}), {batches})", start_job)


def replay(df: DataFrame, batch_id_expr: str, start_job: StartJob) -> None:
    """Replay all rows unchanged as a file stream, in batches ordered by ``batch_id_expr``.

    ``start_job`` must process the available data and stop. It is called once per batch, so the job
    resumes from its checkpoint each time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "replay")
    df.selectExpr("*", f"{batch_id_expr} AS waiting").write.parquet(
        path, partitionBy="waiting"
    )
    folder = Location(spark, path)
    batch_ids = sorted(
        int(name.partition("=")[2]) for name in folder.names() if "=" in name
    )
    if not batch_ids:
        df.write.parquet(f"{path}/waiting=0")
    for batch_id in batch_ids or [0]:
        folder.rename(f"waiting={batch_id}", f"arrived-{batch_id}")
        start_job(
            spark.readStream.schema(df.schema).parquet(f"{path}/arrived-*")
        ).awaitTermination()
