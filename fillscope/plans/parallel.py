"""Repartitioning and concurrency helpers for balancing work across the cluster."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.session import shuffle_partitions_for

MAX_CONCURRENT_JOBS = 8
BYTES_PER_SLICE = 16 * 1024 * 1024
SMALL_WRITE_BYTES = 256 * 1024 * 1024


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Distribute compressed files across all cores, since decoding costs far more than shuffling.

    Skips the shuffle if the input already has at least one partition per core.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores)


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal row counts, with the ID in ``slice``.

    The input partition ID is the last range key, so duplicate rows are distributed too. Duplicates
    compress so well that adaptive query execution would coalesce them into one task; an explicit
    partition count prevents this. Size estimates after a join can be heavily inflated, so the count
    is capped at the larger of the shuffle partition setting and a count based on input file size.

    Range boundaries are sampled and vary between runs: checkpoint before reusing ``slice``.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, _estimated_bytes(df) // BYTES_PER_SLICE
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        target_partitions,
        max(shuffle_partitions, shuffle_partitions_for(_file_bytes(df), cores=0)),
    )
    return (
        df.withColumn("slice", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "slice")
        .withColumn("slice", F.spark_partition_id())
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition before a partitioned write to limit the file count and split skewed partitions.

    Rebalancing needs no sampling pass and sizes files by bytes. Small writes are range-partitioned
    instead, because rebalancing would coalesce them into one task that opens files sequentially.
    """
    if not partition_by:
        return df
    if _estimated_bytes(df) > SMALL_WRITE_BYTES:
        return df.hint("rebalance", *partition_by)
    return range_partition(df, *partition_by).drop("slice")


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _file_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
