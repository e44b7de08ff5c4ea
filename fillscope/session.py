"""A Spark session tuned for these jobs. The library also runs with default settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fillscope.paths import Location

INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exact decimal arithmetic is CPU-heavy, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Clean up old checkpoints, since long-running streams checkpoint in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches are grouped by coin and day or class. Hash-aggregate up to this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Reports share most of their generated code, which does not fit in the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot does not JIT-compile larger methods, which exact profile ratios can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark regenerates the plan description after every stage, even if nothing reads it.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode the data is small and on local disk, so fixed overhead dominates.
LOCAL_SETTINGS = {
    # Every sort and aggregation allocates whole memory pages, up to 64 MB each by default.
    "spark.buffer.pageSize": "2m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
    # Without its native library, Hadoop spawns a process for every local file it creates or
    # renames. These settings avoid checksum files, success markers and most renames.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fillscope").config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` selects single-process local mode."""
    return master.partition("[")[0] == "local"


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Estimate a shuffle partition count from the compressed input size so tasks fit in memory.

    Adaptive query execution coalesces small partitions but never splits aggregation partitions, so
    it is safer to overestimate.
    """
    return min(
        max(2 * cores, input_bytes // INPUT_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )


def size_shuffles(spark: SparkSession, input_path: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None:
        size = Location(spark, input_path).size_bytes()
        spark.conf.set(
            config_key,
            shuffle_partitions_for(size, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
