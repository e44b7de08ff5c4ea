"""Checkpoints and staging tables, kept on shared storage to survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fillscope.paths import OwnedFolder
from fillscope.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without the setting, the session gets a folder of its own in Spark's warehouse, until its
    process ends. On a cluster, that must not lie on a machine's own disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_folder = OwnedFolder(spark, f"{warehouse}/scratch-{uuid.uuid4().hex}")
        temp_folder.create()
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch folder."""
    return (
        f"{get_scratch_folder(spark).rstrip('/')}/fillscope/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitioning and row order."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


class StagingTable:
    """A DataFrame materialized as Parquet, for wide rows that benefit from column pruning."""

    def __init__(self, rows: DataFrame, row_group_bytes: int | None = None):
        spark = rows.sparkSession
        self._folder = OwnedFolder(spark, scratch_path(spark, "stage"))
        options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        rows.write.options(**options).parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the staged files."""
        self._folder.remove()
