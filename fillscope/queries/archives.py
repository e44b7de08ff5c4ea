"""Queries over the exchange archive: its file listing, fills and raw chain blocks."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.jobs.explorer import LANDED_FILES, read_explorer_files
from fillscope.schemas import SOURCE_NAMES
from fillscope.sources import explorer, listing
from fillscope.sources.archive import DecodedArchive
from fillscope.sources.tables import read_table
from fillscope.storage.store import Store


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's data files with their dataset, date and hour."""
    return listing.build_file_manifest(read_table(spark, data_dir, "archive_listing"))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive dataset's date range and counts of missing days and hours."""
    return listing.compute_archive_coverage(file_manifest(spark, data_dir))


def archive_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number, time and fill count of each block in the readable archive files."""
    return _decode_archive(spark, data_dir).blocks().drop("events")


def decode_archive_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated fills from all readable archive files. See :func:`unreadable_files`."""
    columns = (
        f"`{field}` AS {name}"
        for name, field in SOURCE_NAMES.items()
        if name != "liquidation"
    )
    fills = _decode_archive(spark, data_dir).fills()
    return fills.selectExpr(
        "object_key",
        *columns,
        "liquidation.liquidatedUser AS liquidated_user",
        "liquidation.markPx AS mark_px",
        "liquidation.method",
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fill and chain block files that fail to decode, with the failure reason."""
    fill_files = (
        _decode_archive(spark, data_dir).report().select("object_key", "problem")
    )
    block_files = _load_explorer_files(spark, data_dir).select("object_key", "problem")
    return fill_files.union(block_files).where("problem IS NOT NULL")


def scan_explorer_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw chain blocks with their transaction and action counts."""
    return explorer.explorer_blocks(_load_explorer_files(spark, data_dir))


def explorer_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each chain block file is readable and which blocks it contains."""
    return explorer.explorer_file_summary(_load_explorer_files(spark, data_dir))


def block_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type across all raw chain blocks."""
    return explorer.block_action_counts(_load_explorer_files(spark, data_dir))


def _decode_archive(spark: SparkSession, data_dir: str) -> DecodedArchive:
    return DecodedArchive(read_table(spark, data_dir, "archive_files"))


def _load_explorer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed explorer files if ``data_dir`` is a store with any, else decode the raw files."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.has(LANDED_FILES):
        return read_explorer_files(snapshot)
    return explorer.decode_explorer_files(read_table(spark, data_dir, "explorer_files"))
