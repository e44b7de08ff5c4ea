"""Derive file metadata from paths, without opening the files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns


def file_id_from_path(path: str) -> str:
    """Build SQL to extract the last two path segments: the date and hour, for hourly files."""
    return f"substring_index({path}, '/', -2)"


def filter_by_dates(
    files: DataFrame, path: str, dates: Collection[date] | None
) -> DataFrame:
    """Keep files whose ``path`` is directly under a directory for ``dates``; None keeps all."""
    if dates is None:
        return files
    return files.where(
        F.expr(parse_date_prefix(file_id_from_path(path))).isin(list(dates))
    )


def parse_date_prefix(text: str) -> str:
    """Build SQL to parse a leading YYYYMMDD or YYYY-MM-DD date. Invalid dates become null."""
    prefix = f"regexp_extract({text}, r'^(?!0000)(\\d{{8}}|\\d{{4}}-\\d\\d-\\d\\d)')"
    return (
        f"try_cast(regexp_replace({prefix}, r'^(\\d{{4}})(\\d\\d)', '$1-$2-') AS DATE)"
    )


def parse_hour_prefix(text: str) -> str:
    """Build SQL to parse a leading hour from 0 to 23. Anything else becomes null."""
    return f"try_cast(regexp_extract({text}, r'^0*(1?\\d|2[0-3])(?!\\d)') AS INT)"


def build_file_manifest(
    listing: DataFrame, dataset: str | None = None, on_date: date | None = None
) -> DataFrame:
    """Return the archive's data files with any dataset, date and hour parsed from their keys."""
    keys = listing.where("endswith(object_key, '.lz4')").selectExpr(
        "*",
        "split(object_key, '/') AS parts",
        "split_part(object_key, '/', 2) = 'hourly' AS hourly",
    )
    with_dates = keys.select(
        "*",
        *aliased_columns(
            dataset="parts[0]",
            file_date=parse_date_prefix("get(parts, IF(hourly, 2, 1))"),
        ),
    )
    has_hours = "file_date IS NOT NULL AND (hourly OR dataset = 'market_data')"
    manifest = with_dates.selectExpr(
        "object_key",
        "dataset",
        f"{file_id_from_path('object_key')} AS file_id",
        "file_date",
        f"IF({has_hours}, {parse_hour_prefix('get(parts, IF(hourly, 3, 2))')}, NULL) AS file_hour",
        "size_bytes",
    )
    if dataset is not None:
        manifest = manifest.where(F.col("dataset") == dataset)
    if on_date is not None:
        manifest = manifest.where(F.col("file_date") == on_date)
    return manifest


def compute_archive_coverage(manifest: DataFrame) -> DataFrame:
    """Compute each dataset's size, date range, and missing day and hour counts in that range."""
    hourly_totals = manifest.groupBy("dataset", "file_date", "file_hour").agg(
        *aliased_columns(
            files="count(*)",
            total_bytes="sum(size_bytes)",
            clock_hour="unix_date(file_date) * 24L + file_hour",
        )
    )
    return hourly_totals.groupBy("dataset").agg(
        *aliased_columns(
            files="sum(files)",
            total_bytes="sum(total_bytes)",
            first_date="min(file_date)",
            last_date="max(file_date)",
            days="count(DISTINCT file_date)",
            missing_days="datediff(max(file_date), min(file_date)) + 1 - count(DISTINCT file_date)",
            missing_hours="max(clock_hour) - min(clock_hour) + 1 - count(clock_hour)",
        )
    )
