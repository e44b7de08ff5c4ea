"""Ingest batches for the loader: validation results per landing file and rows from valid files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from fillscope.functions.expressions import case_when, aliased_columns, quoted
from fillscope.functions.fills import NOTIONAL, VOLUME
from fillscope.functions.notionals import Notional
from fillscope.plans.scratch import checkpoint
from fillscope.sources.conform import FILL_PROBLEM
from fillscope.sources.parquet_files import UNAVAILABLE, UNREADABLE

ZERO_VOLUME = Notional("0", "0")
# Classifies a failure reason as a file system error, a corrupt file or an invalid row.
FAILURE_CATEGORY = case_when(
    {
        "unavailable": f"startswith(reason, {quoted(UNAVAILABLE)})",
        "unreadable": f"startswith(reason, {quoted(UNREADABLE)})",
        "rejected": "reason IS NOT NULL",
    }
)


class IngestBatch(NamedTuple):
    """The :func:`validate_files` results (``files``) and the ``fills`` from files that passed.

    After the fills have been read, ``changed`` returns the files modified since validation.
    """

    files: DataFrame
    fills: DataFrame
    changed: Callable[[], list[str]] = list


def summarize_file_contents(fills: DataFrame, counted: str = "true") -> DataFrame:
    """Aggregate conformed fills by ``file_id`` and validation error (``problem``)."""
    groups = fills.select("*", *aliased_columns(problem=FILL_PROBLEM)).groupBy(
        "file_id", "problem"
    )
    return groups.agg(
        *aliased_columns(
            rows=f"count_if({counted})",
            liquidation_fills="count(liquidation)",
            twap_fills="count(twap_id)",
            volume=NOTIONAL.where("problem IS NULL").total(),
        )
    )


def validate_files(files: DataFrame, content_summary: DataFrame) -> DataFrame:
    """Return each file's failure ``reason``, or its row count and volume if it is valid.

    ``files`` lists every ``file_id`` with any read error in ``damage``. ``content_summary`` is the
    output of :func:`summarize_file_contents` for those files.
    """
    reason = "coalesce(min(damage), min(problem))"
    by_file = files.unionByName(content_summary, allowMissingColumns=True).groupBy(
        "file_id"
    )
    totals = aliased_columns(
        rows_loaded=f"IF({reason} IS NULL, coalesce(sum(rows), 0), 0)",
        volume=f"IF({reason} IS NULL, {VOLUME.total()}, {ZERO_VOLUME})",
        reason=reason,
        liquidation_fills="coalesce(sum(liquidation_fills), 0)",
        twap_fills="coalesce(sum(twap_fills), 0)",
    )
    return checkpoint(by_file.agg(*totals))
