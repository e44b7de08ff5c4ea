"""Selection of the date folders to list in each watcher pass.

Listing years of landing files is slow, and nearly all new files belong to the last day or two. Each
pass therefore lists the recent dates, the dates with files queued for retry, and a round-robin
share of the rest. A sweep covers every date, so late-arriving files are found within one sweep.
"""

import re
import zlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from fillscope.functions.expressions import quoted

_DATE_PATTERN = "[0-9]{8}"
_FOLDER = "substring_index(file_id, '/', 1)"
_IS_DATE_FOLDER = rf"{_FOLDER} RLIKE r'\A{_DATE_PATTERN}\z'"


@dataclass(frozen=True)
class ListingScope:
    """The folders to list in one pass, all by default. Non-date folders are always included.

    A date folder is included if it is on or after ``recent``, is in ``queued``, or hashes to bucket
    ``turn`` out of ``turns``.
    """

    turn: int = 0
    turns: int = 1
    recent: str = ""
    queued: Collection[str] = ()

    def skips(self, folder: str) -> bool:
        """Return whether the folder can be pruned from the listing."""
        if (
            not re.fullmatch(_DATE_PATTERN, folder)
            or folder >= self.recent
            or folder in self.queued
        ):
            return False
        return zlib.crc32(folder.encode()) % self.turns != self.turn

    def of(self, files_df: DataFrame) -> DataFrame:
        """Filter out rows whose ``file_id`` is in a folder that this pass :meth:`skips`."""
        if self.turns == 1:
            return files_df
        queued_sql = ", ".join(map(quoted, sorted(self.queued))) or "NULL"
        predicates = (
            f"NOT {_IS_DATE_FOLDER}",
            f"{_FOLDER} >= {quoted(self.recent)}",
            f"{_FOLDER} IN ({queued_sql})",
            f"crc32({_FOLDER}) % {self.turns} = {self.turn}",
        )
        return files_df.where(" OR ".join(predicates))


@dataclass(frozen=True)
class SweepSchedule:
    """Lists the last ``recent_days`` days on every pass, older dates once per ``passes`` passes."""

    passes: int = 24
    recent_days: int = 2

    def __post_init__(self) -> None:
        if self.passes < 1 or self.recent_days < 0:
            raise ValueError(
                "A sweep takes at least one pass, and recent_days cannot be negative"
            )

    def scope(
        self, pass_index: int, today: date, retry_queue: DataFrame
    ) -> ListingScope:
        """Return the scope of a pass, counted from watcher startup. Pass 0 is a full listing."""
        if pass_index == 0 or self.passes == 1:
            return ListingScope()
        queued = (
            retry_queue.where(_IS_DATE_FOLDER).selectExpr(_FOLDER).distinct().collect()
        )
        cutoff = f"{today - timedelta(self.recent_days):%Y%m%d}"
        return ListingScope(
            pass_index % self.passes, self.passes, cutoff, {name for (name,) in queued}
        )
