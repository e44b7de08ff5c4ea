"""UTC day and hour helpers for epoch milliseconds, independent of the session time zone.

A fill's time can be any number, such as a value in nanoseconds. Outside the years 1 to 9999 the
fill still has a ``day``, but its timestamp, hour and date are null.
"""

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
# The first and the last millisecond of the years 1 to 9999.
CALENDAR_BOUNDS_MS = (-62_135_596_800_000, 253_402_300_799_999)
# 1969-12-31 and 2100-01-01. Days outside this range are stored in the nearest boundary partition.
PARTITION_DAY_BOUNDS = (-DAY_MS, 4_102_444_800_000)


def truncate_to_day(time: str = "time") -> str:
    """Return a SQL expression for the start of the UTC day, in epoch milliseconds."""
    return f"coalesce(try_subtract({time}, pmod({time}, {DAY_MS})), {time})"


def to_partition_day(day: float) -> float:
    """Return the partition value for a day by clamping it to ``PARTITION_DAY_BOUNDS``.

    Times in the wrong unit put nearly every fill on a different day. Clamping keeps a table below
    50,000 partitions for any input, which bounds its directory count and partition listings.
    """
    min_day, max_day = PARTITION_DAY_BOUNDS
    return min(max(day, min_day), max_day)


def filed_day_of(day: str = "day") -> str:
    """Return the SQL equivalent of :func:`to_partition_day` for a column, preserving nulls."""
    min_day, max_day = PARTITION_DAY_BOUNDS
    return f"IF({day} IS NULL, NULL, least(greatest({day}, {min_day}L), {max_day}L))"


def truncate_time(time: str = "time", unit_ms: int = 1) -> str:
    """Return SQL that floors epoch milliseconds to ``unit_ms``; null outside years 1 to 9999."""
    min_ms, max_ms = CALENDAR_BOUNDS_MS
    return f"IF({time} BETWEEN {min_ms} AND {max_ms}, {time} - pmod({time}, {unit_ms}), NULL)"


def to_truncated_timestamp(time: str = "time", unit_ms: int = 1) -> str:
    """Return a SQL expression for the time floored to ``unit_ms``, as a timestamp."""
    return f"timestamp_millis({truncate_time(time, unit_ms)})"


def to_hour_timestamp(time: str = "time") -> str:
    """Return a SQL expression for the start of the UTC hour, as a timestamp."""
    return to_truncated_timestamp(time, HOUR_MS)


def day_to_date(day: str = "day") -> str:
    """Return a SQL expression that converts a day's start in epoch milliseconds to a date."""
    return f"date_from_unix_date(CAST({truncate_time(day)} DIV {DAY_MS} AS INT))"
