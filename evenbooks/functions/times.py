"""Date and timestamp helpers for transactions.

The feeds contain local times without a time zone. Nothing here depends on the session time
zone, so results are unaffected by daylight saving transitions.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{8} (?:[0-9]{4}|[0-9]{4}[0-5][0-9])\z"


def _extract_substrings(text: Column | str, *spans: tuple[int, int]) -> list[Column]:
    return [F.substring(text, start, length) for start, length in spans]


def split_compact_timestamp(timestamp: Column | str) -> tuple[Column, Column]:
    """Split ``yyyyMMddHHmm`` into date and time strings by position, without validation."""
    date_str, time_str = _extract_substrings(timestamp, (1, 8), (9, 4))
    return date_str, time_str


def split_dayfirst_timestamp(timestamp: Column | str) -> tuple[Column, Column]:
    """Split ``dd/MM/yyyy HH:mm:ss`` into ``yyyyMMdd`` and ``HHmmss`` strings by position, without validation."""
    date_str = F.concat(*_extract_substrings(timestamp, (7, 4), (4, 2), (1, 2)))
    time_str = F.concat(*_extract_substrings(timestamp, (12, 2), (15, 2), (18, 2)))
    return date_str, time_str


def parse_event_time(date_str: Column, time_str: Column) -> Column:
    """Strictly parse a ``yyyyMMdd`` date and an ``HHmm`` or ``HHmmss`` time. Return null if either is invalid."""

    def split_components(digits: Column) -> list[Column]:
        number = digits.try_cast("int")
        return [
            (number / 10_000).cast("int"),
            (number / 100).cast("int") % 100,
            number % 100,
        ]

    well_formed_date = F.when(
        F.concat(date_str, F.lit(" "), time_str).rlike(COMPACT_TIMESTAMP_PATTERN),
        date_str,
    )
    return F.try_make_timestamp_ntz(
        *split_components(well_formed_date), *split_components(F.rpad(time_str, 6, "0"))
    )


def parse_compact_date(date_str: Column) -> Column:
    """Strictly parse ``yyyyMMdd``. Return null if it is not a valid calendar date."""
    return parse_event_time(date_str, F.lit("0000")).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two local timestamps, negative if ``end`` is before ``start``."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes between two local timestamps."""
    return (seconds_between(start, end) / 60).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to seconds since the epoch, for ordering and bucketing."""
    return seconds_between(F.expr("timestamp_ntz '1970-01-01 00:00:00'"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_year_month(date_col: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end`` inclusive, or an empty list if ``start`` is after ``end``."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
