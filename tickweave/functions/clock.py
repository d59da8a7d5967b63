"""Arithmetic on ``TIMESTAMP_NTZ`` values, which are always interpreted as UTC.

``date_trunc`` and casts to ``timestamp`` use the session time zone and shift timestamps that fall into a
daylight-saving gap. These expressions use only interval arithmetic, so they are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, replace, substring, when

from tickweave.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)
LAST_EPOCH_MILLISECOND = (datetime.max - EPOCH) // MILLISECOND

_FILENAME_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S.%f"


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, or null for ``None``. Timezone-aware values are converted to UTC."""
    if value is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    utc = value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    return expr(f"TIMESTAMP_NTZ '{utc.isoformat()}'")


def period_number(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width period containing ``time``. Adjacent periods have consecutive indices."""
    return floor(
        (as_column(time) - timestamp_literal(datetime.min)).cast("long")
        / (width // SECOND)
    )


def period_start(period_index: ColumnOrName, width: timedelta) -> Column:
    return timestamp_literal(datetime.min) + interval(width) * as_column(period_index)


def floor_time(time: ColumnOrName, width: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``width``, which must be a whole number of seconds."""
    return period_start(period_number(time, width), width)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor(seconds_between(start, end) * 1000).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    return (seconds_between(timestamp_literal(EPOCH), time) * 1_000_000).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_literal(EPOCH) + interval(MICROSECOND) * as_column(micros)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1970 to 9999."""
    return when(
        millis.between(0, LAST_EPOCH_MILLISECOND), from_epoch_micros(millis * 1000)
    )


def date_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def format_to_seconds(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring(as_column(time).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def period_label(time: ColumnOrName, width: timedelta) -> Column:
    """Format the start of the period containing ``time`` as a ``yyyy-MM-dd_HH-mm`` directory name.

    ``width`` must be a whole number of minutes.
    """
    start = substring(
        floor_time(time, width).cast("string"), 1, len("yyyy-MM-dd HH:mm")
    )
    return replace(replace(start, lit(" "), lit("_")), lit(":"), lit("-"))


def format_period_label(time: datetime, width: timedelta) -> str:
    """Return the same label as ``period_label`` for a Python ``datetime``."""
    return format_filename_time(time - (time - datetime.min) % width)[
        : len("yyyy-MM-dd_HH-mm")
    ]


def format_filename_time(time: datetime) -> str:
    """Format ``time`` as a filename whose lexicographic order matches chronological order."""
    return time.isoformat("_", "microseconds").replace(":", "-")


def parse_filename_time(filename: str) -> datetime:
    return datetime.strptime(filename, _FILENAME_TIME_FORMAT)
