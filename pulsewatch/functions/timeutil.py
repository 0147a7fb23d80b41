"""Time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_c(col))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, with microsecond fraction, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def add_seconds(col, seconds: float) -> Column:
    """Timestamp ``col`` shifted by a fixed number of seconds."""
    return F.timestamp_micros(micros(col) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def floor_multiple(value: Column, step: int) -> Column:
    """The largest multiple of ``step`` not above an integer ``value``, in exact integer arithmetic."""
    return value - F.pmod(value, F.lit(int(step)))


def floor_time(col, seconds: int) -> Column:
    """Cut a timestamp down to a multiple of ``seconds`` after the epoch (UTC)."""
    return F.timestamp_micros(floor_multiple(micros(col), int(seconds) * MICROS_PER_SECOND))


def ceil_time(col, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` after the epoch (UTC)."""
    step = int(seconds) * MICROS_PER_SECOND
    return F.timestamp_micros(-floor_multiple(-micros(col), step))


def utc_hour(col) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_time(col, 3600)


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp."""
    day = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date((floor_multiple(micros(col), day) / F.lit(day)).cast("int"))


def format_utc(col, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_c(col), F.current_timezone()), pattern)


def bucket_of(col, width_micros: int) -> Column:
    """Index of the fixed-width time bucket a timestamp falls in (exact integer division)."""
    width = int(width_micros)
    return (floor_multiple(micros(col), width) / F.lit(width)).cast("long")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
