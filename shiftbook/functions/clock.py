"""Arithmetic on wall-clock timestamps.

These helpers use addition and subtraction on ``timestamp_ntz`` values. ``date_trunc``,
``timestamp_diff`` and ``unix_timestamp`` are avoided because they depend on the session time zone,
so daylight saving transitions would change a day's minute totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
MINUTES_PER_DAY = 1440

_LEGACY_SCALE = 10**7


def _origin() -> Column:
    """Return a midnight earlier than all data, so truncating an offset from it equals flooring."""
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def truncating_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def interval_since_origin(timestamp: Column) -> Column:
    """Return the exact interval since a fixed origin. Unlike a timestamp, it can be negated."""
    return timestamp - _origin()


def seconds_since_origin(timestamp: Column) -> Column:
    """Return the whole seconds from a fixed origin to ``timestamp``, dropping any fraction."""
    return interval_since_origin(timestamp).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return signed seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return seconds_since_origin(end) - seconds_since_origin(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return signed whole minutes from ``start`` to ``end``, truncated toward zero."""
    return truncating_divide(seconds_between(start, end), SECONDS_PER_MINUTE)


def legacy_minutes_between(start: Column, end: Column) -> Column:
    """Like `minutes_between`, but via hours truncated to seven decimals, so 1,200 seconds yields 19."""
    scaled_hours = truncating_divide(
        seconds_between(start, end) * _LEGACY_SCALE, SECONDS_PER_HOUR
    )
    return truncating_divide(scaled_hours * 60, _LEGACY_SCALE)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a signed number of seconds to ``timestamp``. Returns null if either input is null."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add a signed number of minutes to ``timestamp``. Returns null if either input is null."""
    return timestamp + F.expr("INTERVAL 1 MINUTE") * minutes


def time_slot_index(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time slot containing ``timestamp``."""
    return truncating_divide(seconds_since_origin(timestamp), slot_seconds)


def slot_start(slot_index: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot identified by `time_slot_index`."""
    return add_seconds(_origin(), slot_index * slot_seconds)


def date_range_around(day: Column, days_before: int, days_after: int) -> Column:
    """Return an array of dates from ``day - days_before`` to ``day + days_after``, inclusive."""
    return F.array(*[day + offset for offset in range(-days_before, days_after + 1)])


def minute_of_day(timestamp: Column) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)
