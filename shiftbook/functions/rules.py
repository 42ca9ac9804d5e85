"""Daily attendance rules. A metric is null, not 0, when its condition is false or null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.functions.clock import add_minutes, minutes_between

# Daily exception status codes.
STATUS_OK = "EXOK"
STATUS_MISSED_IN = "EXMI"
STATUS_MISSED_OUT = "EXMO"
STATUS_ABSENT = "EXAB"

# Shift code for a rest day.
REST_DAY_SHIFT = "OFF"

# Punch directions.
IN = "IN"
OUT = "OUT"

MinuteDiffFn = Callable[[Column, Column], Column]


def worked_minutes(
    time_in: Column, time_out: Column, minute_diff: MinuteDiffFn = minutes_between
) -> Column:
    """Return minutes worked, including breaks: null if ``time_in`` is null, 0 if only ``time_out`` is null."""
    return minute_diff(time_in, F.coalesce(time_out, time_in))


def overtime_minutes(minutes_worked: Column, shift_minutes: Column) -> Column:
    """Return the minutes worked beyond the shift duration. No tolerance applies."""
    return F.when(minutes_worked > shift_minutes, minutes_worked - shift_minutes)


def late_minutes(
    time_in: Column,
    shift_start: Column,
    tolerance: Column,
    minute_diff: MinuteDiffFn = minutes_between,
) -> Column:
    """Return the full minutes from shift start to clock-in, if late by more than the tolerance."""
    return F.when(
        time_in > add_minutes(shift_start, tolerance), minute_diff(shift_start, time_in)
    )


def overstay_minutes(
    time_out: Column,
    shift_end: Column,
    tolerance: Column,
    minute_diff: MinuteDiffFn = minutes_between,
) -> Column:
    """Return the minutes stayed past shift end as a negative number, if the tolerance is exceeded.

    The standard rules store this as ``early_hours``, although it measures staying late.
    """
    return F.when(
        time_out > add_minutes(shift_end, tolerance), minute_diff(time_out, shift_end)
    )


def early_leave_minutes(
    time_out: Column,
    shift_end: Column,
    tolerance: Column,
    minute_diff: MinuteDiffFn = minutes_between,
) -> Column:
    """Return the full minutes from clock-out to shift end, if early by more than the tolerance."""
    return F.when(
        time_out < add_minutes(shift_end, -tolerance), minute_diff(time_out, shift_end)
    )


def is_working_shift(shift_code: Column) -> Column:
    """Return whether a shift code denotes a working day. Null input returns null."""
    return shift_code != REST_DAY_SHIFT


def is_absent(time_in: Column, time_out: Column, shift_code: Column) -> Column:
    """Return whether a working shift has neither a clock-in nor a clock-out."""
    return time_in.isNull() & time_out.isNull() & is_working_shift(shift_code)


def punch_status(time_in: Column, time_out: Column) -> Column:
    """Derive the daily status from the in and out times. A single punch counts as a missed clock-out."""
    return (
        F.when(time_out.isNull() | (time_out == time_in), STATUS_MISSED_OUT)
        .when(time_in.isNull(), STATUS_MISSED_IN)
        .otherwise(STATUS_OK)
    )


def exception_status(time_in: Column, time_out: Column, shift_code: Column) -> Column:
    """Return `STATUS_ABSENT` if the employee was absent, otherwise the `punch_status`."""
    absent = is_absent(time_in, time_out, shift_code)
    return F.when(absent, STATUS_ABSENT).otherwise(punch_status(time_in, time_out))
