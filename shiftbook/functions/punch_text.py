"""Parsing and validation of the date and time strings sent by time clocks.

Spark's casts accept many formats the clocks should never send (``2024-1``, time zone suffixes,
control characters), so strings are validated with a regex and casts are used only for conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLIEST_DATE = date(1753, 1, 1)

_TIME_PATTERN = r"(?:[01]\d|2[0-3]|\d):[0-5]\d(?::[0-5]\d(?:\.\d{1,3})?)?"
_DATE_PATTERN = rf"\d\d\d\d-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?"

# Formats sent by misconfigured clocks: dd/MM/yyyy, yyyyMMdd and h:mm:ss with AM or PM.
_DAY_FIRST_DATE_PATTERN = r"(\d\d)/(\d\d)/(\d{4})"
_COMPACT_DATE_PATTERN = r"(\d{4})(\d\d)(\d\d)"
_TWELVE_HOUR_TIME_PATTERN = r"(0?[1-9]|1[0-2])(:[0-5]\d:[0-5]\d) [AP]M"


def _whole(pattern: str) -> str:
    """Anchor a regex to match the entire string. Avoids ``$``, which allows a trailing newline."""
    return rf"\A{pattern}\z"


def extract_date_text(text: Column) -> Column:
    """Trim a date string and drop its optional time component."""
    return F.substring(F.trim(text), 1, 10)


def cast_date(text: Column) -> Column:
    """Cast a valid date string to a date, ignoring surrounding spaces and any time component."""
    return text.try_cast("date")


def combine_date_time(day: Column, time_text: Column) -> Column:
    """Combine a date-only value and a valid time string into a timestamp. A null or blank time means midnight."""
    return F.concat_ws(" ", day, F.trim(time_text)).try_cast("timestamp_ntz")


def is_valid_date(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-dd`` calendar date with an optional time. Null input returns null."""
    is_in_range = F.coalesce(cast_date(text) >= F.lit(EARLIEST_DATE), text.isNull())
    return F.trim(text).rlike(_whole(_DATE_PATTERN)) & is_in_range


def is_valid_time(text: Column) -> Column:
    """Check for ``H:mm`` with optional seconds and milliseconds. Null input returns null."""
    return F.trim(text).rlike(_whole(_TIME_PATTERN))


def is_valid_time_or_blank(text: Column) -> Column:
    """Check that a punch time is either valid or blank. Null input returns null."""
    return is_valid_time(text) | (F.trim(text) == "")


def normalize_date_text(text: Column) -> Column:
    """Convert ``dd/MM/yyyy`` and ``yyyyMMdd`` to ``yyyy-MM-dd``. Other strings are only trimmed."""
    reordered = F.regexp_replace(
        F.trim(text), _whole(_DAY_FIRST_DATE_PATTERN), "$3-$2-$1"
    )
    return F.regexp_replace(reordered, _whole(_COMPACT_DATE_PATTERN), "$1-$2-$3")


def normalize_time_text(text: Column) -> Column:
    """Convert an AM/PM time to 24-hour format. Other strings are only trimmed."""
    trimmed = F.trim(text)
    pattern = _whole(_TWELVE_HOUR_TIME_PATTERN)
    pm_offset = F.when(trimmed.endswith("PM"), 12).otherwise(0)
    hour = F.regexp_extract(trimmed, pattern, 1).try_cast("int") % 12 + pm_offset
    time_24h = F.format_string("%02d%s", hour, F.regexp_extract(trimmed, pattern, 2))
    return F.when(trimmed.rlike(pattern), time_24h).otherwise(trimmed)
