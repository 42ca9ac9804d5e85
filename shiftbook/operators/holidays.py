"""Holiday calendar lookups. The same calendar applies to all units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the distinct non-null ``holiday_date`` values.

    There are fewer than four million possible dates, so the result is safe to broadcast.
    """
    return (
        holidays.where(F.col("holiday_date").isNotNull())
        .select("holiday_date")
        .distinct()
    )


def flag_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a non-null ``is_holiday`` flag based on ``attendance_date``."""
    holiday_dates = F.broadcast(get_holiday_dates(holidays))
    return days.join(
        holiday_dates, F.col("attendance_date") == F.col("holiday_date"), "left"
    ).select(*days.columns, F.col("holiday_date").isNotNull().alias("is_holiday"))
