"""Views of the stored timesheet shared by several jobs and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.clock import minutes_between
from shiftbook.functions.columns import employee_join_key, all_not_null
from shiftbook.schemas import EMPLOYEE_DAY

# The status of rows approved for payroll.
APPROVED = "AUTH"

_CODE_COLUMNS = ["shift", "exception_status", "timesheet_status"]


def with_day_key(timesheet: DataFrame) -> DataFrame:
    """Trim the employee code and copy the timesheet date to ``attendance_date``."""
    return timesheet.withColumns(
        {
            "employee_code": employee_join_key(timesheet),
            "attendance_date": F.col("tmsht_date"),
        }
    )


def normalise_timesheet(timesheet: DataFrame) -> DataFrame:
    """Apply `with_day_key` and trim the remaining code columns."""
    return with_day_key(timesheet).withColumns(
        {name: F.rtrim(name) for name in _CODE_COLUMNS}
    )


def get_stored_times(timesheet: DataFrame) -> DataFrame:
    """Return the employee, date, ``time_in`` and ``time_out`` of rows with a non-null employee and date."""
    return (
        normalise_timesheet(timesheet)
        .where(all_not_null(EMPLOYEE_DAY))
        .select(
            *EMPLOYEE_DAY,
            F.col("tmsht_from_date").alias("time_in"),
            F.col("tmsht_to_date").alias("time_out"),
        )
    )


def get_complete_rows(timesheet: DataFrame) -> DataFrame:
    """Return the `normalise_timesheet` rows whose out time is after their in time, adding ``worked_minutes``."""
    time_in = F.col("tmsht_from_date")
    time_out = F.col("tmsht_to_date")
    complete = normalise_timesheet(timesheet).where(time_out > time_in)
    return complete.withColumn("worked_minutes", minutes_between(time_in, time_out))
