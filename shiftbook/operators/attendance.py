"""Expected work days, actual attendance and absence flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy
from shiftbook.functions.rules import is_working_shift
from shiftbook.operators.assignments import merge_service_spans
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.joins import join_effective_periods, disable_broadcast
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.shifts import build_planned_days
from shiftbook.operators.timesheet import get_stored_times
from shiftbook.schemas import EMPLOYEE_DAY, UNIT_EMPLOYEE
from shiftbook.sources.tables import Tables


def get_expected_work_days(
    roster: DataFrame,
    deviations: DataFrame,
    assignments: DataFrame,
    holidays: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return rostered, non-holiday working days on which the employee has an authorised assignment in the unit."""
    working_days = (
        flag_holidays(build_planned_days(roster, deviations, policy), holidays)
        .where(is_working_shift(F.col("shift_code")) & ~F.col("is_holiday"))
        .drop("is_holiday")
    )
    return join_effective_periods(
        working_days, merge_service_spans(assignments), UNIT_EMPLOYEE, "left_semi"
    )


def attended_days(staged_punches: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Return the distinct (employee, date) pairs that have a punch or a stored time in any unit."""
    stored_times = get_stored_times(timesheet).where(
        F.coalesce("time_in", "time_out").isNotNull()
    )
    return (
        staged_punches.select(EMPLOYEE_DAY)
        .unionByName(stored_times.select(EMPLOYEE_DAY))
        .distinct()
    )


def mark_absent(days: DataFrame, attended: DataFrame) -> DataFrame:
    """Add an ``absent`` flag, which is true for days with no match in ``attended`` (see `attended_days`)."""
    attendance_flags = disable_broadcast(attended.withColumn("_seen", F.lit(True)))
    joined = days.join(attendance_flags, EMPLOYEE_DAY, "left")
    return joined.select(*days.columns, F.col("_seen").isNull().alias("absent"))


def attendance_record(tables: Tables) -> DataFrame:
    """Return every expected work day in the source tables, with its ``shift_code`` and ``absent`` flag."""
    expected_days = get_expected_work_days(
        tables.roster, tables.deviations, tables.assignments, tables.holidays
    )
    return mark_absent(
        expected_days, attended_days(stage_punches(tables.punches), tables.timesheet)
    )
