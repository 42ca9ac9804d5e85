"""Reports on working-time compliance and work eligible for premium pay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.config import Policy
from shiftbook.functions.clock import minutes_between
from shiftbook.functions.columns import month_start, all_not_null, total
from shiftbook.functions.rules import REST_DAY_SHIFT, is_working_shift
from shiftbook.operators.attendance import attended_days
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.sequences import find_consecutive_date_ranges
from shiftbook.operators.shifts import join_shift, build_planned_days
from shiftbook.operators.timesheet import get_complete_rows
from shiftbook.schemas import EMPLOYEE_DAY, UNIT_EMPLOYEE
from shiftbook.sources.tables import Tables


def aggregate_worked_days(timesheet: DataFrame) -> DataFrame:
    """Aggregate complete rows by employee and date, across units to avoid double counting."""
    return (
        get_complete_rows(timesheet)
        .where(all_not_null(EMPLOYEE_DAY))
        .groupBy(EMPLOYEE_DAY)
        .agg(
            minutes_between(F.min("tmsht_from_date"), F.max("tmsht_to_date")).alias(
                "day_minutes"
            ),
            F.bool_or(F.col("shift").eqNullSafe(REST_DAY_SHIFT)).alias("is_rest_day"),
        )
    )


def aggregate_premium_work(timesheet: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sum the days and minutes worked on holidays and rest days per employee and month.

    A day that is both counts only as a holiday.
    """
    is_holiday = F.col("is_holiday")
    minutes = F.col("day_minutes")
    return (
        flag_holidays(aggregate_worked_days(timesheet), holidays)
        .where(is_holiday | F.col("is_rest_day"))
        .groupBy("employee_code", month_start("attendance_date"))
        .agg(
            F.count_if(is_holiday).alias("holiday_days"),
            total(F.when(is_holiday, minutes)).alias("holiday_minutes"),
            F.count_if(~is_holiday).alias("rest_days"),
            total(F.when(~is_holiday, minutes)).alias("rest_minutes"),
        )
    )


def holiday_and_rest_day_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise work on holidays and rest days, the basis for premium pay or days off in lieu."""
    tables = Tables(spark, data_dir)
    return aggregate_premium_work(tables.timesheet, tables.holidays)


def find_long_weeks(timesheet: DataFrame, limit_minutes: int = 48 * 60) -> DataFrame:
    """Return worked days whose rolling total over seven calendar days exceeds ``limit_minutes``."""
    week_window = (
        Window.partitionBy("employee_code")
        .orderBy(F.unix_date("tmsht_date"))
        .rangeBetween(-6, 0)
    )
    return (
        aggregate_worked_days(timesheet)
        .select(
            "employee_code", F.col("attendance_date").alias("tmsht_date"), "day_minutes"
        )
        .withColumns(
            {
                "week_minutes": F.sum("day_minutes").over(week_window),
                "week_days": F.count("*").over(week_window),
            }
        )
        .where(F.col("week_minutes") > limit_minutes)
    )


def rolling_week_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every day on which an employee has worked more than 48 hours in seven days."""
    return find_long_weeks(Tables(spark, data_dir).timesheet)


def find_streaks(attendance: DataFrame, min_days: int = 7) -> DataFrame:
    """Return streaks of at least ``min_days`` consecutive `attended_days` per employee."""
    streaks = find_consecutive_date_ranges(
        attendance, ["employee_code"], "attendance_date"
    ).where(F.col("days") >= min_days)
    return streaks.toDF("employee_code", "streak_from", "streak_to", "streak_days")


def consecutive_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who attended on seven or more consecutive days."""
    tables = Tables(spark, data_dir)
    return find_streaks(attended_days(stage_punches(tables.punches), tables.timesheet))


def find_short_rests(
    planned_days: DataFrame, shifts: DataFrame, min_minutes: int = 11 * 60
) -> DataFrame:
    """Return planned shifts that start less than ``min_minutes`` after the previous day's shift ends."""
    attendance_date = F.col("attendance_date")
    previous_shift = F.lag(F.struct(attendance_date, "shift_code", "shift_end"))
    return (
        join_shift(planned_days, shifts, Policy(overnight_shifts=True))
        .where(is_working_shift(F.col("shift_code")) & (F.col("shift_minutes") > 0))
        .withColumn(
            "before",
            previous_shift.over(
                Window.partitionBy(*UNIT_EMPLOYEE).orderBy(attendance_date)
            ),
        )
        .where(F.col("before.attendance_date") == attendance_date - 1)
        .select(
            *UNIT_EMPLOYEE,
            attendance_date.alias("schedule_date"),
            F.col("before.shift_code").alias("previous_shift"),
            "shift_code",
            F.col("before.shift_end").alias("previous_end"),
            "shift_start",
            minutes_between(F.col("before.shift_end"), F.col("shift_start"))
            .cast("int")
            .alias("rest_minutes"),
        )
        .where(F.col("rest_minutes") < min_minutes)
    )


def short_rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled rest periods of under eleven hours between shifts, after applying deviations."""
    tables = Tables(spark, data_dir)
    return find_short_rests(
        build_planned_days(tables.roster, tables.deviations), tables.shifts
    )
