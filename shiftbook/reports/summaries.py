"""Timesheet aggregations for attendance registers and dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions import rules
from shiftbook.functions.columns import (
    is_distinct_from,
    month_start,
    all_not_null,
    total,
)
from shiftbook.operators.holidays import get_holiday_dates
from shiftbook.operators.joins import disable_broadcast
from shiftbook.operators.shifts import roster_entries
from shiftbook.operators.timesheet import normalise_timesheet
from shiftbook.schemas import OVERTIME_TOTAL, UNIT_EMPLOYEE, WORK_DAY
from shiftbook.sources.tables import Tables

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def _day_bitmask(condition: Column, date_column: str = "attendance_date") -> Column:
    """Aggregate the days of the month that match ``condition`` into a bitmask."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(date_column)
    )
    return F.bit_or(F.when(condition, bit))


def build_monthly_register(
    timesheet: DataFrame, roster: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build a string of daily attendance marks for each unit, employee and month in the timesheet.

    Marks in order of precedence: P present, M missed punch, A absent, H holiday, O rest day.
    Any other day gets a hyphen.
    """
    group_keys = [*UNIT_EMPLOYEE, month_start("attendance_date")]
    status = F.col("exception_status")
    status_masks = (
        normalise_timesheet(timesheet)
        .where(all_not_null(WORK_DAY))
        .groupBy(group_keys)
        .agg(
            _day_bitmask(status == rules.STATUS_OK).alias("P"),
            _day_bitmask(
                status.isin(rules.STATUS_MISSED_IN, rules.STATUS_MISSED_OUT)
            ).alias("M"),
            _day_bitmask(status == rules.STATUS_ABSENT).alias("A"),
        )
    )
    always_true = F.lit(True)
    rest_days = roster_entries(roster).where(
        F.col("shift_code") == rules.REST_DAY_SHIFT
    )
    rest_day_masks = rest_days.groupBy(group_keys).agg(
        _day_bitmask(always_true).alias("O")
    )
    holiday_masks = (
        get_holiday_dates(holidays)
        .groupBy(month_start("holiday_date"))
        .agg(_day_bitmask(always_true, "holiday_date").alias("H"))
    )

    def get_mark(day: Column) -> Column:
        candidates = [F.when(F.bit_get(letter, day) == 1, letter) for letter in "PMAHO"]
        return F.coalesce(*candidates, F.lit("-"))

    days = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))
    marks_to_count = {"present_days": "P", "missed_days": "M", "absent_days": "A"}
    return (
        status_masks.join(
            disable_broadcast(rest_day_masks), [*UNIT_EMPLOYEE, "month_start"], "left"
        )
        .join(
            F.broadcast(holiday_masks), "month_start", "left"
        )  # Safe to broadcast: one row per month.
        .select(
            *UNIT_EMPLOYEE,
            "month_start",
            F.array_join(F.transform(days, get_mark), "").alias("marks"),
        )
        .withColumns(
            {
                name: F.regexp_count("marks", F.lit(mark))
                for name, mark in marks_to_count.items()
            }
        )
    )


def muster_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly attendance register, with one mark per employee and day."""
    tables = Tables(spark, data_dir)
    return build_monthly_register(tables.timesheet, tables.roster, tables.holidays)


def build_attendance_cube(timesheet: DataFrame) -> DataFrame:
    """Build a cube of attendance totals and rates over unit, month and shift.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (unit 4, month 2, shift 1).
    Rows are pre-aggregated per employee before the cube expands them into eight grouping sets.
    """
    dimensions = ["master_ou", "month_start", "shift"]
    per_employee = (
        normalise_timesheet(timesheet)
        .groupBy("master_ou", month_start("tmsht_date"), "shift", "employee_code")
        .agg(
            F.count("*").alias("days"),
            F.sum("regular_hours").alias("regular"),
            F.sum("ot_hours").alias("overtime"),
            F.count_if(F.col("late_hours") > 0).alias("late"),
            F.count_if(
                is_distinct_from(F.col("exception_status"), F.lit(rules.STATUS_OK))
            ).alias("exceptions"),
        )
    )
    metrics = {
        "day_rows": F.sum("days"),
        "employees": F.count_distinct("employee_code"),
        "regular_minutes": total("regular"),
        "ot_minutes": total("overtime").cast(OVERTIME_TOTAL),
        "late_share": F.sum("late") / F.sum("days"),
        "exception_share": F.sum("exceptions") / F.sum("days"),
    }
    return (
        per_employee.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def unit_attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the timesheet by unit, month and shift, with every subtotal and the grand total."""
    return build_attendance_cube(Tables(spark, data_dir).timesheet)


def rank_lateness(timesheet: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` employees by late minutes per unit and month, counting duplicate days once."""
    rank_window = Window.partitionBy("master_ou", "month_start").orderBy(
        F.desc("late_minutes"), F.desc("late_days"), "employee_code"
    )
    metric_columns = ["late_days", "late_minutes", "worst_minutes"]
    return (
        normalise_timesheet(timesheet)
        .where((F.col("late_hours") > 0) & all_not_null(WORK_DAY))
        .groupBy(WORK_DAY)
        .agg(F.max("late_hours").alias("minutes"))
        .groupBy(*UNIT_EMPLOYEE, month_start("attendance_date"))
        .agg(
            F.count("*").alias("late_days"),
            F.sum("minutes").alias("late_minutes"),
            F.max("minutes").alias("worst_minutes"),
        )
        .withColumn("late_rank", F.row_number().over(rank_window))
        .where(F.col("late_rank") <= top_n)
        .select(
            "master_ou", "month_start", "late_rank", "employee_code", *metric_columns
        )
    )


def top_late_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten employees with the most late minutes in each unit and month."""
    return rank_lateness(Tables(spark, data_dir).timesheet)


def estimate_worked_percentiles(timesheet: DataFrame) -> DataFrame:
    """Estimate percentiles of regular minutes per unit and shift, using only positive values."""
    estimates = F.percentile_approx(
        "regular_hours", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        normalise_timesheet(timesheet)
        .where(F.col("regular_hours") > 0)
        .groupBy("master_ou", "shift")
        .agg(F.count("*").alias("day_rows"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def approx_worked_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of working day length per unit and shift."""
    return estimate_worked_percentiles(Tables(spark, data_dir).timesheet)
