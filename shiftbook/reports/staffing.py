"""Staffing reports: headcount, shift coverage and absences per unit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.config import PERIOD_END, PERIOD_START
from shiftbook.operators.assignments import merge_service_spans, get_spans_in_period
from shiftbook.operators.attendance import attendance_record
from shiftbook.schemas import UNIT_EMPLOYEE
from shiftbook.sources.tables import Tables


def assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the assignment history into continuous service spans per unit and employee."""
    return (
        merge_service_spans(Tables(spark, data_dir).assignments)
        .where(F.col("master_ou").isNotNull())
        .withColumnsRenamed({"valid_from": "span_from", "valid_to": "span_to"})
    )


def compute_headcount(assignments: DataFrame, start: date, end: date) -> DataFrame:
    """Compute headcount, joiners and leavers per unit for each date in a period.

    Headcount is a running total over span boundaries, which avoids exploding spans into daily rows.
    """
    unit_day_keys = ["master_ou", "calendar_date"]
    calendar_date = F.col("calendar_date")
    is_span_start = F.col("edge") == "first_day"
    spans = get_spans_in_period(assignments, start, end)
    boundary_counts = (
        spans.unpivot(
            ["master_ou", "valid_from", "valid_to"],
            ["first_day", "last_day"],
            "edge",
            "calendar_date",
        )
        .groupBy(unit_day_keys)
        .agg(
            F.count_if(is_span_start).alias("opened"),
            F.count_if(~is_span_start).alias("closed"),
            F.count_if(is_span_start & (calendar_date == F.col("valid_from"))).alias(
                "joiners"
            ),
            F.count_if(~is_span_start & (calendar_date == F.col("valid_to"))).alias(
                "leavers"
            ),
        )
    )
    exploded_dates = F.explode(F.sequence(F.lit(start), F.lit(end)))
    date_spine = (
        boundary_counts.select("master_ou")
        .distinct()
        .withColumn("calendar_date", exploded_dates)
    )
    running_window = Window.partitionBy("master_ou").orderBy(calendar_date)
    headcount = F.sum(F.col("opened") - F.col("closed")).over(running_window) + F.col(
        "closed"
    )
    return (
        date_spine.join(boundary_counts, unit_day_keys, "left")
        .fillna(0)
        .select(*unit_day_keys, headcount.alias("headcount"), "joiners", "leavers")
    )


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report the authorised headcount, joiners and leavers of each unit for every day of a period."""
    return compute_headcount(Tables(spark, data_dir).assignments, start, end)


def compute_shift_coverage(attendance: DataFrame) -> DataFrame:
    """Count scheduled, present and absent employees per unit, date and shift in an `attendance_record`."""
    return (
        attendance.groupBy(
            "master_ou", F.col("attendance_date").alias("schedule_date"), "shift_code"
        )
        .agg(
            F.count("*").alias("due"),
            F.count_if(~F.col("absent")).alias("attended"),
            F.count_if("absent").alias("absent"),
        )
        .withColumn("coverage", F.col("attended") / F.col("due"))
    )


def shift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned with actual staffing per unit, day and shift."""
    return compute_shift_coverage(attendance_record(Tables(spark, data_dir)))


def find_absence_spells(attendance: DataFrame) -> DataFrame:
    """Group the absent days in an `attendance_record` into spells by return-to-work date."""
    employee_window = Window.partitionBy(*UNIT_EMPLOYEE)
    attendance_date = F.col("attendance_date")
    lookahead_window = employee_window.orderBy(attendance_date.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        attendance.withColumn(
            "returned_on",
            F.min(F.when(~F.col("absent"), attendance_date)).over(lookahead_window),
        )
        .where("absent")
        .groupBy(*UNIT_EMPLOYEE, "returned_on")
        .agg(
            F.min(attendance_date).alias("spell_from"),
            F.max(attendance_date).alias("spell_to"),
            F.count("*").alias("absent_days"),
        )
        .withColumn(
            "spell_no", F.row_number().over(employee_window.orderBy("spell_from"))
        )
        .select(
            *UNIT_EMPLOYEE,
            "spell_from",
            "spell_to",
            "absent_days",
            "spell_no",
            "returned_on"
        )
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group absent days into spells that continue across rest days and holidays."""
    return find_absence_spells(attendance_record(Tables(spark, data_dir)))
