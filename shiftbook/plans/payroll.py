"""The monthly payroll extract."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.columns import (
    is_distinct_from,
    month_start,
    all_not_null,
    total,
)
from shiftbook.functions.rules import STATUS_OK
from shiftbook.operators.timesheet import APPROVED, normalise_timesheet
from shiftbook.schemas import (
    DATE,
    LONG,
    OVERTIME_TOTAL,
    TEXT,
    UNIT_EMPLOYEE,
    WORK_DAY,
    columns,
)
from shiftbook.sources.store import Table
from shiftbook.sources.tables import TIMESHEET, Tables

PAYROLL_EXTRACT = Table(
    "payroll_extract",
    columns(
        master_ou=LONG,
        employee_code=TEXT,
        month_start=DATE,
        booked_days=LONG,
        exception_days=LONG,
        late_days=LONG,
        regular_minutes=LONG,
        ot_minutes=OVERTIME_TOTAL,
        late_minutes=LONG,
    ),
    dated_by="month_start",
    grain="month",
)


def compute_payroll_totals(timesheet: DataFrame) -> DataFrame:
    """Aggregate approved days and their stored minutes per unit, employee and month.

    Rows are deduplicated by work day, keeping the highest ``row_version`` and breaking ties by lowest ID.
    """
    dedup_window = Window.partitionBy(*WORK_DAY).orderBy(
        F.desc_nulls_last("row_version"), "prim_guid"
    )
    return (
        normalise_timesheet(timesheet)
        .where((F.col("timesheet_status") == APPROVED) & all_not_null(WORK_DAY))
        .withColumn("place", F.row_number().over(dedup_window))
        .where(F.col("place") == 1)
        .groupBy(*UNIT_EMPLOYEE, month_start("attendance_date"))
        .agg(
            F.count("*").alias("booked_days"),
            F.count_if(
                is_distinct_from(F.col("exception_status"), F.lit(STATUS_OK))
            ).alias("exception_days"),
            F.count_if(F.col("late_hours") > 0).alias("late_days"),
            total("regular_hours").alias("regular_minutes"),
            total("ot_hours").alias("ot_minutes"),
            total("late_hours").alias("late_minutes"),
        )
    )


def monthly_payroll_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each employee's approved days and minutes per unit, partitioned by month.

    Uses the store's timesheet if it has one. Months present in the timesheet overwrite the matching
    partitions of any earlier extract. Returns the extract as written.
    """
    store = Tables(spark, data_dir).store(store_dir)
    with store.update() as update:
        timesheet = update.read(TIMESHEET)
        months = PAYROLL_EXTRACT.periods_of(timesheet.select("tmsht_date"))
        update.replace(PAYROLL_EXTRACT, compute_payroll_totals(timesheet), months)
    return store.read(PAYROLL_EXTRACT, months)
