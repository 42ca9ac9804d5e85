"""Data quality checks on the stored timesheet before payroll reads it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE
from shiftbook.functions.clock import legacy_minutes_between, truncating_divide
from shiftbook.functions.columns import (
    any_of,
    is_distinct_from,
    month_start,
    matching_condition_names,
    all_not_null,
)
from shiftbook.functions.rules import exception_status
from shiftbook.operators.assignments import merge_service_spans
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.joins import (
    join_effective_periods,
    join_null_safe,
    prepare_for_skew_join,
)
from shiftbook.operators.medians import value_counts, with_median
from shiftbook.operators.timesheet import get_complete_rows, normalise_timesheet
from shiftbook.schemas import (
    EMPLOYEE_DAY,
    IN_COLUMNS,
    OUT_COLUMNS,
    UNIT_EMPLOYEE,
    WORK_DAY,
)
from shiftbook.sources.tables import Tables

# Each stratum is ranked in 16 ** 3 buckets, keyed by the leading hex digits of the row hash.
_HASH_PREFIX_LENGTH = 3


def find_double_bookings(timesheet: DataFrame) -> DataFrame:
    """Return duplicate employee-days with their units and the minutes in excess of the largest row."""
    minutes = F.zeroifnull("regular_hours")
    per_unit = (
        normalise_timesheet(timesheet)
        .where(all_not_null(EMPLOYEE_DAY))
        .groupBy("employee_code", "tmsht_date", "master_ou")
        .agg(
            F.count("*").alias("rows"),
            F.sum(minutes).alias("sum"),
            F.max(minutes).alias("max"),
        )
    )
    return (
        per_unit.groupBy("employee_code", "tmsht_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sort_array(F.collect_list("master_ou")).alias("units"),
            F.sum("sum").alias("booked_minutes"),
            (F.sum("sum") - F.max("max")).alias("excess_minutes"),
        )
        .where(F.col("row_count") > 1)
    )


def double_counted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate employee-days in the timesheet, which could be paid twice."""
    return find_double_bookings(Tables(spark, data_dir).timesheet)


def _any_column_differs(first: str, *others: str) -> Column:
    return any_of(is_distinct_from(F.col(first), F.col(other)) for other in others)


def find_rule_violations(
    timesheet: DataFrame, assignments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return ``prim_guid`` and ``rule`` for each timesheet job rule that a stored row violates."""
    normalised = normalise_timesheet(timesheet)
    key_counts = normalised.where(all_not_null(WORK_DAY)).groupBy(WORK_DAY).count()
    invalid_keys = (
        join_effective_periods(
            key_counts, merge_service_spans(assignments), UNIT_EMPLOYEE, "left"
        )
        .select(
            *WORK_DAY,
            (F.col("count") > 1).alias("repeated"),
            F.col("valid_from").isNull().alias("unassigned"),
        )
        .where(F.col("repeated") | F.col("unassigned"))
    )
    time_in = F.col("tmsht_from_date")
    time_out = F.col("tmsht_to_date")
    expected_status = exception_status(time_in, time_out, F.col("shift"))
    violation_conditions = {
        "null_key": ~all_not_null(WORK_DAY),
        "repeated_key": F.col("repeated"),
        "no_assignment": F.col("unassigned"),
        "out_before_in": time_out < time_in,
        "copies_differ": _any_column_differs(*IN_COLUMNS)
        | _any_column_differs(*OUT_COLUMNS),
        "holiday_regular": F.col("is_holiday") & (F.col("regular_hours") != 0),
        "wrong_status": is_distinct_from(F.col("exception_status"), expected_status),
    }
    return (
        flag_holidays(normalised, holidays)
        .join(prepare_for_skew_join(invalid_keys), WORK_DAY, "left")
        .select(
            "prim_guid",
            F.explode(matching_condition_names(violation_conditions)).alias("rule"),
        )
    )


def timesheet_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the key, assignment, timestamps, holiday hours and status of every stored row."""
    tables = Tables(spark, data_dir)
    return find_rule_violations(tables.timesheet, tables.assignments, tables.holidays)


def compare_minute_formulas(timesheet: DataFrame) -> DataFrame:
    """Compare exact and legacy worked minutes for complete rows, per unit and month."""
    exact_minutes = F.col("worked_minutes")
    legacy_minutes = legacy_minutes_between(
        F.col("tmsht_from_date"), F.col("tmsht_to_date")
    )
    return (
        get_complete_rows(timesheet)
        .where(F.col("tmsht_date").isNotNull())
        .groupBy("master_ou", month_start("tmsht_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(exact_minutes).alias("exact_minutes"),
            F.sum(legacy_minutes).alias("legacy_minutes"),
            F.count_if(exact_minutes != legacy_minutes).alias("differing_rows"),
        )
    )


def legacy_minute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the minutes lost by truncating hours to seven decimal places, for migration sign-off."""
    return compare_minute_formulas(Tables(spark, data_dir).timesheet)


def find_outlier_days(
    timesheet: DataFrame,
    min_rows: int = 10,
    min_minutes: int = 60,
    mad_threshold: int = 5,
) -> DataFrame:
    """Return complete rows whose worked minutes are outliers for the employee.

    An outlier differs from the employee's median by more than ``min_minutes`` and by more than
    ``mad_threshold`` median absolute deviations (MAD). Employees with fewer than ``min_rows``
    complete rows are skipped.
    """
    employee_key = ["employee_code"]
    complete_rows = get_complete_rows(timesheet).where(all_not_null(employee_key))
    abs_deviation = F.abs(F.col("worked_minutes") - F.col("usual_minutes"))
    outlier_durations = (
        value_counts(complete_rows, employee_key, "worked_minutes")
        .withColumn(
            "rows", F.sum("occurrences").over(Window.partitionBy(*employee_key))
        )
        .where(F.col("rows") >= min_rows)
        .transform(with_median, employee_key, "worked_minutes", "usual_minutes")
        .withColumn("distance", abs_deviation)
        .transform(with_median, employee_key, "distance", "spread_minutes")
        .where(
            (abs_deviation > min_minutes)
            & (abs_deviation > mad_threshold * F.col("spread_minutes"))
        )
    )
    return complete_rows.join(
        outlier_durations, [*employee_key, "worked_minutes"]
    ).select(
        "prim_guid",
        *employee_key,
        "tmsht_date",
        "worked_minutes",
        "usual_minutes",
        "spread_minutes",
    )


def unusual_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored days that are unusually long or short for the employee as likely errors or abuse."""
    return find_outlier_days(Tables(spark, data_dir).timesheet)


def draw_stratified_sample(
    timesheet: DataFrame, seed: str, one_in_n: int = 50
) -> DataFrame:
    """Sample ``1 / one_in_n`` of the rows per unit and status, rounding up.

    Rows with the lowest SHA-256 of seed and row ID are selected. A stratum can contain a third of
    the table, so to avoid a full sort, rows are counted per hash-prefix bucket and only buckets that
    contribute to the sample are ranked.
    """
    stratum_keys = ["master_ou", "exception_status"]
    bucket_keys = [*stratum_keys, "slice"]
    hashed_rows = (
        normalise_timesheet(timesheet)
        .withColumn("digest", F.sha2(F.concat(F.lit(seed), "prim_guid"), 256))
        .withColumn("slice", F.substring("digest", 1, _HASH_PREFIX_LENGTH))
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    sampled_buckets = (
        hashed_rows.groupBy(bucket_keys)
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum_window),
                "rows_before": F.sum("count").over(stratum_window.orderBy("slice"))
                - F.col("count"),
            }
        )
        .withColumn(
            "drawn", truncating_divide(F.col("stratum_rows") + one_in_n - 1, one_in_n)
        )
        .where(F.col("rows_before") < F.col("drawn"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("digest")
    )
    return (
        join_null_safe(hashed_rows, sampled_buckets, bucket_keys)
        .withColumn("draw_no", F.col("rows_before") + rank_in_bucket)
        .where(F.col("draw_no") <= F.col("drawn"))
        .withColumn("weight", F.col("stratum_rows") / F.col("drawn"))
        .select("prim_guid", *stratum_keys, "stratum_rows", "draw_no", "weight")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF_DATE
) -> DataFrame:
    """Draw a stratified 2% sample that an auditor can reproduce from the run date and the row IDs."""
    return draw_stratified_sample(
        Tables(spark, data_dir).timesheet, f"{run_date.isoformat()}:"
    )
