"""Aggregation of staged punches into work days with attendance metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy
from shiftbook.functions import rules
from shiftbook.functions.clock import MINUTES_PER_DAY, minutes_between
from shiftbook.functions.columns import get_bucket_count
from shiftbook.operators import nights
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.joins import repartition_to_match_buckets, disable_broadcast
from shiftbook.operators.shifts import get_minute_counter, resolve_shift
from shiftbook.operators.timesheet import get_stored_times
from shiftbook.schemas import EMPLOYEE_DAY, METRIC_COLUMNS, OVERTIME, WORK_DAY
from shiftbook.sources.folders import Materialiser, materialise
from shiftbook.sources.tables import Masters

TIME_COLUMNS = ["attendance_in_time", "attendance_out_time"]

# Columns of a measured day that feed the timesheet.
MEASURED_DAY_COLUMNS = [
    *WORK_DAY,
    *TIME_COLUMNS,
    "shift_code",
    *METRIC_COLUMNS,
    "exception_status",
]


def aggregate_daily_punches(staged_punches: DataFrame) -> DataFrame:
    """Compute ``punch_count``, ``first_punch`` and ``last_punch`` per employee and date."""
    return staged_punches.groupBy(EMPLOYEE_DAY).agg(
        F.count("*").alias("punch_count"),
        F.min("attendance_date_time").alias("first_punch"),
        F.max("attendance_date_time").alias("last_punch"),
    )


def bound_candidates(
    staged_punches: DataFrame, stored_times: DataFrame, by_direction: bool = False
) -> DataFrame:
    """Union the candidate ``time_in`` and ``time_out`` values from punches and `get_stored_times`.

    A stored clock-in is never a clock-out candidate, or vice versa. A punch is a candidate for both,
    unless ``by_direction`` is set, in which case its ``io_flag`` determines which.
    """
    punch_time = F.col("attendance_date_time")

    def get_candidate_time(direction: str) -> Column:
        return (
            F.when(F.col("io_flag") == direction, punch_time)
            if by_direction
            else punch_time
        )

    return staged_punches.select(
        *EMPLOYEE_DAY,
        get_candidate_time(rules.IN).alias("time_in"),
        get_candidate_time(rules.OUT).alias("time_out"),
        F.lit(True).alias("is_punch"),
    ).unionByName(
        stored_times.withColumn("is_punch", F.lit(False)), allowMissingColumns=True
    )


def aggregate_day_bounds(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the earliest clock-in and latest clock-out per employee and date, across all units.

    A single aggregation over punches and stored rows avoids a join between them, and partial
    aggregation reduces a burst of punches from one time clock to one row before the shuffle.
    """
    return candidates.groupBy(EMPLOYEE_DAY).agg(
        F.min("time_in").alias("attendance_in_time"),
        F.max("time_out").alias("attendance_out_time"),
        F.count_if("is_punch").alias("punch_count"),
        F.count_if(~F.col("is_punch")).alias("stored_rows"),
        *extra_aggs,
    )


def first_in_last_out(
    staged_punches: DataFrame, stored_times: DataFrame, by_direction: bool = False
) -> DataFrame:
    """Return the result of `aggregate_day_bounds` for days with at least one punch.

    If the stored rows are bucketed by employee, they are aggregated without a shuffle and joined to the punches.
    """
    if not get_bucket_count(stored_times):
        return aggregate_day_bounds(
            bound_candidates(staged_punches, stored_times, by_direction)
        ).where(F.col("punch_count") > 0)
    stored_bounds = stored_times.groupBy(EMPLOYEE_DAY).agg(
        F.min("time_in").alias("time_in"),
        F.max("time_out").alias("time_out"),
        F.count("*").alias("prior_rows"),
    )
    merged_cols = {
        "attendance_in_time": F.least("attendance_in_time", "time_in"),
        "attendance_out_time": F.greatest("attendance_out_time", "time_out"),
        "stored_rows": F.zeroifnull("prior_rows"),
    }
    punch_bounds = repartition_to_match_buckets(
        aggregate_day_bounds(
            bound_candidates(staged_punches, stored_times.limit(0), by_direction)
        ),
        stored_times,
    )
    return (
        punch_bounds.join(disable_broadcast(stored_bounds), EMPLOYEE_DAY, "left")
        .withColumns(merged_cols)
        .select(punch_bounds.columns)
    )


def update_where(
    rows: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    """Update columns on rows matching ``condition``. All expressions are evaluated against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def holiday_overtime(days: DataFrame) -> DataFrame:
    """Reclassify all minutes worked on a holiday as overtime and set regular minutes to zero."""
    updates = {
        "ot_hours": F.col("regular_hours").cast(OVERTIME),
        "regular_hours": F.lit(0),
    }
    return update_where(days, F.col("is_holiday"), updates)


def apply_rules(days: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add regular, overtime, late and early minutes and the status to days with clock time and shift columns.

    Regular minutes include overtime. Values that overflow their column type, which only happens
    with implausible timestamps, become null instead of failing the job.
    """
    count_minutes = get_minute_counter(policy)
    time_in, time_out = (F.col(name) for name in TIME_COLUMNS)
    shift_start = F.col("shift_start")
    shift_end = F.col("shift_end")
    shift_minutes = F.col("shift_minutes")
    tolerance = F.col("tolerance_minutes")
    if policy.punch_direction:
        # An OUT before the day's first IN belongs to an earlier interval.
        days = update_where(
            days, time_out < time_in, {"attendance_out_time": F.lit(None)}
        )
    if policy.true_early_leaving:
        early_leave = rules.early_leave_minutes(
            time_out, shift_end, tolerance, count_minutes
        )
        early_minutes = F.when((shift_minutes > 0) & (time_out > time_in), early_leave)
    else:
        early_minutes = rules.overstay_minutes(
            time_out, shift_end, tolerance, count_minutes
        )
    worked_minutes = rules.worked_minutes(time_in, time_out, count_minutes)
    return days.withColumn("regular_hours", worked_minutes.try_cast("int")).withColumns(
        {
            "ot_hours": rules.overtime_minutes(
                F.col("regular_hours"), shift_minutes
            ).cast(OVERTIME),
            "late_hours": rules.late_minutes(
                time_in, shift_start, tolerance, count_minutes
            ).try_cast("int"),
            "early_hours": early_minutes.try_cast("int"),
            "exception_status": rules.punch_status(time_in, time_out),
        }
    )


def may_overflow_minutes() -> Column:
    """Return whether the minutes between a day's clock and shift times could overflow a 32-bit integer."""
    timestamp_cols = [*TIME_COLUMNS, "shift_start"]
    return (
        minutes_between(F.least(*timestamp_cols), F.greatest(*timestamp_cols))
        >= 2**31 - 2 * MINUTES_PER_DAY
    )


def _aggregate_overnight_bounds(
    staged_punches: DataFrame, timesheet: DataFrame, cutoffs: DataFrame, policy: Policy
) -> DataFrame:
    """Reassign times to their shift's start date and return the bounds selected by `find_days_to_reprocess`."""
    reassigned = nights.reassign_overnight_punches(
        staged_punches, cutoffs
    ), nights.reassign_overnight_stored_times(timesheet, cutoffs)
    candidates = bound_candidates(*reassigned, policy.punch_direction)
    return nights.find_days_to_reprocess(
        aggregate_day_bounds(candidates, F.bool_or("gives").alias("gives"))
    )


def _resolve_empty_day_status(days: DataFrame) -> DataFrame:
    """Set the status of days whose times were all reassigned to the previous overnight shift.

    The status is absent if work was expected, and OK otherwise.
    """
    is_empty = (F.col("punch_count") == 0) & F.coalesce(*TIME_COLUMNS).isNull()
    is_work_day = rules.is_working_shift(F.col("shift_code")) & ~F.col("is_holiday")
    return update_where(
        days,
        is_empty,
        {
            "exception_status": F.when(is_work_day, rules.STATUS_ABSENT).otherwise(
                rules.STATUS_OK
            )
        },
    )


def measure_days(
    staged_punches: DataFrame,
    timesheet: DataFrame,
    masters: Masters,
    policy: Policy = STANDARD_POLICY,
    hold: Materialiser = materialise,
) -> DataFrame:
    """Compute attendance metrics for each unit, employee and date with a punch and an authorised assignment.

    Existing timesheet times are included, so a late-arriving punch extends its day's bounds. With
    ``overnight_shifts``, stored days that have times reassigned to or from a day with punches are
    also reprocessed and flagged as ``mended``.
    """
    if policy.overnight_shifts:
        employee_days = staged_punches.select(EMPLOYEE_DAY).union(
            get_stored_times(timesheet).select(EMPLOYEE_DAY)
        )
        cutoffs = hold(nights.compute_overnight_cutoffs(employee_days, masters, policy))
        bounds = _aggregate_overnight_bounds(staged_punches, timesheet, cutoffs, policy)
    else:
        bounds = first_in_last_out(
            staged_punches, get_stored_times(timesheet), policy.punch_direction
        )
        bounds = bounds.withColumn("mended", F.lit(False))
    days = (
        join_assignment(bounds, masters.assignments)
        .transform(
            resolve_shift, masters.roster, masters.deviations, masters.shifts, policy
        )
        .transform(apply_rules, policy)
        .transform(flag_holidays, masters.holidays)
        .transform(holiday_overtime)
    )
    return _resolve_empty_day_status(days) if policy.overnight_shifts else days
