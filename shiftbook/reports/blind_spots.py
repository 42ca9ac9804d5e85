"""Reports on attendance that the timesheet job drops, misses or miscalculates under the standard rules."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import CORRECTED_POLICY, Policy
from shiftbook.functions import rules
from shiftbook.functions.clock import (
    MINUTES_PER_DAY,
    add_minutes,
    add_seconds,
    date_range_around,
    minutes_between,
)
from shiftbook.functions.columns import is_distinct_from, all_not_null
from shiftbook.operators.assignments import (
    get_assignment_periods,
    join_assignment,
    max_valid_to,
)
from shiftbook.operators.days import (
    TIME_COLUMNS,
    apply_rules,
    bound_candidates,
    aggregate_day_bounds,
    first_in_last_out,
    aggregate_daily_punches,
)
from shiftbook.operators.intervals import MAX_INTERVAL_SECONDS
from shiftbook.operators.joins import (
    join_effective_periods,
    disable_broadcast,
    prepare_for_skew_join,
)
from shiftbook.operators.nights import (
    NIGHT_MARGIN,
    split_overnight_rows,
    compute_overnight_cutoffs,
)
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.sequences import asof_join_forward
from shiftbook.operators.shifts import (
    join_shift,
    override_shift,
    build_planned_days,
    resolve_shift,
    get_shift_definitions,
)
from shiftbook.operators.timesheet import normalise_timesheet, get_stored_times
from shiftbook.schemas import EMPLOYEE_DAY, UNIT_EMPLOYEE, WORK_DAY
from shiftbook.sources.folders import (
    Materialiser,
    materialise,
    materialise_with_scratch,
)
from shiftbook.sources.tables import Masters, Tables

# Maximum number of time-of-day bucket boundaries. Above this, fall back to each day's distinct punch times.
MAX_DAY_CUTS = 32


def classify_days_by_direction(
    planned_days: DataFrame, staged: DataFrame, timesheet: DataFrame
) -> DataFrame:
    """Return each planned day with its first IN, last OUT and the resulting exception status."""
    bounds = aggregate_day_bounds(
        bound_candidates(staged, get_stored_times(timesheet), by_direction=True)
    )
    status = rules.exception_status(*map(F.col, TIME_COLUMNS), F.col("shift_code"))
    return planned_days.join(disable_broadcast(bounds), EMPLOYEE_DAY, "left").select(
        *WORK_DAY, "shift_code", *TIME_COLUMNS, status.alias("exception_status")
    )


def exception_status_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every rostered day by the direction of its punches.

    The timesheet job ignores direction and only processes days with punches, so it can never report
    a missed IN or an absence.
    """
    tables = Tables(spark, data_dir)
    planned_days = build_planned_days(tables.roster, tables.deviations)
    return classify_days_by_direction(
        planned_days, stage_punches(tables.punches), tables.timesheet
    )


def find_unassigned_days(staged: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return punched days without an authorised assignment, with the reason and the last authorised end date."""
    employee_key = ["employee_code"]
    periods = get_assignment_periods(assignments)
    longest_periods = periods.groupBy(*employee_key, "authorised", "valid_from").agg(
        max_valid_to()
    )
    end_dates = periods.where("authorised").select(*employee_key, "valid_to").distinct()
    known_employees = periods.select(
        *employee_key, F.lit(True).alias("known")
    ).distinct()
    days = join_effective_periods(
        aggregate_daily_punches(staged),
        longest_periods.where("authorised"),
        employee_key,
        "left_anti",
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_employee")
        .when(F.col("rows_in_force") > 0, "not_authorised")
        .otherwise("not_in_force")
    )
    prior_end_date = F.when(
        F.col("valid_to") < F.col("attendance_date"), F.col("valid_to")
    )
    return (
        join_effective_periods(days, longest_periods, employee_key, "left")
        .groupBy(days.columns)
        .agg(F.count("valid_from").alias("rows_in_force"))
        .join(known_employees, employee_key, "left")
        .join(end_dates, employee_key, "left")
        .groupBy(
            *EMPLOYEE_DAY,
            reason.alias("reason"),
            "punch_count",
            "first_punch",
            "last_punch",
        )
        .agg(F.max(prior_end_date).alias("last_authorised_end"))
    )


def unassigned_punch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the punched days that the timesheet job drops because they have no authorised assignment."""
    tables = Tables(spark, data_dir)
    return find_unassigned_days(stage_punches(tables.punches), tables.assignments)


def find_early_leavers(days: DataFrame) -> DataFrame:
    """Return complete days that ended earlier than the tolerance allows. ``days`` needs time and shift columns."""
    return (
        apply_rules(days, Policy(true_early_leaving=True))
        .withColumnRenamed("early_hours", "early_minutes")
        .where(F.col("early_minutes").isNotNull())
        .select(
            *WORK_DAY, "shift_code", "shift_end", "attendance_out_time", "early_minutes"
        )
    )


def early_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who left before their shift ended; the stored ``early_hours`` measures the opposite."""
    tables = Tables(spark, data_dir).on_punched_dates()
    return (
        first_in_last_out(
            stage_punches(tables.punches), get_stored_times(tables.timesheet)
        )
        .transform(join_assignment, tables.assignments)
        .transform(resolve_shift, tables.roster, tables.deviations, tables.shifts)
        .transform(find_early_leavers)
    )


def _night_window() -> tuple[Column, Column]:
    window_end = add_seconds(
        add_minutes(F.col("shift_end"), MINUTES_PER_DAY), NIGHT_MARGIN
    )
    return add_seconds(F.col("shift_start"), -NIGHT_MARGIN), window_end


def _time_since_midnight(time: Column) -> Column:
    return time - time.cast("date").cast("timestamp_ntz")


def _collect_boundary_candidates(staged: DataFrame, shifts: DataFrame) -> DataFrame:
    """Collect the punch ``times`` per employee-day that could be the first or last of a night shift.

    The start and end times of all night-shift windows split a day into buckets. Each bucket lies entirely
    inside or outside any window, so only its earliest and latest punches are needed.
    """
    midnight = F.lit("2000-01-02").cast("timestamp_ntz")
    punch_time = F.col("attendance_date_time")
    shift_times = {
        "shift_start": midnight + F.col("starts_after"),
        "shift_end": midnight + F.col("ends_after"),
    }
    night_shifts = (
        get_shift_definitions(shifts)
        .where(F.col("shift_minutes") < 0)
        .withColumns(shift_times)
    )
    window_bounds = night_shifts.select(
        F.explode(F.array(*map(_time_since_midnight, _night_window())))
    ).distinct()
    boundaries = sorted(
        {
            timedelta(0),
            timedelta(1),
            *(bound for (bound,) in window_bounds.take(MAX_DAY_CUTS + 1)),
        }
    )
    if len(boundaries) > MAX_DAY_CUTS:
        return (
            staged.select(*EMPLOYEE_DAY, punch_time)
            .distinct()
            .select(*EMPLOYEE_DAY, F.array(punch_time).alias("times"))
        )
    buckets = [
        F.when((F.col("clock") >= low) & (F.col("clock") < high), punch_time)
        for low, high in pairwise(boundaries)
    ]
    min_max_times = F.array(
        *[agg_func(bucket) for bucket in buckets for agg_func in (F.min, F.max)]
    )
    return (
        staged.withColumn("clock", _time_since_midnight(punch_time))
        .groupBy(EMPLOYEE_DAY)
        .agg(min_max_times.alias("times"))
    )


def compute_night_shift_metrics(
    planned_days: DataFrame, shifts: DataFrame, staged: DataFrame
) -> DataFrame:
    """Compute metrics for each planned night shift, using punches from four hours before it to four hours after.

    Each shift is exploded to one row per date in its window, so it only joins to punches on those dates.
    """
    shift_start = F.col("shift_start")
    punch_time = F.col("time")
    window_start, window_end = _night_window()
    night_shifts = (
        join_shift(planned_days, shifts)
        .where(F.col("shift_minutes") < 0)
        .withColumnRenamed("attendance_date", "shift_date")
    )
    window_dates = F.explode(
        F.sequence(window_start.cast("date"), window_end.cast("date"))
    )
    punch_bounds = (
        night_shifts.withColumn("attendance_date", window_dates)
        .join(
            disable_broadcast(_collect_boundary_candidates(staged, shifts)),
            EMPLOYEE_DAY,
        )
        .withColumn("time", F.explode("times"))
        .where((punch_time >= window_start) & (punch_time < window_end))
        .groupBy(night_shifts.columns)
        .agg(F.min(punch_time).alias("in_time"), F.max(punch_time).alias("out_time"))
    )
    time_in = F.col("in_time")
    time_out = F.col("out_time")
    worked_minutes = rules.worked_minutes(time_in, time_out).cast("int")
    late_minutes = rules.late_minutes(
        time_in, shift_start, F.col("tolerance_minutes")
    ).cast("int")
    return punch_bounds.select(
        *UNIT_EMPLOYEE,
        "shift_date",
        "shift_code",
        time_in,
        time_out,
        worked_minutes.alias("worked_minutes"),
        rules.overtime_minutes(
            worked_minutes, F.col("shift_minutes") + MINUTES_PER_DAY
        ).alias("ot_minutes"),
        late_minutes.alias("late_minutes"),
        rules.punch_status(time_in, time_out).alias("exception_status"),
    )


def overnight_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each night shift in full on its start date, instead of splitting it at midnight."""
    tables = Tables(spark, data_dir)
    planned_days = build_planned_days(tables.roster, tables.deviations)
    return compute_night_shift_metrics(
        planned_days, tables.shifts, stage_punches(tables.punches)
    )


def find_truncated_night_shifts(timesheet: DataFrame, masters: Masters) -> DataFrame:
    """Return rows containing the previous night shift's out time, with that time and their remaining times."""
    cutoffs = prepare_for_skew_join(
        compute_overnight_cutoffs(
            get_stored_times(timesheet), masters, CORRECTED_POLICY
        )
    )
    split_rows = split_overnight_rows(timesheet, cutoffs).where(
        F.col("night_out").isNotNull()
    )
    night_date = (F.col("tmsht_date") - 1).alias("night_date")
    return split_rows.select(
        "prim_guid",
        *UNIT_EMPLOYEE,
        "tmsht_date",
        night_date,
        "night_out",
        "kept_in",
        "kept_out",
    )


def cut_night_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored rows where a night shift was split at midnight, and show which times belong to which day."""
    tables = Tables(spark, data_dir)
    return find_truncated_night_shifts(tables.timesheet, tables.masters)


def compare_open_deviations(roster: DataFrame, deviations: DataFrame) -> DataFrame:
    """Return the rostered days whose shift changes when open-ended deviations are applied."""
    current_plan = build_planned_days(roster, deviations).withColumn(
        "current_shift", F.col("shift_code")
    )
    return (
        override_shift(current_plan, deviations, Policy(open_ended_deviations=True))
        .where(is_distinct_from(F.col("current_shift"), F.col("shift_code")))
        .select(
            *UNIT_EMPLOYEE,
            F.col("attendance_date").alias("schedule_date"),
            "current_shift",
            F.col("shift_code").alias("open_shift"),
            F.col("deviation_from").alias("open_since"),
        )
    )


def open_ended_deviation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the effect of applying deviations with no end date, which the standard rules ignore."""
    tables = Tables(spark, data_dir)
    return compare_open_deviations(tables.roster, tables.deviations)


def suggest_out_punches(
    timesheet: DataFrame, staged: DataFrame, hold: Materialiser = materialise
) -> DataFrame:
    """Return each stored missed-out row with the employee's first OUT within 16 hours of its in time, if any."""
    join_keys = ["employee_code", "tmsht_from_date"]
    missed_out_rows = normalise_timesheet(timesheet).where(
        (F.col("exception_status") == rules.STATUS_MISSED_OUT) & all_not_null(join_keys)
    )
    candidate_dates = F.explode(
        date_range_around(F.col("tmsht_from_date").cast("date"), 0, 1)
    )
    candidate_days = missed_out_rows.select(
        "employee_code", candidate_dates.alias("attendance_date")
    ).distinct()
    out_punches = (
        staged.where(F.col("io_flag") == rules.OUT)
        .join(prepare_for_skew_join(candidate_days), EMPLOYEE_DAY, "left_semi")
        .withColumnRenamed("attendance_date_time", "tmsht_from_date")
    )
    next_outs = asof_join_forward(
        missed_out_rows, out_punches, ["employee_code"], "tmsht_from_date", hold
    )
    time_in = F.col("tmsht_from_date")
    next_out = F.col("next_time")
    suggested_out = F.when(
        next_out <= add_seconds(time_in, MAX_INTERVAL_SECONDS), next_out
    )
    return missed_out_rows.join(
        prepare_for_skew_join(next_outs), join_keys, "left"
    ).select(
        "prim_guid",
        *UNIT_EMPLOYEE,
        "tmsht_date",
        time_in,
        suggested_out.alias("suggested_out"),
        minutes_between(time_in, suggested_out).cast("int").alias("suggested_minutes"),
    )


def missed_punch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missed-out day with its most likely OUT punch from the landing table, for supervisor review."""
    tables = Tables(spark, data_dir)
    return materialise_with_scratch(
        spark,
        lambda hold: suggest_out_punches(
            tables.timesheet, stage_punches(tables.punches), hold
        ),
    )
