"""Attribute the morning part of an overnight shift to the date on which the shift started."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.config import Policy
from shiftbook.functions.clock import SECONDS_PER_HOUR, add_seconds, date_range_around
from shiftbook.functions.columns import code, all_not_null
from shiftbook.functions.rules import OUT
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.joins import KeyBloomFilter, prepare_for_skew_join
from shiftbook.operators.shifts import SHIFT_KEY, resolve_shift, get_shift_definitions
from shiftbook.operators.timesheet import normalise_timesheet
from shiftbook.schemas import EMPLOYEE_DAY, UNIT_EMPLOYEE
from shiftbook.sources.tables import Masters

# Punches within this margin of a night shift are attributed to it.
NIGHT_MARGIN = 4 * SECONDS_PER_HOUR

# If the next shift follows closely, punches within this margin of its start are attributed by direction (in or out).
HANDOVER_MARGIN = SECONDS_PER_HOUR


def _build_night_shift_filter(masters: Masters, policy: Policy) -> KeyBloomFilter:
    """Build a Bloom filter of the employees with an overnight shift in the roster or a deviation."""
    night_shifts = get_shift_definitions(masters.shifts, policy).where(
        F.col("ends_after") >= F.expr("INTERVAL 1 DAY")
    )
    rostered = masters.roster.select(*UNIT_EMPLOYEE, code("shift_code"))
    planned = rostered.union(
        masters.deviations.select(*UNIT_EMPLOYEE, code("deviate_shift_to"))
    )
    planned_nights = planned.join(
        prepare_for_skew_join(night_shifts.select(SHIFT_KEY)), SHIFT_KEY, "left_semi"
    )
    return KeyBloomFilter(planned_nights, F.rtrim("employee_code"))


def compute_overnight_cutoffs(
    days: DataFrame, masters: Masters, policy: Policy
) -> DataFrame:
    """Compute cutoff times for the employee-days that follow a night shift, under ``overnight_shifts``.

    Out punches before ``outs_until`` and other times before ``others_until`` belong to the previous date. ``units``
    lists the employee's authorised units on the current date, and ``is_night`` flags a night shift starting on it.
    """
    day = F.col("attendance_date")
    night_filter = _build_night_shift_filter(masters, policy)
    shifts = (
        night_filter.passing(days)
        .select(
            "employee_code",
            F.explode(date_range_around(day, 1, 0)).alias("attendance_date"),
        )
        .distinct()
        .transform(join_assignment, masters.assignments)
        .transform(
            resolve_shift,
            night_filter.passing(masters.roster),
            masters.deviations,
            masters.shifts,
            policy,
        )
        .withColumns(
            {
                "shift_date": day,
                "is_night": (F.col("shift_end").cast("date") > day).eqNullSafe(True),
            }
        )
    )
    is_night = F.col("is_night")
    starts_same_day = F.col("shift_date") == day
    margin_end = add_seconds(F.col("night_end"), NIGHT_MARGIN)
    day_start = F.col("day_start")

    def compute_cutoff(offset_seconds: int) -> Column:
        return F.when(
            day_start < margin_end, add_seconds(day_start, offset_seconds)
        ).otherwise(margin_end)

    return (
        shifts.withColumn(
            "attendance_date", F.explode(F.sequence(day, day + is_night.cast("int")))
        )
        .groupBy(EMPLOYEE_DAY)
        .agg(
            F.max(F.when(~starts_same_day, F.col("shift_end"))).alias("night_end"),
            F.min(
                F.when(~is_night & (F.col("shift_minutes") > 0), F.col("shift_start"))
            ).alias("day_start"),
            F.collect_set(F.when(starts_same_day, F.col("master_ou"))).alias("units"),
            F.bool_or(starts_same_day & is_night).alias("is_night"),
        )
        .where(F.col("night_end").isNotNull())
        .withColumns(
            {
                "outs_until": compute_cutoff(HANDOVER_MARGIN),
                "others_until": compute_cutoff(-HANDOVER_MARGIN),
            }
        )
        .drop("night_end", "day_start")
    )


def reassign_overnight_punches(staged: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Reassign punches before the overnight cutoff to the previous date."""
    day = F.col("attendance_date")
    cutoff = F.when(F.col("io_flag") == OUT, F.col("outs_until")).otherwise(
        F.col("others_until")
    )
    adjusted_date = F.when(F.col("attendance_date_time") < cutoff, day - 1).otherwise(
        day
    )
    return (
        staged.join(cutoffs, EMPLOYEE_DAY, "left")
        .withColumn("attendance_date", adjusted_date)
        .select(staged.columns)
    )


def split_overnight_rows(timesheet: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Split each `normalise_timesheet` row at ``night_out``, its last time from the previous night, if any.

    The standard policy splits night shifts at midnight, so a row can hold the end of one shift and, as its out
    time, the start of the next. ``kept_in`` and ``kept_out`` are the corrected times left after ``night_out``.
    """
    time_in = F.col("tmsht_from_date")
    time_out = F.col("tmsht_to_date")

    def keep_before_cutoff(time: Column, cutoff_col: str) -> Column:
        return F.when(
            (time.cast("date") == F.col("attendance_date"))
            & (time < F.col(cutoff_col)),
            time,
        )

    night_out = F.greatest(
        keep_before_cutoff(time_in, "others_until"),
        keep_before_cutoff(time_out, "outs_until"),
    )
    later_in, later_out = (
        F.when(time > night_out, time) for time in (time_in, time_out)
    )
    split_columns = {
        "night_out": night_out,
        "kept_in": F.coalesce(F.when(F.col("is_night"), later_out), later_in),
        "kept_out": F.when(~F.col("is_night"), later_out),
    }
    stored = normalise_timesheet(timesheet).where(all_not_null(EMPLOYEE_DAY))
    return stored.join(cutoffs, EMPLOYEE_DAY, "left").withColumns(split_columns)


def reassign_overnight_stored_times(
    timesheet: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Reassign the morning times of split rows to the previous date, flagging each source row with ``gives``.

    The upsert cannot match a row whose unit is not in the day's ``units``, so its morning times are
    dropped and count towards neither date.
    """
    day = F.col("attendance_date")
    time_in = F.col("tmsht_from_date")
    time_out = F.col("tmsht_to_date")
    first_time = F.least(time_in, time_out)
    night_out = F.col("night_out")

    def build_record(
        work_date: Column, start: Column, end: Column, is_source: bool = False
    ) -> Column:
        values = {
            "attendance_date": work_date,
            "time_in": start,
            "time_out": end,
            "gives": F.lit(is_source),
        }
        return F.struct(*[value.alias(name) for name, value in values.items()])

    morning = build_record(
        day - 1, F.when(first_time < night_out, first_time), night_out
    )
    remaining_times = (F.col("kept_in"), F.col("kept_out"))
    records = (
        F.when(night_out.isNull(), F.array(build_record(day, time_in, time_out)))
        .when(
            F.array_contains("units", F.col("master_ou")),
            F.array(morning, build_record(day, *remaining_times, is_source=True)),
        )
        .otherwise(F.array(build_record(day, *remaining_times)))
    )
    return split_overnight_rows(timesheet, cutoffs).select(
        "employee_code", F.inline(records)
    )


def find_days_to_reprocess(days: DataFrame) -> DataFrame:
    """Return the days with a positive ``punch_count`` and all days linked to them through ``gives``.

    Reassigning a time requires rewriting both its source and target day, and either may in turn be linked
    to its other neighbour. Every day in such a group is flagged as ``mended``.
    """
    running_window = Window.partitionBy("employee_code").orderBy("attendance_date")
    group_window = Window.partitionBy("employee_code", "_run")
    return (
        days.withColumn(
            "_run", F.count_if(~F.col("gives").eqNullSafe(True)).over(running_window)
        )
        .withColumns(
            {
                "_punches": F.sum("punch_count").over(group_window),
                "mended": F.count("*").over(group_window) > 1,
            }
        )
        .where(F.col("_punches") > 0)
        .drop("_run", "_punches", "gives")
    )
