"""Resolve each day's shift: look up the roster, apply any deviation, then join the shift definition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy
from shiftbook.functions import clock, punch_text
from shiftbook.functions.columns import (
    get_bucket_count,
    code,
    employee_join_key,
    all_not_null,
)
from shiftbook.functions.rules import MinuteDiffFn
from shiftbook.operators.assignments import max_valid_to
from shiftbook.operators.joins import (
    repartition_to_match_buckets,
    join_effective_periods,
    disable_broadcast,
    prepare_for_skew_join,
)
from shiftbook.schemas import UNIT_EMPLOYEE, WORK_DAY

# The language used to select shift definitions.
DEFAULT_LANGUAGE_CODE = 1

SHIFT_KEY = ["master_ou", "shift_code"]
SHIFT_DEFINITION_COLUMNS = ["shift_start_time", "shift_end_time", "tolerance_minutes"]


def get_minute_counter(policy: Policy) -> MinuteDiffFn:
    """Return the policy's function for counting the minutes between two times."""
    return (
        clock.legacy_minutes_between if policy.legacy_minutes else clock.minutes_between
    )


def roster_entries(roster: DataFrame) -> DataFrame:
    """Return the roster rows with a non-null unit, employee and date."""
    return roster.select(
        "master_ou",
        employee_join_key(roster),
        F.col("schedule_date").alias("attendance_date"),
        code("shift_code"),
    ).where(all_not_null(WORK_DAY))


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster to one row per work day, keeping the lowest shift code.

    Spark sorts to compute a string minimum. Repartitioning first avoids a pre-shuffle sort that would remove few rows.
    """
    entries = roster_entries(roster)
    partitioned = (
        entries if get_bucket_count(roster) else entries.repartition(*WORK_DAY)
    )
    return partitioned.groupBy(WORK_DAY).agg(F.min("shift_code").alias("shift_code"))


def _deduplicate_deviations(deviations: DataFrame, policy: Policy) -> DataFrame:
    """Return the valid deviations, keeping the longest per unit, employee, start date and shift.

    This leaves at most one row per calendar date for each employee and shift.
    """
    end = (
        F.coalesce("valid_to", "valid_from")
        if policy.open_ended_deviations
        else F.col("valid_to")
    )
    periods = deviations.select(
        "master_ou",
        code("employee_code"),
        F.col("eff_from_date").alias("valid_from"),
        F.col("eff_to_date").alias("valid_to"),
        F.rtrim("deviate_shift_to").alias("deviation_shift"),
    ).where(all_not_null(UNIT_EMPLOYEE) & (F.col("valid_from") <= end))
    return periods.groupBy(*UNIT_EMPLOYEE, "valid_from", "deviation_shift").agg(
        max_valid_to()
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Cover each integer range ``[first, end)`` with at most two blocks of each power-of-two ``size``.

    A ``block`` starts at a multiple of its size, so overlapping ranges share blocks.
    """
    first = F.col("first")
    end = F.col("end")
    size = F.col("size")
    levels = F.sequence(F.lit(0), F.length(F.bin(end - first)) - 1)
    first_block = first + F.pmod(-first, size)
    last_block = end - end % size - size
    return (
        ranges.withColumn(
            "size",
            F.explode(F.transform(levels, lambda level: F.pow(2, level).cast("int"))),
        )
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
    )


def resolve_deviation_overlaps(
    deviations: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Split deviations into non-overlapping intervals, so that joining to them cannot duplicate a day.

    Within an interval, the deviation with the latest start, then the lowest code, supplies
    ``deviation_from`` and ``deviation_shift``. ``deviation_codes`` counts the distinct codes covering it.

    To avoid a pairwise join with the intervals, deviations are aggregated per code within the blocks from
    `_split_into_aligned_blocks`. For one employee and code, ``n`` deviations take ``n log n`` rows, however they overlap.
    """
    interval_id = F.col("stretch")
    block = F.col("block")
    shift = F.col("deviation_shift")
    boundary_window = Window.partitionBy(*UNIT_EMPLOYEE).orderBy(
        F.asc_nulls_last("cut")
    )
    boundaries = (
        _deduplicate_deviations(deviations, policy)
        .withColumn("cut", F.explode(F.array("valid_from", F.col("valid_to") + 1)))
        .withColumn("stretch", F.dense_rank().over(boundary_window))
    )
    precedence = F.struct(-F.unix_date("valid_from"), shift.isNull(), shift)
    resolved = (
        boundaries.groupBy(*UNIT_EMPLOYEE, "valid_from", shift)
        .agg(F.min(interval_id).alias("first"), F.max(interval_id).alias("end"))
        .transform(_split_into_aligned_blocks)
        .groupBy(*UNIT_EMPLOYEE, "size", block, shift)
        .agg(F.max("valid_from").alias("valid_from"))
        .withColumn("stretch", F.explode(F.sequence(block, block + F.col("size") - 1)))
        .groupBy(*UNIT_EMPLOYEE, interval_id)
        .agg(
            F.max("valid_from").alias("deviation_from"),
            F.min(precedence)["deviation_shift"].alias("deviation_shift"),
            F.count_distinct(F.struct(shift)).alias("deviation_codes"),
        )
    )
    intervals = boundaries.select(*UNIT_EMPLOYEE, interval_id, "cut").distinct()
    intervals = intervals.withColumn(
        "valid_to", F.lead("cut").over(boundary_window) - 1
    ).withColumnRenamed("cut", "valid_from")
    return intervals.join(resolved, [*UNIT_EMPLOYEE, "stretch"]).drop("stretch")


def override_shift(
    days: DataFrame, deviations: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Override ``shift_code`` on the work days covered by a deviation, even if the deviation's code is null.

    Adds ``deviation_from`` and ``deviation_codes``, which are null on other days.
    """
    has_deviation = F.col("deviation_from").isNotNull()
    shift = F.when(has_deviation, F.col("deviation_shift")).otherwise(
        F.col("shift_code")
    )
    intervals = prepare_for_skew_join(resolve_deviation_overlaps(deviations, policy))
    # Put the high-cardinality join key first to speed up the sort; there are only a few units.
    return (
        join_effective_periods(days, intervals, ["employee_code", "master_ou"], "left")
        .withColumn("shift_code", shift)
        .select(*days.columns, "deviation_from", "deviation_codes")
    )


def build_planned_days(
    roster: DataFrame, deviations: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return every rostered day with its effective ``shift_code`` after applying deviations."""
    return override_shift(deduplicate_roster(roster), deviations, policy).select(
        *WORK_DAY, "shift_code"
    )


def roster_shift(days: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the rostered ``shift_code`` and a ``rostered`` flag (true or null) to work days."""
    rostered = deduplicate_roster(roster).withColumn("rostered", F.lit(True))
    return repartition_to_match_buckets(days, roster).join(
        disable_broadcast(rostered), WORK_DAY, "left"
    )


def filter_shifts_by_language(
    shifts: DataFrame, language: int = DEFAULT_LANGUAGE_CODE
) -> DataFrame:
    """Return the shift definitions for one language."""
    return (
        shifts.where(F.col("language_code") == language)
        .withColumnRenamed("shift_tolerance_limit", "tolerance_minutes")
        .select("master_ou", code("shift_code"), *SHIFT_DEFINITION_COLUMNS)
    )


def get_shift_definitions(
    shifts: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return one definition per unit and shift code, with its times as intervals from midnight.

    Deduplication keeps the first row by start, end and tolerance. A missing or invalid time defaults
    to midnight and makes the duration null. Unless the policy moves its end to the next
    day, a night shift ends before it starts and has a negative duration.
    """
    dedup_window = Window.partitionBy(*SHIFT_KEY).orderBy(
        *map(F.asc_nulls_last, SHIFT_DEFINITION_COLUMNS)
    )
    reference_date = F.lit("2000-01-01")
    midnight = reference_date.cast("timestamp_ntz")
    start, end = (
        F.when(
            punch_text.is_valid_time(raw_time),
            punch_text.combine_date_time(reference_date, raw_time),
        )
        for raw_time in (F.col("shift_start_time"), F.col("shift_end_time"))
    )
    duration = get_minute_counter(policy)(start, end)
    if policy.overnight_shifts:
        rollover_minutes = F.when(duration < 0, clock.MINUTES_PER_DAY).otherwise(0)
        end = clock.add_minutes(end, rollover_minutes)
        duration = duration + rollover_minutes
    return (
        filter_shifts_by_language(shifts)
        .withColumn("_place", F.row_number().over(dedup_window))
        .where(F.col("_place") == 1)
        .select(
            *SHIFT_KEY,
            (F.coalesce(start, midnight) - midnight).alias("starts_after"),
            (F.coalesce(end, midnight) - midnight).alias("ends_after"),
            duration.cast("int").alias("shift_minutes"),
            "tolerance_minutes",
        )
    )


def join_shift(
    days: DataFrame, shifts: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the start, end, duration and tolerance of each day's shift, or nulls for an undefined code."""
    midnight = F.col("attendance_date").cast("timestamp_ntz")
    return days.join(
        prepare_for_skew_join(get_shift_definitions(shifts, policy)), SHIFT_KEY, "left"
    ).select(
        *days.columns,
        (midnight + F.col("starts_after")).alias("shift_start"),
        (midnight + F.col("ends_after")).alias("shift_end"),
        "shift_minutes",
        "tolerance_minutes",
    )


def resolve_shift(
    days: DataFrame,
    roster: DataFrame,
    deviations: DataFrame,
    shifts: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Add ``shift_code``, ``shift_source`` and the columns of `join_shift` to work days."""
    source = (
        F.when(F.col("deviation_from").isNotNull(), "deviation")
        .when(F.col("rostered"), "roster")
        .otherwise("none")
    )
    with_shift_code = override_shift(roster_shift(days, roster), deviations, policy)
    return join_shift(
        with_shift_code.select(
            *days.columns, "shift_code", source.alias("shift_source")
        ),
        shifts,
        policy,
    )
