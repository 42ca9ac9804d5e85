"""Presence and occupancy reports derived from IN and OUT punches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.clock import (
    SECONDS_PER_HOUR,
    truncating_divide,
    seconds_between,
    slot_start,
    seconds_since_origin,
)
from shiftbook.functions.columns import total
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.intervals import pair_punches, stays
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.sequences import sessionise, with_adjacent_events
from shiftbook.sources.settings import tune_session_for_rows
from shiftbook.sources.tables import Tables

# A longer gap between two stays counts as time off, not a break.
MAX_BREAK_SECONDS = 4 * SECONDS_PER_HOUR


def collapse_bursts(staged_punches: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionise punches by employee and IN/OUT flag, merging those at most ``gap_seconds`` apart."""
    keys = ["employee_code", "io_flag"]
    bursts = sessionise(staged_punches, keys, "attendance_date_time", gap_seconds)
    return bursts.toDF(*keys, "punch_time", "last_time", "swipes")


def debounce_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rapidly repeated swipes so that a double swipe is not mistaken for a full day."""
    return collapse_bursts(stage_punches(Tables(spark, data_dir).punches))


def _open_tables_for_pairing(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in a session tuned to the punch count.

    Pairing sorts every punch, so parallelism scales with the row count, read from the file footers.
    """
    tables = Tables(spark, data_dir)
    tuned_session = tune_session_for_rows(tables.spark, tables.punches.count())
    return tables if tuned_session is tables.spark else Tables(tuned_session, data_dir)


def in_out_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each IN with the OUT that follows within 16 hours, keeping unmatched punches."""
    return pair_punches(
        stage_punches(_open_tables_for_pairing(spark, data_dir).punches)
    )


def aggregate_stays(intervals: DataFrame) -> DataFrame:
    """Aggregate stays and the breaks that follow them by employee and stay start date."""
    gap_seconds = seconds_between(F.col("out_time"), F.col("following.in_time"))
    return (
        with_adjacent_events(intervals, ["employee_code"], ["in_time"])
        .withColumn("break", F.when(gap_seconds <= MAX_BREAK_SECONDS, gap_seconds))
        .groupBy("employee_code", "attendance_date")
        .agg(
            F.count("*").alias("intervals"),
            F.sum("duration_seconds").alias("net_seconds"),
            F.max("duration_seconds").alias("longest_seconds"),
            F.count("break").alias("breaks"),
            total("break").alias("break_seconds"),
        )
    )


def net_time_and_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clocked-in time and breaks separately, since first-in to last-out includes both."""
    return aggregate_stays(
        stays(stage_punches(_open_tables_for_pairing(spark, data_dir).punches))
    )


def _load_unit_stays(tables: Tables) -> DataFrame:
    return join_assignment(stays(stage_punches(tables.punches)), tables.assignments)


def compute_hourly_occupancy(unit_stays: DataFrame) -> DataFrame:
    """Compute distinct employees present and person-seconds per unit and clock hour.

    An employee's stays never overlap, so a stay covering a full hour needs no deduplication. Full
    hours are grouped without the employee code, letting them aggregate before the shuffle.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    overlap_seconds = F.least(end, (hour + 1) * SECONDS_PER_HOUR) - F.greatest(
        start, hour * SECONDS_PER_HOUR
    )
    dedup_key = F.when(
        overlap_seconds < SECONDS_PER_HOUR, F.col("employee_code")
    ).alias("visitor")
    return (
        unit_stays.withColumn("start", seconds_since_origin(F.col("in_time")))
        .withColumn("end", seconds_since_origin(F.col("out_time")))
        .where(end > start)
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    truncating_divide(start, SECONDS_PER_HOUR),
                    truncating_divide(end - 1, SECONDS_PER_HOUR),
                )
            ),
        )
        .groupBy("master_ou", "hour", dedup_key)
        .agg(F.count("*").alias("stays"), F.sum(overlap_seconds).alias("seconds"))
        .groupBy("master_ou", slot_start(hour, SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.sum(F.when(F.col("visitor").isNull(), F.col("stays")).otherwise(1)).alias(
                "employees"
            ),
            F.sum("seconds").alias("person_seconds"),
        )
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of employees clocked in and their total time per unit and clock hour."""
    return compute_hourly_occupancy(
        _load_unit_stays(_open_tables_for_pairing(spark, data_dir))
    )


def _compute_headcount_deltas(unit_stays: DataFrame) -> DataFrame:
    """Compute the net headcount ``change`` per unit and ``time``.

    The headcount resets to zero each day, so an overnight stay emits an extra +1 event at midnight.
    """
    time_in = F.col("in_time")
    time_out = F.col("out_time")
    midnight = time_out.cast("date").cast("timestamp_ntz")

    def to_event(time: Column, delta: int) -> Column:
        return F.struct(time.alias("time"), F.lit(delta).alias("change"))

    events = F.array(
        to_event(time_in, 1),
        to_event(F.when(time_in < midnight, midnight), 1),
        to_event(time_out, -1),
    )
    return (
        unit_stays.select("master_ou", F.inline(events))
        .where(F.col("time").isNotNull())
        .groupBy("master_ou", "time")
        .agg(F.sum("change").alias("change"))
    )


def _aggregate_peak(changes: DataFrame, group: list[str]) -> DataFrame:
    """Merge consecutive time segments into one segment per group.

    Each segment has a net ``change`` and a ``peak`` relative to its starting headcount, first reached
    at ``time``.
    """
    running_window = (
        Window.partitionBy(*group)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_headcount = (
        F.sum("change").over(running_window) - F.col("change") + F.col("peak")
    )
    return (
        changes.withColumn("level", peak_headcount)
        .groupBy(group)
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            F.min_by("time", F.struct(-F.col("level"), "time")).alias("time"),
        )
    )


def compute_daily_peak_occupancy(unit_stays: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent stays per unit and date, and when it first occurs.

    The sweep line runs within each hour and then across hours to reduce skew from large units.
    """
    unit_day_keys = ["master_ou", "presence_date"]
    time = F.col("time")
    return (
        _compute_headcount_deltas(unit_stays)
        .withColumns(
            {
                "presence_date": time.cast("date"),
                "hour": F.hour(time),
                "peak": F.col("change"),
            }
        )
        .transform(_aggregate_peak, [*unit_day_keys, "hour"])
        .transform(_aggregate_peak, unit_day_keys)
        .where(F.col("peak") > 0)
        .select(
            *unit_day_keys, F.col("peak").alias("peak_employees"), time.alias("peak_at")
        )
    )


def peak_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak occupancy per unit and day for checking capacity and safety limits."""
    return compute_daily_peak_occupancy(
        _load_unit_stays(_open_tables_for_pairing(spark, data_dir))
    )
