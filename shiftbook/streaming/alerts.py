"""Streaming alerts for late-arriving punches and clock-ins without a matching clock-out."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE
from shiftbook.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    minutes_between,
    time_slot_index,
    slot_start,
)
from shiftbook.functions.rules import IN, OUT
from shiftbook.operators.intervals import MAX_INTERVAL_SECONDS
from shiftbook.operators.joins import broadcast_or_sort_merge, prepare_for_skew_join
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.timesheet import APPROVED, normalise_timesheet
from shiftbook.schemas import BOOLEAN, DATE, EMPLOYEE_DAY, LONG, TEXT, TIME, columns
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import TIMESHEET, Tables
from shiftbook.streaming.runner import BATCH_BYTES, LandingStream

# Warn if a punch's file lands more than this many seconds after the punch's event time.
LATE_ARRIVAL_THRESHOLD = 24 * SECONDS_PER_HOUR

LATE_ARRIVALS = Table(
    "late_arrivals",
    columns(
        employee_code=TEXT,
        attendance_date_time=TIME,
        file_name1=TEXT,
        landed_at=TIME,
        delay_minutes=LONG,
        day_approved=BOOLEAN,
    ),
)
UNMATCHED_INS = Table(
    "unanswered_ins",
    columns(employee_code=TEXT, in_time=TIME, deadline=TIME),
    dated_by="in_time",
    grain="week",
)
OUT_SLOTS = Table(
    "out_slots",
    columns(employee_code=TEXT, slot_start=TIME, first_out=TIME, last_out=TIME),
    dated_by="slot_start",
    grain="week",
)


def find_late_arrivals(punches: DataFrame, punch_files: DataFrame) -> DataFrame:
    """Return the valid punches that landed more than a day after their event time."""
    event_time = F.col("attendance_date_time")
    landed_at = F.col("landed_at")
    delay = minutes_between(event_time, landed_at).alias("delay_minutes")
    return (
        stage_punches(punches)
        .join(punch_files, "file_name1")
        .where(landed_at > add_seconds(event_time, LATE_ARRIVAL_THRESHOLD))
        .select(*EMPLOYEE_DAY, event_time, "file_name1", landed_at, delay)
    )


def warn_of_late_arrivals(
    update: Update, late: DataFrame, timesheet: DataFrame
) -> None:
    """Append a warning for each late punch in a batch, reading the timesheet only for the affected dates."""
    periods = TIMESHEET.periods_of(late.select("attendance_date"))
    approved_df = (
        normalise_timesheet(timesheet)
        .where(TIMESHEET.within(periods) & (F.col("timesheet_status") == APPROVED))
        .select(*EMPLOYEE_DAY, F.lit(True).alias("day_approved"))
        .distinct()
    )
    warnings_df = late.join(
        prepare_for_skew_join(approved_df), EMPLOYEE_DAY, "left"
    ).fillna(False, "day_approved")
    update.append(LATE_ARRIVALS, warnings_df)


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Record a payroll warning for each punch that lands over a day late, flagging whether its day is approved."""
    tables = Tables(spark, data_dir)
    store = Store(tables.spark, store_dir)
    LandingStream(
        LATE_ARRIVALS.name, store, landing or tables.landing, batch_bytes
    ).stage(
        partial(
            find_late_arrivals,
            punch_files=broadcast_or_sort_merge(
                tables.punch_files, tables.punch_files.count()
            ),
        ),
        partial(warn_of_late_arrivals, timesheet=tables.timesheet),
    )
    return store.read(LATE_ARRIVALS)


def _floor_to_slot(timestamp: Column) -> Column:
    return slot_start(
        time_slot_index(timestamp, MAX_INTERVAL_SECONDS), MAX_INTERVAL_SECONDS
    )


def _find_unmatched_ins(ins_df: DataFrame, out_slots_df: DataFrame) -> DataFrame:
    """Return the IN punches that are not followed by an OUT by their deadline.

    The slot length equals the time from an IN to its deadline. So if any OUT in the IN's slot or
    the next one matches, that slot's first or last OUT also matches.
    """
    slot = F.col("slot_start")
    candidates_df = out_slots_df.select(
        F.col("employee_code").alias("out_code"),
        F.explode(F.array(slot, add_seconds(slot, -MAX_INTERVAL_SECONDS))).alias(
            "in_slot"
        ),
        "first_out",
        "last_out",
    )
    join_condition = (
        (F.col("employee_code") == F.col("out_code"))
        & (_floor_to_slot(F.col("in_time")) == F.col("in_slot"))
        & (F.col("last_out") > F.col("in_time"))
        & (F.col("first_out") <= F.col("deadline"))
    )
    return ins_df.join(candidates_df, join_condition, "left_anti")


def _aggregate_in_out_events(landed: DataFrame) -> DataFrame:
    """Return each employee's distinct INs and first and last OUT per slot, keyed by ``moment``."""
    event_time = F.col("attendance_date_time")
    io_flag = F.col("io_flag")
    return (
        stage_punches(landed)
        .where(io_flag.isin(IN, OUT))
        .withColumn(
            "moment",
            F.when(io_flag == IN, event_time).otherwise(_floor_to_slot(event_time)),
        )
        .groupBy("employee_code", "io_flag", "moment")
        .agg(F.min(event_time).alias("first_out"), F.max(event_time).alias("last_out"))
    )


def update_missed_out_alerts(update: Update, movements: DataFrame) -> None:
    """Record new unmatched INs and remove those that now have a matching OUT."""
    event_time = F.col("moment")
    io_flag = F.col("io_flag")
    movements = update.hold(movements)
    periods = OUT_SLOTS.periods_of(
        movements.select(event_time.cast(DATE)), days_before=1, days_after=2
    )
    outs_df = movements.where(io_flag == OUT).select(
        "employee_code", event_time.alias("slot_start"), "first_out", "last_out"
    )
    out_slots_df = (
        update.read(OUT_SLOTS, periods)
        .unionByName(outs_df)
        .groupBy("employee_code", "slot_start")
        .agg(F.min("first_out").alias("first_out"), F.max("last_out").alias("last_out"))
    )
    update.replace(OUT_SLOTS, out_slots_df, periods)
    ins_df = movements.where(io_flag == IN).select(
        "employee_code",
        event_time.alias("in_time"),
        add_seconds(event_time, MAX_INTERVAL_SECONDS).alias("deadline"),
    )
    pending_df = update.read(UNMATCHED_INS, periods).unionByName(ins_df)
    unmatched_df = _find_unmatched_ins(pending_df, update.read(OUT_SLOTS, periods))
    update.replace(UNMATCHED_INS, unmatched_df.distinct(), periods)


def get_active_alerts(store: Store, run_date: date) -> DataFrame:
    """Return the unmatched INs whose deadline is at or before the start of ``run_date``."""
    return store.read(UNMATCHED_INS).where(
        F.col("deadline") <= F.lit(run_date).cast(TIME)
    )


def stream_missed_out_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Alert on each IN with no OUT in the next 16 hours. A late-arriving matching OUT clears the alert.

    Returns the result of `get_active_alerts`.
    """
    landing = landing or Tables(spark, data_dir).landing
    store = Store(landing.spark, store_dir)
    stream = LandingStream(UNMATCHED_INS.name, store, landing, batch_bytes)
    stream.aggregate(_aggregate_in_out_events, update_missed_out_alerts)
    return get_active_alerts(store, run_date)
