"""Reconcile and archive punches from the landing table without data loss."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.functions.columns import code
from shiftbook.functions.punch_text import (
    cast_date,
    combine_date_time,
    extract_date_text,
)
from shiftbook.operators.assignments import merge_service_spans
from shiftbook.operators.joins import (
    broadcast_if_source_small,
    join_effective_periods,
    join_null_safe,
    prepare_for_skew_join,
)
from shiftbook.operators.punches import (
    get_consumed_files,
    failures_to_punches,
    punch_error_code,
)
from shiftbook.operators.sequences import merge_partial_sessions
from shiftbook.operators.timesheet import get_stored_times
from shiftbook.plans.consuming import CONSUMED_DELIVERIES, run_on_pending
from shiftbook.schemas import DATE, EMPLOYEE_DAY, PUNCHES, TEXT, columns
from shiftbook.sources.store import Table, Update
from shiftbook.sources.tables import FAILURES, TIMESHEET, Tables

FATES = WAITING, LOGGED, IGNORED, MERGED, LOST = (
    "waiting",
    "logged",
    "ignored",
    "merged",
    "lost",
)

ARCHIVED_PUNCHES = Table("archived_punches", columns(PUNCHES, fate=TEXT, run_date=DATE))
LOST_PUNCHES = Table("lost_punches", PUNCHES)
WAITING_PUNCHES = Table("waiting_punches", PUNCHES)

# Tracks the deliveries whose rows have been written to the three tables above.
ARCHIVED_DELIVERIES = Table("sorted_deliveries", CONSUMED_DELIVERIES.schema)


def _merge_stored_intervals(timesheet: DataFrame) -> DataFrame:
    """Merge overlapping stored in/out intervals so that each punch matches at most one."""
    intervals = get_stored_times(timesheet).where(F.col("time_in") <= F.col("time_out"))
    longest_per_start = intervals.groupBy(
        *EMPLOYEE_DAY, F.col("time_in").alias("first_time")
    ).agg(F.max("time_out").alias("last_time"), F.count("*").alias("events"))
    return prepare_for_skew_join(
        merge_partial_sessions(longest_per_start, EMPLOYEE_DAY, gap_seconds=0)
    )


def classify_consumed_punches(
    consumed: DataFrame,
    failures: DataFrame,
    assignments: DataFrame,
    timesheet: DataFrame,
) -> DataFrame:
    """Return each raw consumed row with its first matching outcome in ``fate``, defaulting to `LOST`."""
    column_names = PUNCHES.fieldNames()
    day = F.col("attendance_date")
    logged = (
        failures_to_punches(failures)
        .select(*column_names, F.lit(True).alias("is_logged"))
        .distinct()
    )
    punches = join_null_safe(
        consumed, prepare_for_skew_join(logged), column_names, "left"
    ).select(
        F.struct(column_names).alias("raw"),
        "is_logged",
        punch_error_code().isNotNull().alias("is_malformed"),
        code("employee_code"),
        cast_date(day).alias("attendance_date"),
        combine_date_time(extract_date_text(day), F.col("attendance_time")).alias(
            "time"
        ),
    )
    cross_unit_spans = merge_service_spans(
        assignments.withColumn("master_ou_code", F.lit(0))
    )
    is_covered = F.col("time").between(F.col("first_time"), F.col("last_time"))
    key_conditions = [
        F.col(f"punch.{name}") == F.col(f"stored.{name}") for name in EMPLOYEE_DAY
    ]
    outcome = (
        F.when(F.col("is_logged"), LOGGED)
        .when(F.col("is_malformed"), LOST)
        .when(F.col("valid_from").isNull(), IGNORED)
        .when(is_covered, MERGED)
        .otherwise(LOST)
    )
    return (
        join_effective_periods(punches, cross_unit_spans, ["employee_code"], "left")
        .alias("punch")
        .join(
            _merge_stored_intervals(timesheet).alias("stored"),
            [*key_conditions, is_covered],
            "left",
        )
        .select("raw.*", outcome.alias("fate"))
    )


def archive_consumed_punches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
) -> DataFrame:
    """Archive the consumed punches that reconcile, and recover those that were neither merged nor logged.

    A row waits until the loader marks its file as consumed. It then reconciles if it is in the failure log,
    if no authorised assignment covers it, or if its time falls within a stored interval for its day.
    The archive, the lost rows and a landing table of just the waiting rows are published together. The
    next run processes the waiting rows and any newly landed ones. Returns row counts per file and outcome.
    """
    tables = Tables(spark, data_dir)
    store, consumed_files = tables.store(store_dir), get_consumed_files(
        tables.punch_files
    )
    consumed_files = broadcast_if_source_small(consumed_files, consumed_files)

    def archive_batch(update: Update, new_punches: DataFrame) -> None:
        landed = new_punches.unionByName(update.read(WAITING_PUNCHES))
        consumed = update.hold(landed.join(consumed_files, "file_name1", "left_semi"))
        periods = TIMESHEET.periods_of(
            consumed.select(cast_date(F.col("attendance_date")).alias("day"))
        )
        classified = classify_consumed_punches(
            consumed,
            update.read(FAILURES),
            tables.assignments,
            update.read(TIMESHEET, periods),
        )
        classified = update.hold(classified).withColumn("run_date", F.lit(run_date))
        update.append(ARCHIVED_PUNCHES, classified.where(F.col("fate") != LOST))
        update.append(LOST_PUNCHES, classified.where(F.col("fate") == LOST))
        update.replace(
            WAITING_PUNCHES, landed.join(consumed_files, "file_name1", "left_anti")
        )

    run_on_pending(
        store,
        tables.landing,
        RunContext(run_date),
        archive_batch,
        logs_faults=False,
        record=ARCHIVED_DELIVERIES,
    )
    outcomes = store.read(ARCHIVED_PUNCHES).select("file_name1", "fate")
    for table, outcome in ((LOST_PUNCHES, LOST), (WAITING_PUNCHES, WAITING)):
        outcomes = outcomes.union(
            store.read(table).select("file_name1", F.lit(outcome))
        )
    outcome_counts = [
        F.count_if(F.col("fate") == outcome).alias(f"{outcome}_rows")
        for outcome in FATES
    ]
    return outcomes.groupBy("file_name1").agg(
        F.count("*").alias("landed_rows"), *outcome_counts
    )
