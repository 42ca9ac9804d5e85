"""Withdraw merged files by rolling back their changes to the timesheet.

An upsert can only extend a day's time range, so it cannot undo an incorrect punch. Instead, the rows of the
affected employee-days are reverted to the store's initial values and recomputed from the remaining punches.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.days import MEASURED_DAY_COLUMNS, measure_days
from shiftbook.operators.joins import join_null_safe, prepare_for_skew_join
from shiftbook.operators.merge import UPDATE_SOURCE_COLUMNS, build_update_expressions
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.timesheet import with_day_key
from shiftbook.plans.batch import (
    Batch,
    Files,
    build_employee_day_filter,
    prefilter_masters,
    drop_null_unit_assignments,
    read_report,
    append_report,
    overwrite_date_partitions,
    build_employee_filter,
)
from shiftbook.plans.consuming import run_on_batch
from shiftbook.plans.lineage import (
    ENTRY,
    WITHDRAWN_FILES,
    consumed_punches,
    standing_files,
)
from shiftbook.plans.quarantine import RECOVERED_ROWS, recoverable_punches
from shiftbook.plans.timesheet_job import apply_batch
from shiftbook.schemas import (
    DATE,
    EMPLOYEE_DAY,
    INT,
    PUNCHES,
    TEXT,
    TIME,
    TIMESHEET_SUMMARY,
    WORK_DAY,
    columns,
)
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import FAILURES, TIMESHEET, Dates, Masters, Tables

# Actions that a withdrawal can apply to a timesheet row.
RECALCULATED = "recalculated"
RESTORED = "restored"
REMOVED = "removed"

WITHDRAWN_PUNCHES = Table(
    "withdrawn_punches", columns(PUNCHES, run_id=TEXT, run_date=DATE)
)
WITHDRAWN_ROWS = Table(
    "withdrawn_rows",
    columns(
        TIMESHEET_SUMMARY[:3],
        columns(action=TEXT, old_in=TIME, old_out=TIME, old_regular=INT),
        TIMESHEET_SUMMARY[3:],
        run_id=TEXT,
    ),
)

_OLD_VALUE_COLUMNS = {
    "old_in": "tmsht_from_date",
    "old_out": "tmsht_to_date",
    "old_regular": "regular_hours",
}


def find_faulty_clock_files(punches: DataFrame) -> DataFrame:
    """Return the files in `consumed_punches` output with a missing punch time, which was treated as midnight."""
    return (
        punches.where(F.coalesce(F.trim("attendance_time"), F.lit("")) == "")
        .select(ENTRY)
        .distinct()
    )


def _revert_to_initial_values(
    stored: DataFrame, initial_timesheet: DataFrame, days: DataFrame
) -> DataFrame:
    """Revert the stored rows for ``days`` to their initial values, or to nulls if a run inserted them.

    ``was_stored`` flags rows present in the initial timesheet. ``old`` holds the raw employee code and the
    pre-revert values shown in the report.
    """
    keyed = with_day_key(
        stored.withColumn(
            "old", F.struct("employee_code", *_OLD_VALUE_COLUMNS.values())
        )
    )
    initial_rows = initial_timesheet.select(
        "prim_guid", F.struct(*UPDATE_SOURCE_COLUMNS).alias("first")
    )
    initial_values = {name: F.col("first")[name] for name in UPDATE_SOURCE_COLUMNS}
    return (
        keyed.join(prepare_for_skew_join(days), EMPLOYEE_DAY, "left_semi")
        .select(*stored.columns, "old")
        .withColumn("employee_code", F.col("old.employee_code"))
        .join(initial_rows, "prim_guid", "left")
        .withColumns({**initial_values, "was_stored": F.col("first").isNotNull()})
        .drop("first")
    )


def _recompute_affected_rows(
    rows: DataFrame, days: DataFrame, remaining_punches: DataFrame, masters: Masters
) -> DataFrame:
    """Return the rows affected by the withdrawn punches, with their final values and ``action``.

    ``rows`` is the output of `_revert_to_initial_values`. A day with a null unit never matched an existing
    row, but may have inserted one.
    """
    day_metrics = measure_days(remaining_punches, rows, masters).select(
        *WORK_DAY, F.struct(MEASURED_DAY_COLUMNS).alias("day")
    )
    affected_days = join_null_safe(
        join_assignment(days, masters.assignments), day_metrics, WORK_DAY, "left"
    )
    action = (
        F.when(F.col("day").isNotNull(), RECALCULATED)
        .when(F.col("was_stored"), RESTORED)
        .otherwise(REMOVED)
    )
    candidate_rows = rows.where(F.col("master_ou").isNotNull() | ~F.col("was_stored"))
    matched_rows = join_null_safe(
        with_day_key(candidate_rows), prepare_for_skew_join(affected_days), WORK_DAY
    )
    return matched_rows.withColumns({**build_update_expressions(), "action": action})


def _read_remaining_punches(
    update: Update, spark: SparkSession, dates: Dates
) -> DataFrame:
    """Read the punches on ``dates`` from files that are still merged, plus failure-log punches for recovered days."""
    candidate_files = standing_files(update).where(
        F.exists("dates", lambda day: day.cast(TEXT).isin(*dates.periods))
    )
    recovered_days = with_day_key(update.read(RECOVERED_ROWS))
    recovered = recoverable_punches(update.read(FAILURES)).join(
        recovered_days, EMPLOYEE_DAY, "left_semi"
    )
    return dates.cut(
        stage_punches(consumed_punches(update, spark, candidate_files)).unionByName(
            recovered
        ),
        "attendance_date",
    )


def _rebuild_days(
    update: Update,
    days: DataFrame,
    dates: Dates,
    initial_timesheet: DataFrame,
    masters: Masters,
) -> DataFrame:
    """Rewrite the given employee-days from the remaining punches and return their rows with old and new values."""
    day_filter = build_employee_day_filter(days, "tmsht_date")
    stored = dates.of_timesheet(update)
    remaining_punches = build_employee_day_filter(days).passing(
        _read_remaining_punches(update, days.sparkSession, dates)
    )
    reverted = update.hold(
        _revert_to_initial_values(
            day_filter.passing(stored),
            day_filter.passing(dates.cut(initial_timesheet, "tmsht_date")),
            days,
        )
    )
    roster = build_employee_day_filter(days, "schedule_date").passing(
        masters.on_dates(dates).roster
    )
    filtered_masters = replace(
        prefilter_masters(masters, build_employee_filter(days)), roster=roster
    )
    changed = update.hold(
        _recompute_affected_rows(reverted, days, remaining_punches, filtered_masters)
    )

    updated = changed.where(F.col("action") != REMOVED).withColumn(
        "employee_code", F.col("old.employee_code")
    )
    unchanged = day_filter.passing(stored).join(changed, "prim_guid", "left_anti")
    rebuilt = unchanged.unionByName(updated.select(stored.columns))
    overwrite_date_partitions(
        update, dates.periods, rebuilt, day_filter.failing(stored)
    )
    return changed.withColumns(
        {alias: F.col("old")[name] for alias, name in _OLD_VALUE_COLUMNS.items()}
    )


def withdraw_files(
    store: Store,
    files: DataFrame,
    initial_timesheet: DataFrame,
    masters: Masters,
    run: RunContext,
) -> DataFrame:
    """Roll back merged files so the timesheet matches a single run without them under the standard rules.

    ``files`` must have ``file_name1`` and may have ``run_id`` to select one occurrence of a reused name.
    ``initial_timesheet`` is the timesheet the store was initialised with. The withdrawn files' rows are
    quarantined. Only deliveries from runs with punches on the same dates are re-read, and only those date
    partitions are overwritten. Withdrawing a rejected, unknown or already withdrawn file is a no-op.

    Returns each row that the files had inserted or matched, with its old and new values and its ``action``.
    """
    with store.update() as update:
        target_files = Files.of(
            join_null_safe(standing_files(update), files, files.columns, "left_semi"),
            update.hold,
        )
        if target_files.count:
            raw_punches = update.hold(
                consumed_punches(update, store.spark, target_files.verdicts)
            )
            append_report(
                update,
                WITHDRAWN_PUNCHES,
                raw_punches.withColumn("run_date", F.lit(run.run_date)),
                run,
            )
            update.append(
                WITHDRAWN_FILES,
                target_files.verdicts.withColumn("withdrawn_by", F.lit(run.run_id)),
            )
            days = update.hold(
                stage_punches(raw_punches).select(EMPLOYEE_DAY).distinct()
            )
            dates = Dates(days.select("attendance_date"), target_files.dates)
            append_report(
                update,
                WITHDRAWN_ROWS,
                _rebuild_days(update, days, dates, initial_timesheet, masters),
                run,
            )
    return read_report(store, WITHDRAWN_ROWS, run)


def withdraw_punch_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
    file_names: Collection[str | None] | None = None,
) -> DataFrame:
    """Withdraw the merged files in ``file_names``, defaulting to files from badge readers with a faulty clock.

    Pending deliveries are processed first, so that a later run cannot re-ingest the files. Returns each row
    that the files had inserted or matched, with its old and new values. A row is recalculated if its day still
    has a punch. Otherwise it is restored if it was in the initial timesheet, and removed if not.
    """
    tables = Tables(spark, data_dir)
    merge_run = RunContext(run_date)
    store = tables.store(store_dir)
    masters = tables.masters

    def process_batch(update: Update, batch: Batch) -> None:
        apply_batch(update, batch, drop_null_unit_assignments(masters), merge_run)

    run_on_batch(store, tables.landing, merge_run, process_batch)
    if file_names is None:
        snapshot = store.snapshot()
        files = find_faulty_clock_files(
            consumed_punches(snapshot, store.spark, standing_files(snapshot))
        )
    else:
        files = spark.createDataFrame(
            [(name,) for name in file_names], columns(file_name1=TEXT)
        )
    return withdraw_files(
        store,
        files,
        tables.source.read(TIMESHEET.name, TIMESHEET.schema),
        masters,
        RunContext(run_date),
    )
