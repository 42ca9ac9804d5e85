"""Recompute stored timesheet metrics after master data changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shiftbook.functions.columns import (
    is_distinct_from,
    matching_condition_names,
    all_not_null,
)
from shiftbook.operators.days import apply_rules, holiday_overtime, update_where
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.operators.shifts import resolve_shift
from shiftbook.operators.timesheet import normalise_timesheet
from shiftbook.schemas import DATE, METRIC_COLUMNS, TEXT, WORK_DAY, columns
from shiftbook.sources.store import Table
from shiftbook.sources.tables import TIMESHEET, Tables

DERIVED_COLUMNS = ["shift", *METRIC_COLUMNS, "exception_status"]

CORRECTIONS = Table(
    "corrections",
    columns(
        prim_guid=TEXT,
        **{name: TIMESHEET.schema[name].dataType for name in DERIVED_COLUMNS},
        changed_columns=ArrayType(TEXT),
        tmsht_date=DATE,
    ),
)


def recompute_metrics(
    timesheet: DataFrame,
    roster: DataFrame,
    deviations: DataFrame,
    shifts: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Recompute each row's shift, metrics and status using its in and out times, keeping the old values in ``stored``.

    Rows with a null key column or a missing in or out time are excluded.
    """
    complete_rows = (
        normalise_timesheet(timesheet)
        .where(all_not_null([*WORK_DAY, "tmsht_from_date", "tmsht_to_date"]))
        .select(
            "prim_guid",
            *WORK_DAY,
            "tmsht_date",
            F.col("tmsht_from_date").alias("attendance_in_time"),
            F.col("tmsht_to_date").alias("attendance_out_time"),
            F.struct(DERIVED_COLUMNS).alias("stored"),
        )
    )
    resolved_shifts = resolve_shift(
        complete_rows.select(WORK_DAY).distinct(), roster, deviations, shifts
    )
    return (
        complete_rows.join(prepare_for_skew_join(resolved_shifts), WORK_DAY)
        .transform(apply_rules)
        .transform(flag_holidays, holidays)
        .transform(holiday_overtime)
        .withColumnRenamed("shift_code", "shift")
        .select("prim_guid", "tmsht_date", *DERIVED_COLUMNS, "stored")
    )


def find_corrections(
    timesheet: DataFrame,
    roster: DataFrame,
    deviations: DataFrame,
    shifts: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Return the rows that `recompute_metrics` changes, with their new values and changed column names."""
    change_conditions = {
        name: is_distinct_from(F.col(name), F.col("stored")[name])
        for name in sorted(DERIVED_COLUMNS)
    }
    return (
        recompute_metrics(timesheet, roster, deviations, shifts, holidays)
        .where(is_distinct_from(F.struct(DERIVED_COLUMNS), F.col("stored")))
        .select(
            "prim_guid",
            *DERIVED_COLUMNS,
            matching_condition_names(change_conditions).alias("changed_columns"),
            "tmsht_date",
        )
    )


def apply_corrections(timesheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite the derived columns of the corrected rows, even where the new value is null."""
    correction_structs = corrections.select(
        "prim_guid", F.struct(DERIVED_COLUMNS).alias("new")
    )
    joined = timesheet.join(correction_structs, "prim_guid", "left")
    new_values = {name: F.col("new")[name] for name in DERIVED_COLUMNS}
    return update_where(joined, F.col("new").isNotNull(), new_values).drop("new")


def recompute_timesheet(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute stored days from the current rosters, deviations, shifts and holidays.

    This clears stale values that the upsert leaves in place. Only date partitions with a correction are
    overwritten. Returns the corrected rows and the names of their changed columns.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    with store.update() as update:
        new_corrections = find_corrections(
            update.read(TIMESHEET),
            tables.roster,
            tables.deviations,
            tables.shifts,
            tables.holidays,
        )
        update.replace(CORRECTIONS, new_corrections)
        corrections = update.read(CORRECTIONS)
        partitions = TIMESHEET.periods_of(corrections.select("tmsht_date"))
        corrected = apply_corrections(update.read(TIMESHEET, partitions), corrections)
        update.replace(TIMESHEET, corrected, partitions)
    return store.read(CORRECTIONS).drop("tmsht_date")
