"""Upsert daily attendance metrics into the timesheet.

The upsert is a left join plus an anti join. A full outer join would do both in one step, but Spark
cannot split its skewed partitions or broadcast a small batch into it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy, RunContext
from shiftbook.functions.columns import employee_join_key
from shiftbook.operators.days import MEASURED_DAY_COLUMNS
from shiftbook.operators.joins import repartition_to_match_buckets
from shiftbook.operators.timesheet import normalise_timesheet
from shiftbook.schemas import (
    IN_COLUMNS,
    METRIC_COLUMNS,
    OUT_COLUMNS,
    TIMESHEET,
    WORK_DAY,
)

# The upsert action recorded for each row.
INSERTED = "inserted"
MATCHED = "matched"
KEPT = "kept"

# Maps each updatable timesheet column to its source column in the measured days.
UPDATE_SOURCE_COLUMNS = {
    **dict.fromkeys(IN_COLUMNS, "attendance_in_time"),
    **dict.fromkeys(OUT_COLUMNS, "attendance_out_time"),
    **{name: name for name in METRIC_COLUMNS},
    "shift": "shift_code",
    "exception_status": "exception_status",
}

UNIT_COLUMNS = ["master_ou", "empng_ou", "empin_ou", "tmprc_ou", "tmsch_ou"]


def generate_row_id(run: RunContext) -> Column:
    """Generate a GUID-formatted ID that is unique per run and work day.

    The ID is a deterministic hash, so a retried task produces the same IDs.
    """
    unit = F.coalesce(F.col("master_ou").cast("string"), F.lit(""))
    key = F.concat_ws("|", F.lit(run.run_id), unit, "attendance_date", "employee_code")
    return F.regexp_replace(
        F.upper(F.md5(key)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )


def _may_match_stored_row() -> Column:
    """Check whether a measured day has a stored row in any unit. Days without one are inserted without a join."""
    return F.col("stored_rows") > 0


def match_timesheet(timesheet: DataFrame, days: DataFrame) -> DataFrame:
    """Left join each stored row to its measured day, added as the ``day`` struct. Null keys never match."""
    join_condition = (
        (F.col("master_ou") == F.col("day.master_ou"))
        & (employee_join_key(timesheet) == F.col("_code"))
        & (F.col("tmsht_date") == F.col("day.attendance_date"))
    )
    day = F.struct(*MEASURED_DAY_COLUMNS, "mended").alias("day")
    candidates = repartition_to_match_buckets(
        days.where(_may_match_stored_row()), timesheet
    )
    return timesheet.join(
        candidates.select(F.col("employee_code").alias("_code"), day),
        join_condition,
        "left",
    ).drop("_code")


def build_update_expressions(policy: Policy = STANDARD_POLICY) -> dict[str, Column]:
    """Build the update expression for each updatable column of a `match_timesheet` row.

    Under the standard policy, a null never overwrites a stored value. On a ``mended`` day it always
    does, because the stored times and metrics were based on a different overnight cutoff.
    """

    def merge_value(stored: Column, new: Column) -> Column:
        if policy.overwrite_stale:
            return F.when(F.col("day").isNotNull(), new).otherwise(stored)
        coalesced = F.coalesce(new, stored)
        return (
            F.when(F.col("day.mended"), new).otherwise(coalesced)
            if policy.overnight_shifts
            else coalesced
        )

    return {
        name: merge_value(F.col(name), F.col("day")[source])
        for name, source in UPDATE_SOURCE_COLUMNS.items()
    }


def merge_matched(joined: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Update the rows from `match_timesheet`, preserving their ID, approval and creation fields."""
    action = F.when(F.col("day").isNotNull(), MATCHED).otherwise(KEPT)
    return joined.withColumns(
        {**build_update_expressions(policy), "action": action}
    ).drop("day")


def find_unmatched_days(days: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Return the days with no stored row for the same unit, employee and date."""
    stored_keys = normalise_timesheet(timesheet).select(WORK_DAY).distinct()
    return repartition_to_match_buckets(days, timesheet).join(
        stored_keys, WORK_DAY, "left_anti"
    )


def merge_inserted(days: DataFrame, run: RunContext) -> DataFrame:
    """Build a new timesheet row for each measured day."""
    values = {
        "prim_guid": generate_row_id(run),
        "row_version": F.lit(0),
        "guid": F.lit(run.run_id),
        "employee_code": F.col("employee_code"),
        "assignment_no": F.lit(run.assignment_no),
        "tmsht_date": F.col("attendance_date"),
        "timesheet_status": F.lit(run.timesheet_status),
        "createdby": F.lit(run.created_by),
        "createddate": F.lit(run.run_date),
        **dict.fromkeys(UNIT_COLUMNS, F.col("master_ou")),
        **{name: F.col(source) for name, source in UPDATE_SOURCE_COLUMNS.items()},
    }
    return days.select([values[name].alias(name) for name in TIMESHEET.fieldNames()])


def merge_timesheet(
    timesheet: DataFrame,
    days: DataFrame,
    run: RunContext,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Upsert days into the timesheet and record the ``action`` taken on each row. No rows are deleted."""
    new_in_unit = find_unmatched_days(days.where(_may_match_stored_row()), timesheet)
    new_days = days.where(~_may_match_stored_row()).unionByName(new_in_unit)
    inserted = merge_inserted(new_days, run).withColumn("action", F.lit(INSERTED))
    return merge_matched(match_timesheet(timesheet, days), policy).unionByName(inserted)
