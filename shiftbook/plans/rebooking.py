"""Reassign and deduplicate timesheet rows to leave one per authorised unit, employee and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.functions.columns import code, is_distinct_from
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.days import update_where
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.operators.merge import UNIT_COLUMNS
from shiftbook.operators.timesheet import APPROVED
from shiftbook.plans.batch import read_report, append_report
from shiftbook.plans.recompute import (
    DERIVED_COLUMNS,
    apply_corrections,
    recompute_metrics,
)
from shiftbook.schemas import EMPLOYEE_DAY, IN_COLUMNS, OUT_COLUMNS, TEXT, columns
from shiftbook.sources.folders import Materialiser
from shiftbook.sources.store import Table
from shiftbook.sources.tables import TIMESHEET, Dates, Tables

UNPLACED = "unplaced"
ABSORBED = "absorbed"
REWRITTEN = "rewritten"

_REPORT_COLUMNS = ["master_ou", "tmsht_from_date", "tmsht_to_date", *DERIVED_COLUMNS]

REBOOKED_ROWS = Table(
    "rebooked_rows",
    columns(
        prim_guid=TEXT,
        action=TEXT,
        absorbed_into=TEXT,
        **{name: TIMESHEET.schema[name].dataType for name in _REPORT_COLUMNS},
        run_id=TEXT,
    ),
)
TIMESHEET_QUARANTINE = Table(
    "timesheet_quarantine",
    columns(TIMESHEET.schema, action=TEXT, absorbed_into=TEXT, run_id=TEXT),
)


def _with_target_unit(timesheet: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each row's target unit as ``home``: its own if authorised on its date, else the sole authorised unit, else null."""
    version = F.col("row_version").cast("long")
    units = F.col("units")
    precedence = F.struct(
        ~F.rtrim("timesheet_status").eqNullSafe(APPROVED),
        version.isNull(),
        -version,
        "prim_guid",
    )
    rows = timesheet.select(
        "prim_guid",
        "master_ou",
        code("employee_code"),
        F.col("tmsht_date").alias("attendance_date"),
        "tmsht_from_date",
        "tmsht_to_date",
        precedence.alias("precedence"),
    )
    days = join_assignment(rows.select(EMPLOYEE_DAY).distinct(), assignments)
    authorised_units = days.groupBy(EMPLOYEE_DAY).agg(
        F.collect_set("master_ou").alias("units")
    )
    target_unit = F.when(
        F.array_contains(units, F.col("master_ou")), F.col("master_ou")
    ).when(F.size(units) == 1, units[0])
    return (
        rows.join(prepare_for_skew_join(authorised_units), EMPLOYEE_DAY, "left")
        .withColumn("home", target_unit)
        .drop("units")
    )


def plan_rebooking(
    timesheet: DataFrame, assignments: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return the ID, date and ``action`` of each row to change, with its day's target unit (``home``) and times.

    Among duplicates for a target unit and employee-day, the surviving row is chosen by approved status,
    then latest version, then lowest ID.
    """
    rows = materialise(_with_target_unit(timesheet, assignments))
    day_key = ["home", *EMPLOYEE_DAY]
    days_to_rebook = (
        rows.where(F.col("home").isNotNull())
        .groupBy(day_key)
        .agg(
            F.min("precedence")["prim_guid"].alias("survivor"),
            F.min("tmsht_from_date").alias("first_in"),
            F.max("tmsht_to_date").alias("last_out"),
            (
                (F.count("*") > 1)
                | F.bool_or(is_distinct_from(F.col("master_ou"), F.col("home")))
            ).alias("is_troubled"),
        )
        .where("is_troubled")
    )
    is_survivor = F.col("survivor") == F.col("prim_guid")
    action = (
        F.when(F.col("home").isNull(), UNPLACED)
        .when(is_survivor, REWRITTEN)
        .when(~is_survivor, ABSORBED)
    )
    return (
        rows.join(prepare_for_skew_join(days_to_rebook), day_key, "left")
        .withColumns(
            {"action": action, "absorbed_into": F.when(~is_survivor, F.col("survivor"))}
        )
        .where(F.col("action").isNotNull())
        .select(
            "prim_guid",
            "attendance_date",
            "action",
            "absorbed_into",
            "home",
            "first_in",
            "last_out",
        )
    )


def rebook_timesheet(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
) -> DataFrame:
    """Reassign rows to their authorised unit, merge duplicates, and quarantine rows with no target unit.

    A reassigned or surviving row takes its group's earliest in time and latest out time, and its metrics
    are recomputed. Rows with no target unit and removed duplicates are quarantined with all their columns.
    Only affected date partitions are overwritten. Returns all three kinds of rows with their ``action``;
    the job is idempotent, so a second run finds none.
    """
    tables = Tables(spark, data_dir)
    run = RunContext(run_date)
    store = tables.store(store_dir)
    is_rewritten = F.col("action") == REWRITTEN
    new_values = {
        **dict.fromkeys(UNIT_COLUMNS, F.col("home")),
        **dict.fromkeys(IN_COLUMNS, F.col("first_in")),
        **dict.fromkeys(OUT_COLUMNS, F.col("last_out")),
    }
    with store.update() as update:
        plan = update.hold(
            plan_rebooking(update.read(TIMESHEET), tables.assignments, update.hold)
        )
        dates = plan.select("attendance_date")
        if partitions := TIMESHEET.periods_of(dates):
            stored = update.read(TIMESHEET, partitions)
            masters = tables.masters.on_dates(Dates(dates, partitions))
            rebooked = update.hold(
                update_where(stored.join(plan, "prim_guid"), is_rewritten, new_values)
            )
            metrics = recompute_metrics(
                rebooked.where(is_rewritten),
                masters.roster,
                masters.deviations,
                masters.shifts,
                masters.holidays,
            )
            changed = update.hold(apply_corrections(rebooked, metrics))
            append_report(
                update, TIMESHEET_QUARANTINE, changed.where(~is_rewritten), run
            )
            append_report(update, REBOOKED_ROWS, changed, run)
            unchanged = stored.join(plan, "prim_guid", "left_anti")
            update.replace(
                TIMESHEET,
                unchanged.unionByName(changed.where(is_rewritten)[stored.columns]),
                partitions,
            )
    return read_report(store, REBOOKED_ROWS, run)
