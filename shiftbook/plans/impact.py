"""A dry run of the timesheet job under two sets of rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import (
    AS_OF_DATE,
    CORRECTED_POLICY,
    STANDARD_POLICY,
    Policy,
    RunContext,
)
from shiftbook.functions import rules
from shiftbook.functions.columns import month_start, total
from shiftbook.operators.attendance import get_expected_work_days
from shiftbook.operators.merge import merge_timesheet
from shiftbook.plans.absences import absence_rows
from shiftbook.plans.batch import Batch, prepare_upsert
from shiftbook.schemas import OVERTIME_TOTAL, TIMESHEET_SUMMARY
from shiftbook.sources.folders import materialise
from shiftbook.sources.store import Update
from shiftbook.sources.tables import TIMESHEET, Masters, Tables


def _simulate_timesheet(
    update: Update, batch: Batch, masters: Masters, run: RunContext, policy: Policy
) -> DataFrame:
    days = prepare_upsert(update, batch.accepted, masters, policy).days
    merged = merge_timesheet(update.read(TIMESHEET), days, run, policy).drop("action")
    if not policy.seed_absences:
        return merged
    merged = update.hold(
        merged.select(*TIMESHEET_SUMMARY.fieldNames(), "timesheet_status")
    )
    expected_days = get_expected_work_days(
        masters.roster,
        masters.deviations,
        masters.assignments,
        masters.holidays,
        policy,
    )
    rejected_punches = batch.files.join_errors(batch.usable.staged, "left_semi")
    return merged.unionByName(
        absence_rows(merged, expected_days, rejected_punches, run).select(
            merged.columns
        )
    )


def _compute_monthly_totals(timesheet: DataFrame, label: str) -> DataFrame:
    status = F.rtrim("exception_status")
    return timesheet.groupBy(
        "master_ou", month_start("tmsht_date"), F.lit(label).alias("rules")
    ).agg(
        F.count("*").alias("work_days"),
        F.count_if(status != rules.STATUS_OK).alias("exception_days"),
        F.count_if(status == rules.STATUS_ABSENT).alias("absent_days"),
        total("regular_hours").alias("regular_minutes"),
        total("ot_hours").cast(OVERTIME_TOTAL).alias("ot_minutes"),
        total("late_hours").alias("late_minutes"),
        total("early_hours").alias("early_minutes"),
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = CORRECTED_POLICY,
    run_date: date = AS_OF_DATE,
) -> DataFrame:
    """Preview the payroll impact of a rule change.

    Returns timesheet totals per unit and month as they would be after processing all landed punches,
    under both the standard and proposed rules, labelled in the ``rules`` column. Nothing is published.
    """
    tables = Tables(spark, data_dir)
    run = RunContext(run_date)
    with tables.store(None).update() as update:
        batch = Batch.of(tables.punches, update.hold, policy)
        standard = _compute_monthly_totals(
            _simulate_timesheet(update, batch, tables.masters, run, STANDARD_POLICY),
            "standard",
        )
        proposed = _compute_monthly_totals(
            _simulate_timesheet(update, batch, tables.masters, run, policy), "proposed"
        )
        return materialise(standard.unionByName(proposed))
