"""Reconcile the row counts of every consumed delivery against the job outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.columns import total
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.joins import join_null_safe, prepare_for_skew_join
from shiftbook.operators.punches import failures_to_punches, preaggregate_punches
from shiftbook.operators.timesheet import normalise_timesheet
from shiftbook.plans.batch import FAILED, LEDGER, MERGED
from shiftbook.plans.consuming import CONSUMED_DELIVERIES
from shiftbook.plans.lineage import consumed_punches
from shiftbook.schemas import EMPLOYEE_DAY, PUNCHES, WORK_DAY
from shiftbook.sources.folders import Materialiser, materialise_with_scratch
from shiftbook.sources.inspection import SOUND, BAD_DELIVERIES
from shiftbook.sources.store import Snapshot, Store
from shiftbook.sources.tables import FAILURES, TIMESHEET, Dates

_COUNT_COLUMNS = [
    "landed_rows",
    "failed_rows",
    "unreadable_rows",
    "day_rows",
    "regular_minutes",
]


def _reconcile_bad_deliveries(snapshot: Snapshot) -> DataFrame:
    """Return row counts per bad delivery, joining the failure log on the cause, which starts with the delivery path."""
    failure_counts = (
        snapshot.read(FAILURES).groupBy(F.col("err_desc").alias("cause")).count()
    )
    bad_deliveries = snapshot.read(BAD_DELIVERIES).where(
        F.col("consumer").isin(CONSUMED_DELIVERIES.name, TIMESHEET.name)
    )
    bad_deliveries = bad_deliveries.dropDuplicates(["path", "modified"]).join(
        failure_counts, "cause", "left"
    )
    failed_rows = F.zeroifnull("count") + F.col("unreadable_rows")
    return bad_deliveries.select(
        "path",
        "outcome",
        "landed_rows",
        failed_rows.alias("failed_rows"),
        "unreadable_rows",
    )


def _reconcile_valid_deliveries(
    snapshot: Snapshot, punches: DataFrame, assignments: DataFrame, hold: Materialiser
) -> DataFrame:
    punch_columns = PUNCHES.fieldNames()
    rejected = (
        punches.where(F.col("outcome") == FAILED)
        .groupBy("path", *punch_columns)
        .count()
    )
    logged_punches = (
        failures_to_punches(snapshot.read(FAILURES)).select(punch_columns).distinct()
    )
    logged_rejections = join_null_safe(
        rejected, logged_punches, punch_columns, "left_semi"
    )
    failed_counts = logged_rejections.groupBy("path").agg(
        F.sum("count").alias("failed_rows")
    )

    # Reuse the per-file pre-aggregation, with (path, outcome) as the grouping key in place of the file name.
    preaggregated = preaggregate_punches(
        punches.withColumn("file_name1", F.struct("path", "outcome"))
    )
    preaggregated = hold(
        preaggregated.select("file_name1.*", *EMPLOYEE_DAY, "row_count")
    )
    merged_days = (
        preaggregated.where(F.col("outcome") == MERGED)
        .select("path", *EMPLOYEE_DAY)
        .distinct()
    )
    timesheet = normalise_timesheet(
        Dates(preaggregated.select("attendance_date")).of_timesheet(snapshot)
    )
    daily_totals = timesheet.groupBy(WORK_DAY).agg(
        F.count("*").alias("rows"), total("regular_hours").alias("minutes")
    )
    delivery_totals = (
        join_assignment(merged_days, assignments)
        .join(prepare_for_skew_join(daily_totals), WORK_DAY)
        .groupBy("path")
        .agg(F.sum("rows").alias("day_rows"), F.sum("minutes").alias("regular_minutes"))
    )
    landed_counts = preaggregated.groupBy("path").agg(
        F.sum("row_count").alias("landed_rows")
    )
    defaults = {
        "outcome": F.lit(SOUND),
        "unreadable_rows": F.lit(0),
        "failed_rows": F.zeroifnull("failed_rows"),
    }
    return (
        landed_counts.join(failed_counts, "path", "left")
        .join(delivery_totals, "path", "left")
        .withColumns(defaults)
    )


def reconcile_deliveries(store: Store, assignments: DataFrame) -> DataFrame:
    """Return one row per non-empty consumed delivery, with its ``path``, ``outcome`` and five counts.

    ``failed_rows`` counts the ``landed_rows`` that are in the failure log or recorded as ``unreadable_rows``,
    so it equals ``landed_rows`` for a bad delivery; all three are null if the file footer is also unreadable.
    ``day_rows`` counts the timesheet rows with a non-null unit that the delivery's accepted punches inserted
    or matched, and ``regular_minutes`` is the current total for those rows.
    """
    snapshot = store.snapshot()

    def build_report(hold: Materialiser) -> DataFrame:
        punches = consumed_punches(snapshot, store.spark, snapshot.read(LEDGER))
        valid_deliveries = _reconcile_valid_deliveries(
            snapshot, punches, assignments, hold
        )
        report = valid_deliveries.unionByName(
            _reconcile_bad_deliveries(snapshot), allowMissingColumns=True
        )
        return report.fillna(0, ["day_rows", "regular_minutes"]).select(
            "path", "outcome", *_COUNT_COLUMNS
        )

    return materialise_with_scratch(store.spark, build_report)
