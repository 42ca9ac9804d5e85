"""Run individual steps of the timesheet job, to trace a value to its source or to preview a run.

All steps are read-only. Every valid punch is included, even if its file also contains invalid rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.functions.punch_text import cast_date, is_valid_date
from shiftbook.operators import assignments, days, holidays, merge, punches, shifts
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.operators.timesheet import normalise_timesheet, get_stored_times
from shiftbook.plans.batch import Files, build_rejection_records
from shiftbook.plans.consuming import PendingDeliveries
from shiftbook.schemas import EMPLOYEE_DAY, METRIC_COLUMNS, WORK_DAY
from shiftbook.sources.folders import materialise
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Tables

PREVIEW = RunContext(AS_OF_DATE, run_id="PREVIEW")


def scan_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table and validate it against its declared schema."""
    return Tables(spark, data_dir).punches


def pending_punches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the raw punches not yet marked as consumed in either the store or the loader's ledger.

    ``store_dir`` defaults to ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    pending = PendingDeliveries(
        Store(spark, store_dir or tables.home).snapshot(), tables.landing
    ).rows()
    consumed_files = punches.get_consumed_files(tables.punch_files)
    return pending.join(consumed_files, "file_name1", "left_anti").select(
        pending.columns
    )


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw punches with ``attendance_date`` parsed as a date, or null if it is invalid."""
    raw_date = F.col("attendance_date")
    parsed_date = F.when(is_valid_date(raw_date), cast_date(raw_date))
    return scan_punches(spark, data_dir).withColumn("attendance_date", parsed_date)


def validate_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``err_id`` to every raw punch: 1 date, 2 time, 3 flag, 4 employee code, or null if valid."""
    return punches.validate_punches(scan_punches(spark, data_dir))


def log_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a run would append to the failure log: all rows of any file with a malformed row."""
    raw_punches = scan_punches(spark, data_dir)
    return build_rejection_records(
        raw_punches,
        Files.of(punches.summarise_file_validation(raw_punches), materialise),
        PREVIEW,
    )


def stage_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid punches with typed columns, including a date and a combined timestamp."""
    return punches.stage_punches(scan_punches(spark, data_dir))


def authorised_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorised assignments that punches can be matched to."""
    return assignments.filter_authorised_assignments(
        Tables(spark, data_dir).assignments
    )


def assigned_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid punch and assigned unit."""
    staged = stage_punches(spark, data_dir)
    return assignments.join_assignment(staged, Tables(spark, data_dir).assignments)


def authorised_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punched employee-days with an authorised assignment in effect, one row per unit."""
    punched_days = days.aggregate_daily_punches(stage_punches(spark, data_dir)).select(
        *EMPLOYEE_DAY, "punch_count"
    )
    return assignments.join_assignment(
        punched_days, Tables(spark, data_dir).assignments
    )


def seed_days(
    spark: SparkSession, data_dir: str, run_id: str = PREVIEW.run_id
) -> DataFrame:
    """Return each work day with the run ID (``guid``) and the row ID it would get if that run inserted it.

    Pass the same ``run_id`` to `process_punch_batch` for it to generate the IDs previewed here.
    """
    id_columns = F.lit(run_id).alias("guid"), merge.generate_row_id(
        RunContext(AS_OF_DATE, run_id)
    ).alias("prim_guid")
    return authorised_work_days(spark, data_dir).select(*WORK_DAY, *id_columns)


def prior_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows, across all units, whose times are reused because their day has a new punch."""
    tables = Tables(spark, data_dir).on_punched_dates()
    punched_days = prepare_for_skew_join(
        punches.stage_punches(tables.punches).select(EMPLOYEE_DAY).distinct()
    )
    prior_rows = normalise_timesheet(tables.timesheet).join(
        punched_days, EMPLOYEE_DAY, "left_semi"
    )
    return prior_rows.select("prim_guid", *WORK_DAY, "tmsht_from_date", "tmsht_to_date")


def bound_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each punched day's candidate in and out times, from the punches and the `prior_timesheet`."""
    prior_times = prior_timesheet(spark, data_dir).select(
        *EMPLOYEE_DAY, "tmsht_from_date", "tmsht_to_date"
    )
    return days.bound_candidates(
        stage_punches(spark, data_dir),
        prior_times.toDF(*EMPLOYEE_DAY, "time_in", "time_out"),
    )


def first_in_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each punched day's first in and last out time across its punches and stored times."""
    tables = Tables(spark, data_dir).on_punched_dates()
    staged = punches.stage_punches(tables.punches)
    return days.first_in_last_out(staged, get_stored_times(tables.timesheet)).drop(
        "punch_count"
    )


def bounded_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work day with its in and out times; a day assigned to two units has the same times in both."""
    bounds = first_in_last_out(spark, data_dir).drop("stored_rows")
    return assignments.join_assignment(bounds, Tables(spark, data_dir).assignments)


def roster_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work day with its rostered shift, if any."""
    work_days = authorised_work_days(spark, data_dir).select(WORK_DAY)
    return shifts.roster_shift(
        work_days, Tables(spark, data_dir).on_punched_dates().roster
    ).drop("rostered")


def override_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work day's shift after deviations, with the start date of the applied deviation, if any."""
    deviations = Tables(spark, data_dir).deviations
    return shifts.override_shift(roster_shift(spark, data_dir), deviations).drop(
        "deviation_codes"
    )


def resolve_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work day's resolved shift with its source, start, end, duration and tolerance."""
    tables = Tables(spark, data_dir).on_punched_dates()
    work_days = authorised_work_days(spark, data_dir).select(WORK_DAY)
    return shifts.resolve_shift(
        work_days, tables.roster, tables.deviations, tables.shifts
    )


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work day with a holiday flag."""
    work_days = authorised_work_days(spark, data_dir).select(WORK_DAY)
    return holidays.flag_holidays(work_days, Tables(spark, data_dir).holidays)


def _compute_day_metrics(tables: Tables) -> DataFrame:
    return days.measure_days(
        punches.stage_punches(tables.punches), tables.timesheet, tables.masters
    )


def daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work day's worked, overtime, late and early minutes and its status, before the upsert."""
    return _compute_day_metrics(Tables(spark, data_dir).on_punched_dates()).select(
        days.MEASURED_DAY_COLUMNS
    )


def holiday_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work days that fall on holidays, where all worked minutes count as overtime."""
    tables = Tables(spark, data_dir).on_punched_dates()
    return (
        _compute_day_metrics(tables)
        .where("is_holiday")
        .select(*WORK_DAY, *METRIC_COLUMNS)
    )


def match_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored row matches a work day."""
    tables = Tables(spark, data_dir)
    joined = merge.match_timesheet(
        tables.timesheet,
        prepare_for_skew_join(_compute_day_metrics(tables.on_punched_dates())),
    )
    return joined.select("prim_guid", F.col("day").isNotNull().alias("matched"))


def merge_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that the upsert would update, with their new values."""
    tables = Tables(spark, data_dir).on_punched_dates()
    joined = merge.match_timesheet(
        tables.timesheet, prepare_for_skew_join(_compute_day_metrics(tables))
    )
    return merge.merge_matched(joined.where(F.col("day").isNotNull())).drop("action")


def merge_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the upsert would insert."""
    tables = Tables(spark, data_dir).on_punched_dates()
    return merge.merge_inserted(
        merge.find_unmatched_days(_compute_day_metrics(tables), tables.timesheet),
        PREVIEW,
    )


def merge_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the full timesheet after the upsert, with the action taken on each row."""
    tables = Tables(spark, data_dir)
    day_metrics = materialise(_compute_day_metrics(tables.on_punched_dates()))
    return merge.merge_timesheet(tables.timesheet, day_metrics, PREVIEW)
