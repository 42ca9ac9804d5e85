"""An end-to-end streaming pipeline from the punch readers' CSV exports to the timesheet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.operators.timesheet import with_day_key
from shiftbook.plans.batch import Batch, drop_null_unit_assignments
from shiftbook.plans.consuming import log_run_failure, mark_consumed
from shiftbook.plans.loading import BAD_LINES
from shiftbook.plans.timesheet_job import apply_batch
from shiftbook.schemas import (
    DATE,
    EMPLOYEE_DAY,
    LONG,
    PUNCH_EXPORTS,
    TEXT,
    TIMESHEET_SUMMARY,
    WORK_DAY,
    columns,
)
from shiftbook.sources.exports import explode_export_lines, parse_lines, text_digest
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import LANDING, TIMESHEET, Tables
from shiftbook.streaming.runner import BATCH_BYTES, LandingStream

# Counts of accepted files and valid punches for each timesheet day that a batch inserted or matched.
EXPORTED_DAYS = Table(
    "exported_days",
    columns(
        master_ou=LONG,
        employee_code=TEXT,
        attendance_date=DATE,
        files=LONG,
        punch_count=LONG,
    ),
    dated_by="attendance_date",
    grain="month",
)


def parse_new_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by content and parse their lines. Each file is named after its content hash."""
    file_name = F.concat(F.lit("export-"), text_digest(), F.lit(".csv"))
    return parse_lines(
        explode_export_lines(exports.select(file_name.alias("file_name1"), "file_text"))
    ).drop("digest")


def _load(update: Update, lines_df: DataFrame, run: RunContext) -> DataFrame:
    """Quarantine bad lines and append the rest to the landing table, marked as consumed by this run for lineage."""
    valid_df = lines_df.where(F.col("bad_line").isNull())
    existing_paths = update.paths(LANDING)
    update.append(BAD_LINES, lines_df.where(F.col("bad_line").isNotNull()))
    update.append(LANDING, valid_df)
    if new_paths := update.paths(LANDING)[len(existing_paths) :]:
        mark_consumed(
            update, Landing(lines_df.sparkSession, new_paths).deliveries(), run
        )
    return valid_df.select(LANDING.schema.fieldNames())


def get_exported_rows(store: Store) -> DataFrame:
    """Return the timesheet rows that exports inserted or matched, with ``files`` and ``punch_count`` totals."""
    agg_exprs = [F.sum(name).alias(name) for name in ("files", "punch_count")]
    totals_df = prepare_for_skew_join(
        store.read(EXPORTED_DAYS).groupBy(WORK_DAY).agg(*agg_exprs)
    )
    joined_df = with_day_key(store.read(TIMESHEET)).join(totals_df, WORK_DAY)
    return joined_df.select(*TIMESHEET_SUMMARY.fieldNames(), "files", "punch_count")


def stream_exports_to_timesheet(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the punch readers' CSV exports into the timesheet, processing each distinct export once.

    Readers use the same name for every file, so files are deduplicated by content, including across restarts.
    Bad lines are quarantined, and a file containing a malformed punch is recorded in the failure log. Returns
    the result of `get_exported_rows`.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)

    def merge_batch(update: Update, lines_df: DataFrame) -> None:
        run = RunContext(run_date)
        batch = Batch.of(_load(update, lines_df, run), update.hold)
        if upsert := apply_batch(
            update, batch, drop_null_unit_assignments(tables.masters), run
        ):
            agg_exprs = F.count("*").alias("files"), F.sum("row_count").alias(
                "punch_count"
            )
            daily_counts_df = batch.accepted_pieces.groupBy(EMPLOYEE_DAY).agg(
                *agg_exprs
            )
            update.append(
                EXPORTED_DAYS, upsert.days.join(daily_counts_df, EMPLOYEE_DAY)
            )

    def log_batch_failure(
        update: Update, lines_df: DataFrame, error_message: str
    ) -> None:
        run = RunContext(run_date)
        log_run_failure(update, _load(update, lines_df, run), error_message, run)

    landing = Landing(
        tables.spark, [tables.path("punch_exports")], schema=PUNCH_EXPORTS
    )
    LandingStream("exports", store, landing, batch_bytes).stage(
        parse_new_exports, merge_batch, log_batch_failure
    )
    return get_exported_rows(store)
