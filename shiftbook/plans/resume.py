"""Resume the timesheet job after an interruption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE, RunContext
from shiftbook.functions.columns import total
from shiftbook.operators.assignments import join_assignment
from shiftbook.operators.joins import join_null_safe
from shiftbook.operators.punches import get_consumed_files
from shiftbook.plans.batch import LEDGER, SKIPPED, Batch, skip_files
from shiftbook.plans.consuming import run_on_pending
from shiftbook.plans.timesheet_job import apply_batch
from shiftbook.schemas import EMPLOYEE_DAY, LONG, TEXT, columns
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import Masters, Tables

# Files merged or rejected by this job, with work days counted independently for each file.
RESUMED_FILES = Table(
    "resumed_files", columns(file_name1=TEXT, work_days=LONG, run_id=TEXT)
)


def _count_work_days(batch: Batch, assignments: DataFrame) -> DataFrame:
    file_days = batch.accepted.staged.select("file_name1", *EMPLOYEE_DAY).distinct()
    counts = join_assignment(file_days, assignments).groupBy("file_name1").count()
    files_with_counts = join_null_safe(
        batch.files.verdicts, counts, ["file_name1"], "left"
    )
    return files_with_counts.withColumn("work_days", F.zeroifnull("count"))


def resume(
    store: Store,
    landing: Landing,
    punch_files: DataFrame,
    masters: Masters,
    run: RunContext,
) -> None:
    """Process the store's pending deliveries, skipping files that ``punch_files`` marks as consumed.

    Bad deliveries are quarantined. Any other error is raised without committing, so the next run
    retries the same files.
    """

    def process_pending(update: Update, raw_punches: DataFrame) -> None:
        batch = skip_files(
            update,
            Batch.of(raw_punches, update.hold),
            get_consumed_files(punch_files),
            run,
        )
        apply_batch(update, batch, masters, run)
        update.append(
            RESUMED_FILES,
            _count_work_days(batch, masters.assignments).withColumn(
                "run_id", F.lit(run.run_id)
            ),
        )

    run_on_pending(store, landing, run, process_pending, logs_faults=False)


def summarise_file_outcomes(ledger: DataFrame, resumed_files: DataFrame) -> DataFrame:
    """Return one row per file name in the ledger. Files consumed by another job are reported as skipped.

    If a file name was delivered more than once, the outcome precedence is failed, then merged, then skipped.
    """
    entries = join_null_safe(ledger, resumed_files, ["file_name1", "run_id"], "left")
    is_resumed = F.col("work_days").isNotNull()
    return entries.groupBy("file_name1").agg(
        F.min(F.when(is_resumed, F.col("outcome")).otherwise(SKIPPED)).alias("outcome"),
        F.sum("row_count").alias("row_count"),
        F.min(F.when(is_resumed, F.col("err_id"))).alias("err_id"),
        total("work_days").alias("work_days"),
    )


def resume_pending_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
) -> DataFrame:
    """Process each file not marked as consumed exactly once, even across restarts.

    Returns the outcome of every landed file.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    resume(
        store, tables.landing, tables.punch_files, tables.masters, RunContext(run_date)
    )
    return summarise_file_outcomes(store.read(LEDGER), store.read(RESUMED_FILES))
