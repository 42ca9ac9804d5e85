"""Consume each landed row exactly once, even if its delivery is invalid or its run fails.

Landed rows are never deleted. A delivery is marked as consumed in the same update as its
output, so it is applied once regardless of where a run stops, and is never read again. This does
not depend on the file name stored in its rows.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import STANDARD_POLICY, Policy, RunContext
from shiftbook.operators.joins import broadcast_if_few, join_null_safe
from shiftbook.operators.punches import (
    ERR_RUN_FAILED,
    ERR_SCHEMA_MISMATCH,
    error_message,
    summarise_file_validation,
    build_failure_records,
)
from shiftbook.plans.batch import LEDGER, Batch, Files, append_to_ledger
from shiftbook.schemas import BOOLEAN, INT, PUNCHES, PUNCH_VALUES, TEXT, columns
from shiftbook.sources.inspection import (
    BAD_DELIVERIES,
    UNFIT,
    BadDelivery,
    describe_error,
    find_damaged,
    find_unfit,
    recover_readable_rows,
)
from shiftbook.sources.landing import DELIVERY, Landing, read_deliveries
from shiftbook.sources.parquet import SchemaMismatch
from shiftbook.sources.store import Snapshot, Store, Table, Update
from shiftbook.sources.tables import FAILURES

log = logging.getLogger(__name__)

# If ``whole`` is false, the run consumed only the delivery's files that it recorded in the ledger.
CONSUMED_DELIVERIES = Table(
    "taken_deliveries", columns(DELIVERY, whole=BOOLEAN, run_id=TEXT)
)

MAX_LOG_FOLDERS = 32


def mark_consumed(
    update: Update,
    deliveries_df: DataFrame,
    run: RunContext,
    whole: bool = True,
    record: Table = CONSUMED_DELIVERIES,
) -> None:
    """Append deliveries to the ``record`` table and compact the tables that every run appends to.

    The ledger and the failure log are partitioned by month, so compaction never rewrites their history.
    """
    update.append(
        record,
        deliveries_df.withColumns({"whole": F.lit(whole), "run_id": F.lit(run.run_id)}),
    )
    for table in (record, LEDGER, FAILURES, BAD_DELIVERIES):
        update.compact(table, MAX_LOG_FOLDERS)


def quarantine_deliveries(
    update: Update,
    landing: Landing,
    bad_deliveries: Sequence[BadDelivery],
    consumer: str,
) -> tuple[DataFrame, ...]:
    """Record bad deliveries in `BAD_DELIVERIES` and return their readable rows and a per-delivery summary."""
    for delivery in bad_deliveries:
        log.warning(
            "%s is %s and set aside: %s",
            delivery.path,
            delivery.outcome,
            delivery.cause,
        )
    recovered_df, summary_df = recover_readable_rows(
        landing.spark, bad_deliveries, landing.schema, update.hold
    )
    update.append(BAD_DELIVERIES, summary_df.withColumn("consumer", F.lit(consumer)))
    return recovered_df, broadcast_if_few(summary_df, len(bad_deliveries))


def log_bad_deliveries(
    update: Update, rows: DataFrame, summary_df: DataFrame, run: RunContext
) -> None:
    """Write bad deliveries to the failure log and mark them as consumed.

    Each readable row gets its own entry. A delivery's unreadable rows share one entry, which reports their
    count and uses the delivery path as its file name. Deliveries already consumed by another job are skipped.
    """
    summary_df = summary_df.join(
        update.read(CONSUMED_DELIVERIES).where("whole"),
        DELIVERY.fieldNames(),
        "left_anti",
    )
    summary_df = broadcast_if_few(summary_df, summary_df.count())
    err_id = F.when(F.col("outcome") == UNFIT, ERR_SCHEMA_MISMATCH).otherwise(
        ERR_RUN_FAILED
    )
    unreadable_count = F.col("unreadable_rows")
    count_text = F.coalesce(
        F.concat(unreadable_count, F.lit(" of "), "landed_rows"), F.lit("all")
    )
    null_columns = dict.fromkeys(PUNCH_VALUES.fieldNames(), F.lit(None))
    placeholders_df = summary_df.where(~unreadable_count.eqNullSafe(0)).withColumns(
        {**null_columns, "file_name1": F.col("path")}
    )

    def build_entries(punches_df: DataFrame, description: Column) -> DataFrame:
        return build_failure_records(punches_df, err_id, description, run)

    unreadable_df = build_entries(
        placeholders_df, F.concat(count_text, F.lit(" rows are unreadable: "), "cause")
    )
    readable_df = build_entries(rows.join(summary_df, "path"), F.col("cause"))
    update.append_on(FAILURES, readable_df.unionByName(unreadable_df), run.run_date)
    mark_consumed(update, summary_df, run)


class PendingDeliveries:
    """Deliveries that have landed so far and are not marked as consumed in the store's ``record`` table.

    Fully processed folders are not listed. Only the paths of pending deliveries are collected, which Spark
    needs anyway to plan the scan. Each Parquet footer is validated before any rows are read.
    """

    def __init__(
        self, snapshot: Snapshot, landing: Landing, record: Table = CONSUMED_DELIVERIES
    ):
        self._tables, self._record = snapshot, record
        self._landing = landing = landing.unfinished(
            snapshot.progress.get(record.name, {})
        )
        by_delivery = (
            snapshot.read(record)
            .where(landing.may_hold(F.col("path")))
            .groupBy(DELIVERY.fieldNames())
        )
        consumed_df = by_delivery.agg(
            F.bool_or("whole").alias("whole"), F.collect_set("run_id").alias("runs")
        )
        listing_df = landing.deliveries().join(
            consumed_df, DELIVERY.fieldNames(), "left"
        )
        self._deliveries = listing_df.where(~F.col("whole").eqNullSafe(True))
        self._sound = {
            path: frozenset(run_ids or ())
            for path, run_ids in self._deliveries.select("path", "runs").collect()
        }
        self._spoiled: list[BadDelivery] = []
        self._inspect(find_unfit)

    def find_damage(self) -> bool:
        """Exclude deliveries that cannot be read in full, and return whether any were found."""
        return self._inspect(find_damaged)

    def rows(self) -> DataFrame:
        """Return the unconsumed rows from valid deliveries."""
        paths_by_run_ids = defaultdict(list, {frozenset(): []})
        for path, run_ids in self._sound.items():
            paths_by_run_ids[run_ids].append(path)

        def read_unconsumed_rows(run_ids: frozenset[str]) -> DataFrame:
            landed_df = read_deliveries(
                self._landing.spark, paths_by_run_ids[run_ids]
            ).select(PUNCHES.fieldNames())
            if not run_ids:
                return landed_df
            ledger_df = self._tables.read(LEDGER).where(F.col("run_id").isin(*run_ids))
            return join_null_safe(landed_df, ledger_df, ["file_name1"], "left_anti")

        return reduce(
            DataFrame.unionByName, map(read_unconsumed_rows, paths_by_run_ids)
        )

    def consume(self, update: Update, run: RunContext, whole: bool = True) -> None:
        """Mark deliveries as consumed, unless the run processed nothing. Bad deliveries are quarantined in full."""
        valid_df = self._deliveries
        if self._spoiled:
            recovered_df, summary_df = quarantine_deliveries(
                update, self._landing, self._spoiled, self._record.name
            )
            valid_df = valid_df.join(summary_df, "path", "left_anti")
            if self._record == CONSUMED_DELIVERIES:
                log_bad_deliveries(update, recovered_df, summary_df, run)
            else:
                mark_consumed(update, summary_df, run, record=self._record)
        ledger_changed = update.paths(LEDGER) != self._tables.paths(LEDGER)
        if self._sound and (whole or ledger_changed):
            mark_consumed(update, valid_df, run, whole, self._record)
        if whole and self._landing.stamps:
            update.progress[self._record.name] = self._landing.stamps

    def _inspect(self, find_bad_deliveries: Callable[..., list[BadDelivery]]) -> bool:
        bad_deliveries = find_bad_deliveries(
            self._landing.spark, list(self._sound), self._landing.schema
        )
        for delivery in bad_deliveries:
            del self._sound[delivery.path]
        self._spoiled += bad_deliveries
        return bool(bad_deliveries)


def _is_table_error(error: Exception) -> bool:
    """Return whether the error is a missing table or a table schema mismatch. Neither is caused by the batch."""
    is_missing = isinstance(error, AnalysisException) and str(
        error.getCondition()
    ).endswith("_NOT_FOUND")
    return is_missing or isinstance(error, SchemaMismatch)


def _is_interruption(error: Exception) -> bool:
    """Return whether the run was cancelled. Ctrl-C surfaces as a failed JVM call, not as a KeyboardInterrupt."""
    is_gateway_error = isinstance(error, Py4JError) and not isinstance(
        error, Py4JJavaError
    )
    return is_gateway_error or "[SPARK_JOB_CANCELLED]" in describe_error(error)


def publish_or_log_failure(
    store: Store,
    process: Callable[[Update], object],
    log_failure: Callable[[Update, str], object] | None = None,
    try_recover: Callable[[], bool] = bool,
) -> None:
    """Publish the writes made by ``process``, retrying on failure if ``try_recover`` removes a cause.

    Otherwise call ``log_failure`` with the error description and publish its writes. The error is re-raised
    if there is no such callback, a table is missing or has the wrong schema, the run was interrupted, or only
    publishing failed: the batch is then treated as valid and stays pending.
    """
    while True:
        is_written = False
        try:
            with store.update() as update:
                process(update)
                is_written = True
            return
        except Exception as error:
            if is_written or _is_table_error(error) or _is_interruption(error):
                raise
            if try_recover():
                continue
            if log_failure is None:
                raise
            description = f"run stopped: {describe_error(error)}"
        log.error("%s; its files go to the failure log", description)
        with store.update() as update:
            log_failure(update, description)
        return


def log_run_failure(
    update: Update,
    landed_df: DataFrame,
    description: str,
    run: RunContext,
    rejects_files: bool = True,
) -> None:
    """Write landed rows to the failure log and their files to the ledger, tagged with the run's error.

    Validation errors take precedence: if ``rejects_files`` is set, a malformed file keeps its own error.
    """
    validation_err_id = F.col("err_id") if rejects_files else F.lit(None).cast(INT)
    files = Files.of(
        summarise_file_validation(landed_df).withColumn("err_id", validation_err_id),
        update.hold,
    )
    err_id = F.coalesce("err_id", F.lit(ERR_RUN_FAILED))
    err_desc = F.coalesce(error_message(err_id), F.lit(description))
    if files.count:
        update.append_on(
            FAILURES,
            build_failure_records(
                files.join_errors(landed_df, "left"), err_id, err_desc, run
            ),
            run.run_date,
        )
        append_to_ledger(update, files.verdicts.withColumn("err_id", err_id), run)


def run_on_pending(
    store: Store,
    landing: Landing,
    run: RunContext,
    process: Callable[[Update, DataFrame], object],
    whole: bool = True,
    rejects_files: bool = True,
    logs_faults: bool = True,
    record: Table = CONSUMED_DELIVERIES,
) -> None:
    """Process the pending landed rows and mark them as consumed in the same update.

    Corrupt deliveries and those with a schema mismatch are excluded and quarantined. If processing fails for
    another reason and ``logs_faults`` is set, the job logs the rows with the error, consumes them and exits normally.
    This stops one bad batch from blocking later ones, and the log retains its punches for recovery.
    """
    pending = PendingDeliveries(store.snapshot(), landing, record)

    def process_and_consume(update: Update) -> None:
        process(update, pending.rows())
        pending.consume(update, run, whole)

    def log_failure(update: Update, description: str) -> None:
        log_run_failure(update, pending.rows(), description, run, rejects_files)
        pending.consume(update, run)

    publish_or_log_failure(
        store,
        process_and_consume,
        log_failure if logs_faults else None,
        pending.find_damage,
    )


def run_on_batch(
    store: Store,
    landing: Landing,
    run: RunContext,
    process: Callable[[Update, Batch], object],
    policy: Policy = STANDARD_POLICY,
    open_tables: Callable[[], object] = bool,
) -> None:
    """Call `run_on_pending`, passing the rows to ``process`` as a `Batch`.

    ``open_tables`` is called first, so a broken table fails the run before the batch is shuffled and materialised.
    """

    def build_and_process_batch(update: Update, landed_df: DataFrame) -> None:
        open_tables()
        process(update, Batch.of(landed_df, update.hold, policy))

    run_on_pending(store, landing, run, build_and_process_batch)
