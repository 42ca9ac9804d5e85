"""Steps shared by all timesheet job variants: pre-aggregate, upsert, log failures and update the ledger.

Metrics that a step needs from the previous one, such as counts or dates, are collected with an
`Observation` while that step writes its result, so they cost no extra Spark job.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shiftbook.config import STANDARD_POLICY, Policy, RunContext
from shiftbook.operators.days import (
    MEASURED_DAY_COLUMNS,
    TIME_COLUMNS,
    measure_days,
    may_overflow_minutes,
)
from shiftbook.operators.joins import (
    KeyBloomFilter,
    broadcast_if_few,
    join_null_safe,
    join_sparse_keys,
)
from shiftbook.operators.merge import KEPT, merge_inserted, merge_timesheet
from shiftbook.operators.punches import (
    error_message,
    build_failure_records,
    get_boundary_punches,
    summarise_preaggregated_files,
    preaggregate_punches,
)
from shiftbook.operators.timesheet import with_day_key
from shiftbook.schemas import DATE, INT, LONG, TEXT, TIME, columns
from shiftbook.sources.folders import Materialiser
from shiftbook.sources.settings import get_input_task_count
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import FAILURES, TIMESHEET, Dates, Masters
from shiftbook.threads import run_concurrently

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# One entry per file per run, with the dates of its punches. A redelivered file name gets a new entry.
LEDGER = Table(
    "ledger",
    columns(
        file_name1=TEXT,
        outcome=TEXT,
        row_count=LONG,
        err_id=INT,
        dates=ArrayType(DATE),
        fingerprint=LONG,
        run_id=TEXT,
        run_date=DATE,
    ),
    dated_by="run_date",
    grain="month",
)

# Days whose minutes may overflow their columns, which can leave stale metrics in their timesheet rows.
UNMEASURED_DAYS = Table(
    "unmeasured_days",
    columns(
        master_ou=LONG,
        employee_code=TEXT,
        attendance_date=DATE,
        **dict.fromkeys(TIME_COLUMNS, TIME),
        run_id=TEXT
    ),
)

# Ledger outcomes for a consumed file.
MERGED = "merged"
FAILED = "failed"
SKIPPED = "skipped"

# Initial search window around the punches for stored overnight shifts; most consecutive sequences are shorter.
OVERNIGHT_LOOKAROUND_DAYS = 7


@dataclass(frozen=True)
class Files:
    """Materialised per-file validation results and their observed metrics.

    Attributes:
        verdicts: ``file_name1``, ``err_id`` and ``dates`` for each file, plus any other file-level columns.
        count: the number of files.
        rejections: the number of files with an ``err_id``.
        dates: the distinct punch dates, as strings. The list's size is bounded by the calendar.
        accepted_dates: the distinct punch dates of the files without an error.
    """

    verdicts: DataFrame
    count: int
    rejections: int
    dates: list[str]
    accepted_dates: list[str]

    @classmethod
    def of(cls, file_results: DataFrame, materialise: Materialiser) -> "Files":
        """Materialise file results, exploding their dates temporarily since aggregates cannot read array elements."""
        observation = Observation()
        is_first = F.zeroifnull("_place") == 0
        is_accepted = F.col("err_id").isNull()
        dates = (F.col("dates") if "dates" in file_results.columns else F.array()).cast(
            ArrayType(TEXT)
        )
        observed = file_results.select(
            "*", F.posexplode_outer(dates).alias("_place", "_date")
        ).observe(
            observation,
            F.count_if(is_first).alias("count"),
            F.count_if(is_first & ~is_accepted).alias("rejections"),
            F.collect_set("_date").alias("dates"),
            F.collect_set(F.when(is_accepted, F.col("_date"))).alias("accepted_dates"),
        )
        return cls(
            materialise(observed.where(is_first).select(file_results.columns)),
            **observation.get
        )

    def join_errors(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the ``err_id`` of the rejected files on file name."""
        rejected = self.verdicts.where(F.col("err_id").isNotNull()).select(
            "file_name1", "err_id"
        )
        return join_sparse_keys(df, rejected, self.rejections, ["file_name1"], how)


@dataclass(frozen=True)
class Punched:
    """Staged punches and their dates."""

    staged: DataFrame
    dates: Dates

    @classmethod
    def of(cls, staged: DataFrame, dates: list[str] | None = None) -> "Punched":
        """Wrap staged punches, using precomputed ``dates`` if given."""
        return cls(staged, Dates(staged.select("attendance_date"), dates))


@dataclass(frozen=True)
class Batch:
    """A batch of landed files, where a file is all rows that share a file name.

    Attributes:
        landed: the raw rows. They are read once for pre-aggregation, and again only if a file is rejected.
        pieces: the output of `preaggregate_punches` for the batch's files.
        files: the per-file results from `summarise_preaggregated_files`.
    """

    landed: DataFrame
    pieces: DataFrame
    files: Files

    @classmethod
    def of(
        cls,
        landed: DataFrame,
        materialise: Materialiser,
        policy: Policy = STANDARD_POLICY,
    ) -> "Batch":
        """Build a batch from all files in the landed rows."""
        preaggregated = materialise(preaggregate_punches(landed, policy))
        return cls(
            landed,
            preaggregated,
            Files.of(summarise_preaggregated_files(preaggregated), materialise),
        )

    @property
    def accepted_pieces(self) -> DataFrame:
        """The pre-aggregated punches of the files without a malformed punch."""
        if not self.files.rejections:
            return self.pieces
        return self.files.join_errors(self.pieces, "left_anti")

    @property
    def accepted(self) -> Punched:
        """The boundary punches of the files without a malformed punch (see `get_boundary_punches`)."""
        return Punched.of(
            get_boundary_punches(self.accepted_pieces), self.files.accepted_dates
        )

    @property
    def usable(self) -> Punched:
        """The boundary punches of all files, including rejected ones."""
        return Punched.of(get_boundary_punches(self.pieces), self.files.dates)


@dataclass(frozen=True)
class UpsertPlan:
    """Computed daily metrics and the timesheet partitions to upsert them into.

    Attributes:
        periods: the date partitions to overwrite. No other partition is written.
        stored: the timesheet rows in those partitions before the upsert.
        days: the days to merge in.
        unmeasured: the number of days whose minutes may overflow.
        reach: a Bloom filter that separates the rows the days may match from those they cannot.
    """

    periods: set[str]
    stored: DataFrame
    days: DataFrame
    unmeasured: int
    reach: KeyBloomFilter

    @property
    def prior(self) -> DataFrame:
        """The stored rows for the batch's employee-days, plus a few Bloom filter false positives."""
        return self.reach.passing(self.stored)

    def write(
        self, update: Update, run: RunContext, policy: Policy = STANDARD_POLICY
    ) -> DataFrame:
        """Overwrite the affected timesheet partitions. Rows of other employees bypass the merge.

        Returns the inserted and matched rows, with their ``action`` and day key.
        """
        merged = merge_timesheet(self.prior, self.days, run, policy)
        if self.periods:
            changed, prepartitioned = merged, []
            if get_input_task_count(self.days.sparkSession) > 1:
                # Rebalance new days by date before they expand into timesheet rows several times as wide.
                is_new = F.col("stored_rows") == 0
                changed = merge_timesheet(
                    self.prior, self.days.where(~is_new), run, policy
                )
                prepartitioned = [
                    merge_inserted(
                        self.days.where(is_new).hint("rebalance", "attendance_date"),
                        run,
                    )
                ]
            overwrite_date_partitions(
                update,
                self.periods,
                changed.drop("action"),
                self.reach.failing(self.stored),
                *prepartitioned
            )
        if self.unmeasured:
            log.warning(
                "some days have times too far apart to be measured; see the table %s",
                UNMEASURED_DAYS.name,
            )
            append_report(
                update, UNMEASURED_DAYS, self.days.where(may_overflow_minutes()), run
            )
        return with_day_key(merged.where(F.col("action") != KEPT))


def build_employee_filter(df: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter on the employee codes in ``df``."""
    return KeyBloomFilter(df, F.rtrim("employee_code"))


def build_employee_day_filter(
    days: DataFrame, date_column: str = "attendance_date"
) -> KeyBloomFilter:
    """Build a Bloom filter on employee-days, for tables that store their date in ``date_column``."""
    return KeyBloomFilter(
        days.withColumnRenamed("attendance_date", date_column),
        F.struct(F.rtrim("employee_code"), date_column),
    )


def overwrite_date_partitions(
    update: Update,
    partitions: set[str],
    changed: DataFrame,
    unchanged: DataFrame,
    *prepartitioned: DataFrame
) -> None:
    """Overwrite timesheet date partitions with the ``changed``, ``unchanged`` and any ``prepartitioned`` rows.

    Rows read from the store are already partitioned by date. They are reshuffled only for a small
    timesheet, to keep one file per date.
    """
    if update.has(TIMESHEET) and get_input_task_count(unchanged.sparkSession) > 1:
        update.replace(TIMESHEET, changed, partitions, [unchanged, *prepartitioned])
    else:
        update.replace(
            TIMESHEET, changed.unionByName(unchanged), partitions, prepartitioned
        )


def prefilter_masters(masters: Masters, employee_filter: KeyBloomFilter) -> Masters:
    """Prefilter the master data with an employee Bloom filter. A few false positives may remain."""
    table_names = ("assignments", "roster", "deviations")
    return replace(
        masters,
        **{
            name: employee_filter.passing(getattr(masters, name))
            for name in table_names
        }
    )


def prepare_upsert(
    update: Update, punches: Punched, masters: Masters, policy: Policy = STANDARD_POLICY
) -> UpsertPlan:
    """Compute the daily metrics for the punches and return the upsert plan.

    The timesheet and roster are read only for the punch dates. They and the other master tables are
    filtered to the relevant employees before any shuffle. With overnight shifts enabled, a punch triggers
    recomputation of a whole sequence of stored overnight shifts, so the date range expands until no
    recomputed day lies on its boundary.
    """
    employee_filter = build_employee_filter(punches.staged)

    def build_plan(dates: Dates) -> UpsertPlan:
        stored = dates.of_timesheet(update)
        observation = Observation()
        filtered_masters = prefilter_masters(masters.on_dates(dates), employee_filter)
        days = measure_days(
            punches.staged,
            employee_filter.passing(stored),
            filtered_masters,
            policy,
            update.hold,
        )
        projected = days.select(
            *MEASURED_DAY_COLUMNS,
            "stored_rows",
            "mended",
            "shift_start",
            "tolerance_minutes"
        )
        materialised = update.hold(
            projected.observe(
                observation, F.count_if(may_overflow_minutes()).alias("unmeasured")
            )
        )
        matched_day_filter = build_employee_day_filter(
            materialised.where(F.col("stored_rows") > 0), TIMESHEET.dated_by
        )
        return UpsertPlan(
            dates.periods,
            stored,
            materialised,
            observation.get["unmeasured"],
            matched_day_filter,
        )

    if not policy.overnight_shifts:
        return build_plan(punches.dates)
    read_dates = punches.dates.around(OVERNIGHT_LOOKAROUND_DAYS)
    lookaround_days = OVERNIGHT_LOOKAROUND_DAYS
    while True:
        upsert = build_plan(read_dates)
        lookaround_days = 2 * lookaround_days
        write_dates = Dates(upsert.days.select("attendance_date"))
        if write_dates.around(1).periods <= read_dates.periods:
            return replace(
                upsert,
                periods=write_dates.periods,
                stored=write_dates.of_timesheet(update),
            )
        read_dates = Dates(
            read_dates.column.union(write_dates.around(lookaround_days).column)
        )


def build_rejection_records(
    landed: DataFrame, files: Files, run: RunContext
) -> DataFrame:
    """Build a failure record for every landed row of a rejected file, using that file's ``err_id``."""
    err_id = F.col("err_id")
    return build_failure_records(
        files.join_errors(landed), err_id, error_message(err_id), run
    )


def append_to_ledger(
    update: Update, file_results: DataFrame, run: RunContext, outcome: str | None = None
) -> None:
    """Append one ledger entry per file. Unless ``outcome`` is given, it is derived from each file's ``err_id``."""
    derived_outcome = F.when(F.col("err_id").isNull(), MERGED).otherwise(FAILED)
    ledger_columns = {
        "outcome": F.lit(outcome) if outcome else derived_outcome,
        "run_id": F.lit(run.run_id),
        "run_date": F.lit(run.run_date),
    }
    update.append(LEDGER, file_results.withColumns(ledger_columns).to(LEDGER.schema))


def record_file_outcomes(
    update: Update, landed: DataFrame, files: Files, run: RunContext
) -> None:
    """Log rejected files and add all files to the ledger. The landed rows are read only if a file is rejected."""
    if files.rejections:
        update.append(FAILURES, build_rejection_records(landed, files, run))
    if files.count:
        append_to_ledger(update, files.verdicts, run)


def merge_while_recording_outcomes(
    update: Update, batch: Batch, run: RunContext, merge: Callable[[], Result]
) -> Result:
    """Run ``merge`` concurrently with `record_file_outcomes` and return its result.

    ``merge`` must not touch the failure log or the ledger.
    """
    return run_concurrently(
        batch.landed.sparkSession,
        merge,
        lambda: record_file_outcomes(update, batch.landed, batch.files, run),
    )[0]


def skip_files(
    update: Update, batch: Batch, known_files: DataFrame, run: RunContext
) -> Batch:
    """Mark files matching ``known_files`` as skipped in the ledger, and return a batch of the remaining files."""
    file_results = batch.files.verdicts
    remaining = Files.of(
        join_null_safe(file_results, known_files, known_files.columns, "left_anti"),
        update.hold,
    )
    if remaining.count == batch.files.count:
        return replace(batch, files=remaining)
    skipped = join_null_safe(
        file_results,
        remaining.verdicts.select("file_name1"),
        ["file_name1"],
        "left_anti",
    )
    append_to_ledger(update, skipped.drop("err_id"), run, SKIPPED)
    file_names = broadcast_if_few(
        remaining.verdicts.select("file_name1"), remaining.count
    )
    return Batch(
        batch.landed,
        join_null_safe(batch.pieces, file_names, ["file_name1"], "left_semi"),
        remaining,
    )


def append_report(
    update: Update, table: Table, report: DataFrame, run: RunContext
) -> None:
    """Append a run's report rows, tagged with its ID, in the same update as the changes they describe."""
    update.append(table, report.withColumn("run_id", F.lit(run.run_id)))


def read_report(store: Store, table: Table, run: RunContext) -> DataFrame:
    """Read the rows that `append_report` stored for a run."""
    return store.read(table).where(F.col("run_id") == run.run_id).drop("run_id")


def drop_null_unit_assignments(masters: Masters) -> Masters:
    """Drop assignments with a null unit, for jobs that process the same day more than once.

    A day with a null unit never matches its stored row, so each upsert would insert a duplicate.
    """
    valid_assignments = masters.assignments.where(F.col("master_ou_code").isNotNull())
    return replace(masters, assignments=valid_assignments)
