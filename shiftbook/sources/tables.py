"""Readers that load the input tables with their declared schemas."""

from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook import schemas
from shiftbook.functions.clock import date_range_around
from shiftbook.functions.punch_text import cast_date
from shiftbook.sources.folders import Location, estimate_bytes
from shiftbook.sources.inspection import BAD_DELIVERIES, find_unfit
from shiftbook.sources.landing import DELIVERY, PERIOD_PREFIX, Landing, read_deliveries
from shiftbook.sources.namespace import CATALOG_PREFIX, PARTITIONED, Namespace
from shiftbook.sources.parquet import SchemaMismatch, read_table
from shiftbook.sources.settings import tune_session_for_bytes
from shiftbook.sources.store import UNDATED, Snapshot, Store, Table, on_dates
from shiftbook.threads import run_concurrently

# The tables that jobs both read and write.
TIMESHEET = Table("timesheet", schemas.TIMESHEET, dated_by="tmsht_date")
FAILURES = Table("failures", schemas.FAILURES, dated_by="run_date", grain="month")
LANDING = Table("landing", schemas.PUNCHES)


class Dates:
    """The dates in a batch, used to prune the roster and the timesheet.

    Args:
        dates_df: a single-column DataFrame of dates, which may contain duplicates.
        periods: the same dates as `TIMESHEET` periods, if already computed.
    """

    def __init__(self, dates_df: DataFrame, periods: Iterable[str] | None = None):
        self.column = dates_df.toDF("_date")
        if periods is not None:
            self.periods = set(periods)

    @cached_property
    def periods(self) -> set[str]:
        """The dates as `TIMESHEET` partition values, collected on first access."""
        return TIMESHEET.periods_of(self.column) - {UNDATED}

    def around(self, days: int) -> "Dates":
        """Return these dates expanded by ``days`` days in each direction."""
        return Dates(
            self.column.distinct().select(
                F.explode(date_range_around(F.col("_date"), days, days))
            )
        )

    def cut(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter ``df`` to these dates. Partitioned catalog tables use a join for dynamic partition pruning."""
        if PARTITIONED in df.schema[date_col].metadata:
            # Dynamic partition pruning only applies if the dates side of the join has its own filter.
            dates_df = self.column.where("_date >= DATE '0001-01-01'").distinct()
            return df.join(
                F.broadcast(dates_df), F.col(date_col) == F.col("_date"), "left_semi"
            )
        return df.where(on_dates(date_col, self.periods))

    def of_timesheet(self, snapshot: Snapshot) -> DataFrame:
        """Read the snapshot's timesheet rows for these dates."""
        if snapshot.has(TIMESHEET):
            return snapshot.read(TIMESHEET, self.periods)
        return self.cut(snapshot.read(TIMESHEET), TIMESHEET.dated_by)


@dataclass(frozen=True)
class Masters:
    """The master data tables used to interpret punches."""

    assignments: DataFrame
    roster: DataFrame
    deviations: DataFrame
    shifts: DataFrame
    holidays: DataFrame

    def on_dates(self, dates: Dates) -> "Masters":
        """Return a copy with the roster filtered to ``dates``."""
        return replace(self, roster=dates.cut(self.roster, "schedule_date"))


@dataclass(frozen=True)
class FolderSource:
    """A source that reads each input table from ``<home>/<name>.parquet``. ``home`` may also be a store's root.

    If ``landing_dir`` is set, punches are read from there instead.
    """

    spark: SparkSession
    home: str
    landing_dir: str | None = None

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path(table)).exists()

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single file or a folder."""
        return (
            str(self.landing_dir)
            if table == "punches" and self.landing_dir
            else f"{self.home}/{table}.parquet"
        )

    def places(self, table: str) -> list[str]:
        """List the table's arrival-period partition folders, falling back to its `path`."""
        return sorted(
            Location(self.spark, self.path(table)).stamps(f"{PERIOD_PREFIX}*")
        ) or [self.path(table)]

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, requiring every file to match ``schema``. Punch deliveries are listed recursively."""
        return read_table(
            self.spark,
            self.path(table),
            schema,
            recursiveFileLookup=schema == schemas.PUNCHES,
        )


def _input_table_property(name: str, schema: StructType) -> cached_property:
    return cached_property(lambda tables: tables.source.read(name, schema))


class Tables:
    """Lazily loaded input tables from a `FolderSource`, or from a `Namespace` given as ``catalog:<name>``.

    The source's ``home`` may also be the root of the jobs' `Store`. In that case the timesheet and failure
    log come from the latest snapshot, and the punches include those the jobs loaded. Tables are read with
    ``spark``, which `tune_session_for_bytes` tunes for the tables that grow with employees and days.
    ``landing_dir`` overrides a folder source's ``punches.parquet``.
    """

    punch_files = _input_table_property("punch_files", schemas.PUNCH_FILES)
    punch_exports = _input_table_property("punch_exports", schemas.PUNCH_EXPORTS)
    assignments = _input_table_property("assignments", schemas.ASSIGNMENTS)
    roster = _input_table_property("roster", schemas.ROSTER)
    deviations = _input_table_property("deviations", schemas.DEVIATIONS)
    shifts = _input_table_property("shifts", schemas.SHIFTS)
    holidays = _input_table_property("holidays", schemas.HOLIDAYS)

    def __init__(
        self, spark: SparkSession, data_dir: str, landing_dir: str | None = None
    ):
        name = str(data_dir).removeprefix(CATALOG_PREFIX)
        source_factory = (
            partial(FolderSource, landing_dir=landing_dir)
            if name == str(data_dir)
            else Namespace
        )
        if landing_dir and source_factory is Namespace:
            raise ValueError(
                "the punches of a namespace land where its table lies, not in a landing_dir"
            )
        self._open(source_factory(spark, name))
        if (tuned_spark := tune_session_for_bytes(spark, self._bytes())) is not spark:
            self._open(source_factory(tuned_spark, name))

    @cached_property
    def punches(self) -> DataFrame:
        """The landing table."""
        return self.sound_punches(self._published)

    def sound_punches(self, snapshot: Snapshot) -> DataFrame:
        """Read the landing table, excluding quarantined deliveries. Raises on any other schema mismatch."""
        if not snapshot.has(BAD_DELIVERIES):
            source_df = self.source.read("punches", schemas.PUNCHES)
            return (
                source_df.unionByName(self._published.read(LANDING))
                if self._published.has(LANDING)
                else source_df
            )
        deliveries_df = self.landing.deliveries().join(
            snapshot.read(BAD_DELIVERIES), DELIVERY.fieldNames(), "left_anti"
        )
        paths = [path for (path,) in deliveries_df.select("path").collect()]
        if mismatches := find_unfit(self.spark, paths, schemas.PUNCHES):
            raise SchemaMismatch(f"{mismatches[0].path}: {mismatches[0].cause}")
        return read_deliveries(self.spark, paths).select(schemas.PUNCHES.fieldNames())

    @cached_property
    def landing(self) -> Landing:
        """The landing table as deliveries, for incremental jobs."""
        return Landing(
            self.spark, [self.path("punches")], self._published.paths(LANDING)
        )

    @cached_property
    def timesheet(self) -> DataFrame:
        """The current timesheet."""
        return self._current(TIMESHEET)

    @cached_property
    def failures(self) -> DataFrame:
        """The current failure log."""
        return self._current(FAILURES)

    @property
    def masters(self) -> Masters:
        """The five master tables. Their files are listed and validated concurrently."""
        return Masters(
            *run_concurrently(
                self.spark,
                *(partial(getattr, self, table.name) for table in fields(Masters)),
            )
        )

    def on_punched_dates(self) -> "Tables":
        """Return a copy with the timesheet and the roster filtered to the dates that have punches."""
        dates = Dates(self.punches.select(cast_date(F.col("attendance_date"))))
        pruned = copy(self)
        pruned.timesheet = dates.of_timesheet(self.store(self.home).snapshot())
        pruned.roster = dates.cut(self.roster, "schedule_date")
        return pruned

    def store(self, store_dir: str | None) -> Store:
        """Return a store seeded with this timesheet and, if one exists, this failure log."""
        seed_readers = {TIMESHEET: lambda: self.timesheet}
        if self._published.has(FAILURES) or self.source.has(FAILURES.name):
            seed_readers[FAILURES] = lambda: self.failures
        return Store(self.spark, store_dir, seed_readers)

    def _open(self, source: FolderSource | Namespace) -> None:
        self.source, self.spark, self.home, self.path = (
            source,
            source.spark,
            source.home,
            source.path,
        )
        self._published = Store(self.spark, self.home).snapshot()

    def _bytes(self) -> int:
        timesheet_paths = self._published.paths(TIMESHEET) or self.source.places(
            TIMESHEET.name
        )
        table_paths = (
            timesheet_paths,
            self._published.paths(LANDING),
            self.source.places("punches"),
            self.source.places("roster"),
        )
        return sum(estimate_bytes(self.spark, paths) for paths in table_paths)

    def _current(self, table: Table) -> DataFrame:
        if self._published.has(table):
            return self._published.read(table)
        return self.source.read(table.name, table.schema)
