"""The output store: Parquet tables that a job updates atomically.

Plain Parquet cannot be updated in place or overwritten while it is being read. A job therefore
writes each table, or only its changed partitions, to a new folder, then commits by adding an index
file that lists the current folders. Readers see the previous snapshot until the commit, and a job
that fails midway has no visible effect. Files are never overwritten. Only one writer is supported at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shiftbook.functions.clock import date_range_around
from shiftbook.sources.folders import (
    Location,
    materialise,
    create_scratch_folder,
    scratch_folder,
)
from shiftbook.sources.parquet import create_empty_df

# The partition for rows with a null date, and for all rows of a table that is not partitioned by date.
UNDATED = "undated"


def on_dates(column: str, periods: Collection[str]) -> Column:
    """Build a predicate that matches the given daily periods and can be pushed down to a Parquet scan."""
    date_literals = ", ".join(
        f"DATE '{period}'" for period in sorted(periods) if period != UNDATED
    )
    date_filter = (
        F.col(column).isNotNull() & F.expr(f"`{column}` IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return date_filter | F.col(column).isNull() if UNDATED in periods else date_filter


@dataclass(frozen=True)
class Table:
    """An output table, optionally partitioned by the day, week or month of its ``dated_by`` column."""

    name: str
    schema: StructType = field(compare=False)
    dated_by: str | None = None
    grain: Literal["day", "week", "month"] = "day"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return create_empty_df(spark, self.schema)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match this table's schema."""
        return rows.select(
            [F.col(column.name).cast(column.dataType) for column in self.schema]
        )

    def period(self, date_col: Column | None = None) -> Column:
        """Return the period (partition value) for ``date_col``, which defaults to the ``dated_by`` column."""
        if self.dated_by is None:
            return F.lit(UNDATED)
        day = (F.col(self.dated_by) if date_col is None else date_col).cast("date")
        period_start = day if self.grain == "day" else F.trunc(day, self.grain)
        return F.coalesce(period_start.cast("string"), F.lit(UNDATED))

    def within(self, periods: Collection[str]) -> Column:
        """Build a predicate that matches this table's rows in the given periods."""
        is_daily = (
            self.dated_by
            and self.grain == "day"
            and self.schema[self.dated_by].dataType == DateType()
        )
        return (
            on_dates(self.dated_by, periods)
            if is_daily
            else self.period().isin(*periods)
        )

    def periods_of(
        self, dates_df: DataFrame, days_before: int = 0, days_after: int = 0
    ) -> set[str]:
        """Return the periods covering a window around each date. The collect is bounded by the date range."""
        window_days = F.explode(
            date_range_around(F.col(dates_df.columns[0]), days_before, days_after)
        )
        periods = (
            dates_df.distinct()
            .select(window_days.alias("day"))
            .select(self.period(F.col("day")))
        )
        return {period for (period,) in periods.collect()}


class Store:
    """A folder of versioned output tables.

    Args:
        root: the storage path; defaults to a new folder under ``spark.checkpoint.dir``.
        seed_readers: per table, a function that reads its initial data, such as an existing external
            timesheet. It is used until the store first writes the table, which copies the rows in.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed_readers: Mapping[Table, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root) if root else create_scratch_folder(spark)
        self.opening = dict(seed_readers or {})

    def snapshot(self) -> "Snapshot":
        """Return the latest published snapshot."""
        return Snapshot(self)

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table, periods)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Open a transaction that is published atomically if the ``with`` block exits without an error."""
        with scratch_folder(self.spark) as scratch_dir:
            update = Update(self, scratch_dir)
            yield update
            update.publish()


class Snapshot:
    """A point-in-time view of a store's tables, loaded from its latest index file.

    Attributes:
        folders: the data folders, by table and period.
        progress: each job's progress marker at the time the snapshot was published.
    """

    def __init__(self, store: Store):
        self._store = store
        self._index = store.root / "index"
        self.version = max(
            (int(name.removesuffix(".json")) for name in self._index.names()), default=0
        )
        self._listed = {"folders": {}, "progress": {}}
        if self.version:
            self._listed = json.loads(
                (self._index / f"{self.version:010d}.json").read_text()
            )
        self.folders: dict[str, dict[str, list[str]]] = dict(self._listed["folders"])
        self.progress: dict[str, int | str | dict[str, int]] = dict(
            self._listed["progress"]
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has been written to the store."""
        return table.name in self.folders

    def paths(self, table: Table, periods: Collection[str] | None = None) -> list[str]:
        """List a table's folders, optionally limited to ``periods``. Any Parquet reader can open them."""
        return [
            f"{self._store.root.path}/{folder}"
            for period, folders in self.folders.get(table.name, {}).items()
            if periods is None or period in periods
            for folder in folders
        ]

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table. If ``periods`` is given, only those partitions are scanned."""
        seed_df = self._opening(table)
        if seed_df is not None:
            return seed_df if periods is None else seed_df.where(table.within(periods))
        spark = self._store.spark
        paths = self.paths(table, periods)
        return (
            spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(spark)
        )

    def _opening(self, table: Table) -> DataFrame | None:
        seed_reader = self._store.opening.get(table)
        return seed_reader() if seed_reader and not self.has(table) else None


class Update(Snapshot):
    """A transaction that builds the next snapshot. Its writes are visible only to itself until published."""

    def __init__(self, store: Store, scratch_dir: Location):
        super().__init__(store)
        self._scratch = scratch_dir

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialise an intermediate result for reuse until the update ends."""
        return materialise(rows, self._scratch)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        self.replace(table, rows, periods=())

    def append_on(self, table: Table, rows: DataFrame, partition_date: date) -> None:
        """Append rows that are all dated ``partition_date``, without a shuffle or a sort.

        Either would copy a long shared string into every row, whereas Parquet stores it only once.
        """
        [(period,)] = (
            self._store.spark.sql("VALUES (0)")
            .select(table.period(F.lit(partition_date)))
            .collect()
        )
        folder = f"{self._new_folder(table)}/period={period}"
        table.conform(rows).write.parquet((self._store.root / folder).path)
        if (seed_df := self._opening(table)) is not None:
            self.replace(table, seed_df)
        existing_folders = self.folders.get(table.name, {})
        self.folders[table.name] = {
            **existing_folders,
            period: [*existing_folders.get(period, []), folder],
        }

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        clustered_dfs: Sequence[DataFrame] = (),
    ) -> None:
        """Drop the given periods of a table (all of them by default) and add ``rows``.

        ``clustered_dfs`` hold additional rows that already have few periods per task, so they are not shuffled.
        """
        rows = table.conform(rows)
        active_folders = {}
        if periods is not None:
            existing_folders = self.folders.get(table.name, {})
            active_folders = {
                period: existing_folders[period]
                for period in existing_folders
                if period not in periods
            }
            seed_df = self._opening(table)
            if seed_df is not None:
                rows = rows.unionByName(seed_df.where(~table.within(periods)))
        for period, folder in self._write(table, rows, clustered_dfs).items():
            active_folders[period] = [*active_folders.get(period, []), folder]
        self.folders[table.name] = active_folders

    def compact(
        self,
        table: Table,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite each period that spans more than ``max_folders`` folders, applying ``transform`` to its rows."""
        fragmented = {
            period
            for period, folders in self.folders.get(table.name, {}).items()
            if len(folders) > max_folders
        }
        if fragmented:
            self.replace(table, transform(self.read(table, fragmented)), fragmented)

    def publish(self) -> None:
        """Commit any changes by writing a new index file. Fails if another job has published concurrently."""
        index = {"folders": self.folders, "progress": self.progress}
        if index != self._listed:
            self._index.create_file(
                f"{self.version + 1:010d}.json", json.dumps(index, indent=1)
            )

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:010d}-{uuid4().hex[:8]}"

    def _write(
        self, table: Table, rows: DataFrame, clustered_dfs: Sequence[DataFrame]
    ) -> dict[str, str]:
        """Write rows to a new folder and return a mapping from period to partition folder.

        The rebalance hint writes a small period as one file and splits a large one across many tasks.
        """
        folder = self._new_folder(table)
        target = self._store.root / folder
        with_period_df = rows.withColumn("period", table.period())
        rebalanced_df = with_period_df.hint(
            "rebalance", *(["period"] if table.dated_by else [])
        )
        unshuffled_dfs = [
            table.conform(df).withColumn("period", table.period())
            for df in clustered_dfs
        ]
        reduce(DataFrame.union, unshuffled_dfs, rebalanced_df).write.partitionBy(
            "period"
        ).parquet(target.path)
        return {
            name.removeprefix("period="): f"{folder}/{name}" for name in target.names()
        }
