"""The landing table as a queue of deliveries.

A delivery is one Parquet file, identified by its path, size and modification time. It may contain
rows from many time clock files, with arbitrary names. Listing deliveries does not open them.

Deliveries may be partitioned by arrival period, in folders such as ``arrived=2024-05-03``. A job then
stops listing a fully processed partition until a late delivery changes its modification time.
"""

import os
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.functions.columns import any_of
from shiftbook.schemas import LONG, PUNCHES, TEXT, columns
from shiftbook.sources.folders import Location
from shiftbook.sources.parquet import (
    file_path,
    is_gap,
    literal,
    with_sentinel_defaults,
    create_empty_df,
)

DELIVERY = columns(path=TEXT, size=LONG, modified=LONG)

# Identifies the rows of one delivery that share a source file name.
DELIVERY_FILE_KEY = [*DELIVERY.fieldNames(), "file_name1"]

# Name prefix of an arrival partition's folder. The rest of the name must sort chronologically.
PERIOD_PREFIX = "arrived="

# Some object stores do not track folder modification times. Each run therefore lists a random sample of
# older partitions as well as the newest ones, so that late deliveries are eventually found there too.
OPEN_PERIODS = 2
SWEPT_PERIODS = 2

# Corruption that leaves a page decodable shows only in its checksum, which Spark does not verify by default.
READ_OPTIONS = {"parquet.page.verify-checksum.enabled": True}


def delivery_columns() -> list[Column]:
    """Return the `DELIVERY` columns of a scanned row. Size and modification time come from the file listing."""
    values = (
        file_path(),
        F.col("_metadata.file_size"),
        F.unix_millis("_metadata.file_modification_time"),
    )
    return [value.alias(name) for value, name in zip(values, DELIVERY.fieldNames())]


@dataclass(frozen=True)
class Landing:
    """The files and folders that make up the landing zone.

    Attributes:
        roots: files, or folders that may contain deliveries and arrival partitions.
        sealed: folders that are immutable once created.
        schema: the columns that every delivery must have.
        stamps: folder modification times set by `unfinished`, to pass back to it once all deliveries are consumed.
    """

    spark: SparkSession
    roots: Sequence[str]
    sealed: Sequence[str] = ()
    schema: StructType = field(default_factory=lambda: PUNCHES)
    stamps: Mapping[str, int] = field(default_factory=dict)

    @property
    def places(self) -> list[str]:
        """All paths that a file listing starts from."""
        return [*self.roots, *self.sealed]

    def unfinished(self, processed_mtimes: Mapping[str, int]) -> "Landing":
        """Return a copy without the folders that are unchanged since a job recorded ``processed_mtimes``.

        A partition with subfolders is never marked processed, as its modification time does not reflect theirs.
        """
        paths, mtimes = [], dict.fromkeys(self.sealed, 0)
        for root in self.roots:
            root_location = Location(self.spark, root)
            if not root_location.stamps(f"{PERIOD_PREFIX}*"):
                paths.append(root)
                continue
            entry_mtimes = root_location.stamps()
            partitions = sorted(
                path
                for path in entry_mtimes
                if path.rpartition("/")[2].startswith(PERIOD_PREFIX)
            )
            unchanged = [
                path
                for path in partitions[:-OPEN_PERIODS]
                if processed_mtimes.get(path) == entry_mtimes[path]
            ]
            skipped = set(
                random.sample(unchanged, max(0, len(unchanged) - SWEPT_PERIODS))
            )
            paths += sorted(entry_mtimes.keys() - skipped)
            flat_partitions = [
                path
                for path in partitions
                if path in skipped or Location(self.spark, path).is_flat()
            ]
            mtimes |= {path: entry_mtimes[path] for path in flat_partitions}
        return Landing(
            self.spark,
            paths,
            [path for path in self.sealed if path not in processed_mtimes],
            self.schema,
            mtimes,
        )

    def may_hold(self, path: Column) -> Column:
        """Return whether a file is outside the folders that `unfinished` excluded."""
        excluded_folders = sorted(self.stamps.keys() - self.places)
        return (
            ~F.regexp_replace(path, "/[^/]*$", "").isin(excluded_folders)
            if excluded_folders
            else F.lit(True)
        )

    def deliveries(self) -> DataFrame:
        """Return a snapshot of the current deliveries. Files that arrive later are not included."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return reader.load([literal(path) for path in self.places]).select(
            delivery_columns()
        )

    def arrivals(
        self, batch_bytes: int | None, excluded_paths: Sequence[str] = ()
    ) -> DataFrame:
        """Stream the landed rows, each with its `DELIVERY` columns and its ``row_index`` in the file.

        Each micro-batch consists of whole deliveries. Those in ``excluded_paths`` are not opened.
        Any other that is corrupt or has a schema mismatch fails its batch with an error that names the file.
        """
        paths = [Location(self.spark, path).full_path() for path in self.places]
        base_path = os.path.commonprefix(paths).rpartition("/")[0]
        glob_alternatives = ",".join(
            literal(path.removeprefix(base_path).lstrip("/")) for path in paths
        )
        # By default Spark would skip a file that was last modified a week before the newest one.
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            "maxFileAge": "36500d",
            **READ_OPTIONS,
        }
        if batch_bytes:
            options["maxBytesPerTrigger"] = batch_bytes
        reader = self.spark.readStream.schema(
            with_sentinel_defaults(self.schema)
        ).options(**options)
        missing_column_error = F.raise_error(
            F.concat("_metadata.file_path", F.lit(" lacks a declared column"))
        )
        return (
            reader.parquet(f"{literal(base_path)}/{{{glob_alternatives}}}")
            .where(
                ~file_path().isin(*excluded_paths) if excluded_paths else F.lit(True)
            )
            .where(
                F.when(any_of(map(is_gap, self.schema)), missing_column_error).isNull()
            )
            .select(
                *self.schema.fieldNames(), *delivery_columns(), "_metadata.row_index"
            )
        )


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], schema: StructType = PUNCHES
) -> DataFrame:
    """Read deliveries that are known to match ``schema``, adding the `DELIVERY` columns to each row."""
    if not paths:
        return create_empty_df(spark, columns(schema, DELIVERY))
    scan = (
        spark.read.schema(schema).options(**READ_OPTIONS).parquet(*map(literal, paths))
    )
    return scan.select(*schema.fieldNames(), *delivery_columns())
