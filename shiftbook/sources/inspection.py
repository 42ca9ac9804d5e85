"""Detection of bad deliveries and recovery of their readable rows.

An *unfit* delivery has a schema mismatch: its footer shows a missing or mistyped column. A *damaged*
one is corrupt: it has fewer readable rows than its footer reports, or no readable footer. A distributed
pass narrows the deliveries down to suspect files, and only those are inspected individually.
"""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.schemas import LONG, TEXT, columns
from shiftbook.sources.folders import Materialiser
from shiftbook.sources.landing import DELIVERY, READ_OPTIONS, Landing, read_deliveries
from shiftbook.sources.parquet import (
    SPARK_ERRORS,
    file_path,
    map_files_concurrently,
    literal,
    create_empty_df,
    describe_schema_mismatches,
    find_suspect_files,
)
from shiftbook.sources.settings import with_settings
from shiftbook.sources.store import Table

SOUND = "sound"
UNFIT = "unfit"
DAMAGED = "damaged"

# The deliveries quarantined by each ``consumer``. Row counts are null if there is no readable footer.
BAD_DELIVERIES = Table(
    "spoiled_deliveries",
    columns(
        DELIVERY,
        outcome=TEXT,
        landed_rows=LONG,
        unreadable_rows=LONG,
        cause=TEXT,
        consumer=TEXT,
    ),
)


class ParquetFooter(NamedTuple):
    """A file's schema, its row count, and a split size at which no split contains two row group midpoints."""

    schema: StructType
    rows: int
    split_bytes: int


class BadDelivery(NamedTuple):
    """A delivery that is `UNFIT` or `DAMAGED`, with the cause."""

    path: str
    outcome: str
    cause: str
    footer: ParquetFooter | None


def describe_error(error: Exception) -> str:
    """Format an error and its JVM cause chain, keeping Spark error conditions but omitting stack frames."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    messages = [] if cause else [f"{type(error).__name__}: {error}"]
    while cause:
        messages.append(cause.toString())
        cause = cause.getCause()
    lines = " caused by ".join(messages).splitlines()
    return " ".join(
        line.strip() for line in lines if not line.startswith(("\tat ", "\t... "))
    )


def _describe_corruption(error: Exception) -> str:
    """Describe an error caused by a file's content. Re-raise any other error, such as a cluster failure."""
    cause = describe_error(error)
    if "FAILED_READ_FILE" not in cause or "FILE_NOT_EXIST" in cause:
        raise error
    return cause


def _read_footer(spark: SparkSession, path: str, schema: StructType) -> ParquetFooter:
    apache = spark._jvm.org.apache
    input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()
    )
    with closing(apache.parquet.hadoop.ParquetFileReader.open(input_file)) as reader:
        midpoints = sorted(
            group.getStartingPos() + group.getCompressedSize() // 2
            for group in reader.getRowGroups()
        )
        min_distance = min(
            (end - start for start, end in pairwise(midpoints)), default=1 << 27
        )
        return ParquetFooter(
            schema, reader.getRecordCount(), 1 << max(0, min_distance.bit_length() - 1)
        )


def find_unfit(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[BadDelivery]:
    """Find deliveries with a schema mismatch or an unreadable footer, using only their footers."""

    def check_footer(path: str) -> BadDelivery | None:
        try:
            file_schema = spark.read.parquet(literal(path)).schema
        except SPARK_ERRORS as error:
            return BadDelivery(path, DAMAGED, _describe_corruption(error), None)
        mismatches = describe_schema_mismatches(file_schema, schema)
        return (
            BadDelivery(path, UNFIT, mismatches, _read_footer(spark, path, file_schema))
            if mismatches
            else None
        )

    return [
        delivery
        for delivery in map_files_concurrently(
            check_footer, find_suspect_files(spark, paths, schema)
        )
        if delivery
    ]


def _scan_ignoring_corrupt_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Scan the files, skipping the rest of a split after its first read error."""
    return (
        spark.read.schema(schema)
        .options(ignoreCorruptFiles=True, **READ_OPTIONS)
        .parquet(*map(literal, paths))
    )


def find_damaged(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[BadDelivery]:
    """Among deliveries that match ``schema``, find those with fewer readable rows than their footers report.

    This is a full scan, so use it only after a job has failed. A scan with no columns takes its counts from footers.
    A delivery with missing rows is reread to get the underlying error, which also rules out a transient failure.
    """

    def check_readable(path: str) -> BadDelivery | None:
        try:
            read_deliveries(spark, [path], schema).agg(F.max(row_hash)).collect()
        except SPARK_ERRORS as error:
            return BadDelivery(
                path,
                DAMAGED,
                _describe_corruption(error),
                _read_footer(spark, path, schema),
            )
        return None

    if not paths:
        return []
    scan = _scan_ignoring_corrupt_files(spark, paths, schema)
    row_hash = F.hash(*schema.fieldNames())
    by_file = scan.withColumn("path", file_path()).groupBy("path")
    readable_counts = by_file.agg(F.count("*").alias("read"), F.max(row_hash))
    incomplete_files = (
        by_file.count()
        .join(readable_counts, "path", "left")
        .where(F.zeroifnull("read") < F.col("count"))
    )
    return [
        delivery
        for delivery in map_files_concurrently(
            check_readable, [row.path for row in incomplete_files.collect()]
        )
        if delivery
    ]


def _read_recoverable_rows(
    spark: SparkSession, bad_deliveries: Sequence[BadDelivery], schema: StructType
) -> DataFrame:
    """Read each row group as a separate split, so that the groups after a corrupt one are still read."""
    paths_by_layout = defaultdict(list)
    for path, _, _, footer in bad_deliveries:
        if footer:
            paths_by_layout[footer.schema, footer.split_bytes].append(path)

    def read_files(
        file_schema: StructType, split_bytes: int, paths: list[str]
    ) -> DataFrame:
        session = with_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        )
        values = {
            name: F.col(name) if name in file_schema.fieldNames() else F.lit(None)
            for name in schema.fieldNames()
        }
        cast_columns = [
            values[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ]
        return _scan_ignoring_corrupt_files(session, paths, file_schema).select(
            *cast_columns, file_path().alias("path")
        )

    dfs = [read_files(*layout, paths) for layout, paths in paths_by_layout.items()]
    return reduce(
        DataFrame.unionByName, dfs, create_empty_df(spark, columns(schema, path=TEXT))
    )


def recover_readable_rows(
    spark: SparkSession,
    bad_deliveries: Sequence[BadDelivery],
    schema: StructType,
    materialiser: Materialiser,
) -> tuple[DataFrame, ...]:
    """Return the readable rows of bad deliveries with their ``path``, and a summary per delivery for `BAD_DELIVERIES`.

    ``schema`` must have only string columns. Mistyped values are cast to strings, and missing ones become null.
    The recovered row count plus ``unreadable_rows`` equals ``landed_rows``, the row count in the footer.
    """
    recovered_rows = materialiser(_read_recoverable_rows(spark, bad_deliveries, schema))
    records = [
        (path, outcome, f"{path} is {outcome}: {cause}", footer and footer.rows)
        for path, outcome, cause, footer in bad_deliveries
    ]
    findings = spark.createDataFrame(
        records, columns(path=TEXT, outcome=TEXT, cause=TEXT, landed_rows=LONG)
    )
    summaries = (
        Landing(spark, [delivery.path for delivery in bad_deliveries])
        .deliveries()
        .join(findings, "path")
        .join(recovered_rows.groupBy("path").count(), "path", "left")
        .withColumn("unreadable_rows", F.col("landed_rows") - F.zeroifnull("count"))
    )
    return recovered_rows, materialiser(summaries.drop("count"))
