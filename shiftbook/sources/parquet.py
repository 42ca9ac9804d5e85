"""Parquet reads that enforce a declared schema on every file.

Spark checks only one file of a table, and reads a column missing from another file as nulls. A punch
without its time would then be treated as a punch at midnight.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shiftbook.functions.columns import any_of

Item, Result = TypeVar("Item"), TypeVar("Result")

SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Default values for a column missing from a file: one SQL literal per type, outside the range of real values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff no such column'",
    "int": "2147483647",
    "bigint": "9223372036854775807L",
    "decimal(15,4)": "99999999999.9999BD",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
}

_MAX_CONCURRENT_FILES = 16


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def literal(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def file_path() -> Column:
    """Return the source file path of a scanned row, URL-decoded to match the paths in a file listing."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def map_files_concurrently(
    func: Callable[[Item], Result], files: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each file using a thread pool."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(func, files))


def describe_schema_mismatches(actual: StructType, expected: StructType) -> str:
    """Describe missing and mistyped columns, or return an empty string if there are none. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    return "; ".join(
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    )


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaMismatch` if `describe_schema_mismatches` reports any mismatch."""
    if mismatches := describe_schema_mismatches(actual, expected):
        raise SchemaMismatch(f"{source}: {mismatches}")


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Add a sentinel default to each column, so that `is_gap` can distinguish a missing column from nulls."""
    defaults = [
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}
        for field in schema
    ]
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=default)
            for field, default in zip(schema, defaults)
        ]
    )


def is_gap(field: StructField) -> Column:
    """Return whether a row read using `with_sentinel_defaults` comes from a file that lacks this column."""
    return F.col(field.name) == F.expr(
        _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    )


def _supports_row_group_pruning(field: StructField) -> bool:
    """Return whether Spark can prune row groups on this column using footer statistics."""
    return field.dataType.simpleString() != "timestamp_ntz"


def _find_files_missing_columns(scan: DataFrame, schema: StructType) -> list[str]:
    """Find files that lack a column. Sentinels fall outside row group statistics, so other files cost a footer read."""
    sentinel_rows = scan.where(
        any_of(is_gap(field) for field in schema if _supports_row_group_pruning(field))
    )
    return [path for (path,) in sentinel_rows.select(file_path()).distinct().collect()]


def _find_type_mismatch_candidates(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> list[str]:
    """Return a superset of the files whose footer is unreadable or has a declared column with the wrong type.

    Footer schemas are merged on the executors. Only a set of files that fails this check is bisected, down to a few.
    """
    if len(files) > 1:
        try:
            merged_schema = (
                spark.read.option("mergeSchema", True)
                .parquet(*map(literal, files))
                .schema
            )
        except SPARK_ERRORS:
            merged_schema = StructType()
        if not describe_schema_mismatches(merged_schema, schema):
            return []
    if len(files) <= _MAX_CONCURRENT_FILES:
        return list(files)
    middle = len(files) // 2
    return _find_type_mismatch_candidates(
        spark, files[:middle], schema
    ) + _find_type_mismatch_candidates(spark, files[middle:], schema)


def find_suspect_files(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> list[str]:
    """Return a small superset of the files that do not match ``schema``. Only footers are read."""
    candidates = _find_type_mismatch_candidates(spark, files, schema)
    remaining = sorted(set(files) - set(candidates))
    if not remaining:
        return candidates
    return candidates + _find_files_missing_columns(
        spark.read.schema(with_sentinel_defaults(schema)).parquet(
            *map(literal, remaining)
        ),
        schema,
    )


def _raise_on_missing_column(field: StructField) -> Column:
    missing_column_error = F.raise_error(
        F.concat(
            file_path(),
            F.lit(f": {describe_schema_mismatches(StructType(), StructType([field]))}"),
        )
    )
    return (
        F.when(is_gap(field), missing_column_error)
        .otherwise(F.col(field.name))
        .alias(field.name)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read a Parquet file or folder, enforcing ``schema``. A folder without files is an empty table.

    Files are listed eagerly, so those added later are not included.

    Raises:
        SchemaMismatch: if a declared column is missing from any file or has a different type. The executors
            detect this from the footers. The exception is a timestamp column missing from only some files,
            which fails later, when a scan reads it.
    """

    def scan(read_schema: StructType) -> DataFrame:
        return spark.read.options(**options).schema(read_schema).parquet(path)

    def check_file(file: str) -> None:
        file_df = spark.read.options(**options, basePath=path).parquet(literal(file))
        check_schema(file_df.schema, schema, file)

    sentinel_schema = with_sentinel_defaults(schema)
    df = scan(
        StructType(
            [
                (
                    field
                    if _supports_row_group_pruning(field)
                    else sentinel_schema[field.name]
                )
                for field in schema
            ]
        )
    )
    files = list(map(unquote, df.inputFiles()))
    if len(files) < 2:
        if files:
            check_schema(
                spark.read.options(**options).parquet(path).schema, schema, path
            )
        return scan(schema).select(schema.fieldNames())
    try:
        check_schema(
            spark.read.options(**options, mergeSchema=True).parquet(path).schema,
            schema,
            path,
        )
    except SPARK_ERRORS:
        map_files_concurrently(
            check_file, _find_type_mismatch_candidates(spark, files, schema)
        )
    map_files_concurrently(
        check_file, _find_files_missing_columns(scan(sentinel_schema), schema)
    )
    return df.select(
        [
            (
                F.col(field.name)
                if _supports_row_group_pruning(field)
                else _raise_on_missing_column(field)
            )
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).where(F.lit(False))
