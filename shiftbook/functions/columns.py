"""Shared column expression helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata key for the bucket count on ``employee_code``. Set only if no code has trailing spaces.
BUCKET_COUNT_KEY = "buckets"


def code(col_name: str) -> Column:
    """A code column as it is compared: trailing spaces mean nothing, everything else counts."""
    return F.rtrim(col_name).alias(col_name)


def get_bucket_count(df: DataFrame) -> int:
    """Return the source table's bucket count from the `BUCKET_COUNT_KEY` metadata, or 0 if unset."""
    return df.schema["employee_code"].metadata.get(BUCKET_COUNT_KEY, 0)


def employee_join_key(df: DataFrame) -> Column:
    """Return the normalized employee `code` in a form that lets Spark use the source table's bucketing."""
    return F.col("employee_code") if get_bucket_count(df) else code("employee_code")


def is_distinct_from(left: Column, right: Column) -> Column:
    """Return whether two values differ, using null-safe comparison."""
    return ~left.eqNullSafe(right)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("month_start")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week").alias("week_start")


def content_checksum(col_names: Iterable[str]) -> Column:
    """Compute an order-independent checksum of the raw column values in a group, including duplicate rows."""
    hash_inputs = [
        expr for name in col_names for expr in (F.col(name), F.col(name).isNull())
    ]
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(20, 0)"))
