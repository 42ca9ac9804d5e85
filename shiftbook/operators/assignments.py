"""Effective-dated assignments of employees to units."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.columns import code
from shiftbook.operators.joins import join_effective_periods
from shiftbook.operators.sequences import assign_span_numbers
from shiftbook.schemas import UNIT_EMPLOYEE

# Status code of an authorised assignment.
AUTHORISED = "A"

_OPEN_END_SENTINEL = 2**31 - 1


def get_assignment_periods(assignments: DataFrame) -> DataFrame:
    """Select the unit, employee, ``valid_from``, ``valid_to`` and ``authorised`` flag of each assignment."""
    return assignments.select(
        F.col("master_ou_code").alias("master_ou"),
        code("employee_code"),
        F.col("assignment_effective_from_date").alias("valid_from"),
        F.col("assignment_effective_to_date").alias("valid_to"),
        F.rtrim("assignment_auth_status").eqNullSafe(AUTHORISED).alias("authorised"),
    )


def filter_authorised_assignments(assignments: DataFrame) -> DataFrame:
    """Return authorised assignments that have an employee code and are effective on at least one date."""
    has_valid_range = F.col("valid_from") <= F.coalesce("valid_to", "valid_from")
    return (
        get_assignment_periods(assignments)
        .where(
            F.col("authorised") & F.col("employee_code").isNotNull() & has_valid_range
        )
        .drop("authorised")
    )


def max_valid_to() -> Column:
    """Return the latest ``valid_to`` in a group of periods, or null if any period is open-ended."""
    return F.when(F.count("valid_to") == F.count("*"), F.max("valid_to")).alias(
        "valid_to"
    )


def merge_service_spans(assignments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent authorised assignments, treating a null unit as its own group.

    The spans of each unit and employee are disjoint, so joining days to them creates no duplicates.
    """
    periods_by_start = (
        filter_authorised_assignments(assignments)
        .groupBy(*UNIT_EMPLOYEE, "valid_from")
        .agg(max_valid_to(), F.count("*").alias("source_rows"))
        .withColumn("first_day", F.unix_date("valid_from"))
    )
    exclusive_end = F.coalesce(F.unix_date("valid_to") + 1, F.lit(_OPEN_END_SENTINEL))
    return (
        assign_span_numbers(
            periods_by_start, UNIT_EMPLOYEE, F.col("first_day"), exclusive_end
        )
        .groupBy(*UNIT_EMPLOYEE, "span_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_valid_to(),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("span_no")
    )


def get_spans_in_period(assignments: DataFrame, start: date, end: date) -> DataFrame:
    """Return the spans from `merge_service_spans` that have a unit and overlap the period.

    ``first_day`` and ``last_day`` are the span's bounds, clipped to the period.
    """
    return (
        merge_service_spans(assignments)
        .withColumn("first_day", F.greatest("valid_from", F.lit(start)))
        .withColumn("last_day", F.least("valid_to", F.lit(end)))
        .where(
            F.col("master_ou").isNotNull() & (F.col("first_day") <= F.col("last_day"))
        )
    )


def join_assignment(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each row to every unit in which its employee has an authorised assignment on that date.

    The unit is added as ``master_ou``. Rows with no matching assignment are dropped.
    """
    joined = join_effective_periods(
        rows, merge_service_spans(assignments), ["employee_code"]
    )
    return joined.select("master_ou", *rows.columns)
