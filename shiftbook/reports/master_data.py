"""Data quality checks for the master data used in the timesheet job's lookups."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import PERIOD_END, PERIOD_START
from shiftbook.functions.columns import code, all_not_null, total
from shiftbook.operators.assignments import (
    filter_authorised_assignments,
    get_spans_in_period,
)
from shiftbook.operators.joins import (
    broadcast_if_source_small,
    join_effective_periods,
    disable_broadcast,
)
from shiftbook.operators.sequences import find_consecutive_date_ranges
from shiftbook.operators.shifts import (
    SHIFT_KEY,
    override_shift,
    roster_entries,
    filter_shifts_by_language,
)
from shiftbook.schemas import TEXT, UNIT_EMPLOYEE, WORK_DAY
from shiftbook.sources.tables import Tables

# The expected unique key of each table.
TABLE_KEYS = {
    "assignments": [
        "master_ou_code",
        "employee_code",
        "assignment_effective_from_date",
    ],
    "roster": ["master_ou", "employee_code", "schedule_date"],
    "deviations": ["master_ou", "employee_code", "eff_from_date"],
    "shifts": ["master_ou", "shift_code", "language_code"],
    "holidays": ["holiday_date"],
    "timesheet": ["master_ou", "employee_code", "tmsht_date"],
}


def profile_keys(
    table: DataFrame, table_name: str, key_columns: list[str]
) -> DataFrame:
    """Return a single-row profile counting rows, null, distinct and duplicate keys, and duplicate rows."""
    trimmed_keys = [
        code(name) if table.schema[name].dataType == TEXT else name
        for name in key_columns
    ]
    row_count = F.col("rows")
    has_complete_key = all_not_null(key_columns)
    return (
        table.groupBy(table.columns)
        .count()
        .groupBy(trimmed_keys)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            total(row_count).alias("row_count"),
            total(F.when(~has_complete_key, row_count)).alias("null_key_rows"),
            F.count_if(has_complete_key).alias("distinct_keys"),
            F.count_if(has_complete_key & (row_count > 1)).alias("repeated_keys"),
            total(row_count - F.col("distinct_rows")).alias("copy_rows"),
        )
    )


def check_master_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the master tables and the timesheet before a run.

    Raises:
        SchemaMismatch: if a table has a missing or mistyped column.
    """
    tables = Tables(spark, data_dir)
    profiles = [
        profile_keys(getattr(tables, name), name, key)
        for name, key in TABLE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def find_shift_conflicts(
    roster: DataFrame, deviations: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return one row per rostered day and conflict type, with the number of conflicting candidates.

    Null counts as a candidate. Roster conflicts are ignored when a deviation overrides the shift.
    """
    roster_counts = (
        roster_entries(roster)
        .distinct()
        .groupBy(WORK_DAY)
        .agg(F.min("shift_code").alias("shift_code"), F.count("*").alias("roster"))
    )
    definition_counts = (
        filter_shifts_by_language(shifts)
        .distinct()
        .groupBy(SHIFT_KEY)
        .agg(F.count("*").alias("definition"))
    )
    return (
        override_shift(roster_counts, deviations)
        .withColumnRenamed("deviation_codes", "deviation")
        .withColumn("roster", F.when(F.col("deviation").isNull(), F.col("roster")))
        .join(broadcast_if_source_small(definition_counts, shifts), SHIFT_KEY, "left")
        .unpivot(
            [*WORK_DAY, "shift_code"],
            ["deviation", "roster", "definition"],
            "kind",
            "candidates",
        )
        .where(F.col("candidates") > 1)
        .select(
            *UNIT_EMPLOYEE,
            F.col("attendance_date").alias("schedule_date"),
            "kind",
            "candidates",
            F.col("shift_code").alias("chosen_shift"),
        )
    )


def ambiguous_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rostered days whose shift is resolved by a tie-break between conflicting rows."""
    tables = Tables(spark, data_dir)
    return find_shift_conflicts(tables.roster, tables.deviations, tables.shifts)


def find_overlaps(assignments: DataFrame) -> DataFrame:
    """Return each overlapping pair of an employee's distinct authorised assignments.

    Two periods overlap if and only if one contains the start of the other. The self-join goes through
    the start dates each period contains, so non-overlapping pairs are never generated.
    """
    periods = (
        filter_authorised_assignments(assignments)
        .where(F.col("master_ou").isNotNull())
        .distinct()
    )
    start_dates = periods.select(
        "employee_code", F.col("valid_from").alias("attendance_date")
    ).distinct()

    def get_aliases(prefix: str) -> dict[str, str]:
        return {
            "master_ou": f"{prefix}_ou",
            "valid_from": f"{prefix}_from",
            "valid_to": f"{prefix}_to",
        }

    def build_sort_key(prefix: str) -> Column:
        unit, start, end = (F.col(name) for name in get_aliases(prefix).values())
        fields = {"start": start, "unit": unit, "open": end.isNull(), "end": end}
        return F.struct([field.alias(name) for name, field in fields.items()])

    return (
        join_effective_periods(periods, start_dates, ["employee_code"])
        .withColumnsRenamed({**get_aliases("a"), "attendance_date": "b_from"})
        .join(periods.withColumnsRenamed(get_aliases("b")), ["employee_code", "b_from"])
        .where(build_sort_key("a") < build_sort_key("b"))
        .select(
            "employee_code",
            *get_aliases("a").values(),
            *get_aliases("b").values(),
            F.col("b_from").alias("overlap_from"),
            F.least("a_to", "b_to").alias("overlap_to"),
            (F.col("a_ou") != F.col("b_ou")).alias("cross_unit"),
        )
    )


def assignment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping authorised assignments, which can cause a day to be booked in two units."""
    return find_overlaps(Tables(spark, data_dir).assignments)


def find_roster_gaps(
    assignments: DataFrame, roster: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the date ranges within a period in which an assigned employee has no rostered shift code."""
    exploded_dates = F.explode(F.sequence("first_day", "last_day")).alias(
        "attendance_date"
    )
    assigned_days = get_spans_in_period(assignments, start, end).select(
        *UNIT_EMPLOYEE, exploded_dates
    )
    rostered_days = roster_entries(roster).where(
        F.col("shift_code").isNotNull() & F.col("attendance_date").between(start, end)
    )
    gaps = assigned_days.join(
        disable_broadcast(rostered_days.select(WORK_DAY).distinct()), WORK_DAY, "anti"
    )
    return find_consecutive_date_ranges(gaps, UNIT_EMPLOYEE, "attendance_date").toDF(
        *UNIT_EMPLOYEE, "gap_from", "gap_to", "gap_days"
    )


def roster_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Find date ranges with no rostered shift, for which overtime and lateness cannot be calculated."""
    tables = Tables(spark, data_dir)
    return find_roster_gaps(tables.assignments, tables.roster, start, end)
