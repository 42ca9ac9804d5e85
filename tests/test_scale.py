"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from shiftbook.catalog import get_entry_points
from shiftbook.operators.days import measure_days
from shiftbook.operators.joins import KeyBloomFilter
from shiftbook.operators.punches import stage_punches
from shiftbook.plans import steps
from shiftbook.plans.recompute import find_corrections
from shiftbook.reports.blind_spots import suggest_out_punches
from shiftbook.reports.buddy_punching import find_buddy_pairs
from shiftbook.reports.timesheet_audit import timesheet_integrity_audit
from shiftbook.sources.tables import Tables
from tests.builders import (
    DAY,
    add_rows,
    punch,
    collect_sorted_rows,
    build_master_tables,
    stored,
    write_tables,
)

# Makes a few thousand rows behave like tables that are too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(steps.daily_measures(spark, small_dir), capsys, "formatted")
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "EqualTo(language_code,1)" in plan
    assert (
        "tmsht_from_date" in read_schemas
        and "prim_guid" not in read_schemas
        and "file_name1" not in read_schemas
    )
    assert plan.count("punches.parquet") == plan.count("timesheet.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "prior_timesheet",
        "bound_candidates",
        "first_in_last_out",
        "bounded_work_days",
        "roster_shift",
        "override_shift",
        "resolve_shift",
        "daily_measures",
        "holiday_overtime",
        "merge_matched",
        "merge_inserted",
        "early_leavers",
    ],
)
def test_history_scans_are_filtered_by_punch_date(spark, hot_dir, capsys, name):
    assert_date_filter_pushed_down(
        get_query_plan(get_entry_points()[name](spark, hot_dir), capsys, "formatted")
    )


def assert_date_filter_pushed_down(plan):
    scans = re.findall(r"/(?:timesheet|roster)\.parquet\]\n(.*)", plan)
    assert scans and all(
        re.search(rf"PushedFilters.*\((tmsht|schedule)_date,{DAY}\)", scan)
        for scan in scans
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter(spark.range(0, 200_000, 4), F.col("id"))
    df = spark.range(200_000)
    assert bloom_filter.passing(df).where("id % 4 = 0").count() == 50_000
    assert (
        200_000 - bloom_filter.failing(df).count()
        == bloom_filter.passing(df).count()
        < 50_010
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("in_out_intervals", 2), ("net_time_and_breaks", 5), ("peak_presence", 9)],
)
def test_presence_reports_have_expected_shuffle_count(
    spark, hot_dir, settings, capsys, name, shuffles
):
    settings(LARGE_SCALE_CONF)
    assert (
        get_query_plan(get_entry_points()[name](spark, hot_dir), capsys).count(
            "Exchange "
        )
        == shuffles
    )


def test_overnight_shift_days_aggregates_by_employee_and_date(spark, hot_dir, capsys):
    plan = get_query_plan(
        get_entry_points()["overnight_shift_days"](spark, hot_dir), capsys
    )
    assert re.search(
        r"HashAggregate\(keys=\[employee_code#\w+, attendance_date#\w+\], functions=\[partial_min",
        plan,
    )


def test_roster_is_not_broadcast_even_when_small(spark, small_dir, capsys):
    plan = get_query_plan(steps.roster_shift(spark, small_dir), capsys)
    assert re.search(
        r"SortMergeJoin \[master_ou#\w+, employee_code#\w+, attendance_date#\w+\]", plan
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed tables in which most timesheet rows, spread over several files, share one key."""
    employees = ["hot", *[f"E{i}" for i in range(40)]]
    data_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        punches=[punch(code, "18:00", "OUT") for code in employees],
        **build_master_tables(*employees),
    )
    for _ in range(4):
        rows = [
            stored(code, "09:00", "09:00", exception_status="EXMO")
            for code in ["hot"] * 900 + employees
        ]
        add_rows(data_dir, "timesheet", rows)
    return data_dir


def corrections(spark, data_dir):
    tables = Tables(spark, data_dir)
    return find_corrections(
        tables.timesheet,
        tables.roster,
        tables.deviations,
        tables.shifts,
        tables.holidays,
    )


def suggested_outs(spark, data_dir):
    tables = Tables(spark, data_dir)
    return suggest_out_punches(tables.timesheet, stage_punches(tables.punches))


@pytest.mark.parametrize(
    "query",
    [
        steps.merge_timesheet,
        steps.prior_timesheet,
        corrections,
        timesheet_integrity_audit,
        suggested_outs,
    ],
)
def test_skewed_join_partitions_are_split(spark, hot_dir, settings, capsys, query):
    settings(LARGE_SCALE_CONF)
    result_df = query(spark, hot_dir)
    assert len(result_df.collect()) > 3600
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_buddy_pairs_avoid_join_explosion_on_identical_timestamps(spark):
    """With a clock stuck for seven days, pairing all 100,000 employees per day would produce 35 billion rows."""
    employee_id, offset = F.col("id"), F.col("offset")
    arrivals_df = (
        spark.range(100_000)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.when(employee_id < 2, 7).otherwise(6))),
        )
        .select(
            F.lit("site").alias("site_code"),
            (F.lit(DAY) + offset).alias("attendance_date"),
            employee_id.cast("string").alias("employee_code"),
            (F.lit(DAY) + offset).cast("timestamp_ntz").alias("arrival"),
        )
    )
    pairs = collect_sorted_rows(
        find_buddy_pairs(arrivals_df), "employee_a", "employee_b", "shared_days"
    )
    assert pairs == [("0", "1", 8)]
