"""Test that the approximate reports stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from shiftbook.reports.feed import (
    approx_active_employees,
    approx_heavy_badges,
    estimate_active_badges,
)
from shiftbook.reports.summaries import PERCENTILES, approx_worked_quantiles
from shiftbook.sources.tables import Tables
from tests.builders import DAY, punch, collect_sorted_rows, run_statement

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_active_badge_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {row[:3]: row[3] for row in run_statement("active_employees", data_dir)[1]}
    estimated = {
        row[:3]: row[3] for row in approx_active_employees(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_badge_sketch_is_accurate_at_high_cardinality(spark):
    staged_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("employee_code"),
        F.explode(F.array(F.lit(DAY), F.lit(DAY) + 1)).alias("attendance_date"),
    )
    estimates = [row.employees for row in estimate_active_badges(staged_df).collect()]
    assert estimates == pytest.approx([500_000] * 5, rel=0.05)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in Tables(spark, data_dir).timesheet.where("regular_hours > 0").collect():
        groups[row.master_ou, row.shift and row.shift.rstrip(" ")].append(
            row.regular_hours
        )

    for row in approx_worked_quantiles(spark, data_dir).collect():
        values = sorted(groups.pop((row.master_ou, row.shift)))
        assert row.day_rows == len(values)
        for name, quantile in PERCENTILES.items():
            min_rank = floor((quantile - 0.005) * len(values))
            max_rank = ceil((quantile + 0.005) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]
    assert not groups


def test_heavy_hitter_threshold_is_one_percent_of_weekly_punches(spark, tables):
    sunday = DAY + timedelta(6)
    weekly_punches = [punch(f"E{index}", "09:00") for index in range(296)] + [
        punch("light", "09:00", day=sunday)
    ]
    weekly_punches += [
        punch("heavy", "00:00"),
        punch("heavy ", "00:00"),
        punch("heavy", "23:59:59.999", day=sunday),
    ]
    invalid_punches = [punch("light", "made up")] * 5 + [punch(None, "09:00")] * 5
    data_dir = tables(
        punches=[
            *weekly_punches,
            *invalid_punches,
            punch("light", "00:00", day=sunday + timedelta(1)),
        ]
    )
    assert collect_sorted_rows(approx_heavy_badges(spark, data_dir)) == [
        (DAY, "heavy", 300, 3),
        (DAY + timedelta(7), "light", 1, 1),
    ]
