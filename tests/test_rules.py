"""Tests for the standard attendance rules, with manually calculated expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftbook.functions import clock, rules
from shiftbook.plans.steps import daily_measures, stage_punches, validate_punches
from shiftbook.schemas import METRIC_COLUMNS
from tests.awkward import BAD_DATES, BAD_TIMES
from tests.builders import (
    DAY,
    SHIFTS,
    UNIT,
    assigned,
    at,
    punch,
    rostered,
    collect_sorted_rows,
    write_tables,
)

HOLIDAY = date(2024, 3, 8)

# Employee code -> (rostered shift, punch times, expected (regular, overtime, late, early, status)).
DAY_CASES = {
    "exact shift": ("GEN", ["09:00", "18:00"], (540, None, None, None, "EXOK")),
    "on the tolerance": ("GEN", ["09:10", "18:00"], (530, None, None, None, "EXOK")),
    "late counts from the start": (
        "GEN",
        ["09:10:01", "18:00"],
        (529, None, 10, None, "EXOK"),
    ),
    "late by a fraction": (
        "GEN",
        ["09:10:00.001", "18:00"],
        (530, None, 10, None, "EXOK"),
    ),
    "leaving early goes unmarked": (
        "GEN",
        ["09:00", "17:00"],
        (480, None, None, None, "EXOK"),
    ),
    "staying late is marked": ("GEN", ["09:00", "18:30"], (570, 30, None, -30, "EXOK")),
    "overtime has no tolerance": (
        "GEN",
        ["09:00", "18:10"],
        (550, 10, None, None, "EXOK"),
    ),
    "single punch": ("GEN", ["09:30"], (0, None, 30, None, "EXMO")),
    "repeated punch": ("GEN", ["09:00", "09:00"], (0, None, None, None, "EXMO")),
    "break stays in": (
        "GEN",
        ["09:00", "13:00", "14:00", "18:00"],
        (540, None, None, None, "EXOK"),
    ),
    "holiday": ("GEN", ["09:30", "17:30"], (0, 480, 30, None, "EXOK")),
    "not rostered": (None, ["09:00", "19:00"], (600, None, None, None, "EXOK")),
    "night cut at midnight": (
        "NGT",
        ["06:00", "22:00"],
        (960, 1920, None, -960, "EXOK"),
    ),
    "no time is midnight": ("GEN", [None, "18:00"], (1080, 540, None, None, "EXOK")),
    "rest day": ("OFF", ["10:00", "13:00"], (180, 180, None, None, "EXOK")),
    "deviation": ("GEN", ["06:30", "14:00"], (450, None, 30, None, "EXOK")),
    "open deviation": ("GEN", ["06:30", "14:00"], (450, None, None, None, "EXOK")),
    "undefined shift": ("XXX", ["09:30", "19:00"], (570, None, None, None, "EXOK")),
}


@pytest.fixture(scope="module")
def measured(spark, tmp_path_factory):
    dates = {name: HOLIDAY if name == "holiday" else DAY for name in DAY_CASES}
    folder = write_tables(
        tmp_path_factory.mktemp("days"),
        punches=[
            punch(name, time, day=dates[name])
            for name in DAY_CASES
            for time in DAY_CASES[name][1]
        ],
        assignments=[assigned(name) for name in DAY_CASES],
        roster=[
            rostered(name, DAY_CASES[name][0], dates[name])
            for name in DAY_CASES
            if DAY_CASES[name][0]
        ],
        deviations=[
            (UNIT, "deviation", DAY, DAY, "MOR"),
            (UNIT, "open deviation", DAY, None, "MOR"),
        ],
        shifts=SHIFTS,
        holidays=[(HOLIDAY,), (HOLIDAY,)],
    )
    return collect_sorted_rows(
        daily_measures(spark, folder),
        "employee_code",
        *METRIC_COLUMNS,
        "exception_status",
    )


@pytest.mark.parametrize("name", DAY_CASES)
def test_daily_metrics_match_expected(measured, name):
    assert [row[1:] for row in measured if row[0] == name] == [DAY_CASES[name][2]]


def test_exception_status_for_each_in_out_combination(spark):
    cases = [
        (None, None, "GEN", "EXAB"),
        (None, None, "OFF", "EXMO"),
        (None, None, None, "EXMO"),
        (None, at("18:00"), "GEN", "EXMI"),
        (at("09:00"), None, "GEN", "EXMO"),
        (at("09:00"), at("09:00"), "GEN", "EXMO"),
        (at("09:00"), at("18:00"), None, "EXOK"),
    ]
    days_df = spark.createDataFrame(
        cases, "i timestamp_ntz, o timestamp_ntz, shift string, right string"
    )
    status = rules.exception_status(days_df.i, days_df.o, days_df.shift)
    assert [row[0] for row in days_df.select(status).collect()] == [
        case[3] for case in cases
    ]


@pytest.mark.parametrize(
    ("start", "end", "seconds", "minutes", "legacy"),
    [
        ("2024-03-04 09:00:00.9", "2024-03-04 09:01:00.1", 60, 1, 0),
        ("1960-03-04 09:00:00.9", "1960-03-04 09:03:00.1", 180, 3, 3),
        ("2024-03-04 09:01:59", "2024-03-04 09:00:00", -119, -1, -1),
        ("2024-03-04 09:00:00", "2024-03-04 09:20:00", 1200, 20, 19),
        ("2024-03-10 02:30:00", "2024-03-10 04:00:00", 5400, 90, 90),
        ("2024-11-03 00:30:00", "2024-11-03 03:30:00", 10800, 180, 180),
    ],
)
def test_durations_use_wall_clock_seconds(spark, start, end, seconds, minutes, legacy):
    timestamps = [F.lit(text).cast("timestamp_ntz") for text in (start, end)]
    duration_fns = [
        clock.seconds_between,
        clock.minutes_between,
        clock.legacy_minutes_between,
    ]
    assert spark.range(1).select([fn(*timestamps) for fn in duration_fns]).first() == (
        seconds,
        minutes,
        legacy,
    )


def test_validation_reports_lowest_applicable_error_code(spark, tables):
    # Synthetic corrupt values for this test.
    expected_errors = {("A", text, "25:00", "IN", "f"): 1 for text in BAD_DATES}
    expected_errors |= {
        ("A", "2024-03-04", text, "TOO LONG", "f"): 2 for text in BAD_TIMES
    }
    expected_errors |= {
        ("x" * 61, None, None, "SIXSIX", "f"): 3,
        ("x" * 61, None, None, "FIVE5   ", "f"): 4,
        ("x" * 60 + "  ", "1753-01-01", " ", None, "f"): None,
        (None, None, None, None, None): None,
    }
    validated_rows = collect_sorted_rows(
        validate_punches(spark, tables(punches=list(expected_errors)))
    )
    assert {row[:5]: row[5] for row in validated_rows} == expected_errors


def test_staging_parses_all_supported_formats(spark, tables):
    punches = [
        ("A ", " 2024-03-10T23:00 ", " 2:30 ", "IN ", "f"),
        (" B", "2024-03-10 00:00:00.000", "23:59:59.5", None, "f"),
        ("", "2024-03-10", "", "", None),
        (None, "2024-03-10", "09:00", "IN", "f"),
        ("C", None, "09:00", "IN", "f"),
    ]
    day = date(2024, 3, 10)
    assert collect_sorted_rows(stage_punches(spark, tables(punches=punches))) == [
        ("", day, datetime(2024, 3, 10), "", None),
        (" B", day, datetime(2024, 3, 10, 23, 59, 59, 500_000), None, "f"),
        ("A", day, datetime(2024, 3, 10, 2, 30), "IN", "f"),
    ]
