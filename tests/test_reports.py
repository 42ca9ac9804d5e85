"""Boundary tests for reports, with manually calculated expected results."""

from datetime import date, timedelta

from shiftbook.reports.feed import resent_files
from shiftbook.reports.presence import (
    debounce_punches,
    hourly_occupancy,
    in_out_intervals,
    net_time_and_breaks,
    peak_presence,
)
from shiftbook.reports.staffing import absence_spells, assignment_spans
from shiftbook.reports.summaries import muster_roll
from tests.builders import (
    DAY,
    UNIT,
    assigned,
    at,
    punch,
    rostered,
    collect_sorted_rows,
    stored,
)

NEXT_DAY = DAY + timedelta(1)


def make_punch_pair(employee, time_in, time_out, out_day=DAY):
    return [punch(employee, time_in, "IN"), punch(employee, time_out, "OUT", out_day)]


def test_duplicate_files_require_identical_rows_and_occurrence_counts(spark, tables):
    row_a = ("A", None, "x", "")
    row_b = ("B", "y", "z", "IN")
    rows_by_file = {
        "a": [row_a, row_a, row_b],
        "b reordered": [row_b, row_a, row_a],
        "c other repeat": [row_a, row_b, row_b],
        "d null moved": [("A", "x", None, "")] * 2 + [row_b],
        "e empty for null": [("A", "", "x", "")] * 2 + [row_b],
        "f fields run together": [row_a, row_a, ("B", "yz", "", "IN")],
        None: [row_a, row_a, row_b],
    }
    punches = [
        (*row, file_name) for file_name, rows in rows_by_file.items() for row in rows
    ]
    assert collect_sorted_rows(resent_files(spark, tables(punches=punches))) == [
        ("b reordered", "a", 3)
    ]


def test_debounce_merges_punches_one_minute_apart_including_across_midnight(
    spark, tables
):
    times = ["09:30", "09:31", "09:32:00.001", "23:58", "23:59", "23:59"]
    punches = [punch("A", time) for time in times] + [punch("A", "00:00", day=NEXT_DAY)]
    assert collect_sorted_rows(
        debounce_punches(spark, tables(punches=punches)),
        "punch_time",
        "last_time",
        "swipes",
    ) == [
        (at("09:30"), at("09:31"), 2),
        (at("09:32:00.001"), at("09:32:00.001"), 1),
        (at("23:58"), at("00:00", NEXT_DAY), 4),
    ]


def test_sixteen_hour_interval_limit_is_inclusive(spark, tables):
    punches = make_punch_pair("A", "20:00", "12:00", NEXT_DAY) + make_punch_pair(
        "B", "20:00", "12:00:00.001", NEXT_DAY
    )
    intervals_df = in_out_intervals(
        spark, tables(punches=punches + make_punch_pair("C", "09:00", "09:00"))
    )
    assert collect_sorted_rows(
        intervals_df, "employee_code", "kind", "duration_seconds"
    ) == [
        ("A", "paired", 57_600),
        ("B", "no_in", None),
        ("B", "no_out", None),
        ("C", "no_in", None),
        ("C", "no_out", None),
    ]


def test_four_hour_break_limit_is_inclusive(spark, tables):
    punches = (
        make_punch_pair("A", "01:00", "02:00")
        + make_punch_pair("A", "06:00", "08:00")
        + make_punch_pair("A", "12:00:01", "12:00:11")
    )
    totals_df = net_time_and_breaks(spark, tables(punches=punches))
    assert collect_sorted_rows(totals_df) == [("A", DAY, 3, 10_810, 7200, 1, 14_400)]


def test_simultaneous_departure_and_arrival_do_not_overlap(spark, tables):
    punches = make_punch_pair("A", "22:00", "23:30") + make_punch_pair(
        "B", "23:30", "00:30", NEXT_DAY
    )
    punches += make_punch_pair("C", "23:45", "00:00", NEXT_DAY)
    folder = tables(
        punches=punches, assignments=[assigned(employee) for employee in "ABC"]
    )
    assert collect_sorted_rows(peak_presence(spark, folder)) == [
        (UNIT, DAY, 2, at("23:45")),
        (UNIT, NEXT_DAY, 1, at("00:00", NEXT_DAY)),
    ]
    assert collect_sorted_rows(hourly_occupancy(spark, folder)) == [
        (UNIT, at("22:00"), 1, 3600),
        (UNIT, at("23:00"), 3, 4500),
        (UNIT, at("00:00", NEXT_DAY), 1, 1800),
    ]


def test_assignment_spans_merge_adjacent_ranges_and_split_on_gaps(spark, tables):
    ranges = [(1, 9), (2, 3), (10, 11), (13, 14)]
    rows = [
        (UNIT, "A", "A", date(2024, 3, start), date(2024, 3, end))
        for start, end in ranges
    ]
    assert collect_sorted_rows(assignment_spans(spark, tables(assignments=rows))) == [
        (UNIT, "A", date(2024, 3, 1), date(2024, 3, 11), 3),
        (UNIT, "A", date(2024, 3, 13), date(2024, 3, 14), 1),
    ]


def test_absence_spell_spans_rest_days_and_holidays_even_if_worked(spark, tables):
    days = [DAY + timedelta(offset) for offset in range(6)]
    folder = tables(
        assignments=[assigned("A")],
        roster=[rostered("A", "OFF" if day == days[1] else "GEN", day) for day in days],
        holidays=[(days[2],)],
        punches=[punch("A", "09:00", day=days[offset]) for offset in (1, 2, 4)],
    )
    assert collect_sorted_rows(absence_spells(spark, folder)) == [
        (UNIT, "A", days[0], days[3], 2, 1, days[4]),
        (UNIT, "A", days[5], days[5], 1, 2, None),
    ]


def test_muster_roll_has_one_mark_per_day_in_leap_year_february(spark, tables):
    statuses = [(1, "EXAB"), (1, "EXOK"), (2, "EXMI"), (29, "EXAB")]
    rows = [
        stored("A", None, None, date(2024, 2, day), exception_status=status)
        for day, status in statuses
    ]
    folder = tables(
        timesheet=rows,
        holidays=[(date(2024, 2, day),) for day in (2, 3)],
        roster=[rostered("A", "OFF", date(2024, 2, day)) for day in (3, 4)],
    )
    expected_marks = "PMHO" + "-" * 24 + "A"
    assert collect_sorted_rows(muster_roll(spark, folder)) == [
        (UNIT, "A", date(2024, 2, 1), expected_marks, 1, 1, 1)
    ]
