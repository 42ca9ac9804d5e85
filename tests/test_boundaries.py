"""Test report boundary conditions against hand-calculated results."""

from datetime import date, timedelta
from hashlib import sha256

from shiftbook.plans.steps import authorised_work_days, resolve_shift
from shiftbook.reports import blind_spots
from shiftbook.reports.blind_spots import (
    cut_night_rows,
    early_leavers,
    exception_status_by_flag,
    missed_punch_worklist,
    open_ended_deviation_days,
    overnight_shift_days,
    unassigned_punch_days,
)
from shiftbook.reports.buddy_punching import buddy_punch_groups, buddy_punch_pairs
from shiftbook.reports.feed import failure_recovery_report, feed_health_by_site
from shiftbook.reports.master_data import (
    ambiguous_shift_days,
    assignment_overlaps,
    check_master_tables,
)
from shiftbook.reports.staffing import daily_headcount, shift_coverage
from shiftbook.reports.summaries import unit_attendance_rollup
from shiftbook.reports.timesheet_audit import (
    audit_sample,
    double_counted_days,
    legacy_minute_drift,
    unusual_work_days,
)
from shiftbook.reports.working_time import (
    consecutive_work_streaks,
    holiday_and_rest_day_work,
    rolling_week_minutes,
    short_rest_periods,
)
from tests.builders import (
    DAY,
    SHIFTS,
    UNIT,
    assigned,
    at,
    punch,
    rostered,
    collect_sorted_rows,
    build_master_tables,
    stored,
)

EVE, NEXT = DAY - timedelta(1), DAY + timedelta(1)


def test_overnight_shift_four_hour_margin_includes_start_and_excludes_end(
    spark, tables, monkeypatch
):
    evening = [punch("A", time) for time in ("17:59:59.999", "18:00", "22:00")]
    morning = [
        punch("A", time, day=NEXT) for time in ("06:00", "09:59:59.999", "10:00")
    ]
    late = [punch("B", "22:10:00.001"), punch("B", "06:10", day=NEXT)]
    data_dir = tables(
        punches=[*evening, *morning, *late, punch("C", "22:10"), punch("D", "12:00")],
        roster=[rostered(name, "NGT") for name in "ABCD"],
        shifts=SHIFTS,
    )
    expected = [
        (
            UNIT,
            "A",
            DAY,
            "NGT",
            at("18:00"),
            at("09:59:59.999", NEXT),
            959,
            479,
            None,
            "EXOK",
        ),
        (
            UNIT,
            "B",
            DAY,
            "NGT",
            at("22:10:00.001"),
            at("06:10", NEXT),
            480,
            None,
            10,
            "EXOK",
        ),
        (UNIT, "C", DAY, "NGT", at("22:10"), at("22:10"), 0, None, None, "EXMO"),
    ]
    assert collect_sorted_rows(overnight_shift_days(spark, data_dir)) == expected
    monkeypatch.setattr(blind_spots, "MAX_DAY_CUTS", 1)
    assert collect_sorted_rows(overnight_shift_days(spark, data_dir)) == expected


def test_stored_times_before_cutoff_belong_to_previous_overnight_shift(spark, tables):
    cases = {
        "free": ("OFF", "09:59:59", "10:00"),
        "morning": ("MOR", "05:00", "07:00"),
        "morning out": ("MOR", "05:00", "06:59:59"),
        "night": ("NGT", "06:00", "22:00"),
    }
    data_dir = tables(
        assignments=map(assigned, cases),
        deviations=[(UNIT, name, EVE, None, "NGT") for name in cases]
        + [(UNIT, name, DAY, None, shift) for name, (shift, *_) in cases.items()],
        shifts=SHIFTS,
        timesheet=[stored(name, *times) for name, (_, *times) in cases.items()],
    )
    assert collect_sorted_rows(
        cut_night_rows(spark, data_dir).drop("prim_guid", "master_ou")
    ) == [
        ("free", DAY, EVE, at("09:59:59"), None, at("10:00")),
        ("morning out", DAY, EVE, at("06:59:59"), None, None),
        ("night", DAY, EVE, at("06:00"), at("22:00"), None),
    ]


def test_early_leavers_excludes_single_punches_and_departures_within_tolerance(
    spark, tables
):
    out_times = {"in time": "17:50", "just early": "17:49:59.999", "single": "09:00"}
    punches = [
        punch(name, time)
        for name, time_out in out_times.items()
        for time in ("09:00", time_out)
    ]
    assert collect_sorted_rows(
        early_leavers(spark, tables(punches=punches, **build_master_tables(*out_times)))
    ) == [(UNIT, "just early", DAY, "GEN", at("18:00"), at("17:49:59.999"), 10)]


def test_rest_period_of_exactly_eleven_hours_is_not_flagged(spark, tables):
    shift_pairs = {
        "A": ("GEN", "FIVE"),
        "B": ("GEN", "SOONER"),
        "C": ("NGT", "FIVE"),
        "D": ("NGT", "OFF"),
    }
    early_shifts = [
        (UNIT, "FIVE", 1, "05:00:00", "13:00:00", 0),
        (UNIT, "SOONER", 1, "04:59:59", "13:00:00", 0),
    ]
    roster = [
        rostered(name, *shift_day)
        for name, pair in shift_pairs.items()
        for shift_day in zip(pair, (DAY, NEXT))
    ]
    assert collect_sorted_rows(
        short_rest_periods(spark, tables(roster=roster, shifts=SHIFTS + early_shifts))
    ) == [
        (UNIT, "B", NEXT, "GEN", "SOONER", at("18:00"), at("04:59:59", NEXT), 659),
        (UNIT, "C", NEXT, "NGT", "FIVE", at("06:00", NEXT), at("05:00", NEXT), -60),
    ]


CONFLICTING_ROWS = {
    "roster": [
        *[rostered("roster", shift) for shift in ("NGT", "MOR ", "MOR", None)],
        *[
            rostered(name, shift)
            for name in ("later", "same start")
            for shift in ("MOR", "OFF")
        ],
        rostered("definition"),
        rostered("definition"),
    ],
    "deviations": [
        (UNIT, "later", EVE, DAY, "GEN"),
        (UNIT, "later", DAY, NEXT, None),
        (UNIT, "same start", DAY, DAY, "NGT"),
        (UNIT, "same start", DAY, NEXT, None),
        (UNIT, "definition", DAY, None, "MOR"),
    ],
    "shifts": [
        *SHIFTS,
        (UNIT, "GEN ", 1, "09:00:00", "17:00:00", None),
        (UNIT, "MOR", 2, "01:00:00", None, 1),
    ],
}


def test_conflicting_shifts_are_resolved_by_start_date_then_code(spark, tables):
    names = ["definition", "later", "none", "roster", "same start"]
    data_dir = tables(
        punches=[punch(name, "09:00") for name in names],
        assignments=map(assigned, names),
        **CONFLICTING_ROWS,
    )
    assert collect_sorted_rows(
        resolve_shift(spark, data_dir).drop("master_ou", "attendance_date")
    ) == [
        ("definition", "GEN", "roster", at("09:00"), at("17:00"), 480, None),
        ("later", None, "deviation", None, None, None, None),
        ("none", None, "none", None, None, None, None),
        ("roster", "MOR", "roster", at("06:00"), at("14:00"), 480, 5),
        ("same start", "NGT", "deviation", at("22:00"), at("06:00"), -960, 10),
    ]


def test_ambiguous_shift_days_counts_nulls_and_ignores_duplicates(spark, tables):
    assert collect_sorted_rows(
        ambiguous_shift_days(spark, tables(**CONFLICTING_ROWS))
    ) == [
        (UNIT, "definition", DAY, "definition", 2, "GEN"),
        (UNIT, "later", DAY, "deviation", 2, None),
        (UNIT, "roster", DAY, "roster", 3, "MOR"),
        (UNIT, "same start", DAY, "deviation", 2, "NGT"),
    ]


def test_assignment_date_range_is_inclusive(spark, tables):
    assignments = [
        (UNIT, "one day", "A ", DAY, DAY),
        (UNIT, "gap", "A", EVE, EVE),
        (UNIT, "gap", "A", NEXT, NEXT),
        (UNIT, "lower case", "a", DAY, None),
        (UNIT, "no start", "A", None, None),
    ]
    names = ["one day", "gap", "gap", "lower case", "no start", "stranger"]
    data_dir = tables(
        punches=[punch(name, "09:00") for name in names], assignments=assignments
    )
    unassigned_df = unassigned_punch_days(spark, data_dir)
    assert collect_sorted_rows(
        unassigned_df, "employee_code", "reason", "punch_count", "last_authorised_end"
    ) == [
        ("gap", "not_in_force", 2, EVE),
        ("lower case", "not_authorised", 1, None),
        ("no start", "not_in_force", 1, None),
        ("stranger", "unknown_employee", 1, None),
    ]


def test_audit_samples_one_in_fifty_rows_per_stratum_rounded_up(spark, tables):
    timesheet, expected = [], []
    for status, stratum_size, sample_size in [
        (None, 1, 1),
        ("EXOK", 50, 1),
        ("EXMO", 51, 2),
    ]:
        rows = [
            stored("A", None, None, exception_status=status)
            for _ in range(stratum_size)
        ]
        ids = sorted(
            (row["prim_guid"] for row in rows),
            key=lambda guid: sha256(f"2024-05-03:{guid}".encode()).digest(),
        )
        timesheet += rows
        expected += [
            (
                ids[index],
                UNIT,
                status,
                stratum_size,
                index + 1,
                stratum_size / sample_size,
            )
            for index in range(sample_size)
        ]
    assert collect_sorted_rows(
        audit_sample(spark, tables(timesheet=timesheet))
    ) == sorted(expected)


def test_feed_week_starts_on_monday_and_one_day_lag_is_not_late(spark, tables):
    data_dir = tables(
        punches=[
            punch("A", "00:00", day=EVE, file="monday"),
            punch("A", "23:59", day=EVE - timedelta(1), file="monday"),
            punch("A", "made up", file="monday"),
            punch("A", "00:01", file="sunday"),
            punch("A", "09:00", file="unlisted"),
            punch("A", "09:00", file=None),
        ],
        punch_files=[
            ("monday", "S", at("00:00"), None),
            ("sunday", "S", at("23:59:59", EVE), None),
        ],
    )
    assert collect_sorted_rows(feed_health_by_site(spark, data_dir)) == [
        (None, None, 2, 0, 2, 0, 0, 0, None),
        ("S", DAY - timedelta(7), 1, 0, 1, 0, 0, 0, -1.0),
        ("S", DAY, 1, 1, 3, 1, 3, 1, 1440.5),
    ]


def test_rollup_distinguishes_subtotals_from_null_keys(spark, tables):
    march = date(2024, 3, 1)
    timesheet = [
        stored(
            "A",
            None,
            None,
            shift="GEN ",
            regular_hours=480,
            late_hours=0,
            exception_status="EXOK ",
        ),
        stored("A ", None, None, regular_hours=20, ot_hours=5, late_hours=1),
    ]
    gen_shift_totals = (1, 1, 480, 0, 0.0, 0.0)
    null_shift_totals = (1, 1, 20, 5, 1.0, 1.0)
    subtotals = (2, 1, 500, 5, 0.5, 0.5)
    assert collect_sorted_rows(
        unit_attendance_rollup(spark, tables(timesheet=timesheet))
    ) == [
        (level + shift_grouping_bit, unit, month, shift, *totals)
        for level, unit, month in [
            (0, UNIT, march),
            (2, UNIT, None),
            (4, None, march),
            (6, None, None),
        ]
        for shift_grouping_bit, shift, totals in [
            (0, None, null_shift_totals),
            (0, "GEN", gen_shift_totals),
            (1, None, subtotals),
        ]
    ]


def test_work_days_are_deduplicated_per_unit_across_assignments(spark, tables):
    assignments = [
        assigned("A"),
        assigned("A "),
        assigned("A", None),
        (2, "A", "A", NEXT, None),
    ]
    data_dir = tables(punches=[punch("A", "09:00")] * 2, assignments=assignments)
    assert collect_sorted_rows(authorised_work_days(spark, data_dir)) == [
        (None, "A", DAY, 2),
        (UNIT, "A", DAY, 2),
    ]


def test_assignments_overlap_on_shared_day_but_not_when_adjacent(spark, tables):
    assignments = [(2, "A", "A", EVE, DAY)] * 2 + [
        (1, "A", "A", DAY, None),
        (1, "A", "A", NEXT, None),
    ]
    assert collect_sorted_rows(
        assignment_overlaps(spark, tables(assignments=assignments))
    ) == [
        ("A", 1, DAY, None, 1, NEXT, None, NEXT, None, False),
        ("A", 2, EVE, DAY, 1, DAY, None, DAY, DAY, True),
    ]


def test_adjacent_assignments_count_as_one_joiner_and_one_leaver(spark, tables):
    data_dir = tables(
        assignments=[(UNIT, "A", "A", EVE, DAY), (UNIT, "A", "A", NEXT, NEXT)]
    )
    rows = collect_sorted_rows(daily_headcount(spark, data_dir))
    assert len(rows) == 121
    assert [row[1:] for row in rows if any(row[2:])] == [
        (EVE, 1, 1, 0),
        (DAY, 1, 0, 0),
        (NEXT, 1, 0, 1),
    ]


def test_padded_code_counts_as_duplicate_key_but_not_duplicate_row(spark, tables):
    roster = [
        rostered("A"),
        rostered("A "),
        rostered(None),
        rostered(None),
        rostered("B"),
    ]
    counts = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_rows(
            check_master_tables(spark, tables(roster=roster))
        )
    }
    assert counts.pop("roster") == (5, 2, 2, 1, 1)
    assert list(counts.values()) == [(0, 0, 0, 0, 0)] * 5


def test_flags_seven_day_streaks_and_rolling_weeks_over_48_hours(spark, tables):
    days = [DAY + timedelta(offset) for offset in range(8)]
    timesheet = [
        stored(name, "09:00", "17:00", day) for name in "AB" for day in days[:6]
    ]
    timesheet += [
        stored("A", "09:00", "09:01", days[6]),
        stored("B", "09:00", "17:00", days[7]),
    ]
    data_dir = tables(
        timesheet=[*timesheet, stored("B", "09:00", "17:00", master_ou=2)]
    )
    assert collect_sorted_rows(consecutive_work_streaks(spark, data_dir)) == [
        ("A", DAY, days[6], 7)
    ]
    assert collect_sorted_rows(rolling_week_minutes(spark, data_dir)) == [
        ("A", days[6], 1, 2881, 7)
    ]


def test_reports_handle_holiday_work_recorded_in_two_units(spark, tables):
    timesheet = [
        stored("A", "09:00", "09:20", master_ou=2, regular_hours=20, shift="OFF"),
        stored("A ", "10:00", "10:03", regular_hours=3),
        stored("A", "09:00", "09:20:01", NEXT, shift="OFF "),
    ]
    data_dir = tables(timesheet=timesheet, holidays=[(DAY,), (DAY,)])
    march = date(2024, 3, 1)
    assert collect_sorted_rows(double_counted_days(spark, data_dir)) == [
        ("A", DAY, 2, [1, 2], 23, 3)
    ]
    assert collect_sorted_rows(holiday_and_rest_day_work(spark, data_dir)) == [
        ("A", march, 1, 63, 1, 20)
    ]
    assert collect_sorted_rows(legacy_minute_drift(spark, data_dir)) == [
        (1, march, 2, 23, 23, 0),
        (2, march, 1, 20, 19, 1),
    ]


def test_status_uses_punch_direction_and_coverage_counts_any_punch(spark, tables):
    punches = [
        punch("in", "09:00"),
        punch("out", "18:00", "OUT "),
        punch("lower", "09:00", "in"),
    ]
    data_dir = tables(
        punches=punches, **build_master_tables("away", "in", "lower", "out")
    )
    statuses = collect_sorted_rows(
        exception_status_by_flag(spark, data_dir), "employee_code", "exception_status"
    )
    assert statuses == [
        ("away", "EXAB"),
        ("in", "EXMO"),
        ("lower", "EXAB"),
        ("out", "EXMI"),
    ]
    assert collect_sorted_rows(shift_coverage(spark, data_dir)) == [
        (UNIT, DAY, "GEN", 4, 3, 1, 0.75)
    ]


def test_suggested_out_punch_is_within_sixteen_hours_after_in_punch(spark, tables):
    data_dir = tables(
        punches=[
            punch("A", "09:00", "OUT"),
            punch("A", "01:00", "OUT", NEXT),
            punch("B", "01:00:00.001", "OUT", NEXT),
        ],
        timesheet=[
            stored(name, "09:00", None, exception_status="EXMO") for name in ("A ", "B")
        ],
    )
    worklist = collect_sorted_rows(
        missed_punch_worklist(spark, data_dir),
        "employee_code",
        "suggested_out",
        "suggested_minutes",
    )
    assert worklist == [("A", at("01:00", NEXT), 960), ("B", None, None)]


def test_later_deviation_overrides_open_ended_deviation(spark, tables):
    deviations = [
        (UNIT, "A", DAY, None, None),
        (UNIT, "B", EVE, None, "NGT"),
        (UNIT, "B", DAY, DAY, "MOR"),
    ]
    data_dir = tables(
        deviations=[*deviations, (UNIT, "C", NEXT, None, "NGT")],
        **build_master_tables("A", "B", "C"),
    )
    assert collect_sorted_rows(open_ended_deviation_days(spark, data_dir)) == [
        (UNIT, "A", DAY, "GEN", None, DAY)
    ]


def test_failed_day_is_missing_only_if_no_unit_has_timesheet_row(spark, tables):
    failed_punches = [
        punch("A", "09:00"),
        punch("A", "18:00"),
        punch("B", "09:00", file=None),
        punch(None, "09:00"),
    ]
    failures = [
        (*row, DAY, "F", 2, "time") for row in [*failed_punches, punch("C", "made up")]
    ]
    data_dir = tables(
        failures=failures, timesheet=[stored("A ", None, None, master_ou=7)]
    )
    assert collect_sorted_rows(failure_recovery_report(spark, data_dir)) == [
        (DAY, 2, 5, 2, 1, 3, 2, 1)
    ]


def test_buddy_punching_requires_punches_within_five_seconds_on_eight_dates(
    spark, tables
):
    days = [DAY + timedelta(offset) for offset in range(8)]
    times = {"A": "08:59:58", "B": "09:00:03", "C": "09:00:08", "D": "09:00:13.001"}
    punches = [
        punch(name, time, day=day) for name, time in times.items() for day in days
    ]
    punches += [punch("E", times["A"], day=day) for day in days[1:]]
    data_dir = tables(punches=punches, punch_files=[("a.csv", "S", at("09:00"), None)])
    assert collect_sorted_rows(buddy_punch_pairs(spark, data_dir)) == [
        ("A", "B", 8, DAY, days[7]),
        ("B", "C", 8, DAY, days[7]),
    ]
    assert collect_sorted_rows(buddy_punch_groups(spark, data_dir)) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
    ]


def test_outlier_day_requires_ten_samples_and_deviation_over_one_hour(spark, tables):
    out_times = {
        "A": ["17:00"] * 8 + ["18:00", "15:59"],
        "B": ["17:00"] * 8 + ["10:00"],
    }
    data_dir = tables(
        timesheet=[
            stored(name, "09:00", time_out)
            for name, times in out_times.items()
            for time_out in times
        ]
    )
    assert collect_sorted_rows(
        unusual_work_days(spark, data_dir).drop("prim_guid")
    ) == [("A", DAY, 419, 480, 0)]
