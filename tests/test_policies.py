"""Tests that compare policy corrections, individually and combined, with the standard policy."""

from collections import defaultdict
from dataclasses import fields
from datetime import timedelta

import pytest

from shiftbook.config import CORRECTED_POLICY, STANDARD_POLICY, Policy
from shiftbook.operators.days import measure_days
from shiftbook.operators.punches import stage_punches
from shiftbook.plans.impact import rule_change_impact
from shiftbook.schemas import METRIC_COLUMNS, TIMESHEET_SUMMARY
from shiftbook.sources.tables import Tables
from tests.builders import (
    DAY,
    UNIT,
    at,
    collect_multiset,
    punch,
    rostered,
    collect_sorted_rows,
    build_master_tables,
    stored,
)
from tests.plain_job import ReferenceJob, rstrip_code

NEXT = DAY + timedelta(1)
THIRD = DAY + timedelta(2)
RESULT_COLUMNS = [*METRIC_COLUMNS, "exception_status"]
SUMMARY_COLUMNS = TIMESHEET_SUMMARY.fieldNames()


@pytest.mark.parametrize(
    ("policy", "swipes", "standard", "corrected"),
    [
        (
            Policy(true_early_leaving=True),
            {"09:00": "IN", "17:00": "OUT"},
            (480, None, None, None, "EXOK"),
            (480, None, None, 60, "EXOK"),
        ),
        (
            Policy(true_early_leaving=True),
            {"09:00": "IN", "18:30": "OUT"},
            (570, 30, None, -30, "EXOK"),
            (570, 30, None, None, "EXOK"),
        ),
        (
            Policy(punch_direction=True),
            {"18:00": "OUT"},
            (0, None, 540, None, "EXMO"),
            (None, None, None, None, "EXMI"),
        ),
        (
            Policy(punch_direction=True),
            {"06:00": "OUT", "09:00": "IN", "13:00": "BRK"},
            (420, None, None, None, "EXOK"),
            (0, None, None, None, "EXMO"),
        ),
        (
            Policy(open_ended_deviations=True),
            {"06:30": "IN", "14:00": "OUT"},
            (450, None, None, None, "EXOK"),
            (450, None, 30, None, "EXOK"),
        ),
        (
            Policy(legacy_minutes=True),
            {"09:20": "IN", "18:00": "OUT"},
            (520, None, 20, None, "EXOK"),
            (519, None, 19, None, "EXOK"),
        ),
    ],
)
def test_policy_correction_changes_daily_metrics(
    spark, tables, policy, swipes, standard, corrected
):
    folder = tables(
        punches=[punch("A", time, flag) for time, flag in swipes.items()],
        deviations=[(UNIT, "A", DAY, None, "MOR")],
        **build_master_tables("A"),
    )
    inputs = Tables(spark, folder)
    for active_policy, expected in [(STANDARD_POLICY, standard), (policy, corrected)]:
        metrics_df = measure_days(
            stage_punches(inputs.punches),
            inputs.timesheet,
            inputs.masters,
            active_policy,
        )
        assert collect_sorted_rows(metrics_df, *RESULT_COLUMNS) == [expected]


def build_night_shift_tables(*shifts):
    roster = [
        rostered("A", shift, DAY + timedelta(offset))
        for offset, shift in enumerate(shifts)
    ]
    return {**build_master_tables("A"), "roster": roster}


TWO_NIGHT_PUNCHES = [
    punch("A", "22:20", "IN", DAY, "1.csv"),
    punch("A", "06:00", "OUT", NEXT, "2.csv"),
    punch("A", "22:00", "IN", NEXT, "3.csv"),
    punch("A", "06:30", "OUT", THIRD, "2.csv"),
]
EXPECTED_NIGHT_MEASURES = [
    (DAY, 460, None, 20, None, "EXOK"),
    (NEXT, 510, 30, None, None, "EXOK"),
]


NIGHT_TIME_COLUMNS = [
    "tmsht_date",
    "tmsht_from_date",
    "tmsht_to_date",
    "regular_hours",
    "exception_status",
]


def test_impact_report_matches_reference_job_totals(spark, awkward_dir):
    totals = defaultdict(lambda: [0] * 7)
    for label, policy in {
        "standard": STANDARD_POLICY,
        "proposed": CORRECTED_POLICY,
    }.items():
        for unit, _, day, _, _, _, *metrics, status in (
            ReferenceJob(spark, awkward_dir, policy).timesheet().elements()
        ):
            sums, status = totals[unit, day and day.replace(day=1), label], rstrip_code(
                status
            )
            for i, value in enumerate(
                [1, status not in (None, "EXOK"), status == "EXAB", *metrics]
            ):
                sums[i] += value or 0
    assert collect_multiset(rule_change_impact(spark, awkward_dir)) == {
        (*key, *sums): 1 for key, sums in totals.items()
    }


def test_impact_report_shows_absences_and_cleared_lateness(spark, tables):
    folder = tables(
        punches=[punch("A", "09:00")],
        timesheet=[stored("A", "18:00", "18:00", late_hours=540)],
        **build_master_tables("A", "stayed away"),
    )
    impact_df = rule_change_impact(
        spark, folder, Policy(seed_absences=True, overwrite_stale=True)
    )
    assert collect_sorted_rows(impact_df, "rules", "absent_days", "late_minutes") == [
        ("proposed", 1, 0),
        ("standard", 0, 540),
    ]
