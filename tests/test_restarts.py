"""Tests for failure recovery and backlog replay."""

import pytest
from shiftbook.plans.resume import resume_pending_files
from shiftbook.schemas import TIMESHEET_SUMMARY
from shiftbook.sources.store import Store, Update
from shiftbook.sources.tables import FAILURES, TIMESHEET
from tests.builders import (
    add_rows,
    assigned,
    at,
    collect_multiset,
    punch,
    collect_sorted_rows,
    stored,
)

SUMMARY_COLUMNS = TIMESHEET_SUMMARY.fieldNames()


@pytest.fixture
def backlog(tables):
    """Build a file backlog. The row with a null unit exposes duplicate merges, as each merge inserts it again."""
    return tables(
        punches=[
            punch("A", "07:00", file="consumed.csv"),
            punch("A", "18:00", file="waiting.csv"),
            punch("A", "made up", file="bad.csv"),
            punch("no unit", "09:00", file=None),
        ],
        punch_files=[
            ("consumed.csv", "S", at("08:00"), at("09:00")),
            ("waiting.csv", "S", at("19:00"), None),
        ],
        assignments=[assigned("A"), assigned("no unit", None)],
        timesheet=[stored("A", "09:00", None)],
    )


def assert_processed_exactly_once(spark, report_df, store_dir):
    store = Store(spark, store_dir)
    assert collect_sorted_rows(report_df) == [
        (None, "merged", 1, None, 1),
        ("bad.csv", "failed", 1, 2, 0),
        ("consumed.csv", "skipped", 1, None, 0),
        ("waiting.csv", "merged", 1, None, 1),
    ]
    timesheet = collect_sorted_rows(
        store.read(TIMESHEET), "employee_code", "regular_hours"
    )
    assert timesheet == [("A", 540), ("no unit", 0)]
    assert store.read(FAILURES).count() == 1


def test_resume_is_idempotent(spark, backlog, store_dir):
    for _ in range(2):
        assert_processed_exactly_once(
            spark, resume_pending_files(spark, backlog, store_dir), store_dir
        )
    assert Store(spark, store_dir).snapshot().version == 1


@pytest.mark.parametrize("last_written", ["timesheet", "failures", "ledger"])
def test_resume_recovers_from_failure_after_any_write(
    spark, backlog, store_dir, monkeypatch, last_written
):
    original_replace = Update.replace

    def write_then_fail(update, table, *args, **kwargs):
        original_replace(update, table, *args, **kwargs)
        if table.name == last_written:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Update, "replace", write_then_fail)
        resume_pending_files(spark, backlog, store_dir)

    assert Store(spark, store_dir).snapshot().folders == {}
    assert_processed_exactly_once(
        spark, resume_pending_files(spark, backlog, store_dir), store_dir
    )


def test_file_arriving_mid_run_is_deferred_to_next_run(
    spark, backlog, store_dir, monkeypatch
):
    original_hold = Update.hold
    late_punches = [punch("A", "20:00", file="meanwhile.csv")]

    def add_file_then_materialise(update, df):
        if late_punches:
            add_rows(backlog, "punches", [late_punches.pop()])
        return original_hold(update, df)

    monkeypatch.setattr(Update, "hold", add_file_then_materialise)
    assert_processed_exactly_once(
        spark, resume_pending_files(spark, backlog, store_dir), store_dir
    )

    assert ("meanwhile.csv", "merged", 1, None, 1) in collect_multiset(
        resume_pending_files(spark, backlog, store_dir)
    )
    assert ("A", 660) in collect_multiset(
        Store(spark, store_dir).read(TIMESHEET), "employee_code", "regular_hours"
    )
