"""Tests for streaming from a landing directory: late-arriving data, restarts and duplicate deliveries."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from shiftbook.plans.loading import BAD_LINES, load_punch_exports
from shiftbook.plans.steps import pending_punches
from shiftbook.sources import landing
from shiftbook.sources.store import Store, Update
from shiftbook.sources.tables import FAILURES
from shiftbook.streaming import totals
from shiftbook.streaming.alerts import (
    LATE_ARRIVALS,
    stream_late_arrivals,
    stream_missed_out_alerts,
)
from shiftbook.streaming.archive import read_quarantined_punches, stream_clean_punches
from shiftbook.streaming.exports import stream_exports_to_timesheet
from shiftbook.streaming.sessions import stream_work_sessions
from shiftbook.streaming.totals import (
    LIVE_DAYS,
    read_current_rows,
    stream_first_in_last_out,
    stream_presence_board,
    stream_punch_volume,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY,
    add_rows,
    assigned,
    at,
    collect_multiset,
    punch,
    collect_sorted_rows,
    run_statement,
    build_master_tables,
)

# `DAY` is a Monday, so the previous day falls in a different partition of tables partitioned by week.
SUNDAY = DAY - timedelta(1)


@pytest.fixture
def live(spark, tables, store_dir):
    """Return a factory for job runners that start with an empty landing directory.

    Each call to a runner appends the given punches and restarts the job.
    """

    def make_runner(job, **master_tables):
        data_dir = tables(**master_tables)

        def ingest(*rows):
            add_rows(data_dir, "punches", rows)
            return job(spark, data_dir, store_dir)

        return ingest

    return make_runner


def test_changed_days_are_tagged_with_batch_id(spark, live, store_dir):
    ingest = live(stream_first_in_last_out)
    assert ingest().isEmpty()
    ingest(
        punch("A", "18:00"), punch("B", "09:00"), punch("C", "09:00", day="2038-01-19")
    )
    ingest(punch("A", "09:00"))
    ingest()
    days_df = read_current_rows(Store(spark, store_dir), LIVE_DAYS)
    assert collect_sorted_rows(days_df, "employee_code", "worked_minutes", "batch") == [
        ("A", 540, 2),
        ("B", 0, 1),
        ("C", 0, 1),
    ]


def test_loaded_punches_are_streamed(spark, tables):
    data_dir = tables(
        punches=[punch("A", "09:00")], punch_exports=[("b.csv", f"A,{DAY},12:00,OUT")]
    )
    stream_first_in_last_out(spark, data_dir, data_dir)
    load_punch_exports(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        stream_first_in_last_out(spark, data_dir, data_dir), "punch_count"
    ) == [(2,)]

    add_rows(data_dir, "punch_exports", [("c.csv", f"A,{DAY},18:00,OUT")])
    load_punch_exports(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        stream_first_in_last_out(spark, data_dir, data_dir), "punch_count"
    ) == [(3,)]


def test_backlog_is_published_in_separate_micro_batches(
    spark, tables, store_dir, settings, monkeypatch
):
    data_dir = tables(punches=[punch("A", "09:00")])
    store = Store(spark, store_dir)
    for hour in (10, 11, 12):
        add_rows(data_dir, "punches", [punch("A", f"{hour}:00")])
    stream_first_in_last_out(spark, data_dir, store_dir, batch_bytes=1)
    assert collect_sorted_rows(store.read(LIVE_DAYS), "batch", "punch_count") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]

    # Without the change feed the full state is published, and a partition over MAX_VERSIONS keeps only current rows.
    settings({"spark.sql.streaming.minBatchesToRetain": "1"})
    monkeypatch.setattr(totals, "MAX_VERSIONS", 1)
    add_rows(data_dir, "punches", [punch("A", "13:00")])
    stream_first_in_last_out(spark, data_dir, store_dir)
    assert collect_sorted_rows(
        store.read(LIVE_DAYS), "batch", "worked_minutes", "punch_count"
    ) == [(4, 240, 5)]


def test_late_file_in_processed_partition_is_streamed(
    spark, tables, store_dir, monkeypatch
):
    monkeypatch.setattr(landing, "SWEPT_PERIODS", 0)
    data_dir = tables()
    for partition in range(4):
        add_rows(
            data_dir, "punches", [punch("A", "09:00")], f"arrived={partition}/part"
        )
    stream_first_in_last_out(spark, data_dir, store_dir)
    add_rows(data_dir, "punches", [punch("A", "18:00")], "arrived=0/late")
    assert collect_sorted_rows(
        stream_first_in_last_out(spark, data_dir, store_dir),
        "worked_minutes",
        "punch_count",
    ) == [(540, 5)]


def test_window_includes_start_and_excludes_end(live):
    ingest = live(
        stream_punch_volume,
        assignments=[assigned("A"), assigned("A"), assigned("B", None)],
    )
    ingest(punch("A", "09:00", "IN "), punch("nobody", "09:00"))
    windows_df = ingest(
        punch("A", "09:14:59.999", "OUT"),
        punch("A", "09:15", "in"),
        punch("B", "00:00"),
    )
    assert collect_sorted_rows(windows_df) == [
        *[(None, at(start, SUNDAY), 1, 1, 0) for start in ("23:15", "23:30", "23:45")],
        (None, at("00:00"), 1, 1, 0),
        (1, at("08:15"), 2, 1, 1),
        *[(1, at(start), 3, 1, 1) for start in ("08:30", "08:45", "09:00")],
        (1, at("09:15"), 1, 0, 0),
    ]


def test_file_with_old_modification_time_is_processed(spark, tables, store_dir):
    data_dir = tables(punches=[punch("A", "18:00")])
    stream_first_in_last_out(spark, data_dir, store_dir)
    os.utime(add_rows(data_dir, "punches", [punch("A", "09:00")]), (1e9, 1e9))
    assert collect_sorted_rows(
        stream_first_in_last_out(spark, data_dir, store_dir), "punch_count"
    ) == [(2,)]


def test_presence_board_uses_event_time_not_arrival_order(live):
    ingest = live(stream_presence_board)
    ingest(punch("A", "18:00", "OUT", file="evening"))
    assert collect_sorted_rows(ingest(punch("A", "09:00", "IN"))) == [
        ("A", False, at("09:00"), at("18:00"), "evening")
    ]


def test_out_punch_retracts_or_prevents_alert_depending_on_arrival_order(live):
    ingest = live(stream_missed_out_alerts)
    initial_alerts_df = ingest(
        punch("A", "22:00", "IN", SUNDAY),
        punch("B", "14:00", "OUT"),
        punch("C", "14:00", "OUT"),
    )
    assert collect_sorted_rows(initial_alerts_df) == [
        ("A", at("22:00", SUNDAY), at("14:00"))
    ]

    active_alerts_df = ingest(
        punch("A", "14:00", "OUT"),
        punch("B", "22:00", "IN", SUNDAY),
        punch("C", "21:59:59.999", "IN", SUNDAY),
    )
    assert collect_sorted_rows(active_alerts_df, "employee_code") == [("C",)]


def test_late_punch_merges_sessions_of_any_length(live):
    ingest = live(stream_work_sessions)
    prior_days = [SUNDAY - timedelta(offset) for offset in range(30)]
    unmerged_df = ingest(
        *[
            punch("A", time, day=day)
            for day in prior_days
            for time in ("00:00", "08:00", "16:00")
        ],
        punch("A", "12:00"),
        punch("B", "20:00", day=SUNDAY),
    )
    assert collect_sorted_rows(unmerged_df, "employee_code", "punch_count") == [
        ("A", 1),
        ("A", 90),
        ("B", 1),
    ]
    assert collect_sorted_rows(ingest(punch("A", "02:00"), punch("B", "06:00"))) == [
        ("A", at("00:00", prior_days[-1]), at("12:00"), 92, True),
        ("B", at("20:00", SUNDAY), at("06:00"), 2, True),
    ]


def test_archive_deduplicates_differently_formatted_punches(spark, live, store_dir):
    ingest = live(stream_clean_punches)
    ingest(punch("A", "09:05:00", None), punch("A", "made up"))
    archive_df = ingest(
        punch("A ", "9:05", None, file="b.csv"),
        punch("A", "9:05", ""),
        punch(None, "9:05"),
    )

    assert collect_sorted_rows(archive_df, "io_flag") == [(None,), ("",)]
    quarantined_df = read_quarantined_punches(Store(spark, store_dir))
    assert collect_sorted_rows(quarantined_df, "reason", "err_id") == [
        ("incomplete", None),
        ("malformed", 2),
    ]


def test_restart_does_not_duplicate_alerts(live):
    ingest = live(stream_late_arrivals, punch_files=[("a.csv", "S", at("09:00"), None)])
    ingest(punch("A", "08:59", day=SUNDAY), punch("B", "09:00", day=SUNDAY))
    assert collect_sorted_rows(ingest(), "employee_code", "delay_minutes") == [
        ("A", 1441)
    ]


def test_clock_rollback_does_not_skip_batches(spark, live, store_dir):
    with Store(spark, store_dir).update() as update:
        update.progress[LATE_ARRIVALS.name] = 10**14
    ingest = live(stream_late_arrivals, punch_files=[("a.csv", "S", at("09:00"), None)])
    ingest(punch("A", "08:00", day=SUNDAY))
    assert collect_sorted_rows(
        ingest(punch("B", "08:00", day=SUNDAY)), "employee_code"
    ) == [("A",), ("B",)]


def test_exports_with_same_name_are_deduplicated_by_content(spark, tables, store_dir):
    # The truncated line and the invalid times are synthetic test data.
    morning_csv = f"A,{DAY},09:00,IN\nA,{DAY},09:00,IN\ncut"
    evening_csv = f"A,{DAY},09:00,IN\r\nA,{DAY},18:00,OUT"
    invalid_csvs = [
        f"A,{DAY},23:00,OUT\nA,{DAY},{time},OUT" for time in ("25:00", "26:00")
    ]
    data_dir = tables(**build_master_tables("A"))
    store = Store(spark, store_dir)
    for contents in (
        [morning_csv, morning_csv, invalid_csvs[0], None],
        [morning_csv, evening_csv, *invalid_csvs],
    ):
        add_rows(
            data_dir, "punch_exports", [("export.csv", content) for content in contents]
        )
        result_df = stream_exports_to_timesheet(spark, data_dir, store_dir)

    assert collect_sorted_rows(result_df, "regular_hours", "files", "punch_count") == [
        (540, 2, 4)
    ]
    assert collect_sorted_rows(store.read(BAD_LINES), "bad_line") == [("cut",)]
    assert collect_multiset(store.read(FAILURES), "attendance_time") == {
        ("23:00",): 2,
        ("25:00",): 1,
        ("26:00",): 1,
    }


def test_restart_mid_backlog_does_not_duplicate_batches(
    spark, tables, store_dir, monkeypatch
):
    punches = generate_edge_case_tables(seed=1)["punches"]
    data_dir = tables()
    original_publish = Update.publish
    for file_index in range(3):
        add_rows(data_dir, "punches", punches[file_index::3])

    def publish_then_fail(update):
        original_publish(update)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Update, "publish", publish_then_fail)
        stream_first_in_last_out(spark, data_dir, store_dir, batch_bytes=1)

    days_df = stream_first_in_last_out(spark, data_dir, store_dir, batch_bytes=1)
    assert (
        collect_multiset(days_df)
        == run_statement("stream_first_in_last_out", data_dir)[1]
    )
    assert len(collect_multiset(Store(spark, store_dir).read(LIVE_DAYS), "batch")) == 3
