"""Tests that optimisations for large tables limit shuffles, disk use and task memory without changing results."""

import re
from datetime import timedelta
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from shiftbook.config import CORRECTED_POLICY
from shiftbook.operators import joins, nights, shifts
from shiftbook.plans import withdrawing
from shiftbook.plans.impact import rule_change_impact
from shiftbook.reports import presence
from shiftbook.reports.feed import feed_health_by_site
from shiftbook.sources.folders import materialise
from shiftbook.sources.settings import (
    TASK_BYTES,
    get_input_task_count,
    tune_session_for_bytes,
)
from shiftbook.sources.store import Store, Update
from shiftbook.sources.tables import FAILURES, TIMESHEET, Tables
from shiftbook.streaming import alerts, archive
from shiftbook.streaming.sessions import stream_work_sessions
from shiftbook.streaming.totals import stream_first_in_last_out, stream_presence_board
from tests.builders import (
    DAY,
    UNIT,
    collect_multiset,
    punch,
    rostered,
    collect_sorted_rows,
    run_statement,
    build_master_tables,
    stored,
)

TASKS = 32


@pytest.fixture
def large_dir(awkward_dir, monkeypatch):
    """Return the edge-case tables, with their reported size patched to require `TASKS` tasks."""
    monkeypatch.setattr(Tables, "_bytes", lambda tables: TASKS * TASK_BYTES)
    return awkward_dir


def get_shuffle_partition_counts(df, capsys):
    df.explain()
    return {
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
        )
    }


def assert_matches_sql(result_df, query_name, folder):
    columns, expected = run_statement(query_name, folder)
    assert collect_multiset(result_df, *columns) == expected


@pytest.fixture
def writes(capsys, monkeypatch):
    """Capture the path and query plan of each Parquet write."""
    captured_writes = []
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def explain_and_write(writer, path):
        with lock:
            writer._df.explain("formatted")
            captured_writes.append((path, capsys.readouterr().out))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return captured_writes


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that records a function's call arguments. Intermediate results stay readable after the job."""
    monkeypatch.setattr(Update, "hold", lambda update, df: materialise(df))

    def spy_on(module, function_name):
        calls = []
        original = getattr(module, function_name)
        monkeypatch.setattr(
            module, function_name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy_on


@pytest.fixture
def merging_tasks(monkeypatch):
    """Capture the task counts configured on the Spark sessions used for store updates."""
    task_counts, original_update = set(), Store.update
    monkeypatch.setattr(
        Store,
        "update",
        lambda store: task_counts.add(get_input_task_count(store.spark))
        or original_update(store),
    )
    return task_counts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_key_join_above_broadcast_limit_matches_null_safe_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(40).selectExpr("nullif(id % 20, 0) AS key")
    sparse_df = spark.range(5).selectExpr("nullif(id % 3, 0) AS key", "id")
    assert collect_multiset(
        joins.join_sparse_keys(df, sparse_df, 5, ["key"], how)
    ) == collect_multiset(joins.join_null_safe(df, sparse_df, ["key"], how))


def test_session_tuning_scales_partitions_and_preserves_lower_limits(
    spark, awkward_dir, settings, monkeypatch
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    tuned_conf = tune_session_for_bytes(spark, 500 * TASK_BYTES).conf
    assert (
        tuned_conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "500"
    )
    assert tuned_conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert Tables(spark, awkward_dir).spark is spark
    monkeypatch.setattr("shiftbook.sources.settings.TASK_BYTES", 1000)
    assert Tables(spark, awkward_dir).spark is not spark


@pytest.mark.usefixtures("large_dir")
def test_withdrawal_recomputes_only_affected_days(spark, tables, store_dir, calls_of):
    next_day = DAY + timedelta(1)
    valid_punches = [
        punch(employee, time, day=day)
        for employee in "AB"
        for day in (DAY, next_day)
        for time in ("09:00", "18:00")
    ]
    faulty_punches = [
        punch("A", "", file="failing"),
        punch("B", "", day=next_day, file="failing"),
    ]
    measure_calls = calls_of(withdrawing, "measure_days")
    withdrawing.withdraw_punch_files(
        spark,
        tables(punches=valid_punches + faulty_punches, **build_master_tables("A", "B")),
        store_dir,
    )

    assert collect_multiset(
        measure_calls[0][0], "employee_code", "attendance_date"
    ) == {("A", DAY): 2, ("B", next_day): 2}
    timesheet = collect_sorted_rows(
        Store(spark, store_dir).read(TIMESHEET),
        "employee_code",
        "tmsht_date",
        "regular_hours",
    )
    assert timesheet == [
        (employee, day, 540) for employee in "AB" for day in (DAY, next_day)
    ]


def test_dry_run_writes_no_ids_and_stages_punches_without_shuffle(
    spark, tables, writes
):
    punches = [punch("A", "09:00"), punch("A", "09:00"), punch("A", "18:00", "OUT")]
    totals_df = rule_change_impact(
        spark, tables(punches=punches, **build_master_tables("A", "B"))
    )

    assert collect_sorted_rows(
        totals_df, "rules", "absent_days", "regular_minutes"
    ) == [("proposed", 1, 540), ("standard", 0, 540)]
    [punch_scan_plan] = [plan for _, plan in writes if "attendance_time:string" in plan]
    assert "Exchange" not in punch_scan_plan
    assert not any("prim_guid" in plan for _, plan in writes)


def test_archive_write_partitions_scale_with_input_size(spark, large_dir, capsys):
    landed_df = Tables(spark, large_dir).punches.selectExpr(
        "*", "file_name1 AS path", "0 AS row_index"
    )
    assert get_shuffle_partition_counts(archive.shelve_punches(landed_df), capsys) == {
        TASKS
    }
    assert_matches_sql(
        archive.stream_clean_punches(spark, large_dir),
        "stream_clean_punches",
        large_dir,
    )


def test_overnight_cutoffs_skip_employees_without_night_shifts(spark, tables, calls_of):
    overrides = {"roster": [rostered("A ", "NGT "), rostered("B"), rostered("C")]}
    inputs = Tables(
        spark,
        tables(
            **build_master_tables("A", "B", "C") | overrides,
            deviations=[(UNIT, "B", DAY, DAY, "NGT")],
        ),
    )
    days_df = inputs.roster.selectExpr(
        "rtrim(employee_code) AS employee_code", "schedule_date + 1 AS attendance_date"
    )
    resolve_calls = calls_of(nights, "resolve_shift")

    assert collect_sorted_rows(
        nights.compute_overnight_cutoffs(days_df, inputs.masters, CORRECTED_POLICY),
        "employee_code",
    ) == [("A",), ("B",)]
    assert collect_multiset(resolve_calls[0][0], "employee_code") == {
        ("A",): 2,
        ("B",): 2,
    }


def test_file_list_above_row_limit_is_not_broadcast_despite_small_size(
    spark, large_dir, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    health_df = feed_health_by_site(spark, large_dir)
    health_df.explain()
    assert "BroadcastHashJoin [file_name1" not in capsys.readouterr().out
    assert_matches_sql(health_df, "feed_health_by_site", large_dir)


def test_late_arrivals_merge_tasks_scale_above_broadcast_limit(
    spark, large_dir, merging_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    assert_matches_sql(
        alerts.stream_late_arrivals(spark, large_dir), "stream_late_arrivals", large_dir
    )
    assert merging_tasks == {TASKS}


def test_presence_board_merge_tasks_scale_with_input_size(
    spark, large_dir, merging_tasks
):
    assert_matches_sql(
        stream_presence_board(spark, large_dir), "stream_presence_board", large_dir
    )
    assert merging_tasks == {TASKS}


@pytest.mark.parametrize(
    "name",
    ["in_out_intervals", "net_time_and_breaks", "hourly_occupancy", "peak_presence"],
)
def test_presence_report_shuffles_scale_with_input_size(spark, large_dir, capsys, name):
    report_df = getattr(presence, name)(spark, large_dir)
    assert get_shuffle_partition_counts(report_df, capsys) == {TASKS}
    assert_matches_sql(report_df, name, large_dir)


def test_new_stream_state_partitions_scale_with_input_size(
    spark, large_dir, store_dir, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_matches_sql(
        stream_first_in_last_out(spark, large_dir, store_dir),
        "stream_first_in_last_out",
        large_dir,
    )
    assert len(list(Path(store_dir).glob("streams/*/checkpoint/state/0/[0-9]*"))) == 2


def test_work_sessions_merge_tasks_scale_with_input_size(
    spark, large_dir, merging_tasks
):
    assert_matches_sql(
        stream_work_sessions(spark, large_dir), "stream_work_sessions", large_dir
    )
    assert merging_tasks == {TASKS}


def test_roster_deduplication_sorts_and_shuffles_once(spark, tables, capsys):
    roster = [
        rostered("A", "NGT"),
        rostered("A ", "GEN "),
        rostered("A", None),
        rostered("B", None),
    ]
    deduplicated_df = shifts.deduplicate_roster(
        Tables(spark, tables(roster=roster)).roster
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("- Sort [") == plan.count("Exchange ") == 1
    assert collect_sorted_rows(deduplicated_df, "employee_code", "shift_code") == [
        ("A", "GEN"),
        ("B", None),
    ]


@pytest.fixture
def regular_dir(tables, monkeypatch):
    """Write tables of only a few kilobytes whose punch row count requires `TASKS` tasks."""
    monkeypatch.setattr("shiftbook.sources.settings.TASK_ROWS", 4)
    employees = [f"E{i}" for i in range(TASKS)]
    swipes = [("09:00", "IN"), ("12:10", "OUT"), ("12:40", "IN"), ("18:00", "OUT")]
    return tables(
        punches=[punch(employee, *swipe) for employee in employees for swipe in swipes],
        **build_master_tables(*employees),
    )


def assert_shuffles_sized_by_row_count(spark, report_name, folder, capsys):
    report_df = getattr(presence, report_name)(spark, folder)
    assert get_shuffle_partition_counts(report_df, capsys) == {TASKS}
    assert_matches_sql(report_df, report_name, folder)


def test_in_out_intervals_shuffles_scale_with_row_count(spark, regular_dir, capsys):
    assert_shuffles_sized_by_row_count(spark, "in_out_intervals", regular_dir, capsys)


def test_net_time_and_breaks_shuffles_scale_with_row_count(spark, regular_dir, capsys):
    assert_shuffles_sized_by_row_count(
        spark, "net_time_and_breaks", regular_dir, capsys
    )


def test_hourly_occupancy_shuffles_scale_with_row_count(spark, regular_dir, capsys):
    assert_shuffles_sized_by_row_count(spark, "hourly_occupancy", regular_dir, capsys)


@pytest.mark.parametrize("name", ["hourly_occupancy", "peak_presence"])
def test_unit_lookup_uses_skew_join_for_shared_badge(
    spark, tables, settings, monkeypatch, capsys, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("shiftbook.sources.settings.TASK_ROWS", 500)
    monkeypatch.setattr("shiftbook.sources.settings.TASK_BYTES", 4096)
    minutes = [f"{hour}:{minute:02}" for hour in range(24) for minute in range(60)]
    punches = [
        punch("A", time + seconds, flag)
        for time in minutes
        for seconds, flag in ((":00", "IN"), (":30", "OUT"))
    ]
    folder = tables(punches=punches, **build_master_tables("A"))
    report_df = getattr(presence, name)(spark, folder)
    report_df.collect()
    report_df.explain()

    assert "skew=true" in capsys.readouterr().out
    assert_matches_sql(report_df, name, folder)


def test_peak_presence_shuffles_scale_with_row_count(spark, regular_dir, capsys):
    assert_shuffles_sized_by_row_count(spark, "peak_presence", regular_dir, capsys)
